"""Licence notices against a plain comparison with every template."""

import re

from landshift.llm.licences import NOTICES, notice_pairs, notice_windows, scan_licences, telling_pairs, telling_words


def dice(a, b):
    return 2 * len(set(a) & set(b)) / (len(a) + len(b)) if a or b else 0


def plain_scan(rows):
    found = set()
    for doc_id, text, *_ in rows:
        passages = [("line", i, p) for i, p in enumerate((text or "").split("\n"))]
        passages += [("paragraph", i, p) for i, p in enumerate(re.split(r"\n\s*\n", text or "")) if "\n" in p]
        for unit, number, passage in passages:
            score, name = min((-dice(notice_pairs(passage), notice_pairs(n)), name) for name, n in NOTICES)
            if score <= -0.8:
                found.add((doc_id, unit, number, name, round(-score, 9)))
    return found


def test_equal_to_plain_scan(spark, sf001):
    mit = NOTICES[3][1].split(" ")
    texts = [None, "", "\n\n", "ALL RIGHTS RESERVED!", "all rights", "Copyright 2020.\nAll rights reserved.\n\nProse.",
             "Title\n\n" + "\n".join(" ".join(mit[i:i + 9]) for i in range(0, len(mit), 9)) + "\n\nmore",
             "This work is licensed under the GNU Public License, version 3", "all rights reserved all rights reserved " * 9]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "Licensed under CC BY 4.0", "x", 1)]
    real = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    rows += [(1000 + r.doc_id, r.text, "x", 1) for r in real]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string, dice int")
    found = {(*r[:4], round(r.dice, 9)) for r in scan_licences(docs).where("unit != 'window'").collect()}
    assert found == plain_scan(rows)
    assert {r[0] for r in found} >= {3, 5, 6, None} and len(found) > 20
    assert scan_licences(docs.limit(0)).count() == 0


def test_standard_notices_of_each_family(spark):
    gnu = ("This {1} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {0}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {2} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n* Redistributions of source code must retain the above copyright notice, this\n  list of conditions and "
           "the following disclaimer.\n* Redistributions in binary form must reproduce the above copyright notice,\n  this list of "
           "conditions and the following disclaimer in the documentation\n  and/or other materials provided with the distribution.")
    texts = {
        "GPL-2.0": gnu.format("", "program", "2"), "GPL-3.0": gnu.format("", "program", "3"),
        "LGPL-2.1": gnu.format("Lesser ", "library", "2.1"), "LGPL-3.0": gnu.format("Lesser ", "library", "3"),
        "AGPL-3.0": gnu.format("Affero ", "program", "3"), "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "\n* Neither the name of Example Ltd nor the names of its\n  contributors may be used to endorse or promote "
                              "products derived from\n  this software without specific prior written permission.",
        "Apache-2.0": "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed "
                      "on an \"AS IS\" BASIS,\nWITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\nSee the License "
                      "for the specific language governing permissions and\nlimitations under the License.",
        "MIT": "\n".join(f"# {line}" for line in next(
            n for name, n in reversed(NOTICES) if name == "MIT").replace(". ", ".\n\n").split("\n"))}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r.doc_id: r.licence for r in scan_licences(docs).where("unit = 'paragraph'").collect()}
    assert found == {name: name for name in texts}


def plain_windows(text, min_dice=0.8):
    """Every window with a telling pair in its template's place whose middle lies in no better one, by template and then of all."""
    words, found = re.findall(r"[^\W_]+", (text or "").lower()), []
    telling = telling_words([notice_pairs(n) for _, n in NOTICES], min_dice)
    for t, (name, notice) in enumerate(NOTICES):
        pairs, own = notice_pairs(notice), re.findall(r"[^\W_]+", notice.lower())
        told, length = telling_pairs(pairs, telling, min_dice), len(own)
        for start in range(len(words)):
            held = notice_pairs(" ".join(words[start:start + length]))
            shared = len(set(held) & set(pairs))
            score = 2 * shared / (max(len(held), len(pairs)) + len(pairs))
            placed = any(a == b and " ".join(a) in told for a, b in zip(
                zip(own, own[1:]), zip(words[start:], words[start + 1:])))
            if score >= min_dice and placed:
                found.append((shared, score, -t, -start, length, name))
    beats = lambda o, w: o > w and -o[3] <= w[4] / 2 - w[3] < o[4] - o[3]
    fitted = [w for w in found if not any(o[2] == w[2] and beats(o, w) for o in found)]
    return {(-w[3], w[5], round(w[1], 9)) for w in fitted if not any(beats(o, w) for o in fitted)}


def test_notices_amid_other_words(spark):
    mit, gpl = NOTICES[3][1], next(n for name, n in NOTICES if name == "GPL-3.0" and "redistribute" in n)
    texts = ["We like this tool. Released under the MIT License. Have fun with it and tell us.",
             "main.py: Licensed under the Apache License, Version 2.0; see there.",
             "/* tool.c\n * " + mit.replace(", ", ",\n * ") + "\n */ int main() { return 0; }",
             "Some words " * 30 + gpl + " other words" * 30 + " All rights reserved. " + mit, "all rights are reserved", None, "", "under",
             "All rights reserved. " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    want = {(i, *w) for i, text in enumerate(texts) for w in plain_windows(text)}
    for stretch in (7, 4096):
        rows = notice_windows(docs, NOTICES, 0.8, stretch).collect()
        assert len(rows) == len(want) and {(r.id, r.number, r.licence, round(r.dice, 9)) for r in rows} == want
    assert {(i, name) for i, _, name, _ in want} == {(0, "MIT"), (1, "Apache-2.0"), (2, "MIT"), (3, "GPL-3.0"), (3, "MIT"),
                                                     (3, "all-rights-reserved"), (8, "all-rights-reserved")}
