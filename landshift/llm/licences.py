"""Licence notices in documents, by similarity to known notices.

A notice rarely stands word for word in a document: names, years and
punctuation differ. So every line and every paragraph is compared with the
templates as a set of word pairs, by the Dice coefficient. Two sets can only
be alike when their sizes are, so a passage is joined with the templates of
fitting size alone, and never with the rest.

A notice may also stand amid other words. So wherever a text holds one of a
template's telling pairs, the window of the template's size is compared that
has the pair in the template's place.
"""

from __future__ import annotations

import functools
import math
import operator
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notices as they stand in documents, with their SPDX identifiers (or a plain name where SPDX has none).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]


def gnu_notices(licence: str, version: str, name: str, work: str) -> list[tuple[str, str]]:
    """The standard GNU notice: its first paragraph, and all of it as it stands in a comment block."""
    grant = (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
             f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
             "later version.")
    warranty = (f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
                f"You should have received a copy of the {name} along with this {work}. If not, see "
                "<https://www.gnu.org/licenses/>.")
    return [(licence, grant), (licence, f"{grant} {warranty}")]


APACHE_GRANT = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                "with the License. You may obtain a copy of the License at")
APACHE_TERMS = ('Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
                'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License '
                "for the specific language governing permissions and limitations under the License.")
MIT_CONDITION = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                 "of the Software.")
MIT_DISCLAIMER = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED '
                  "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
                  "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
                  "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
                  "DEALINGS IN THE SOFTWARE.")
BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
             "following conditions are met:")
BSD_TWO = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
           "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
           "the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_THIRD = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
BSD_DISCLAIMER = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
                  "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
                  "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
                  "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
                  "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
                  "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
                  "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
                  "DAMAGE.")

#: Longer notices, by the paragraph and as a whole. Paragraphs that the BSD licences share are plain ``BSD``.
NOTICES += [
    *gnu_notices("GPL-2.0", "2", "GNU General Public License", "program"),
    *gnu_notices("GPL-3.0", "3", "GNU General Public License", "program"),
    *gnu_notices("LGPL-2.1", "2.1", "GNU Lesser General Public License", "library"),
    *gnu_notices("LGPL-3.0", "3", "GNU Lesser General Public License", "library"),
    *gnu_notices("AGPL-3.0", "3", "GNU Affero General Public License", "program"),
    ("Apache-2.0", APACHE_GRANT),
    ("Apache-2.0", APACHE_TERMS),
    ("Apache-2.0", f"{APACHE_GRANT} http://www.apache.org/licenses/LICENSE-2.0 {APACHE_TERMS}"),
    ("MIT", MIT_DISCLAIMER),
    ("MIT", f"{NOTICES[3][1]} {MIT_CONDITION} {MIT_DISCLAIMER}"),
    ("BSD", BSD_GRANT),
    ("BSD", BSD_DISCLAIMER),
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_TWO}"),
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_TWO} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", BSD_THIRD),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_TWO} {BSD_THIRD}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_TWO} {BSD_THIRD} {BSD_DISCLAIMER}"),
]


def notice_pairs(text: str) -> list[str]:
    """The distinct word pairs of a notice, in lower case and without punctuation."""
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def word_pairs(passage: Column) -> Column:
    """The same for a column of passages."""
    words = F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(templates: list[list[str]], min_dice: float) -> list[str]:
    """Few words, one of which every passage must hold to reach ``min_dice`` with any template.

    A template is settled once its pairs without any of the words are too few
    to be alike. Long words that settle much come first, as they are rare in
    other texts.
    """
    left = [[p.split(" ") for p in pairs] for pairs in templates]
    least = [math.ceil(min_dice * (math.ceil(min_dice / (2 - min_dice) * len(p) - 1e-9) + len(p)) / 2 - 1e-9) for p in templates]
    spread = Counter(w for pairs in left for w in {w for p in pairs for w in p})
    chosen = []
    while any(len(pairs) >= n for pairs, n in zip(left, least)):
        gains = Counter()
        for pairs, n in zip(left, least):
            held = Counter(w for p in pairs for w in set(p))
            gains.update({w: min(k, len(pairs) - n + 1) for w, k in held.items() if len(pairs) >= n})
        chosen.append(max(gains, key=lambda w: (gains[w] * len(w) ** 2, -spread[w], w)))
        left = [[p for p in pairs if chosen[-1] not in p] for pairs in left]
    return chosen


def telling_pairs(pairs: list[str], words: list[str], min_dice: float) -> list[str]:
    """Pairs of a template with telling words, one of which every window that reaches ``min_dice`` must hold."""
    told = [p for w in words for p in pairs if w in p.split(" ")]
    return list(dict.fromkeys(told))[:len(pairs) - math.ceil(min_dice * len(pairs) - 1e-9) + 1]


def holds_any(text: Column, words: list[str]) -> Column:
    """True where the text, in lower case, holds any of the words."""
    return F.exists(F.array(F.lower(text)), lambda low: functools.reduce(
        operator.or_, [F.contains(low, F.lit(w)) for w in words], F.lit(False)))


def once(column: Column) -> Column:
    """The same value through a one-row generator, which Spark evaluates once and not in every later expression."""
    return F.explode(F.array(column))


def notice_windows(texts: DataFrame, notices: list[tuple[str, str]], min_dice: float, stretch: int = 4096) -> DataFrame:
    """The best windows (id, number of the first word, licence, dice) of texts (id, text) that read like a notice.

    A window goes if its middle lies in one that holds more pairs of its
    template, first among the windows of each template and then among all, so
    a notice is found once and its neighbours stay. Texts are searched in stretches of words with enough context on
    both sides, so that the stretches of a text give what the whole text would.
    """
    words = [re.findall(r"[^\W_]+", text.lower()) for _, text in notices]
    pairs = [notice_pairs(text) for _, text in notices]
    telling = telling_words(pairs, min_dice)
    places, longest = {}, max(map(len, words))
    for t, told in enumerate(telling_pairs(p, telling, min_dice) for p in pairs):
        for at, pair in enumerate(f"{a} {b}" for a, b in zip(words[t], words[t][1:])):
            if pair in told:
                places.setdefault(pair, []).append([t, at])
    place_of = F.map_from_arrays(F.lit(list(places)), F.lit(list(places.values())))
    templates, lengths, names = F.lit(pairs), F.lit([len(w) for w in words]), F.lit([name for name, _ in notices])

    # Few texts hold a telling word, and of these few a telling pair.
    gap, inside = r"[^\p{L}\p{N}]+", r"[\p{L}\p{N}]"
    told = f"(?<!{inside})(?:{'|'.join(p.replace(' ', gap) for p in sorted(places))})(?!{inside})"
    found = texts.where(holds_any(F.col("text"), [w for w in telling if any(w in p.split(" ") for p in places)])).where(
        F.rlike(F.lower("text"), F.lit(told))).select(
        "id", once(F.filter(F.split(F.lower("text"), gap), lambda w: w != "")).alias("words"))
    begin = lambda own: F.greatest(own - 2 * longest, F.lit(0))
    cut = found.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(stretch)), lambda own: F.struct(
            own.alias("own"), begin(own).alias("begin"),
            F.slice("words", begin(own) + 1, stretch + 5 * longest).alias("words")))).alias("cut")).select("id", "cut.*")
    paired = cut.select("id", "own", "begin", once(F.zip_with(
        F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))), F.slice("words", 2, F.size("words")),
        lambda a, b: F.concat_ws(" ", a, b))).alias("pairs"))

    told = F.filter(F.transform("pairs", lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))),
                    lambda p: p["pair"].isin(list(places)))
    placed = paired.select("*", once(F.array_distinct(F.flatten(F.transform(told, lambda p: F.transform(
        place_of[p["pair"]], lambda place: F.struct(
            place[0].alias("template"), F.greatest(p["at"] - place[1], F.lit(0)).alias("start"))))))).alias("windows")).where(
        F.size("windows") > 0)

    def compared(window: Column) -> Column:
        template, length = templates[window["template"]], lengths[window["template"]]
        held = F.array_distinct(F.slice("pairs", window["start"] + 1, length - 1))
        shared = F.size(F.array_intersect(held, template))
        return F.struct(shared.alias("shared"), (2 * shared / (F.greatest(F.size(held), F.size(template)) + F.size(template))).alias(
            "dice"), (-window["template"]).alias("template"), (-window["start"]).alias("start"), length.alias("length"))

    alike = placed.select("id", "own", "begin", once(F.transform("windows", compared)).alias("windows")).select(
        "id", "own", "begin", once(F.filter("windows", lambda w: w["dice"] >= min_dice)).alias("windows"))
    middle = lambda w: w["length"] / 2 - w["start"]
    inside_better = lambda w, o: (-o["start"] <= middle(w)) & (middle(w) < o["length"] - o["start"]) & (o > w)
    fitted = alike.select("id", "own", "begin", once(F.filter("windows", lambda w: ~F.exists("windows", lambda o: (
        o["template"] == w["template"]) & inside_better(w, o)))).alias("windows"))
    best = F.filter("windows", lambda w: ~F.exists("windows", lambda o: inside_better(w, o)))
    return fitted.select("id", "own", "begin", F.explode(best).alias("w")).select(
        "id", "own", (F.col("begin") - F.col("w.start")).alias("number"), names[-F.col("w.template")].alias("licence"),
        "w.dice").where((F.col("number") >= F.col("own")) & (F.col("number") < F.col("own") + stretch)).drop("own")


def scan_licences(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, min_dice: float = 0.8,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence notices in the lines and paragraphs of all documents, and amid other words.

    Returns one row per passage that reaches ``min_dice`` with a template: the id
    column, ``unit`` (``line``, ``paragraph`` for several lines between blank
    ones, or ``window`` for a run of as many words as the template has),
    ``number`` (of the line, the paragraph or the window's first word in the
    text, from 0), ``licence`` (of the most similar template, then the first by
    name) and ``dice``. A notice that fills a line is found as a line and as a
    window; windows alone give every place once. Texts without notices, null and
    empty texts give no rows; documents that share an id are reported together;
    other columns are not carried.
    """
    spark = docs.sparkSession
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    rows = []
    for name, text in notices:  # a row for each size that can reach the least similarity
        pairs = notice_pairs(text)
        rows += [(n, name, pairs) for n in range(math.ceil(low * len(pairs) - 1e-9), math.floor(high * len(pairs) + 1e-9) + 1) if n]
    templates = spark.createDataFrame(rows, "pairs_size int, licence string, template array<string>")

    # Most texts hold none of the words that a notice needs; a plain search rules them out before any splitting.
    words = telling_words([notice_pairs(text) for _, text in notices], min_dice)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    telling = texts.where(holds_any(F.col("text"), words))
    lines = telling.select("id", F.lit("line").alias("unit"), F.posexplode(F.split("text", "\n")).alias("number", "passage"))
    paragraphs = telling.where(F.contains("text", F.lit("\n"))).select(
        "id", F.lit("paragraph").alias("unit"), F.posexplode(F.split("text", r"\n\s*\n")).alias("number", "passage")).where(
        F.contains("passage", F.lit("\n")))
    paired = lines.union(paragraphs).where(holds_any(F.col("passage"), words)).select(
        "id", "unit", "number", once(word_pairs(F.col("passage"))).alias("pairs"))
    sized = paired.withColumn("pairs_size", F.size("pairs")).join(F.broadcast(templates), "pairs_size")
    dice = 2 * F.size(F.array_intersect("pairs", "template")) / (F.col("pairs_size") + F.size("template"))
    whole = sized.withColumn("dice", dice).where(F.col("dice") >= min_dice).select("id", "unit", "number", "licence", "dice")
    windows = notice_windows(texts, notices, min_dice).select("id", F.lit("window").alias("unit"), "number", "licence", "dice")
    return whole.union(windows).groupBy("id", "unit", "number").agg(
        F.min(F.struct((-F.col("dice")).alias("low"), "licence")).alias("best")).select(
        F.col("id").alias(id_column), "unit", "number", "best.licence", (-F.col("best.low")).alias("dice"))
