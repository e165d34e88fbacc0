"""SimHash groups against a comparison of all pairs."""

import random

from xxhash import xxh64_intdigest

from landshift.llm.frames import word_runs
from landshift.llm.simhash import fingerprint, simhash_groups


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = list(range(len(prints)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return [find(i) for i in range(len(prints))]


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \t ", "one", "One", "one two", "a\x0bb\x0cc d", "É é É é", "x " * 50]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.randrange(5, 400))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    prints = [plain_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints)))}
    assert len({g for _, _, g in expected}) < len(texts) - 20
    for part_rows in (2048, 2):  # the second cuts every bucket into parts
        assert set(map(tuple, simhash_groups(docs, part_rows=part_rows).collect())) == expected


def test_long_text_in_slices():
    text = " ".join(f"Word{i % 977}" for i in range(5000))
    assert fingerprint(text.encode(), 3) == plain_fingerprint(text)
    assert [w for run in word_runs(text.encode(), 100) for w in run] == text.lower().encode().split()


def test_repeated_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash_groups(docs).collect()) == [7, 7, 7]
    assert simhash_groups(docs.limit(0)).count() == 0
