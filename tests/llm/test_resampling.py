"""Importance resampling against a direct computation over the same few texts."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from landshift.llm import resampling
from landshift.llm.resampling import resample

SCHEMA = "doc_id long, text string, SCORE string, rank int"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def direct(docs, target, percent, least_words, buckets, seed):
    bucket = lambda f: crc32(f.encode()) % buckets
    source = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text)[1])
    s, t = source.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
    rows = []
    for i, text in docs:
        words, found = features(text)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= least_words])
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = Counter()
    for k, r in enumerate(able[:len(able) * percent // 100]):
        ranks[id(r)] = k + 1
    return Counter((*r[:4], ranks[id(r)] or None) for r in rows)


@pytest.mark.parametrize("head_size", [1 << 16, 40, 1])
def test_equals_a_direct_computation(spark, monkeypatch, head_size):
    monkeypatch.setattr(resampling, "HEAD_SIZE", head_size)
    words = "the river Runs DEEP in été 42 and öffnet x-ray under old stone bridges".split()
    docs = [(i, " ".join(words[(i * k * k + k) % len(words)] for k in range(i % 60))) for i in range(300)]
    docs += [(None, None), (7, ""), (7, "... ---"), (5, "same words " * 30), (5, "same words " * 30), (900, "İ x" + "word, " * 200_000)]
    target = ["the river runs deep", "old stone bridges under été", None, ""]
    got = resample(spark.createDataFrame([(i, t, "s", 1) for i, t in docs], SCHEMA),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent=25, least_words=20, buckets=500, seed=7).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got) == direct(docs, target, 25, 20, 500, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, "a b c", None, None)], SCHEMA)
    assert resample(none, some).count() == 0
    row, = resample(some, none, percent=100, least_words=3).collect()
    assert (row.n_features, row["rank"]) == (5, 1)
