"""Sharding: near-equal bytes, copies together, slots without gaps."""

from collections import Counter, defaultdict

import pytest

from landshift.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, SHARD string, bytes int"


@pytest.mark.parametrize("copies", [0, 2000])
def test_balance(spark, copies):
    rows = [(i, "é" * (i % 211), "x", 1) for i in range(4000)] + [(10_000 + i, "copied text " * 20, "x", 1) for i in range(copies)]
    rows += [(None, None, None, None), (None, None, None, None), (1, "long " * 500, "x", 1)]
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), 8, slot_rows=100).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(r[:2] for r in rows)
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        shards[r.text].add(r.shard)
    share = sum(size.values()) / 8
    whole = 0 if copies else max(Counter(r[1] for r in rows).items(), key=lambda x: x[1])[1] * 423
    largest = max(2501, whole)  # a long document, or a group of equal texts that stays whole
    assert sorted(size) == list(range(8)) and all(abs(s - share) <= largest + 0.002 * share for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in shards.values()) <= 7


def test_few_rows(spark):
    one = shard_documents(spark.createDataFrame([(1, "a", "x", 1)], SCHEMA)).collect()
    assert len(one) == 1 and one[0].slot == 0 and 0 <= one[0].shard < 8
    assert shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
