"""Source mixing: every block keeps its window, every row its place."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landshift.llm.mixing import mix_sources, schedule


def most_off(blocks, weights):
    """Furthest that a source gets from its exact share, in blocks, until the first one runs dry."""
    placed, worst = np.zeros(len(blocks)), 0
    share = np.array(weights) / sum(weights)
    for slot, source in enumerate(schedule(blocks, weights)[0], 1):
        placed[source] += 1
        worst = max(worst, np.abs(placed - share * slot).max())
        if placed[source] == blocks[source]:
            return worst


@given(st.lists(st.tuples(st.integers(1, 400), st.floats(0.01, 10)), min_size=1, max_size=12))
@settings(max_examples=60, deadline=None)
def test_less_than_one_block_off_at_every_slot(sources):
    assert most_off(*map(list, zip(*sources))) < 1 + 1e-6


def test_small_source_keeps_its_share_until_it_runs_dry():
    sources, _, shares = schedule([20, 533] + [120] * 8, [20 ** 0.5, 533 ** 0.5] + [120 ** 0.5] * 8)
    last = np.flatnonzero(sources == 0)[-1] + 1
    assert 20 / last == pytest.approx(shares[0] if sources[0] == 0 else shares[sources == 0][0], rel=0.06)


def test_thousands_of_small_sources_leave_a_large_one_its_share():
    sources, _, _ = schedule([20_000] + [5] * 9999, [4999.5] + [1] * 9999)
    assert np.abs(np.cumsum(sources[:12_000] == 0) - np.arange(1, 12_001) / 3).max() < 1 + 1e-6


def test_schedule_places_each_block_once():
    blocks = [100, 5000, 20, 1, 0, 7]
    sources, numbers, _ = schedule(blocks, [1, 1, 2, 0.001, 3, 0])
    for i, n in enumerate(blocks):
        assert numbers[sources == i].tolist() == list(range(n))


@pytest.mark.parametrize("weights", [None, {"a": 3, None: 1}])
def test_documents(spark, weights):
    rows = [(i, "a" if i % 3 else None if i % 2 else "", "é" * (i % 90), "x") for i in range(900)]
    rows += [(None, "b", None, "x"), (None, "b", None, "x"), (5000, "b", "long " * 900, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, MIX_SLOT string")
    found = mix_sources(docs, weights, block_bytes=500).collect()
    assert Counter((r.doc_id, r.source, r.text) for r in found) == Counter(r[:3] for r in rows)
    sources = {}
    for r in found:
        assert sources.setdefault(r.mix_slot, r.source) == r.source and 0 <= r.mix_offset < 500
    for name in ("a", None, "", "b"):  # documents of a source follow each other without gaps
        own = sorted((r.mix_block * 500 + r.mix_offset, len((r.text or "").encode()) + 1) for r in found if r.source == name)
        assert [p for p, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
