"""Vector jobs against brute force: near-duplicate links and nearest neighbours."""

import numpy as np
import pytest

from landshift.llm.buckets import local_components
from landshift.llm.capfilter import choose_filters, missed_pairs, near_vectors, pairs_at
from landshift.llm.components import connected_components
from landshift.llm.forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, size int"


@pytest.fixture(scope="module")
def rows():
    """Clusters at many distances, exact copies, scaled copies and vectors that cannot be compared."""
    rng = np.random.default_rng(5)
    found = []
    for _ in range(60):
        base = rng.normal(size=24)
        for _ in range(rng.integers(1, 14)):
            found.append(base + rng.normal(size=24) * rng.choice([0, 0.05, 0.2, 0.3]))
    found += [found[0]] * 30 + [3 * found[1]]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    values = [np.asarray(v, np.float32).tolist() for v in found] + odd
    return [(i, v, "x", 1) for i, v in enumerate(values)], len(found)


def test_near_vectors_equal_brute_force(spark, rows):
    rows, good = rows
    x = np.array([r[1] for r in rows[:good]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    component = local_components(good, *np.nonzero(linked))
    expected = {(i, int(linked[i].sum()), int(component[i]), component[i] == i) for i in range(good)}
    expected |= {(i, 0, i, True) for i in range(good, len(rows))}
    table = spark.createDataFrame(rows, SCHEMA)
    for part_rows in (1024, 5):
        assert set(map(tuple, near_vectors(table, part_rows=part_rows).collect())) == expected
    assert near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("vectors, dims", [(80_000, 64), (1_000_000, 64), (5_000_000, 64), (1_000_000, 2)])
def test_close_pairs_share_a_filter_in_large_tables(vectors, dims):
    caps = choose_filters(vectors, dims, 0.95, 1e-5, 2, 1024)
    a, b = pairs_at(0.95, dims, 20_000, seed=1)
    for code in range(caps.codes):
        missed = missed_pairs(a, b, caps.words, caps.deviations, code)
        a, b = a[missed], b[missed]
    assert len(a) <= 2


def test_nearest_vectors_exact_when_all_leaves_are_searched(spark, rows):
    rows, good = rows
    x = np.array([r[1] for r in rows[:good]], float)
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(table, table.where("vec_id % 7 = 0"), 5, leaf_rows=20, search_share=4.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    assert set(got) == set(range(0, good, 7))
    for q, answer in got.items():
        score = (x * x[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(good), -np.round(score, 9))) if i != q][:5]
        assert answer == [(i, round(score[i], 6)) for i in order]


def test_recall_on_unstructured_vectors(spark):
    x = np.random.default_rng(2).normal(size=(3000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id < 60"), 20, leaf_rows=50).collect()
    true = {(q, i) for q in range(60) for i in [j for j in np.argsort(-(x @ x[q])) if j != q][:20]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)


def test_too_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 0.0)]
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 4), (60, 59)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 61)}}


def test_one_extremely_long_vector_leaves_the_others_findable(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 8)).astype(np.float32)
    vectors[17] *= np.float32(1e20)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_vectors(rows, rows.where("vec_id % 50 = 0"), neighbours=10).collect()
    scores = vectors[::50].astype(float) @ vectors.astype(float).T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -np.inf
    true = {(50 * q, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:10]}
    assert len(found) == 1200 and len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(true)
