"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when its cosine with the direction
exceeds a threshold, so vectors that are close pass mostly the same filters.
The directions form a random product code: the dimensions are rotated and cut
into two halves, each half has a small code of random directions, and every
pair of the two is a filter. All filters that a vector passes are then listed
from two short lists of products instead of by trying every direction.
Vectors meet in the filters that they share, and every link is verified.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landshift.llm.buckets import local_components, meeting_groups
from landshift.llm.components import connected_components, settle
from landshift.llm.frames import whole_groups
from landshift.llm.vectors import by_length, usable_vectors

GROUP = ["size", "filter", "low", "high"]


@functools.lru_cache(8)
def product_code(dims: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A rotation of the space and two codes of unit directions, one for each half of the dimensions."""
    rng = np.random.default_rng([seed, dims])
    rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
    halves = [rng.normal(size=(words, n)) for n in (dims - dims // 2, dims // 2)]
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves)
    return rotation, first, second


def passed_filters(vectors: np.ndarray, words: int, threshold: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter of one code whose cosine with a vector exceeds the threshold."""
    dims = vectors.shape[1]
    rotation, first, second = product_code(dims, words, seed)
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation
    left, right = (turned[:, :dims - dims // 2] @ first.T, turned[:, dims - dims // 2:] @ second.T)
    wanted = threshold * np.sqrt(2)
    row, i = np.nonzero(left > wanted - right.max(axis=1, keepdims=True))  # half-words that some partner completes
    hit, j = np.nonzero(right[row] > wanted - left[row, i][:, None])
    return row[hit], (seed * words + i[hit]) * words + j


@dataclass(frozen=True)
class CapFilters:
    """``codes`` product codes of ``words`` by ``words`` filters, passed at so many standard deviations."""

    codes: int
    words: int
    deviations: float

    def passed(self, vectors: np.ndarray, last: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for all filters that the vectors pass, sorted; only codes up to that of filter ``last``."""
        threshold = self.deviations / np.sqrt(vectors.shape[1])
        codes = self.codes if last is None else last // self.words ** 2 + 1
        found = [passed_filters(vectors, self.words, threshold, code) for code in range(codes)]
        row, passed = np.concatenate(found, axis=1)
        order = np.lexsort((passed, row))
        return row[order], passed[order]


def pairs_at(cosine: float, dims: int, pairs: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of vectors with exactly this cosine."""
    rng = np.random.default_rng([seed, dims])
    a, b = rng.normal(size=(2, pairs, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    return a, cosine * a + np.sqrt(max(0.0, 1 - cosine ** 2)) * b


def missed_pairs(a: np.ndarray, b: np.ndarray, words: int, deviations: float, code: int) -> np.ndarray:
    """Whether the two vectors of each pair share no filter of one code."""
    threshold = deviations / np.sqrt(a.shape[1])
    (row, one), (other, two) = (passed_filters(x, words, threshold, code) for x in (a, b))
    first, width = code * words ** 2, words ** 2
    missed = np.ones(len(a), bool)
    missed[np.intersect1d(row * width + one - first, other * width + two - first) // width] = False
    return missed


def choose_filters(vectors: int, dims: int, cosine: float, miss_rate: float, filters_each: int,
                   bucket_rows: int) -> CapFilters:
    """Filters that ``bucket_rows`` of all vectors pass, in as many codes as ``miss_rate`` needs.

    A code has as many filters as let a vector pass ``filters_each``. Filters get
    narrower as the table grows, and a code then misses more pairs. As codes are
    turned at random, they miss independently: codes are added until the
    product of the shares that each misses, among random pairs at the cosine
    limit, is at most ``miss_rate``.
    """
    share = min(0.25, bucket_rows / max(1, vectors))
    words, deviations = max(2, round((filters_each / share) ** 0.5)), NormalDist().inv_cdf(1 - share)
    a, b = pairs_at(cosine, dims, 4000, seed=0)
    if missed_pairs(a, b, words, deviations, 0).mean() > 0.97:  # few dimensions have no caps that narrow: take few wide ones
        words = 2
        while np.mean([missed_pairs(a, b, words, deviations, code) for code in range(10)]) > 0.8:
            deviations -= 0.1
    codes, missed = 0, 1.0
    while missed > miss_rate:
        missed *= (missed_pairs(a, b, words, deviations, codes).sum() + 1) / (len(a) + 1)
        codes += 1
    return CapFilters(codes, words, deviations)


def filter_entries(classes: DataFrame, caps: dict[int, CapFilters]) -> DataFrame:
    """Rows (id, weight, vector, filter, size) for each filter that a vector passes; ``caps`` go by vector length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, matrix in by_length(batch.column("vector")):
                if matrix.shape[1] not in caps:
                    continue
                row, passed = caps[matrix.shape[1]].passed(matrix)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(at)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(at)) for c in ("id", "weight", "vector")),
                     pa.ListArray.from_arrays(ends, pa.array(passed.astype(np.int64)))],
                    ["id", "weight", "vector", "filters"])

    schema = f"id long, weight long, vector {classes.schema['vector'].dataType.simpleString()}, filters array<long>"
    return classes.repartition("id").mapInArrow(run, schema).select(
        "id", "weight", "vector", F.explode("filters").alias("filter"), F.size("vector").alias("size"))


def group_links(weights: np.ndarray, vectors: np.ndarray, caps: CapFilters, this: int, parts: np.ndarray,
                crossing: bool, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked copies of each row and the lowest position it is joined to, within one group.

    A pair counts only in the lowest of the filters that both passed, so that
    it counts once overall.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= cosine
    np.fill_diagonal(linked, False)
    if crossing:
        linked &= parts[:, None] != parts[None]
    busy = np.flatnonzero(linked.any(axis=1))
    if len(busy):
        row, passed = caps.passed(vectors[busy], this)
        row, passed = row[passed < this], passed[passed < this]
        values, column = np.unique(passed, return_inverse=True)
        if len(values):
            shared = np.zeros((len(busy), len(values)), np.float32)
            shared[row, column] = 1
            linked[np.ix_(busy, busy)] &= shared @ shared.T == 0
    a, b = np.nonzero(np.triu(linked))
    return linked @ weights, local_components(len(weights), a, b)


def near_vectors(vectors: DataFrame, cosine: float = 0.95, miss_rate: float = 1e-5, filters_each: int = 2,
                 bucket_rows: int = 1024, part_rows: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more, and group them.

    Returns one row per input row: the id column, ``n_links`` (other rows
    linked directly), ``component_id`` (the lowest id that can be reached) and
    ``kept`` (it is the row's own). Equal vectors are merged first and count as
    links of each other. Only vectors of one length are compared; null and zero
    vectors, ones with null or non-finite components and rows without an id
    link with nothing. Every link found is verified. A link is missed when its
    two vectors share no filter; the number of filters follows from the table, so
    that this is expected for at most ``miss_rate`` of the links at the cosine
    limit, and for fewer of the closer ones.
    """
    good = usable_vectors(vectors, id_column, vector_column)
    classes = settle(good.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight")))
    lengths = classes.groupBy(F.size("vector").alias("size")).count().where("count > 1").collect()
    caps = {r["size"]: choose_filters(r["count"], r["size"], cosine, miss_rate, filters_each, bucket_rows) for r in lengths}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            ids, weights, part = (table[c].to_numpy() for c in ("id", "weight", "part"))
            keys = np.stack([table[k].to_numpy().astype(np.int64) for k in GROUP])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), len(ids)]
            matrices = {i: (at, m) for at, m in by_length(table["vector"]) for i in [m.shape[1]]}
            found = []
            for a, b in zip(cuts, cuts[1:]):
                at, matrix = matrices[keys[0, a]]
                rows = matrix[np.searchsorted(at, a):np.searchsorted(at, b)]
                links, root = group_links(weights[a:b], rows, caps[keys[0, a]], keys[1, a], part[a:b],
                                          keys[2, a] != keys[3, a], cosine)
                some = np.flatnonzero(links)
                found.append(np.stack([ids[a:b][some], ids[a:b][root[some]], links[some]]))
            node, to, links = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(to), pa.array(links)], ["node", "to", "links"])

    links = settle(meeting_groups(filter_entries(classes, caps), ["size", "filter"], "id", part_rows).mapInArrow(
        compare, "node long, to long, links long"))
    labels = connected_components(links.select("node", "to"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = classes.join(counts, F.col("id") == F.col("node"), "left").drop("node").join(
        labels, F.col("id") == F.col("node"), "left").select(
        "vector", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    rows = vectors.select(F.col(id_column), F.when(
        F.col(id_column).isNotNull(), F.col(vector_column)).alias("vector"))
    return rows.join(found, "vector", "left").select(
        id_column, F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", F.col(id_column).cast("long")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
