"""Nearest neighbours by largest inner product, with a forest of random-projection trees.

Every tree halves the vectors again and again at the median of a projection.
A query walks all trees through one priority queue: the branch whose dividing
planes it clears by most is opened next, whichever tree it belongs to, until
the leaves reached hold enough vectors. Those are then ranked exactly.

Vectors of different lengths would bias inner products, so vectors get one more
component that lifts all to the same norm, and queries a zero: the largest
inner product is then the smallest angle, which projections keep. The few
vectors that are very much longer than most are placed by their direction.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landshift.llm.components import settle
from landshift.llm.frames import whole_groups
from landshift.llm.vectors import by_length, usable_vectors

#: Leaves of a tree whose vectors are ranked together, and queries that meet them in one task.
CHUNK_LEAVES, QUERY_ROWS = 64, 4096
#: Norm up to which vectors are lifted, in medians; a longer common norm would drown all other components.
LONGEST = 16


@dataclass(frozen=True)
class Forest:
    """Trees as heaps of nodes: node k of a tree has the children 2k + 1 and 2k + 2; leaves count from 0."""

    planes: np.ndarray  # trees x inner nodes x (dims + 1)
    cuts: np.ndarray  # trees x inner nodes
    top_norm: float

    @property
    def inner(self) -> int:
        return self.cuts.shape[1]

    @property
    def stride(self) -> int:
        """Distance between the leaf numbers of two trees; a chunk of leaves never spans trees."""
        return max(CHUNK_LEAVES, self.inner + 1)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        largest = np.maximum(np.abs(vectors).max(axis=1, keepdims=True), self.top_norm)
        norm = np.sqrt(((vectors / largest) ** 2).sum(axis=1, keepdims=True)) * largest
        vectors = vectors * np.minimum(1, self.top_norm / np.maximum(norm, self.top_norm))
        rest = self.top_norm ** 2 - (vectors ** 2).sum(axis=1, keepdims=True)
        return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree, numbered over the whole forest."""
        lifted, found = self.lift(vectors), []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            while len(node) and node[0] < self.inner:
                node = 2 * node + 1 + ((lifted * planes[node]).sum(axis=1) > cuts[node])
            found.append(node - self.inner + tree * self.stride)
        return np.stack(found, axis=1)

    def search(self, queries: np.ndarray, leaf_sizes: np.ndarray, wanted: int) -> Iterator[list[int]]:
        """The leaves to look into for each query, best first, until they hold ``wanted`` vectors."""
        flat = np.hstack([queries, np.zeros((len(queries), 1))])
        sides = np.einsum("qd,tnd->qtn", flat, self.planes) - self.cuts
        for margins in sides:
            margins = margins.tolist()
            queue = [(-np.inf, tree, 0) for tree in range(len(margins))]
            held, chosen = 0, []
            while queue and held < wanted:
                cost, tree, node = heapq.heappop(queue)
                if node >= self.inner:
                    leaf = node - self.inner + tree * self.stride
                    chosen.append(leaf)
                    held += leaf_sizes[leaf]
                else:
                    side = margins[tree][node]
                    heapq.heappush(queue, (max(cost, side), tree, 2 * node + 1))
                    heapq.heappush(queue, (max(cost, -side), tree, 2 * node + 2))
            yield chosen


def grow(sample: np.ndarray, top_norm: float, trees: int, depth: int, seed: int = 0) -> Forest:
    """Grow a forest on a sample; each plane lies between the means of a random split's halves."""
    rng = np.random.default_rng(seed)
    inner, dims = (1 << depth) - 1, sample.shape[1] + 1
    forest = Forest(np.zeros((trees, inner, dims)), np.zeros((trees, inner)), top_norm)
    lifted = forest.lift(sample)
    for planes, cuts in zip(forest.planes, forest.cuts):
        held = {0: lifted}
        for node in range(inner):
            own = held.pop(node)
            plane = rng.normal(size=dims)
            for _ in range(3 if len(own) > 1 else 0):
                side = own @ plane
                upper = side > np.median(side)
                if not upper.any():
                    break
                plane = own[upper].mean(axis=0) - own[~upper].mean(axis=0)
                plane /= max(np.linalg.norm(plane), 1e-300)
            side = own @ plane
            planes[node], cuts[node] = plane, np.median(side) if len(own) else 0
            held[2 * node + 1], held[2 * node + 2] = own[side <= cuts[node]], own[side > cuts[node]]
    return forest


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, trees: int = 4,
                    leaf_rows: int = 256, search_share: float = 1.5, sample_rows: int = 20_000,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Find for each query the ``neighbours`` vectors with the largest inner product, itself left out.

    ``queries`` has the same two columns as ``vectors``; a query leaves out the
    vector of its own id. Returns ``query_id``, ``rank`` (from 1), the id column
    and ``score``, the inner product in double precision, ties going to the
    smaller id; a query gets fewer rows where there are fewer vectors.

    The trees are fitted on at most ``sample_rows`` vectors, and index all.
    A query looks into leaves that hold ``search_share`` times as many vectors
    as there are, repeats between trees included. Vectors without structure need
    the default for nine in ten true neighbours; clustered ones need far less.
    Equal vectors are indexed once with their lowest ids, which are all that can
    be among the nearest. Null and zero vectors, ones with null or non-finite
    components or of another length than most, and null ids take no part.
    """
    good, asked = (usable_vectors(x, id_column, vector_column) for x in (vectors, queries))
    lengths = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = f"query_id long, rank int, `{id_column}` long, score double"
    spark = vectors.sparkSession
    if lengths is None:
        return spark.createDataFrame([], schema)
    good, asked = (x.where(F.size("vector") == lengths[0]) for x in (good, asked))
    nearest_ids = Window.partitionBy("vector").orderBy("id")
    indexed = settle(good.withColumn("copy", F.row_number().over(nearest_ids)).where(
        F.col("copy") <= neighbours + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    count, top, middle = indexed.agg(F.count(F.lit(1)), F.sqrt(F.max(norm)), F.sqrt(F.percentile_approx(norm, 0.5))).first()
    top = min(top, LONGEST * middle)
    fraction = min(1.0, sample_rows / count)
    order = F.pmod(F.xxhash64("vector"), F.lit(1 << 30))
    sample = indexed.where(order <= int(1.1 * fraction * (1 << 30))).orderBy(order, "vector").limit(sample_rows)
    sample = np.array([r[0] for r in sample.select("vector").collect()], float)
    depth = int(min(np.log2(max(1, count / leaf_rows)), np.log2(max(1, len(sample) / 4))))
    grown = grow(sample.reshape(-1, lengths[0]), top, trees, depth)
    forest = spark.sparkContext.broadcast(grown)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in by_length(batch.column("vector")):
                leaves = forest.value.leaves(matrix)
                lists = pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * trees,
                                                 pa.array(leaves.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vector", "ids", "leaves"])

    kind = good.schema["vector"].dataType.simpleString()
    leaves = settle(indexed.mapInArrow(index, f"vector {kind}, ids array<long>, leaves array<long>"))
    sizes = np.zeros(trees * grown.stride, np.int64)
    for leaf, rows in leaves.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().collect():
        sizes[leaf] = rows

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, matrix in by_length(batch.column("vector")):
                row, chunk, chosen = [], [], []
                for i, found in enumerate(forest.value.search(matrix, sizes, search_share * count)):
                    found = np.sort(found)
                    for own in np.split(found, np.flatnonzero(np.diff(found // CHUNK_LEAVES)) + 1):
                        row.append(i)
                        chunk.append(int(own[0]) // CHUNK_LEAVES)
                        chosen.append(own.tolist())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(row, pa.int64())) for c in ("id", "vector")),
                     pa.array(chunk, pa.int64()), pa.array(chosen, pa.list_(pa.int64()))],
                    ["id", "vector", "chunk", "leaves"])

    probes = settle(asked.repartition("id").mapInArrow(probe, f"id long, vector {kind}, chunk long, leaves array<long>"))
    parts = probes.groupBy("chunk").agg(F.ceil(F.count(F.lit(1)) / QUERY_ROWS).cast("int").alias("parts"))
    asking = probes.join(parts, "chunk").select(
        "chunk", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.array("id").alias("ids"), "vector",
        "leaves", F.lit(True).alias("asks"))
    answering = leaves.select("ids", "vector", F.explode("leaves").alias("leaf")).withColumn(
        "chunk", F.floor(F.col("leaf") / CHUNK_LEAVES)).join(parts, "chunk").select(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "ids", "vector",
        F.array("leaf").alias("leaves"), F.lit(False).alias("asks"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["chunk", "part"]):
            change = np.diff(table["chunk"].to_numpy()) | np.diff(table["part"].to_numpy())
            cuts = [0, *(np.flatnonzero(change) + 1), len(table)]
            for a, b in zip(cuts, cuts[1:]):
                asks = table["asks"].slice(a, b - a).to_numpy()
                yield from _rank_group(table.slice(a, b - a), asks, neighbours)

    met = asking.union(answering).repartition("chunk", "part").sortWithinPartitions("chunk", "part")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.mapInArrow(rank, "query_id long, id long, score double").groupBy("query_id", "id").agg(
        F.max("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")


def _rank_group(table: pa.Table, asks: np.ndarray, neighbours: int) -> Iterator[pa.RecordBatch]:
    """The best candidates of each query among the vectors of the leaves that it chose, within one chunk."""
    if asks.all() or not asks.any():
        return
    (_, queries), = by_length(table["vector"].filter(pa.array(asks)))
    (_, vectors), = by_length(table["vector"].filter(pa.array(~asks)))
    own = table["ids"].filter(pa.array(asks)).combine_chunks().flatten().to_numpy()
    held = table["ids"].filter(pa.array(~asks)).combine_chunks()
    ids, ends = held.flatten().to_numpy(), np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())])
    leaf = table["leaves"].filter(pa.array(~asks)).combine_chunks().flatten().to_numpy() % CHUNK_LEAVES
    wanted = table["leaves"].filter(pa.array(asks)).combine_chunks()
    chosen = np.zeros((len(queries), CHUNK_LEAVES), bool)
    chosen[np.repeat(np.arange(len(queries)), wanted.value_lengths().to_numpy()),
           wanted.flatten().to_numpy() % CHUNK_LEAVES] = True
    for start in range(0, len(queries), 128):
        scores = queries[start:start + 128] @ vectors.T
        scores[~chosen[start:start + 128][:, leaf]] = -np.inf
        last = min(neighbours + 1, len(vectors))
        least = np.partition(scores, len(vectors) - last, axis=1)[:, len(vectors) - last]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        copies = ends[column + 1] - ends[column]
        place = np.repeat(ends[column] - (np.cumsum(copies) - copies), copies) + np.arange(copies.sum())
        query, score, found = own[start + np.repeat(row, copies)], np.repeat(scores[row, column], copies), ids[place]
        other = query != found
        yield pa.RecordBatch.from_arrays([pa.array(query[other]), pa.array(found[other]), pa.array(score[other])],
                                         ["query_id", "id", "score"])
