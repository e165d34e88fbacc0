"""A Merkle manifest of a dataset: one digest for all documents, and a short proof for each of them.

Documents are the leaves of one tree per language, in id order; every eight
consecutive nodes hash to their parent, and the languages' roots form a tree
of their own. Only every third level of a tree is stored. A proof needs the
siblings on all levels: the missing nodes under each stored node, one aligned
subtree of at most 512 stored descendants, are computed again, their siblings
handed to the proofs, and forgotten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landshift.session import fresh_path

FAN_OUT, LEVELS_APART = 8, 3
SUBTREE = FAN_OUT ** LEVELS_APART
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Siblings of one level, joined, before and after the node that they belong to.
STEPS = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each value with its length in front, so that no two records read alike; null is ``-``."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


@dataclass(frozen=True)
class Forest:
    """Trees stored level by level, every third level only, from the leaves to the roots.

    Each level holds (tree, place, digest, nodes): a node's place in its level
    and how many nodes that level of the tree has. Leaves also have their ``id``.
    """

    levels: list[DataFrame]


@dataclass(frozen=True)
class Manifest:
    """The trees of all languages, the tree over their roots, and its root; null without documents."""

    languages: Forest
    top: Forest
    root: str | None


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Store leaves (tree, id, digest) in this order and number them from 0 within their tree.

    Sorted partitions number their own rows; each tree's rows in a partition
    start where those in the partitions before it end.
    """
    spark, order = leaves.sparkSession, ["tree", "id", "digest"]
    path = fresh_path(spark, "manifest-leaves")
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()}).write.parquet(path)
    stored = spark.read.parquet(path)
    parts = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("tree").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"),
                          F.sum("rows").over(Window.partitionBy("tree")).alias("nodes"))
    return stored.join(starts, ["tree", "part"]).select(*order, (F.col("row") + F.col("shift")).alias("place"), "nodes")


def subtrees(level: DataFrame, carried: list[str]) -> DataFrame:
    """One row per aligned subtree over a stored level: its nodes in order, and all levels up to its top."""
    found = level.withColumn("above", F.floor(F.col("place") / SUBTREE)).groupBy("tree", "above").agg(
        F.max("nodes").alias("nodes"), F.array_sort(F.collect_list(F.struct("place", "digest", *carried))).alias("members")).withColumn(
        "level_0", F.transform("members", lambda m: m["digest"]))
    for step in range(LEVELS_APART):  # a level of one node is the tree's root and goes up unchanged
        lower = F.col(f"level_{step}")
        runs = F.sequence(F.lit(0), F.floor((F.size(lower) - 1) / FAN_OUT).cast("int"))
        found = found.withColumn(f"level_{step + 1}", F.when(F.col("nodes") > FAN_OUT ** step, F.transform(
            runs, lambda run: F.sha2(F.array_join(F.slice(lower, run * FAN_OUT + 1, FAN_OUT), ""), 256))).otherwise(lower))
    return found


def grow(leaves: DataFrame) -> Forest:
    """Hash placed leaves up to the roots, storing every third level."""
    spark, levels = leaves.sparkSession, [leaves]
    while len(levels) == 1 or (levels[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        path = fresh_path(spark, "manifest-level")
        subtrees(levels[-1], []).select(
            "tree", F.col("above").alias("place"), F.col(f"level_{LEVELS_APART}")[0].alias("digest"),
            F.ceil(F.col("nodes") / SUBTREE).alias("nodes")).write.parquet(path)
        levels.append(spark.read.parquet(path))
    return Forest(levels)


def siblings(place: Column, nodes: Column) -> Column:
    """The steps from a subtree's member to the subtree's top, or to the tree's root below it."""
    steps = []
    for step in range(LEVELS_APART):
        level, own = F.col(f"level_{step}"), F.floor(place % SUBTREE / FAN_OUT ** step).cast("int")
        first = own - own % FAN_OUT
        steps.append(F.when(nodes > FAN_OUT ** step, F.struct(
            F.array_join(F.slice(level, first + 1, own - first), "").alias("before"),
            F.array_join(F.slice(level, own + 2, first + FAN_OUT - own - 1), "").alias("after"))))
    return F.filter(F.array(*steps), lambda s: s.isNotNull())


def prove(forest: Forest, above: DataFrame, leaves: DataFrame, carried: list[str]) -> DataFrame:
    """(tree, place, digest, carried columns, proof) of all leaves.

    ``above`` has the (tree, proof) that leads on from each tree's root;
    ``leaves`` is the lowest level together with the carried columns.
    """
    paths = above.withColumn("place", F.lit(0))
    for level in [*forest.levels[-2:0:-1], leaves]:
        kept = carried if level is leaves else []
        paths = subtrees(level, kept).join(paths.withColumnRenamed("place", "above"), ["tree", "above"]).select(
            "tree", F.inline(F.transform("members", lambda m: F.struct(
                m["place"].alias("place"), m["digest"].alias("digest"), *[m[c].alias(c) for c in kept],
                F.concat(siblings(m["place"], F.col("nodes")), F.col("proof")).alias("proof")))))
        if level is not leaves:
            paths = paths.drop("digest")
    return paths


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def document_leaves(docs: DataFrame) -> DataFrame:
    """(tree, id, digest) of every document; documents without a language have a tree of their own, before all others."""
    return docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").alias("id"),
                       record_digest(*[F.col(c) for c in FIELDS]).alias("digest"))


def build_manifest(docs: DataFrame) -> Manifest:
    """Digest all documents and store the manifest in the shared folder.

    It covers doc_id, source, lang, n_chars and text; other columns may change.
    Nulls have a digest of their own, apart from any text. Rows that repeat an
    id are leaves of their own, in the order of their digests.
    """
    languages = grow(place_leaves(document_leaves(docs)))
    roots = languages.levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    top = grow(place_leaves(roots))
    root = top.levels[-1].select("digest").first()
    return Manifest(languages, top, root and root[0])


def check_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Hold documents, as they are now, against a manifest made earlier.

    Returns a row per document of the manifest: doc_id, ``leaf``, ``subroot``
    (its language's root), ``root``, ``proof`` (siblings before and after, level
    by level), ``folded_root``, the root that the present document leads to,
    and ``verified``, whether that is the manifest's. A document that is gone
    has a null folded root and is not verified; one that the manifest does
    not know gives no row. Rows that repeat an id are matched in the order of
    their digests.
    """
    copy = F.row_number().over(Window.partitionBy("id").orderBy("digest")).alias("copy")
    known = manifest.languages.levels[0].select("*", copy)
    now = document_leaves(docs).select(F.col("id").alias("now_id"), "digest", copy).toDF("now_id", "found", "now_copy")
    leaves = known.join(now, F.col("id").eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")), "left")

    none = manifest.top.levels[-1].select("tree", F.array().cast(STEPS).alias("proof"))
    ways = prove(manifest.top, none, manifest.top.levels[0], ["id"])
    above = ways.select(F.col("id").alias("tree"), F.struct("digest", "proof").alias("way"))
    subroots = above.select("tree", F.col("way.digest").alias("subroot"))
    proven = prove(manifest.languages, above.select("tree", "way.proof"), leaves, ["id", "found"]).join(subroots, "tree")
    folded = fold(F.col("found"), F.col("proof"))
    return proven.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                         "proof", folded.alias("folded_root")).withColumn(
        "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
