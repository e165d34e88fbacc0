"""Dropping lines that many documents share, with an index of line hashes in levelled sorted runs.

The index grows batch by batch, from the highest document ids to the lowest.
A run is a table of line hashes in hash order: how many documents of its batch
hold the line, and the highest id among them. Each batch is merged against
the runs before it, and lines they have already settled (found in enough
documents, the keeper among them) are left out; the rest becomes a run of its
own. When a level has enough runs they are compacted into one of the next
level. Runs share one bucketing by hash, so only a batch's own rows move.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landshift.llm.components import settle
from landshift.llm.frames import unused
from landshift.session import fresh_path

SPACE = " \t\n\x0b\f\r"
#: A line held by more than one in this many line entries is common: its entries are dealt to several tasks.
COMMON_SHARE = 4096


def split_lines(text_column: str) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text_column), F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def long_keys(text_column: str, least_length: int) -> Column:
    """The key of every line, null for keys shorter than ``least_length`` code points."""
    return F.transform(split_lines(text_column), lambda x: F.when(
        F.length(F.trim(x, F.lit(SPACE))) >= least_length, line_key(x)))


@dataclass(frozen=True)
class Run:
    """One sorted run, as a bucketed table for merge joins and as plain files for anything else."""

    table: DataFrame
    files: DataFrame


def merge_runs(runs: list[Run]) -> DataFrame:
    """One row per line hash of several runs."""
    return reduce(DataFrame.union, [run.files for run in runs]).groupBy("line").agg(
        F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def write_run(entries: DataFrame, buckets: int) -> Run:
    """Store entries as a run, sorted by hash within the buckets that all runs share."""
    spark, name = entries.sparkSession, f"line_run_{uuid.uuid4().hex}"
    path = fresh_path(spark, "line-run")
    entries.repartition(buckets, "line").write.bucketBy(buckets, "line").sortBy("line").option("path", path).saveAsTable(name)
    return Run(spark.table(name), spark.read.schema(entries.schema).parquet(path))


def add_batch(levels: list[list[Run]], batch: DataFrame, least_documents: int, runs_per_level: int,
              buckets: int) -> list[list[Run]]:
    """The index with the lines of one more batch; ids must be below those of the batches before."""
    for run in [run for level in levels for run in level]:
        batch = batch.join(run.table.where(F.col("documents") >= least_documents), "line", "left_anti")
    added, kept = write_run(batch, buckets), []
    for i, level in enumerate(levels):
        if len(level) + 1 < runs_per_level:
            return [*kept, [*level, added], *levels[i + 1:]]
        added = write_run(merge_runs([*level, added]), buckets)
        kept.append([])
    return [*kept, [added]]


def index_lines(docs: DataFrame, least_length: int, least_documents: int, batches: int, runs_per_level: int,
                id_column: str, text_column: str) -> DataFrame:
    """(line, documents, keeper) of the lines in at least ``least_documents`` documents.

    ``documents`` counts at least those of the batch that settled the line.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted(set(docs.approxQuantile(id_column, shares, 0.01)), reverse=True) if shares else []
    below = sum((F.when(F.col(id_column) >= cut, 0).otherwise(1) for cut in cuts), F.lit(0))
    entries = docs.select(below.alias("batch"), F.col(id_column).alias("id"), F.explode(F.array_distinct(
        long_keys(text_column, least_length))).alias("key")).where("key is not null")
    path = fresh_path(spark, "line-batches")
    entries.groupBy("batch", F.unhex(F.md5("key")).alias("line")).agg(
        F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")).write.partitionBy("batch").parquet(path)

    written = spark.read.schema(f"line binary, documents long, keeper {docs.schema[id_column].dataType.simpleString()}, batch int").parquet(path)
    levels = []
    for i in range(len(cuts) + 1):
        levels = add_batch(levels, written.where(F.col("batch") == i).drop("batch"), least_documents, runs_per_level, buckets)
    return settle(merge_runs([run for level in levels for run in level]).where(F.col("documents") >= least_documents))


def drop_shared_lines(docs: DataFrame, least_length: int = 40, least_documents: int = 5, batches: int = 6,
                      runs_per_level: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove lines that at least ``least_documents`` documents share from all of them but the highest id.

    Lines count as equal without white space at their ends and whatever the
    case of A-Z; only those of at least ``least_length`` code points are
    looked at. The document that keeps a line keeps all its repeats. Returns
    the input columns with the text rewritten, ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced. Null and empty texts
    are one empty line, and come back as an empty text. Ids are numbers. Rows
    that repeat an id count as documents of their own but keep or lose a line
    together; rows without an id come after all others. An empty table gives
    no rows.
    """
    docs = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"n_lines", "n_dropped"}])
    shared = index_lines(docs, least_length, least_documents, batches, runs_per_level, id_column, text_column)

    # A common line is cut into pieces, each joined by itself; there are fewer of them than COMMON_SHARE.
    total = shared.agg(F.sum("documents")).first()[0] or 0
    pieces = F.ceil(F.col("documents") * COMMON_SHARE / max(total, 1)).cast("int")
    common = shared.where(F.col("documents") * COMMON_SHARE > total).select("line", pieces.alias("pieces"))
    found = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content"), F.posexplode(
        long_keys(text_column, least_length)).alias("place", "key")).where("key is not null").select(
        "id", "content", "place", F.unhex(F.md5("key")).alias("line"))
    dealt = found.join(F.broadcast(common), "line", "left").withColumn(
        "piece", F.pmod(F.xxhash64("id", "content"), F.coalesce("pieces", F.lit(1))).cast("int"))
    keepers = shared.select("line", "keeper", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    dropped = dealt.join(keepers, ["line", "piece"]).where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy(
        "id", "content").agg(F.collect_set("place").alias("places"))

    id_, content, places = (unused(docs, c) for c in ("line_id", "line_content", "line_places"))
    joined = docs.join(dropped.toDF(id_, content, places), F.col(id_).eqNullSafe(F.col(id_column)) & (
        F.col(content) == F.xxhash64(text_column)), "left")
    lines = split_lines(text_column)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(places))
    text = F.when(F.col(places).isNull(), F.coalesce(text_column, F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return joined.select(*[(text.alias(c) if c == text_column else F.col(f"`{c}`")) for c in docs.columns],
                         F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_dropped"))
