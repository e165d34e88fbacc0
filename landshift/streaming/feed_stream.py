"""Structured Streaming over the observation feed.

The streams keep Spark-managed state per observation id (one small row
per key, spread over the state store's partitions), never per area, so a
hot area does not concentrate state. Each micro-batch's changed keys are
written to a changelog folder named by batch id; a replayed batch after a
restart overwrites its own folder, so effects are exactly once, and the
checkpoint lets a stopped stream resume where it left off. Readers take
the latest entry per key and aggregate from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landshift.functions.text import parse_day_month_year, strip_ws
from landshift.operators.evaluation import latest_per_key
from landshift.operators.feed import UNKNOWN, normalise_source
from landshift.sources import bucketed
from landshift.sources.tables_io import current_version, publish

BATCH_COLUMN = "_batch"


def feed_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a file stream of Parquet files under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def changelog_writer(root: str):
    """foreachBatch function: write the batch's rows to ``root/_batch=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH_COLUMN}={batch_id}"))
    return write


def _snapshot_root(root: str) -> str:
    return root.rstrip("/") + "_snapshot"


def _entries(spark: SparkSession, root: str) -> DataFrame:
    """Changelog entries still to read: the snapshot, if any, and the batches after it."""
    log = spark.read.parquet(root)
    snapshot_path = current_version(spark, _snapshot_root(root))
    if snapshot_path is None:
        return log
    snapshot = spark.read.parquet(snapshot_path)
    covered = snapshot.agg(F.max(BATCH_COLUMN)).collect()[0][0]
    return snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(covered)))


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    value_cols = [c for c in log.columns if c != BATCH_COLUMN]
    return latest_per_key(log.select(*value_cols, BATCH_COLUMN), keys, [BATCH_COLUMN])


def read_changelog(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The latest changelog entry of every key.

    When a compacted snapshot exists, only batches newer than the ones it
    covers are read next to it.
    """
    return _latest(_entries(spark, root), keys).drop(BATCH_COLUMN)


def compact_changelog(spark: SparkSession, root: str, keys: list[str]) -> str:
    """Publish the latest entry per key as a snapshot, so readers skip the batches it covers.

    Batch folders are left in place; the snapshot keeps each entry's batch
    id, and the largest one marks what it covers.
    """
    return publish(_latest(_entries(spark, root), keys), _snapshot_root(root))


def compact_when_grown(spark: SparkSession, root: str, keys: list[str], share: float = 0.25) -> bool:
    """Compact once the batches after the snapshot hold over ``share`` of its entries; returns whether it did.

    So all compactions together write each entry only a few times, however
    many small batches arrive. A first batch alone has nothing to compact.
    """
    log, snapshot_path = spark.read.parquet(root), current_version(spark, _snapshot_root(root))
    if snapshot_path is None:
        first, last = log.agg(F.min(BATCH_COLUMN), F.max(BATCH_COLUMN)).first()
        due = first != last
    else:
        covered, entries = spark.read.parquet(snapshot_path).agg(F.max(BATCH_COLUMN), F.count(F.lit(1))).first()
        due = log.where(F.col(BATCH_COLUMN) > F.lit(covered)).count() > share * entries
    if due:
        compact_changelog(spark, root, keys)
    return due


def current_observation_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: the latest received version of each obs_id."""
    best = F.max_by(F.struct("area_id", "observed_on", "change_status", "received_at"), F.col("received_at"))
    return feed.groupBy("obs_id").agg(best.alias("v")).select("obs_id", "v.*")


def arrival_updates(feed: DataFrame) -> DataFrame:
    """Streaming aggregate: rows per receive day, normalised provider and obs_id."""
    return (feed.withColumn("received_day", F.date_from_unix_date(
                    F.floor(F.unix_micros(F.col("received_at")) / 86_400_000_000).cast("int")))
                .withColumn("source", normalise_source(F.col("source")))
                .groupBy("received_day", "source", "obs_id").agg(F.count(F.lit(1)).alias("n")))


def start(updates: DataFrame, checkpoint: str, changelog: str, available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregate into its changelog, resumable from ``checkpoint``."""
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(changelog)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def dated_current(current: DataFrame) -> DataFrame:
    """Current observations with a parsed date and trimmed status (null as Unknown)."""
    return (current.withColumn("observed_date", parse_day_month_year(F.col("observed_on")))
                   .where(F.col("observed_date").isNotNull())
                   .withColumn("status", F.coalesce(strip_ws(F.col("change_status")), F.lit(UNKNOWN))))


def latest_status(current: DataFrame) -> DataFrame:
    """Per area: the most recent dated observation (date, then received, then id) and the count."""
    d = dated_current(current)
    best = F.max_by(F.struct("observed_date", "status", "obs_id"), F.struct("observed_date", "received_at", "obs_id"))
    return d.groupBy("area_id").agg(best.alias("b"), F.count(F.lit(1)).alias("n_obs")).select(
        "area_id", "b.observed_date", "b.status", "b.obs_id", F.col("n_obs").cast("long"))


def status_counts_by_day(current: DataFrame) -> DataFrame:
    """Distinct current observations per observed day and status."""
    return dated_current(current).groupBy("observed_date", "status").agg(F.count(F.lit(1)).alias("n_obs"))


def arrivals_per_day(arrivals: DataFrame) -> DataFrame:
    """Rows and distinct observations per receive day and provider."""
    return arrivals.groupBy("received_day", "source").agg(
        F.sum("n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_obs"))


def update_latest_status(spark: SparkSession, changelog: str, areas: str) -> DataFrame:
    """Bring the area table at ``areas`` up to the changelog and return it.

    Only areas that gained, lost or changed an observation since the last
    update are computed anew, from their own observations, and only their
    buckets of the table are written. Update before compacting, since a moved
    observation's former area stands in the entries that compaction drops.
    """
    log = _entries(spark, changelog)
    last = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if not bucketed.exists(spark, areas):
        first = latest_status(_latest(log, ["obs_id"])).withColumn(BATCH_COLUMN, F.lit(last))
        return bucketed.create(first, areas, "area_id").drop(BATCH_COLUMN)
    table = bucketed.read(spark, areas)
    covered = table.agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(-1))).first()[0]
    if last > covered:
        news = log.where(F.col(BATCH_COLUMN) > covered).select("obs_id").distinct()
        touched = log.join(news, "obs_id", "left_semi").select("area_id").distinct()
        involved = log.join(touched, "area_id", "left_semi").select("obs_id").distinct()
        current = _latest(log.join(involved, "obs_id", "left_semi"), ["obs_id"])
        anew = latest_status(current.join(touched, "area_id", "left_semi")).withColumn(BATCH_COLUMN, F.lit(last))
        table = bucketed.change(touched, areas, lambda rows: rows.join(touched, "area_id", "left_anti").unionByName(anew))
    return table.drop(BATCH_COLUMN)
