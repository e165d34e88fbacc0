"""Streaming jobs over the observation feed, run until the available input is consumed.

Each job streams the feed into its changelog with a checkpoint (so a
stopped run resumes without loss or double counting) and returns the
final table. The area table of the latest status is also published as a
keyed table version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from landshift.session import fresh_path
from landshift.sources.tables import site_observations, table_path
from landshift.streaming import feed_stream as fs


def _consume(updates: DataFrame, root: str) -> str:
    """Stream all available input into the changelog under ``root``; returns its path."""
    changelog = os.path.join(root, "changelog")
    fs.start(updates, os.path.join(root, "checkpoint"), changelog).awaitTermination()
    return changelog


def run_current_observations(spark: SparkSession, source: str, schema, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into the per-observation changelog under ``root``; return current versions."""
    stream = fs.feed_stream(spark, source, schema, max_files_per_trigger)
    changelog = _consume(fs.current_observation_updates(stream), root)
    fs.compact_when_grown(spark, changelog, ["obs_id"])
    return fs.read_changelog(spark, changelog, ["obs_id"])


def run_latest_status(spark: SparkSession, source: str, schema, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed and update the table of each area's latest status under ``root``; return the table.

    A stopped run goes on from its checkpoint, and only areas with news change.
    """
    stream = fs.feed_stream(spark, source, schema, max_files_per_trigger)
    changelog = _consume(fs.current_observation_updates(stream), root)
    areas = fs.update_latest_status(spark, changelog, os.path.join(root, "areas"))
    fs.compact_when_grown(spark, changelog, ["obs_id"])
    return areas


def run_arrivals(spark: SparkSession, source: str, schema, root: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into the arrivals changelog under ``root``; return the per-day counts."""
    stream = fs.feed_stream(spark, source, schema, max_files_per_trigger)
    changelog, keys = _consume(fs.arrival_updates(stream), root), ["received_day", "source", "obs_id"]
    fs.compact_when_grown(spark, changelog, keys)
    return fs.arrivals_per_day(fs.read_changelog(spark, changelog, keys))


def stream_source(path: str) -> str:
    """A file-stream path for ``path``: folders as they are; a single file as a one-file glob."""
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return path


def _source(spark: SparkSession, data_dir: str):
    return stream_source(table_path(data_dir, "site_observations")), site_observations(spark, data_dir).schema


def latest_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's current status from the streamed feed, published as a keyed table."""
    source, schema = _source(spark, data_dir)
    return run_latest_status(spark, source, schema, fresh_path(spark, "latest_status"))


def status_counts_by_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations per observed day and status from the streamed feed."""
    source, schema = _source(spark, data_dir)
    current = run_current_observations(spark, source, schema, fresh_path(spark, "status_counts"))
    return fs.status_counts_by_day(current)


def arrivals_per_day_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw arrivals per receive day and provider from the streamed feed."""
    source, schema = _source(spark, data_dir)
    return run_arrivals(spark, source, schema, fresh_path(spark, "arrivals"))
