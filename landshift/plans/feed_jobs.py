"""Batch jobs over the observation feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landshift.functions.text import strip_ws
from landshift.operators import feed as fd
from landshift.plans.timeline_jobs import valid_timeline
from landshift.session import fresh_path
from landshift.sources.tables import parcels as read_parcels, site_observations

QUANTILE_ACCURACY = 10_000  # rank error about 1/10000 of the rows, well inside 1%


def _dated(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Current dated observations: key, area, date and status, and the other ``columns`` a job needs."""
    needed = ["obs_id", "area_id", "observed_on", "change_status", *columns]
    return fd.dated(fd.current_observations(site_observations(spark, data_dir), needed))


def deduplicate_observations(feed: DataFrame) -> DataFrame:
    """The current row of every observation id, columns in feed order plus ``n_copies``."""
    return fd.current_observations(feed)


def write_deduplicated(feed: DataFrame, path: str) -> DataFrame:
    """Write the current-observation table to ``path`` (replacing it) and read it back.

    Rerun-safe: the result is a function of the feed rows only, so
    writing the same rows again yields the same table.
    """
    deduplicate_observations(feed).write.mode("overwrite").parquet(path)
    return feed.sparkSession.read.parquet(path)


def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per observation id, written as a table."""
    out = os.path.join(fresh_path(spark, "observation_dedup"), "current")
    return write_deduplicated(site_observations(spark, data_dir), out)


def feed_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes and phase days over each area's whole feed history."""
    days, _ = fd.day_sequences(_dated(spark, data_dir))
    return fd.phase_summary(fd.stitched_days(days))


def feed_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table-wide counts of transitions between listed statuses."""
    days, internal = fd.day_sequences(_dated(spark, data_dir))
    return fd.transition_counts(fd.stitched_days(days), internal)


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per provider, exact counts."""
    d = _dated(spark, data_dir, "source", "received_at")
    # From epoch values, so that the session's time zone has no say.
    lag = F.unix_micros(F.col("received_at")) / 3.6e9 - F.unix_date(F.col("observed_date")) * 24
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.withColumn("source", fd.normalise_source(F.col("source")))
             .groupBy("source").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_q"))
             .select("source", "n_obs", F.col("_q")[0].alias("p50_lag_hours"), F.col("_q")[1].alias("p90_lag_hours"),
                     F.col("_q")[2].alias("p99_lag_hours")))


def monthly_active_areas_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct areas per month and status (HyperLogLog++), exact row counts."""
    d = _dated(spark, data_dir)
    return (d.withColumn("month", F.trunc(F.col("observed_date"), "month"))
             .groupBy("month", "status")
             .agg(F.count(F.lit(1)).alias("n_obs"),
                  F.approx_count_distinct("area_id", 0.01).cast("double").alias("n_areas_est")))


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed areas missing from parcels, with volume and receive range.

    Rows are pre-aggregated per (area, obs_id) and then per area before
    the anti-join, so a hot area never reaches the join as many rows.
    """
    feed = site_observations(spark, data_dir)
    per_obs = feed.groupBy("area_id", "obs_id").agg(F.count(F.lit(1)).alias("n"),
                                                    F.min("received_at").alias("r0"),
                                                    F.max("received_at").alias("r1"))
    per_area = per_obs.groupBy("area_id").agg(F.count(F.lit(1)).alias("n_obs"), F.sum("n").alias("n_rows"),
                                              F.min("r0").alias("first_received"), F.max("r1").alias("last_received"))
    known = read_parcels(spark, data_dir).select("area_id")
    return per_area.join(known, "area_id", "left_anti").select(
        "area_id", F.col("n_obs").cast("long"), F.col("n_rows").cast("long"), "first_received", "last_received")


def monthly_index_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean brightness and excess green per area from finite band means."""
    d = _dated(spark, data_dir, "img_red_mean", "img_green_mean", "img_blue_mean")
    r, g, b = F.col("img_red_mean"), F.col("img_green_mean"), F.col("img_blue_mean")

    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))

    ok = finite(r) & finite(g) & finite(b)
    bright = F.when(ok, F.lit(0.299) * r + F.lit(0.587) * g + F.lit(0.114) * b)
    exg = F.when(ok, F.lit(2.0) * g - r - b)
    return (d.withColumn("month", F.trunc(F.col("observed_date"), "month"))
             .groupBy("area_id", "month")
             .agg(F.count(F.lit(1)).alias("n_obs"), F.count_if(ok).alias("n_valid"),
                  F.avg(bright).alias("mean_brightness"), F.avg(exg).alias("mean_exg")))


def last_seen_by(survey: DataFrame, current: DataFrame) -> DataFrame:
    """Each survey observation with what the feed had last observed of its area by that day.

    The feed is first reduced to its last observation per area and day, so
    an area's rows are bounded by the days of the calendar, however often
    it was observed. One ordered pass over both then finds every match.
    """
    seen = F.struct(F.col("obs_id").alias("feed_obs_id"), F.col("observed_date").alias("feed_date"),
                    strip_ws(F.coalesce(F.col("change_status"), F.lit(fd.UNKNOWN))).alias("feed_status"))
    days = (fd.dated(current).where(F.col("area_id").isNotNull()).groupBy("area_id", "observed_date")
              .agg(F.max_by(seen, F.struct("received_at", "obs_id")).alias("seen")))
    both = survey.select("area_id", F.col("obs_date").alias("day"), F.struct("pos", "obs_date", "status").alias("own")) \
                 .unionByName(days.select("area_id", F.col("observed_date").alias("day"), "seen"), allowMissingColumns=True)
    so_far = Window.partitionBy("area_id").orderBy("day", F.col("own").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    matched = both.withColumn("match", F.last("seen", ignorenulls=True).over(so_far)).where(F.col("own").isNotNull())
    known = (F.col("status") != fd.UNKNOWN) & (F.col("feed_status") != fd.UNKNOWN)
    return matched.select("area_id", "own.*", "match.*").select(
        "*", F.datediff("obs_date", "feed_date").alias("days_since"),
        F.when(known, F.col("status") == F.col("feed_status")).alias("agrees"))


def survey_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated survey status next to the feed's last observation of the area by that day."""
    feed = site_observations(spark, data_dir)
    current = fd.current_observations(feed, ["obs_id", "area_id", "observed_on", "change_status", "received_at"])
    return last_seen_by(valid_timeline(spark, data_dir), current)


def completion_curve(observations: DataFrame) -> DataFrame:
    """Share of construction sites finished within so many days, from current dated observations.

    A site counts from its first 'Construction Started' to its first later
    'Construction Done' or 'Operational'. One that is unfinished counts as
    open up to its last observation, and says nothing about later days.
    """
    done_day = F.when(F.col("status").isin("Construction Done", "Operational"), F.col("obs_id"))
    days = observations.groupBy("area_id", "observed_date").agg(
        F.min(F.when(F.col("status") == "Construction Started", F.col("obs_id"))).alias("started"), F.max(done_day).alias("done"))
    sites = days.groupBy("area_id").agg(
        F.min(F.when(F.col("started").isNotNull(), F.struct("observed_date", "started"))).alias("start"),
        F.max("observed_date").alias("last"),
        F.collect_list(F.when(F.col("done").isNotNull(), F.struct("observed_date", "done"))).alias("dones")).where("start is not null")
    first = F.array_min(F.transform(F.filter("dones", lambda d: d > F.col("start").cast(
        "struct<observed_date:date,done:bigint>")), lambda d: d["observed_date"]))
    spans = sites.select(F.datediff(F.coalesce(first, "last"), "start.observed_date").alias("days"), first.isNotNull().alias("finished"))
    counts = spans.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("finished").alias("n_done"))
    by_days = Window.orderBy("days")  # one row per number of days
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where("n_done > 0")
    return at_risk.select("days", "n_at_risk", "n_done", (1 - F.product(1 - F.col("n_done") / F.col("n_at_risk")).over(
        by_days)).alias("share_done"))


def construction_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long construction sites take to finish, unfinished ones taken into account."""
    return completion_curve(_dated(spark, data_dir))


def agreement(observations: DataFrame) -> DataFrame:
    """How often two providers report the same status for an area and day, and how far beyond chance (kappa)."""
    status = strip_ws(F.col("change_status"))
    reports = observations.where(status.isNotNull()).groupBy("area_id", "observed_date", fd.normalise_source(F.col("source")).alias("source")).agg(
        F.max_by(status, F.struct("received_at", "obs_id")).alias("status"))
    # An area and day has one report per provider, so their pairs are few.
    met = reports.groupBy("area_id", "observed_date").agg(F.array_sort(F.collect_list(F.struct("source", "status"))).alias("r"))
    pairs = met.where(F.size("r") > 1).select(F.explode("r").alias("a"), "r").select("a", F.explode("r").alias("b")).where("a.source < b.source")
    names = [F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")]
    cells = pairs.groupBy(*names, F.col("a.status").alias("status_a"), F.col("b.status").alias("status_b")).agg(F.count(F.lit(1)).alias("n"))
    keys = ["source_a", "source_b"]
    a, b = (cells.groupBy(*keys, F.col(f"status_{s}").alias("status")).agg(F.sum("n").alias(s)) for s in "ab")
    chance = a.join(b, [*keys, "status"]).groupBy(*keys).agg(F.sum(F.col("a").cast("double") * F.col("b")).alias("chance"))
    total = cells.groupBy(*keys).agg(F.sum("n").alias("n_common"), F.coalesce(F.sum(F.when(
        F.col("status_a") == F.col("status_b"), F.col("n"))), F.lit(0)).alias("n_agree"))
    share = F.col("n_agree") / F.col("n_common")
    expected = F.coalesce("chance", F.lit(0.0)) / (F.col("n_common").cast("double") * F.col("n_common"))
    return total.join(chance, keys, "left").select(*keys, "n_common", "n_agree", share.alias("agreement"),
                                                   F.try_divide(share - expected, 1 - expected).alias("kappa"))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the feed's providers on areas and days that two of them report."""
    return agreement(_dated(spark, data_dir, "source", "received_at"))
