"""The observation feed: deduplication and long status sequences.

One area may hold a large share of all feed rows, so no step here puts an
area's rows into one task. Deduplication and counts are partial
aggregates. Sequence features are computed per (area, day) with windows
over that day's rows, summarised to one row per area and day, and only
those day rows are ordered per area; durations and phase credits
telescope over day boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landshift.functions.text import parse_day_month_year, strip_ws
from landshift.operators.sequence import phase_of
from landshift.vocab import PHASES, STATUSES

UNKNOWN = "Unknown"
FEED_COLUMNS = ["obs_id", "area_id", "observed_on", "change_status", "img_red_mean", "img_green_mean",
                "img_blue_mean", "img_red_std", "img_green_std", "img_blue_std", "source", "received_at"]


def current_observations(feed: DataFrame, columns: list[str] = FEED_COLUMNS) -> DataFrame:
    """One row per obs_id: the latest received version of ``columns``, with the number of feed rows."""
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("received_at"))
    return feed.groupBy("obs_id").agg(best.alias("_r"), F.count(F.lit(1)).cast("int").alias("n_copies")) \
               .select("_r.*", "n_copies")


def normalise_source(col: Column) -> Column:
    """Provider name trimmed and lower-cased."""
    return F.lower(strip_ws(col))


def dated(current: DataFrame) -> DataFrame:
    """Current observations with a parsed date and the cleaned status."""
    return (current.withColumn("observed_date", parse_day_month_year(F.col("observed_on")))
                   .where(F.col("observed_date").isNotNull())
                   .withColumn("status", F.coalesce(strip_ws(F.col("change_status")), F.lit(UNKNOWN))))


def day_sequences(obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (area, day) summaries of the filled, trimmed status sequence, and within-day changes.

    A null status takes the previous observation's status (across days
    too); this step fills within the day and marks the leading rows that
    must take the status carried in from earlier days.
    """
    day = Window.partitionBy("area_id", "observed_date").orderBy("obs_id")
    upto = day.rowsBetween(Window.unboundedPreceding, 0)
    rows = (obs.select("area_id", "observed_date", "obs_id", "change_status")
               .withColumn("_filled", F.last("change_status", ignorenulls=True).over(upto))
               .withColumn("_s", strip_ws(F.col("_filled")))
               .withColumn("_prev", F.lag("_s").over(day)))
    internal = rows.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_s"))) \
                   .select("area_id", "observed_date", F.col("_prev").alias("from_status"),
                           F.col("_s").alias("to_status"))
    days = rows.groupBy("area_id", "observed_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("_filled").isNull()).alias("n_lead"),
        F.min_by("_s", F.when(F.col("_s").isNotNull(), F.col("obs_id"))).alias("first_s"),
        F.max_by("_s", F.when(F.col("_s").isNotNull(), F.col("obs_id"))).alias("last_s"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_s"))).alias("internal_changes"))
    return days, internal


def stitched_days(days: DataFrame) -> DataFrame:
    """Day summaries joined into the area's sequence: carried status, boundary changes, next day."""
    by_day = Window.partitionBy("area_id").orderBy("observed_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last("last_s", ignorenulls=True).over(before)
    lead_status = F.coalesce(carry, F.lit(UNKNOWN))
    has_lead = F.col("n_lead") > 0
    s = (days.withColumn("_lead_status", F.when(has_lead, lead_status))
             .withColumn("eff_first", F.when(has_lead, F.col("_lead_status")).otherwise(F.col("first_s")))
             .withColumn("eff_last", F.coalesce(F.col("last_s"), F.col("_lead_status")))
             .withColumn("lead_change", (has_lead & F.col("first_s").isNotNull()
                                         & (F.col("_lead_status") != F.col("first_s"))).cast("int")))
    return (s.withColumn("_prev_last", F.lag("eff_last").over(by_day))
             .withColumn("boundary_change", F.coalesce((F.col("_prev_last") != F.col("eff_first")).cast("int"),
                                                       F.lit(0)))
             .withColumn("next_date", F.lead("observed_date").over(by_day))
             .withColumn("day_changes", F.col("internal_changes") + F.col("lead_change") + F.col("boundary_change")))


def transitions(days: DataFrame, internal: DataFrame) -> DataFrame:
    """Every run-to-run transition (from_status, to_status) of every area."""
    lead = days.where(F.col("lead_change") == 1).select(
        F.col("_lead_status").alias("from_status"), F.col("first_s").alias("to_status"))
    boundary = days.where(F.col("boundary_change") == 1).select(
        F.col("_prev_last").alias("from_status"), F.col("eff_first").alias("to_status"))
    return internal.select("from_status", "to_status").unionByName(lead).unionByName(boundary)


def transition_counts(days: DataFrame, internal: DataFrame, statuses: list[str] = STATUSES) -> DataFrame:
    """Counts of transitions between two listed statuses, over all areas."""
    t = transitions(days, internal)
    listed = F.array(*[F.lit(x) for x in statuses])
    return (t.where(F.array_contains(listed, F.col("from_status")) & F.array_contains(listed, F.col("to_status")))
             .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions")))


def phase_summary(days: DataFrame, phases: dict = PHASES) -> DataFrame:
    """Per area: observations, changes, runs, duration and days per phase."""
    gap = F.coalesce(F.datediff(F.col("next_date"), F.col("observed_date")), F.lit(0))
    last_phase = phase_of(F.col("eff_last"), phases)
    per_area = days.groupBy("area_id").agg(
        F.sum("n").alias("n_obs"),
        F.sum("day_changes").alias("changes"),
        F.min("observed_date").alias("first_date"),
        F.max("observed_date").alias("last_date"),
        F.max(F.when(F.col("day_changes") > 0, F.col("observed_date"))).alias("last_change"),
        F.max_by("eff_last", "observed_date").alias("final_status"),
        *[F.sum(F.when(last_phase == p, gap).otherwise(F.lit(0))).alias(f"_gross_{p}") for p in phases])
    last_start = F.coalesce(F.col("last_change"), F.col("first_date"))
    tail = F.datediff(F.col("last_date"), last_start)
    final_phase = phase_of(F.col("final_status"), phases)
    cols = [(F.col(f"_gross_{p}") - F.when(final_phase == p, tail).otherwise(F.lit(0))).cast("int")
            .alias(f"phase_days_{p}") for p in phases]
    return per_area.select(
        "area_id", F.col("n_obs").cast("long"), F.col("changes").cast("long").alias("change_status_frequency"),
        (F.col("changes") + 1).cast("long").alias("timeline_len"),
        F.datediff(last_start, F.col("first_date")).cast("int").alias("total_duration_days"), *cols)
