"""Slot and status-sequence jobs over the parcels table.

Each job takes a session and a data folder and returns a DataFrame.
The slot arrays are built per row, so every job here is a map-only plan:
scan, project, and for long outputs ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.operators import sequence as seq
from landshift.operators import slots
from landshift.session import spread
from landshift.sources.tables import parcels as read_parcels
from landshift.vocab import STATUSES, safe_name


def _dated_slots(spark: SparkSession, data_dir: str, statuses: bool = True) -> DataFrame:
    return read_parcels(spark, data_dir).select(*slots.observation_columns(statuses=statuses))


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.with_sequence_columns(slots.with_slot_arrays(spread(_dated_slots(spark, data_dir))))


def unpivot_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide slot families as long rows, image slots aligned to date slots."""
    return slots.unpivot_observations(read_parcels(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each slot's date text and its parsed day-month-year date."""
    return slots.parsed_dates(_dated_slots(spark, data_dir, statuses=False))


def reorder_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots in chronological order, missing dates last, ties by slot."""
    return slots.reordered_slots(_dated_slots(spark, data_dir, statuses=False))


def status_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted slots with missing statuses filled from earlier positions."""
    return slots.forward_filled_statuses(_dated_slots(spark, data_dir))


def valid_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated observations in order with raw and trimmed statuses."""
    return slots.valid_timeline(spread(_dated_slots(spark, data_dir)))


def status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal consecutive statuses with start date and size."""
    return (_areas(spark, data_dir)
            .select("area_id", F.inline(F.col("runs")))
            .select("area_id", F.col("run_no").cast("int"), "status", "start_date", F.col("n_obs").cast("int")))


def status_change_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of status changes between consecutive observations."""
    return _areas(spark, data_dir).select("area_id", seq.change_count(F.col("tl")).alias("change_status_frequency"))


def days_if_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive observations where the status changed."""
    return _areas(spark, data_dir).select("area_id", *seq.days_if_change(F.col("tl")))


def timeline_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run count and days from first to last run start."""
    return _areas(spark, data_dir).select("area_id", *seq.timeline_span(F.col("runs")))


def run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between the starts of the first five runs."""
    return _areas(spark, data_dir).select("area_id", *seq.run_gaps(F.col("runs")))


def days_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until each listed status is first seen, -1 when never."""
    return _areas(spark, data_dir).select("area_id", *seq.days_to_status(F.col("tl")))


def status_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether Prior Construction is ever seen."""
    return _areas(spark, data_dir).select(
        "area_id", seq.status_present(F.col("tl")).alias("prior_construction_present"))


def status_precedes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether Prior Construction's first run precedes Land Cleared's."""
    return _areas(spark, data_dir).select(
        "area_id", seq.status_precedes(F.col("runs")).alias("prior_construction_before_cleared"))


def phase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days credited to each construction phase between run starts."""
    return _areas(spark, data_dir).select("area_id", *seq.phase_days(F.col("runs")))


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: status changes, runs, duration and days per construction phase."""
    tl = F.col("tl")
    rs = F.col("runs")
    return _areas(spark, data_dir).select(
        "area_id", seq.change_count(tl).alias("change_status_frequency"),
        *seq.timeline_span(rs), *seq.phase_days(rs))


def status_onehot(spark: SparkSession, data_dir: str, statuses: list[str] = STATUSES) -> DataFrame:
    """One flag per status and chronological position, undated positions included."""
    return _areas(spark, data_dir).select("area_id", *status_flag_columns(F.col("slots"), statuses))


def status_flag_columns(filled, statuses: list[str] = STATUSES, n_slots: int = 5):
    """``status_<S>_date<i>`` flags from sorted, filled, trimmed slot statuses."""
    out = []
    for i in range(n_slots):
        st = F.get(filled, i)["status_clean"]
        for s in statuses:
            out.append(F.coalesce((st == s).cast("int"), F.lit(0)).alias(f"status_{safe_name(s)}_date{i}"))
    return out


def status_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Progress rank of every timeline observation by its untrimmed status."""
    return (_areas(spark, data_dir).select("area_id", F.inline(seq.ranked(F.col("tl"))))
            .select("area_id", "pos", "status_raw", F.col("rank").alias("status_rank")))


def work_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days spanned by observations that show active works."""
    return _areas(spark, data_dir).select("area_id", seq.work_duration(seq.ranked(F.col("tl"))))


def rank_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest rank and first-to-last rank change."""
    return _areas(spark, data_dir).select("area_id", *seq.rank_progression(seq.ranked(F.col("tl"))))


def distinct_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct untrimmed statuses in the timeline."""
    return _areas(spark, data_dir).select("area_id", seq.distinct_status_count(F.col("tl")))


def mean_observation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average days between consecutive dated observations."""
    return _areas(spark, data_dir).select("area_id", seq.mean_observation_gap(F.col("tl")))
