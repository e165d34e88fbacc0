"""The five dated observation slots of an area, as in-row arrays.

Each area row carries its slots as one array of structs, so parsing,
sorting, filling and every per-area sequence feature run row by row,
without a shuffle. Long tables are produced with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landshift.functions.text import parse_day_month_year, strip_ws
from landshift.operators.geometry import let
from landshift.vocab import IMAGE_FIELDS, N_SLOTS, image_column

UNKNOWN_STATUS = "Unknown"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; other values, infinities included, are kept."""
    return F.when(~F.isnan(col), col)


def _maybe(df: DataFrame, name: str, dtype: str) -> Column:
    """Column ``name`` when the table has it, otherwise a typed null."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def slot_array(df: DataFrame, n_slots: int = N_SLOTS) -> Column:
    """The wide slot families as one array of ``n_slots`` structs.

    Image columns number slots from 1 (``_date1`` belongs to ``date0``);
    the shift happens here, once. NaN image values become null.
    """
    slots = []
    for i in range(n_slots):
        images = [nan_to_null(_maybe(df, image_column(f, i), "double").cast("double")).alias(f)
                  for f in IMAGE_FIELDS]
        slots.append(F.struct(
            F.lit(i).alias("slot"),
            _maybe(df, f"date{i}", "string").cast("string").alias("date_text"),
            _maybe(df, f"change_status_date{i}", "string").cast("string").alias("status"),
            *images,
        ))
    return F.array(*slots)


def observation_columns(images: Sequence[str] = (), statuses: bool = True, n_slots: int = N_SLOTS) -> list[str]:
    """Names of the area key and the slot columns a job needs, so that it reads no others."""
    return ["area_id", *[f"date{i}" for i in range(n_slots)],
            *[f"change_status_date{i}" for i in range(n_slots) if statuses],
            *[image_column(f, i) for i in range(n_slots) for f in images]]


def _date_order(left: Column, right: Column) -> Column:
    """Comparator: date ascending, missing dates last, ties by input slot."""
    ld, rd = left["obs_date"], right["obs_date"]
    return (F.when(ld.isNull() & rd.isNotNull(), F.lit(1))
            .when(ld.isNotNull() & rd.isNull(), F.lit(-1))
            .when(ld < rd, F.lit(-1))
            .when(ld > rd, F.lit(1))
            .when(left["slot"] < right["slot"], F.lit(-1))
            .when(left["slot"] > right["slot"], F.lit(1))
            .otherwise(F.lit(0)))


def sorted_slots(slots: Column) -> Column:
    """Parse each slot's date and sort the slots chronologically."""
    parsed = F.transform(slots, lambda s: s.withField("obs_date", parse_day_month_year(s["date_text"])))
    return F.array_sort(parsed, _date_order)


def filled_slots(ordered: Column) -> Column:
    """Add ``status_filled`` (a null status takes the nearest earlier non-null one) and its trimmed form.

    Filling runs over all positions, dated or not, but only in areas where
    at least one date parses; other areas keep their statuses as given.
    """
    def fill_all(found: Column) -> Column:
        any_date = F.exists(found, lambda s: s["obs_date"].isNotNull())

        def fill(s: Column, i: Column) -> Column:
            earlier = F.aggregate(F.slice(found, 1, i), F.lit(None).cast("string"),
                                  lambda acc, x: F.coalesce(x["status"], acc))
            return s.withField("status_filled",
                               F.when(any_date, F.coalesce(s["status"], earlier)).otherwise(s["status"]))

        return F.transform(found, fill)

    filled = let(ordered, fill_all)
    return F.transform(filled, lambda s: s.withField("status_clean", strip_ws(s["status_filled"])))


def timeline(filled: Column) -> Column:
    """Dated observations in date order with positions and cleaned statuses.

    ``status_raw`` is the filled status or ``Unknown``; ``status`` is it
    without white space at the ends.
    """
    dated = F.filter(filled, lambda s: s["obs_date"].isNotNull())

    def observation(s: Column, i: Column) -> Column:
        raw = F.coalesce(s["status_filled"], F.lit(UNKNOWN_STATUS))
        return F.struct(
            i.alias("pos"), s["slot"].alias("slot"), s["obs_date"].alias("obs_date"),
            strip_ws(raw).alias("status"), raw.alias("status_raw"),
            *[s[f].alias(f) for f in IMAGE_FIELDS],
        )

    return F.transform(dated, observation)


def with_slot_arrays(df: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Add ``slots`` (sorted and filled) and ``tl`` (the timeline) to an area table."""
    return (df.withColumn("slots", filled_slots(sorted_slots(slot_array(df, n_slots))))
              .withColumn("tl", timeline(F.col("slots"))))


def unpivot_observations(parcels: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per area and input slot with the slot's raw date, status and images."""
    return (parcels.select("area_id", F.inline(slot_array(parcels, n_slots)))
                   .select("area_id", "slot", "date_text", "status",
                           *[F.col(f).alias(f) for f in IMAGE_FIELDS]))


def parsed_dates(parcels: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per area and slot with the date text and its parsed date."""
    return (parcels.select("area_id", F.inline(slot_array(parcels, n_slots)))
                   .select("area_id", "slot", "date_text",
                           parse_day_month_year(F.col("date_text")).alias("obs_date")))


def reordered_slots(parcels: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per area and chronological position with the slot placed there."""
    ordered = sorted_slots(slot_array(parcels, n_slots))
    return (parcels.select("area_id", F.posexplode(ordered).alias("pos", "s"))
                   .select("area_id", F.col("pos").cast("int").alias("pos"),
                           F.col("s.slot").alias("slot"), F.col("s.obs_date").alias("obs_date")))


def forward_filled_statuses(parcels: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per area and position with the forward-filled, untrimmed status."""
    filled = filled_slots(sorted_slots(slot_array(parcels, n_slots)))
    return (parcels.select("area_id", F.posexplode(filled).alias("pos", "s"))
                   .select("area_id", F.col("pos").cast("int").alias("pos"),
                           F.col("s.slot").alias("slot"), F.col("s.status_filled").alias("status")))


def valid_timeline(parcels: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """One row per dated observation: position, slot, date and both status forms."""
    areas = with_slot_arrays(parcels.select("area_id", *[c for c in parcels.columns if c != "area_id"]), n_slots)
    return (areas.select("area_id", F.inline("tl"))
                 .select("area_id", "pos", "slot", "obs_date", "status", "status_raw"))
