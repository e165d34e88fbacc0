"""Class labels, input audits and model-input cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from landshift.functions.text import literal_map, parse_day_month_year, strip_ws
from landshift.vocab import CLASSES, N_SLOTS, STATUSES, raw_image_columns

CLIP = 1e12
DEFAULT_SRID = 4326
SUPPORTED_SRIDS = (4326,)


def label_encode(name: Column, classes: list[str] = CLASSES) -> Column:
    """Class name to class number by exact match; anything else gives null."""
    return F.try_element_at(literal_map({c: i for i, c in enumerate(classes)}), name).cast("int")


def is_nonfinite(x: Column) -> Column:
    """True for NaN and for either infinity."""
    return F.isnan(x) | (F.abs(x) == F.lit(float("inf")))


def sanitize(x: Column, clip: float = CLIP) -> Column:
    """Null, NaN and infinities become 0; other values are clipped to +-clip."""
    return (F.when(x.isNull() | is_nonfinite(x), F.lit(0.0))
            .otherwise(F.greatest(F.least(x.cast("double"), F.lit(clip)), F.lit(-clip))))


def with_srid(df: DataFrame) -> DataFrame:
    """Default a missing coordinate-system code to WGS84 and flag supported codes."""
    srid = F.coalesce(F.col("srid").cast("int"), F.lit(DEFAULT_SRID)) if "srid" in df.columns \
        else F.lit(DEFAULT_SRID)
    return df.withColumn("srid", srid).withColumn("supported", F.col("srid").isin(*SUPPORTED_SRIDS))


def expected_columns(n_slots: int = N_SLOTS) -> list[tuple[str, bool, str]]:
    """(name, required, kind) of every input column the feature job reads."""
    cols = [(f"date{i}", True, "text") for i in range(n_slots)]
    cols += [(f"change_status_date{i}", False, "text") for i in range(n_slots)]
    cols += [(c, False, "number") for c in sorted(raw_image_columns(n_slots),
                                                  key=lambda c: (int(c.rsplit("date", 1)[1]), c))]
    cols += [("urban_type", False, "text"), ("geography_type", False, "text"), ("change_type", True, "text")]
    return cols


def schema_report(df: DataFrame, n_slots: int = N_SLOTS) -> list[tuple]:
    """Rows (column_name, required, present, data_type, ok) for the expected columns."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for name, required, kind in expected_columns(n_slots):
        dtype = fields.get(name)
        present = dtype is not None
        if not present:
            ok = not required
        elif kind == "text":
            ok = isinstance(dtype, StringType)
        else:
            ok = isinstance(dtype, NumericType)
        rows.append((name, required, present, dtype.simpleString().lower() if present else None, ok))
    return rows


def unlisted_status_counts(df: DataFrame, n_slots: int = N_SLOTS, statuses: list[str] = STATUSES) -> DataFrame:
    """Occurrences of raw statuses that are not exactly listed, per dataset."""
    raw = F.explode(F.array(*[F.col(f"change_status_date{i}") for i in range(n_slots)])).alias("raw_status")
    listed = F.array(*[F.lit(s) for s in statuses])
    values = df.select("dataset", raw).where(F.col("raw_status").isNotNull()
                                             & ~F.array_contains(listed, F.col("raw_status")))
    return (values.groupBy("dataset", "raw_status").agg(F.count(F.lit(1)).alias("n_values"))
            .withColumn("trimmed", strip_ws(F.col("raw_status")))
            .withColumn("matches_after_trim", F.array_contains(listed, F.col("trimmed"))))


def date_faults(n_slots: int = N_SLOTS) -> dict[str, Column]:
    """Per-area counts of unreadable and null dates, and whether no date parses."""
    texts = [F.col(f"date{i}") for i in range(n_slots)]
    parsed = [parse_day_month_year(t) for t in texts]
    bad = sum((t.isNotNull() & p.isNull()).cast("int") for t, p in zip(texts, parsed))
    null = sum(t.isNull().cast("int") for t in texts)
    undated = F.coalesce(*parsed).isNull()
    return {"bad_dates": bad, "null_dates": null, "undated": undated}
