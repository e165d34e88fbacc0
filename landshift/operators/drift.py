"""How far the values of many columns differ between two groups of rows.

Every column's distribution is compared exactly. Values are counted per
column first; equal values then lie in one row. Running totals are taken
in two steps, over value ranges and inside each range, so that no task
orders a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 256


def value_range(value: Column) -> Column:
    """Number of the narrow range a single-precision value lies in; greater values never have a lower number.

    Each doubling of the magnitude is cut into equal ranges, so a range
    holds at most 32,768 distinct values.
    """
    size = F.abs(value)
    doubling = F.floor(F.log2(size))
    place = F.floor((size / F.pow(F.lit(2.0), doubling) - 1) * RANGES_PER_DOUBLING)
    lowest = 150 * RANGES_PER_DOUBLING  # magnitudes start above 2 to the power of -150
    return F.when(size > 0, F.signum(value) * (lowest + doubling * RANGES_PER_DOUBLING + place)).otherwise(0).cast("int")


def value_counts(rows: DataFrame, columns: Sequence[str], first_group: Column) -> DataFrame:
    """(column_no, value, n_first, n_second): rows of each group per value, in single precision."""
    values = F.array(*[F.col(c).cast("float") for c in columns])
    return (rows.select(first_group.alias("is_first"), F.posexplode(values).alias("column_no", "value"))
                .groupBy("column_no", "value")
                .agg(F.count_if("is_first").alias("n_first"), F.count_if(~F.col("is_first")).alias("n_second"))
                .withColumn("value", F.col("value").cast("double")))


def distribution_distance(counts: DataFrame) -> DataFrame:
    """Per column: greatest distance between the groups' cumulative shares (``ks``), and each group's median.

    ``counts`` is read twice, so it should be a written table. A median is
    the least value that at least half of the group's rows do not exceed.
    All results are null where a group has no rows.
    """
    counts = counts.withColumn("range_no", value_range(F.col("value")))
    whole = Window.partitionBy("column_no")
    before = whole.orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("column_no", "range_no").agg(F.sum("n_first").alias("a"), F.sum("n_second").alias("b"))
    ranges = ranges.select(
        "column_no", "range_no", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "ab"])
    inside = Window.partitionBy("column_no", "range_no").orderBy("value")
    shares = counts.join(ranges, ["column_no", "range_no"]).select(
        "column_no", "value", "a_all", "b_all", (F.col("a_before") + F.sum("n_first").over(inside)).alias("a"),
        (F.col("b_before") + F.sum("n_second").over(inside)).alias("b"))
    both = (F.col("a_all") > 0) & (F.col("b_all") > 0)
    distance = F.abs(F.try_divide("a", "a_all") - F.try_divide("b", "b_all"))
    return shares.groupBy("column_no").agg(
        F.max(F.when(both, distance)).alias("ks"),
        F.min(F.when(both & (2 * F.col("a") >= F.col("a_all")), F.col("value"))).alias("first_median"),
        F.min(F.when(both & (2 * F.col("b") >= F.col("b_all")), F.col("value"))).alias("second_median"))
