"""Comparing the rows of a bucket pair by pair, however large the bucket is.

A bucket of more rows than one task should hold is cut into parts by a hash.
Every two parts meet in one group of their own, so each pair of rows meets
exactly once, groups have a bounded size, and a hot bucket spreads over many
tasks. Groups report links compactly and never list all pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meeting_groups(entries: DataFrame, keys: list[str], spread_by: str, part_rows: int) -> DataFrame:
    """Rows of ``entries`` with ``part``, ``low`` and ``high``, dealt out and sorted by keys, low and high.

    Rows of a group (keys, low, high) with low < high are to be compared only
    across parts; with low = high, within the part. Buckets of one row are left out.
    """
    sizes = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / part_rows).cast("int")
    met = entries.join(sizes, keys).withColumn(
        "part", F.pmod(F.xxhash64(F.col(spread_by)), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("rows", "other")
    group = [*keys, "low", "high"]
    return met.repartition(*group).sortWithinPartitions(*group)


def local_components(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``nodes`` positions over the links (a, b)."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, label[end], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
