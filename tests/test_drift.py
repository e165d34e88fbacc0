"""Distribution distances against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from landshift.operators.drift import distribution_distance, value_counts, value_range
from landshift.plans.drift_jobs import input_drift
from landshift.sources.tables import parcels
from tests.helpers import area, ring, table


def expected(first: np.ndarray, second: np.ndarray) -> tuple[float, float, float]:
    values = np.union1d(first, second)
    shares = [np.searchsorted(np.sort(v), values, side="right") / len(v) for v in (first, second)]
    return (np.abs(shares[0] - shares[1]).max(), *[values[np.argmax(s >= 0.5)] for s in shares])


def test_equals_direct_computation(spark):
    draw = np.random.default_rng(5)
    data = {"normal": draw.normal(size=700), "few": draw.integers(-2, 3, 700) / 2.0, "same": np.zeros(700),
            "wide": draw.choice([-1.0, 1.0], 700) * 10.0 ** draw.uniform(-40, 12, 700)}
    data = {name: v.astype("float32").astype(float) for name, v in data.items()}
    first = np.arange(700) % 3 == 0
    rows = [(bool(f), *map(float, v)) for f, *v in zip(first, *data.values())]
    df = spark.createDataFrame(rows, "first boolean, " + ", ".join(f"{name} double" for name in data))
    got = distribution_distance(value_counts(df, list(data), F.col("first"))).orderBy("column_no").collect()
    for row, v in zip(got, data.values()):
        assert (row.ks, row.first_median, row.second_median) == pytest.approx(expected(v[first], v[~first]), rel=1e-12)


def test_ranges_follow_the_values(spark):
    powers = 2.0 ** np.arange(-149, 60)
    near = np.concatenate([powers, np.nextafter(powers.astype("float32"), np.float32(0)).astype(float), [0.0]])
    values = np.unique(np.concatenate([near, -near]))
    df = spark.createDataFrame([(float(v),) for v in values], "v double").select("v", value_range(F.col("v")).alias("r"))
    numbers = [r.r for r in df.orderBy("v").collect()]
    assert numbers == sorted(numbers)


def test_one_row_per_input_and_none_without_test_areas(spark, sf0001, tmp_path):
    areas = parcels(spark, sf0001)
    rows = input_drift(areas, str(tmp_path / "both")).collect()
    assert len(rows) == 309 and all(0 <= r.ks <= 1 for r in rows)
    square = [[ring((0, 0), (0.1, 0), (0.1, 0.1), (0, 0))]]
    alone = input_drift(table(spark, [area(1, geometry=square)]), str(tmp_path / "alone")).collect()
    assert len(alone) == 309 and all(r[1:] == (None, None, None) for r in alone)
