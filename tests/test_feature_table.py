"""Shape of the feature table and of the model's column selection."""

from __future__ import annotations

from collections import Counter

import pytest

from landshift.plans import feature_table as ft


def test_feature_table_columns(spark, sf0001):
    train, test = ft.features_of(spark, sf0001)
    raw = {"area_id", "urban_type", "geography_type", "change_type", ft.TARGET}
    raw |= {f"date{i}" for i in range(5)} | {f"change_status_date{i}" for i in range(5)}
    raw |= {c for c in train.columns if c.startswith("img_") and "_date" in c}
    derived = [c for c in train.columns if c not in raw]
    assert len(derived) == 279
    groups = Counter(g for g, _ in ft.model_features(train, test))
    assert sum(groups.values()) == 309
    assert groups == {"geometry": 13, "tags": 16, "neighbourhood": 7, "image": 60, "time": 133,
                      "status_flags": 50, "other": 30}
    features = [c for _, c in ft.model_features(train, test)]
    assert len(set(features)) == len(features)
    assert ft.align(test, features).columns == ["area_id", *features]


def test_manifest_needs_no_rows(spark, sf0001):
    train, test = ft.features_of(spark, sf0001)
    table = ft.feature_schema(spark.read.parquet(f"{sf0001}/parcels.parquet"))
    assert ft.model_features(table, table) == ft.model_features(train, test)


def test_missing_column_stops_the_job(spark, sf0001):
    parcels = spark.read.parquet(f"{sf0001}/parcels.parquet").drop("date3")
    with pytest.raises(ValueError, match="date3"):
        ft.build_feature_table(parcels)
