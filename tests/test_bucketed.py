"""Bucketed tables, and the feature table that is kept up to date in one."""

from __future__ import annotations

from landshift.plans.feature_table import build_feature_table
from landshift.plans.refresh_jobs import feature_table_refresh, outdated_areas
from tests.helpers import area, ring, table


def test_reasons_for_new_features(spark):
    square = lambda x: [[ring((x, 48), (x + 0.01, 48), (x + 0.01, 48.01), (x, 48))]]
    nan = {0: {"red_mean": float("nan")}}
    before = table(spark, [area(1, geometry=square(11), images=nan), area(2, geometry=square(11)), area(3, geometry=square(11)),
                           area(4), area(5), area(6, dataset="test", geometry=square(11)), area(7, dataset="test", geometry=square(11))])
    after = table(spark, [area(1, geometry=square(11), images=nan), area(2, geometry=square(11), urban="Rural"), area(3, geometry=[]),
                          area(4, geometry=square(11)), area(5, urban="Rural"), area(6, dataset="test", geometry=square(40)),
                          area(7, dataset="test", geometry=square(11)), area(8, dataset="test", geometry=square(11))])
    found = outdated_areas(before, after, after.where("area_id <> 7").select("area_id")).collect()
    assert sorted(map(tuple, found)) == [(2, "train", "replace"), (3, "train", "remove"), (4, "train", "add"),
                                         (6, "test", "replace"), (7, "test", "replace"), (8, "test", "add")]
