"""Metrics on the hand-derived prediction pairs, and fold balance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landshift.operators import evaluation as ev

PAIRS = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0)]


def test_metrics_example(spark):
    scored = spark.createDataFrame([(1, t, p) for t, p in PAIRS], "g int, truth int, prediction int")
    counts = ev.confusion_counts(scored, ["g"])
    m = ev.fold_metrics(counts, ["g"], ev.class_table(spark)).collect()[0]
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["f1_weighted"] == pytest.approx(0.5)
    assert m["f1_macro"] == pytest.approx(0.291667, abs=1e-6)
    assert m["balanced_accuracy"] == pytest.approx(0.388889, abs=1e-6)
    f1 = [r["f1"] for r in ev.per_class(counts, ["g"], ev.class_table(spark)).orderBy("class").collect()]
    assert f1 == pytest.approx([0.666667, 0.5, 0, 0, 0, 0], abs=1e-6)
    cm = ev.confusion_matrix(counts, ["g"], ev.class_table(spark))
    assert cm.count() == 6 and cm.select(sum(F.col(f"pred_{k}") for k in range(6))).groupBy().sum().collect()[0][0] == 6


def test_population_deviation(spark):
    df = spark.createDataFrame([(1, "m", v) for v in (0.8, 0.9, 1.0)], "run int, metric string, value double")
    r = ev.summary(df, ["run"]).collect()[0]
    assert (r["n_folds"], r["mean"], r["std"]) == (3, pytest.approx(0.9), pytest.approx(0.081650, abs=1e-6))


def test_folds_balanced_and_stable(spark, sf001):
    from landshift.plans import area_jobs
    a = area_jobs.stratified_folds(spark, sf001).toPandas()
    b = area_jobs.stratified_folds(spark, sf001).toPandas()
    per = a.groupby(["target_change_type", "fold"]).size().unstack(fill_value=0)
    assert ((per.max(axis=1) - per.min(axis=1)) <= 1).all()
    assert a.sort_values("area_id").fold.tolist() == b.sort_values("area_id").fold.tolist()


def test_submission_ids_are_gapless(spark, sf001):
    from landshift.plans import area_jobs
    s = area_jobs.submission_ids(spark, sf001).toPandas().sort_values("Id")
    assert s.Id.tolist() == list(range(len(s)))
    assert s.area_id.is_monotonic_increasing
