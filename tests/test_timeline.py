"""Hand-derived timeline cases: unsorted slots, gaps, bad dates, undated areas, padded statuses."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from landshift.operators import sequence as seq
from landshift.operators import slots
from landshift.plans.timeline_jobs import status_flag_columns
from tests.helpers import area, table

CASES = [
    area(1, ("01-03-2020", "01-01-2020", "31-01-2020", "11-02-2020", "30-04-2020"),
         ("Construction Started", "Greenland", "Land Cleared", None, "Construction Started")),
    area(2, ("01-01-2021", "11-01-2021", "31-02-2021", "21-01-2021", "10-02-2021"),
         (None, "Prior Construction", None, "Land Cleared", "Prior Construction")),
    area(3, (None,) * 5, ("Greenland", None, None, None, None)),
    area(4, ("01-01-2020", "11-01-2020", None, None, None), ("Operational", " Operational ", None, None, None)),
]


@pytest.fixture(scope="module")
def features(spark):
    df = seq.with_sequence_columns(slots.with_slot_arrays(table(spark, CASES)))
    tl = F.col("tl")
    rows = df.select("area_id", *seq.sequence_block(tl, rs=F.col("runs"), tr=F.col("tr")), *seq.progress_block(tl),
                     *status_flag_columns(F.col("slots"))).collect()
    return {r["area_id"]: r.asDict() for r in rows}


def test_run_and_duration_features(features):
    a, b, c, d = (features[k] for k in (1, 2, 3, 4))
    assert [x["timeline_len"] for x in (a, b, c, d)] == [3, 4, 0, 1]
    assert [x["total_duration_days"] for x in (a, b, c, d)] == [60, 40, 0, 0]
    assert [x["change_status_frequency"] for x in (a, b, c, d)] == [2, 3, 0, 0]
    assert [a[f"days_if_change_{k}_{k + 1}"] for k in range(4)] == [30, 0, 19, 0]
    assert [b[f"days_if_change_{k}_{k + 1}"] for k in range(4)] == [10, 10, 20, 0]
    assert [a[f"delta_days_{k}"] for k in range(1, 5)] == [30, 30, 0, 0]
    assert [b[f"delta_days_{k}"] for k in range(1, 5)] == [10, 10, 20, 0]


def test_days_to_status_and_phases(features):
    a, b, c, d = (features[k] for k in (1, 2, 3, 4))
    assert (a["days_to_Greenland"], a["days_to_Land_Cleared"], a["days_to_Construction_Started"]) == (0, 30, 60)
    assert a["days_to_Operational"] == -1
    assert (b["days_to_Prior_Construction"], b["days_to_Land_Cleared"]) == (10, 20)
    assert all(c[k] == -1 for k in c if k.startswith("days_to_"))
    assert d["days_to_Operational"] == 0
    assert (a["phase_days_pre"], a["phase_days_site_prep"]) == (30, 30)
    assert (b["phase_days_pre"], b["phase_days_site_prep"]) == (10, 20)
    assert a["tr_Greenland_to_Land_Cleared"] == 1 and a["tr_Land_Cleared_to_Construction_Started"] == 1
    assert b["tr_Prior_Construction_to_Land_Cleared"] == 1 and b["tr_Land_Cleared_to_Prior_Construction"] == 1
    assert (a["prior_construction_present"], a["prior_construction_before_cleared"]) == (0, 0)
    assert (b["prior_construction_present"], b["prior_construction_before_cleared"]) == (1, 1)


def test_progress_features(features):
    a, b, c, d = (features[k] for k in (1, 2, 3, 4))
    assert [x["work_duration_days"] for x in (a, b, c, d)] == [60, 30, 0, 0]
    assert [x["status_rank_max"] for x in (a, b, c, d)] == [40, 30, 0, 100]
    assert [x["status_progression_delta"] for x in (a, b, c, d)] == [40, 30, 0, -100]
    assert [x["unique_status_count"] for x in (a, b, c, d)] == [3, 3, 0, 2]
    assert b["avg_days_between_status"] == pytest.approx(13.333333, abs=1e-6)
    assert (a["avg_days_between_status"], d["avg_days_between_status"]) == (30.0, 10.0)


def test_status_flags(features):
    a, b, c, d = (features[k] for k in (1, 2, 3, 4))
    assert a["status_Land_Cleared_date1"] == 1 and a["status_Land_Cleared_date2"] == 1
    assert sum(v for k, v in b.items() if k.startswith("status_") and k.endswith("_date0")) == 0
    assert b["status_Prior_Construction_date4"] == 1
    assert c["status_Greenland_date0"] == 1 and c["status_Greenland_date1"] == 0
    assert all(d[f"status_Operational_date{i}"] == 1 for i in range(5))


def test_permuting_slots_with_distinct_dates_changes_nothing(spark):
    dates = ("05-01-2020", "01-01-2020", "09-03-2020", "20-02-2020", "02-06-2020")
    statuses = ("Greenland", "Land Cleared", "Excavation", "Greenland", "Operational")
    perm = (3, 0, 4, 1, 2)
    rows = [area(1, dates, statuses), area(2, tuple(dates[p] for p in perm), tuple(statuses[p] for p in perm))]
    df = slots.with_slot_arrays(table(spark, rows))
    out = {r["area_id"]: r.asDict() for r in df.select("area_id", *seq.sequence_block(F.col("tl"))).collect()}
    assert {k: v for k, v in out[1].items() if k != "area_id"} == {k: v for k, v in out[2].items() if k != "area_id"}


def test_laws_on_real_data(spark, sf001):
    from landshift.plans import timeline_jobs as tj
    s = tj.phase_summary(spark, sf001).toPandas().set_index("area_id")
    g = tj.run_gaps(spark, sf001).toPandas().set_index("area_id")
    j = s.join(g)
    dated = j[j.timeline_len > 0]
    assert (dated.timeline_len == dated.change_status_frequency + 1).all()
    assert (j[[f"delta_days_{k}" for k in range(1, 5)]].sum(axis=1) == j.total_duration_days).all()
    assert (j[[c for c in s.columns if c.startswith("phase_days_")]].sum(axis=1) <= j.total_duration_days).all()


def test_work_follows_the_length_of_a_history(spark):
    """A history of 3,000 changes takes under a second; work that grew with its square took minutes."""
    status = F.element_at(F.array(F.lit("Greenland"), F.lit("Land Cleared"), F.lit("Greenland"), F.lit("Operational")),
                          (F.col("i") % 4 + 1).cast("int"))
    tl = F.transform(F.sequence(F.lit(0), F.lit(2999)), lambda i: i)
    made = spark.range(1).select(F.explode(tl).alias("i")).groupBy().agg(F.array_sort(F.collect_list(F.struct(
        F.col("i").alias("pos"), F.date_add(F.lit("2000-01-01").cast("date"), F.col("i")).alias("obs_date"),
        status.alias("status")))).alias("tl")).cache()
    made.count()
    start = time.monotonic()
    row = seq.with_sequence_columns(made).select(F.size("runs").alias("n"), *seq.transition_counts(F.col("tr"))).first()
    assert time.monotonic() - start < 20
    assert (row.n, row.tr_Greenland_to_Land_Cleared, row.tr_Greenland_to_Operational) == (3000, 750, 750)
    assert (row.tr_Land_Cleared_to_Greenland, row.tr_Operational_to_Greenland) == (750, 749)
