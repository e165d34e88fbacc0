"""Physical plans: pruned scans, no row-at-a-time Python, Python only where vectorised kernels are needed."""

from __future__ import annotations

import re

import pytest

from landshift.plans import area_jobs, evaluation_jobs, feed_jobs, geometry_jobs, timeline_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [timeline_jobs.phase_summary, timeline_jobs.status_onehot, area_jobs.band_timeline,
                                 area_jobs.neighbourhood_features, evaluation_jobs.f1_weighted,
                                 feed_jobs.feed_phase_summary, geometry_jobs.utm_project])
def test_native_jobs_have_no_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_geometry_uses_only_vectorised_python(spark, sf001):
    text = plan(geometry_jobs.geometry_measures(spark, sf001))
    assert "BatchEvalPython" not in text
    assert "ArrowEvalPython" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(area_jobs.tag_counts(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"area_id", "urban_type", "geography_type"}


def test_feed_dedup_is_a_partial_aggregate(spark, sf001):
    text = plan(feed_jobs.deduplicate_observations(feed_jobs.site_observations(spark, sf001)))
    assert "partial_max_by" in text
