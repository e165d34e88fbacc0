"""Results that must not depend on the session, on row order or on there being rows."""

from __future__ import annotations

import pytest
from landshift.plans import feed_jobs, stream_jobs, timeline_jobs


@pytest.mark.parametrize("job", [feed_jobs.arrival_lag_quantiles, stream_jobs.arrivals_per_day_stream])
def test_time_zone_has_no_say(spark, sf0001, job):
    results = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append(sorted(map(str, job(spark, sf0001).collect())))
    assert results[0] == results[1]


@pytest.mark.parametrize("job", [timeline_jobs.phase_summary, timeline_jobs.parse_dates, feed_jobs.feed_phase_summary])
def test_image_columns_are_not_read(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "img_" not in plan
