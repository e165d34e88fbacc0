"""The feed jobs against brute-force Python, and stream restarts against the batch result."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landshift.plans import feed_jobs, stream_jobs
from landshift.sources.tables import site_observations
from landshift.streaming import feed_stream as fs
from tests.conftest import data_root

PHASE = {"Greenland": "pre", "Prior Construction": "pre", "Land Cleared": "site_prep", "Excavation": "site_prep",
         "Materials Dumped": "materials", "Materials Introduced": "materials", "Construction Started": "construction",
         "Construction Midway": "construction", "Construction Done": "construction", "Operational": "post"}


def parse(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", text):
        return None
    try:
        return datetime.strptime(text, "%d-%m-%Y").date()
    except ValueError:
        return None


def brute_force(feed: pd.DataFrame) -> dict:
    cur = feed.sort_values("received_at").groupby("obs_id").tail(1).copy()
    cur["d"] = cur.observed_on.map(parse)
    cur = cur[cur.d.notna()]
    out = {}
    for area_id, g in cur.groupby("area_id"):
        g = g.sort_values(["d", "obs_id"])
        seqs, last = [], None
        for raw, d in zip(g.change_status, g.d):
            if raw is not None and not (isinstance(raw, float) and pd.isna(raw)):
                last = raw
            seqs.append(((last if last is not None else "Unknown").strip(), d))
        runs = [seqs[0]]
        changes = 0
        for i in range(1, len(seqs)):
            if seqs[i][0] != seqs[i - 1][0]:
                changes += 1
                runs.append(seqs[i])
        phases = {p: 0 for p in ("pre", "site_prep", "materials", "construction", "post")}
        for a, b in zip(runs, runs[1:]):
            if a[0] in PHASE:
                phases[PHASE[a[0]]] += (b[1] - a[1]).days
        out[area_id] = (len(seqs), changes, len(runs), (runs[-1][1] - runs[0][1]).days, *phases.values())
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_phase_summary_matches_brute_force(spark, folder):
    d = os.path.join(data_root(), folder)
    want = brute_force(site_observations(spark, d).toPandas())
    got = feed_jobs.feed_phase_summary(spark, d).toPandas()
    cols = ["n_obs", "change_status_frequency", "timeline_len", "total_duration_days", "phase_days_pre",
            "phase_days_site_prep", "phase_days_materials", "phase_days_construction", "phase_days_post"]
    got_map = {r.area_id: tuple(int(getattr(r, c)) for c in cols) for r in got.itertuples()}
    assert got_map == want


def test_stream_resumes_without_double_counting(spark, sf0001):
    feed = site_observations(spark, sf0001)
    source = tempfile.mkdtemp(prefix="feed-src-")
    root = tempfile.mkdtemp(prefix="feed-run-")
    # Deliver the feed in four files by arrival time; the first run sees only two of them.
    parts = feed.withColumn("_q", F.ntile(4).over(Window.orderBy("received_at")))
    for q in (1, 2, 3, 4):
        parts.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(os.path.join(source, f"part{q}.staging"))
    staged = [os.path.join(source, f"part{q}.staging") for q in (1, 2, 3, 4)]
    live = os.path.join(source, "live")
    os.makedirs(live)

    def deliver(q):
        for f in os.listdir(staged[q - 1]):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged[q - 1], f), os.path.join(live, f"q{q}-{f}"))

    deliver(1), deliver(2)
    stream_jobs.run_latest_status(spark, live, feed.schema, root, max_files_per_trigger=1)
    deliver(3), deliver(4)
    areas = stream_jobs.run_latest_status(spark, live, feed.schema, root, max_files_per_trigger=1)
    streamed = areas.toPandas().sort_values("area_id").reset_index(drop=True)
    batch = fs.latest_status(feed_jobs.deduplicate_observations(feed)).toPandas().sort_values("area_id") \
        .reset_index(drop=True)
    pd.testing.assert_frame_equal(streamed, batch, check_dtype=False)
    current = fs.read_changelog(spark, os.path.join(root, "changelog"), ["obs_id"])
    counts = fs.status_counts_by_day(current)
    assert counts.agg(F.sum("n_obs")).collect()[0][0] == streamed.n_obs.sum()


def test_moved_observations_leave_their_former_area(spark, tmp_path):
    def log(batch, rows):
        spark.createDataFrame([(o, a, d, "Greenland", datetime(2022, 1, 1 + batch)) for o, a, d in rows],
                              "obs_id long, area_id long, observed_on string, change_status string, received_at timestamp"
                              ).write.parquet(str(tmp_path / "log" / f"_batch={batch}"))
        return {r["area_id"]: (r["obs_id"], r["n_obs"]) for r in fs.update_latest_status(
            spark, str(tmp_path / "log"), str(tmp_path / "areas")).collect()}

    # Made-up observations: 1 moves from area 10 to 20, and area 30 loses its only date.
    assert log(0, [(1, 10, "1-1-2020"), (2, 10, "2-1-2019"), (3, 30, "3-1-2020")]) == {10: (1, 2), 30: (3, 1)}
    assert log(1, [(1, 20, "1-1-2020"), (3, 30, None)]) == {10: (2, 1), 20: (1, 1)}
    fs.compact_changelog(spark, str(tmp_path / "log"), ["obs_id"])
    assert log(2, [(4, 10, "5-5-2021")]) == {10: (4, 2), 20: (1, 1)}


def test_small_news_rewrite_only_their_buckets(spark, tmp_path):
    log, areas = str(tmp_path / "log"), str(tmp_path / "areas")

    def arrive(batch, rows):
        rows.selectExpr("id obs_id", "id % 1000 area_id", "'1-1-2020' observed_on", "'Greenland' change_status",
                        "timestamp_seconds(id) received_at").write.parquet(f"{log}/_batch={batch}")
        table = fs.update_latest_status(spark, log, areas)
        return set(table.inputFiles()), table.agg(F.sum("n_obs")).first()[0], fs.compact_when_grown(spark, log, ["obs_id"])

    files, seen, compacted = arrive(0, spark.range(3000))
    assert (seen, compacted) == (3000, False)
    after, seen, compacted = arrive(1, spark.range(3000, 3002))
    assert (seen, compacted) == (3002, True)  # the first snapshot
    assert 1 <= len(after - files) <= 2 and len(after & files) == len(files) - len(after - files)
    assert arrive(2, spark.range(3002, 3003))[1:] == (3003, False)
    assert arrive(3, spark.range(4000, 5000))[1:] == (4003, True)
    assert fs.read_changelog(spark, log, ["obs_id"]).count() == 4003
