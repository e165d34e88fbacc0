"""Status-sequence features of an area's timeline.

All functions take the in-row timeline array built by
``slots.timeline`` (structs with ``pos``, ``obs_date``, ``status`` and
``status_raw``) and return named columns, so a whole block is one
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landshift.functions.text import literal_map
from landshift.operators.geometry import let
from landshift.vocab import PHASES, STATUS_RANK, STATUSES, safe_name

PRIOR = "Prior Construction"
CLEARED = "Land Cleared"


def _int(col: Column) -> Column:
    return col.cast("int")


def _days(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)


def _has_status(status: str):
    return lambda x: x["status"] == status


def _add_phase_days(phase: str):
    return lambda acc, c: acc + F.when(c["phase"] == phase, c["days"]).otherwise(F.lit(0))


def runs(tl: Column) -> Column:
    """Maximal stretches of equal trimmed status, each with its first date and size."""
    n = F.size(tl)
    starts = F.filter(
        F.transform(tl, lambda x, i: x.withField("is_start", (i == 0) | (x["status"] != F.get(tl, i - 1)["status"]))),
        lambda x: x["is_start"])
    return let(starts, lambda found: F.transform(found, lambda r, j: F.struct(
        j.alias("run_no"), r["status"].alias("status"), r["obs_date"].alias("start_date"),
        (F.coalesce(F.get(found, j + 1)["pos"], n) - r["pos"]).alias("n_obs"))))


def change_count(tl: Column) -> Column:
    """Adjacent observation pairs whose trimmed statuses differ."""
    flags = F.transform(tl, lambda x, i: (i > 0) & (x["status"] != F.get(tl, i - 1)["status"]))
    return _int(F.size(F.filter(flags, lambda b: b)))


def days_if_change(tl: Column, n_slots: int = 5) -> list[Column]:
    """Days from observation k to k+1 when both exist and the status changed, else 0."""
    out = []
    for k in range(n_slots - 1):
        a, b = F.get(tl, k), F.get(tl, k + 1)
        value = F.when(b.isNotNull() & (a["status"] != b["status"]), _days(b["obs_date"], a["obs_date"]))
        out.append(_int(F.coalesce(value, F.lit(0))).alias(f"days_if_change_{k}_{k + 1}"))
    return out


def timeline_span(rs: Column) -> list[Column]:
    """Number of runs and days from the first run's start to the last run's start."""
    last = F.get(rs, F.size(rs) - 1)
    first = F.get(rs, 0)
    return [_int(F.size(rs)).alias("timeline_len"),
            _int(F.coalesce(_days(last["start_date"], first["start_date"]), F.lit(0))).alias("total_duration_days")]


def run_gaps(rs: Column, n_slots: int = 5) -> list[Column]:
    """Days between successive run starts, 0 where the run does not exist."""
    return [_int(F.coalesce(_days(F.get(rs, k)["start_date"], F.get(rs, k - 1)["start_date"]), F.lit(0)))
            .alias(f"delta_days_{k}") for k in range(1, n_slots)]


def days_to_status(tl: Column, statuses: list[str] = STATUSES) -> list[Column]:
    """Days from the first observation until each status is first seen; -1 when never."""
    first_date = F.get(tl, 0)["obs_date"]
    out = []
    for s in statuses:
        seen = F.get(F.filter(tl, _has_status(s)), 0)["obs_date"]
        out.append(_int(F.coalesce(_days(seen, first_date), F.lit(-1))).alias(f"days_to_{safe_name(s)}"))
    return out


def status_present(tl: Column, status: str = PRIOR) -> Column:
    """1 when some observation has exactly this trimmed status."""
    return _int(F.exists(tl, lambda x: x["status"] == status))


def status_precedes(rs: Column, first: str = PRIOR, second: str = CLEARED) -> Column:
    """1 when both statuses occur and the first one's first run comes earlier."""
    a = F.get(F.filter(rs, lambda r: r["status"] == first), 0)["run_no"]
    b = F.get(F.filter(rs, lambda r: r["status"] == second), 0)["run_no"]
    return _int(F.coalesce(a < b, F.lit(False)))


def phase_of(status: Column, phases: dict = PHASES) -> Column:
    """Phase name of a status, null for statuses without a phase."""
    return F.try_element_at(literal_map({s: p for p, members in phases.items() for s in members}), status)


def phase_days(rs: Column, phases: dict = PHASES) -> list[Column]:
    """Days to the next run start, credited to each run's phase; the last run adds nothing."""
    credits = F.transform(rs, lambda r, j: F.struct(
        phase_of(r["status"], phases).alias("phase"),
        F.coalesce(_days(F.get(rs, j + 1)["start_date"], r["start_date"]), F.lit(0)).alias("days")))
    out = []
    for p in phases:
        total = F.aggregate(credits, F.lit(0), _add_phase_days(p))
        out.append(_int(total).alias(f"phase_days_{p}"))
    return out


def transition_vector(rs: Column, statuses: list[str] = STATUSES) -> Column:
    """Counts of consecutive run pairs (A, B) of listed statuses, as one array indexed A * k + B."""
    k = len(statuses)
    listed = F.array(*[F.lit(x) for x in statuses])
    place = lambda r: F.array_position(listed, r["status"]) - 1

    def code(r: Column, j: Column) -> Column:
        before, now = place(F.get(rs, j - 1)), place(r)
        return F.when((before >= 0) & (now >= 0), before * k + now)

    return F.aggregate(F.filter(F.transform(rs, code), lambda c: c.isNotNull()), F.array_repeat(F.lit(0), k * k),
                       lambda counts, c: F.transform(counts, lambda n, i: F.when(i == c, n + 1).otherwise(n)))


def transition_counts(vector: Column, statuses: list[str] = STATUSES) -> list[Column]:
    """``tr_<A>_to_<B>`` columns from a transition vector; A to A is always 0."""
    k = len(statuses)
    return [_int(F.get(vector, i * k + j)).alias(f"tr_{safe_name(a)}_to_{safe_name(b)}")
            for i, a in enumerate(statuses) for j, b in enumerate(statuses)]


def status_rank(raw: Column, ranks: dict = STATUS_RANK) -> Column:
    """Progress rank of an untrimmed status; unlisted values rank 0."""
    return _int(F.coalesce(F.try_element_at(literal_map(ranks), raw), F.lit(0)))


def ranked(tl: Column) -> Column:
    """The timeline with each observation's rank added."""
    return F.transform(tl, lambda x: x.withField("rank", status_rank(x["status_raw"])))


def work_duration(rtl: Column) -> Column:
    """Date span of observations ranked 30 to below 90; 0 with fewer than two."""
    dates = F.transform(F.filter(rtl, lambda x: (x["rank"] >= 30) & (x["rank"] < 90)), lambda x: x["obs_date"])
    value = F.when(F.size(dates) >= 2, _days(F.array_max(dates), F.array_min(dates)))
    return _int(F.coalesce(value, F.lit(0))).alias("work_duration_days")


def rank_progression(rtl: Column) -> list[Column]:
    """Highest rank, and last rank minus first rank."""
    ranks = F.transform(rtl, lambda x: x["rank"])
    delta = F.get(ranks, F.size(ranks) - 1) - F.get(ranks, 0)
    return [_int(F.coalesce(F.array_max(ranks), F.lit(0))).alias("status_rank_max"),
            _int(F.coalesce(delta, F.lit(0))).alias("status_progression_delta")]


def distinct_status_count(tl: Column) -> Column:
    """Number of distinct untrimmed statuses."""
    return _int(F.size(F.array_distinct(F.transform(tl, lambda x: x["status_raw"])))).alias("unique_status_count")


def mean_observation_gap(tl: Column) -> Column:
    """Date span divided by the number of gaps; 0 with fewer than two observations."""
    n = F.size(tl)
    span = _days(F.get(tl, n - 1)["obs_date"], F.get(tl, 0)["obs_date"])
    return F.when(n >= 2, span.cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0)) \
        .alias("avg_days_between_status")


def with_sequence_columns(df, tl: str = "tl"):
    """Add ``runs`` and the transition vector ``tr`` once per row, for the blocks below."""
    return df.withColumn("runs", runs(F.col(tl))).withColumn("tr", transition_vector(F.col("runs")))


def sequence_block(tl: Column, n_slots: int = 5, rs: Column | None = None, tr: Column | None = None) -> list[Column]:
    """All run and duration features of the timeline, in feature-table order.

    Pass the materialised ``runs`` and ``tr`` columns of
    ``with_sequence_columns`` to avoid rebuilding them per column.
    """
    rs = runs(tl) if rs is None else rs
    tr = transition_vector(rs) if tr is None else tr
    span = timeline_span(rs)
    return (span + days_to_status(tl) + run_gaps(rs, n_slots) + phase_days(rs)
            + [status_present(tl).alias("prior_construction_present"),
               status_precedes(rs).alias("prior_construction_before_cleared"),
               change_count(tl).alias("change_status_frequency")]
            + days_if_change(tl, n_slots) + transition_counts(tr))


def progress_block(tl: Column) -> list[Column]:
    """Rank-based progress features and the mean observation gap."""
    rtl = ranked(tl)
    return [work_duration(rtl), *rank_progression(rtl), distinct_status_count(tl), mean_observation_gap(tl)]
