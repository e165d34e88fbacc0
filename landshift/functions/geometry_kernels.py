"""Vectorised per-area geometry kernels, run as Arrow-batched pandas UDFs.

Two steps cost more than linear time in an area's vertex count: finding where
a ring meets itself and the convex hull with its minimum enclosing rectangle. Spark's interpreted array lambdas spend
microseconds per pair there, so these two kernels run on NumPy inside
the tasks; Spark still partitions the rows and everything else stays in
native expressions. Inputs are flat coordinate arrays, never structs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StructField, StructType

# Segment pairs tested per NumPy block, to bound memory on long rings.
_BLOCK_PAIRS = 2_000_000

# Distances below this share of a shape's extent count as contact.
_TOLERANCE = 1e-12

# Up to so many hull vertices, looking at every one from every edge is faster than finding the farthest by angle.
_FEW_VERTICES = 64

PIECE_TYPE = ArrayType(StructType([
    StructField("ring", IntegerType()), StructField("inner", BooleanType()),
    StructField("pts", ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])))]))
HULL_TYPE = StructType([StructField(n, DoubleType()) for n in ("convex_area", "length", "width")])


def close_pairs(x0: np.ndarray, x1: np.ndarray, y0: np.ndarray, y1: np.ndarray) -> Iterator[tuple]:
    """Pairs i < j of boxes that overlap, found along the x axis in blocks of bounded size."""
    order = np.argsort(x0, kind="stable")
    later = np.searchsorted(x0[order], x1[order], side="right") - np.arange(len(order)) - 1
    ends, start = np.cumsum(later), 0
    while start < len(order):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + _BLOCK_PAIRS, side="right")))
        many = later[start:stop]
        first = np.repeat(np.arange(start, stop), many)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(many) - many, many)
        a, b = order[first], order[second]
        near = (y0[a] <= y1[b]) & (y0[b] <= y1[a])
        yield np.minimum(a, b)[near], np.maximum(a, b)[near]
        start = stop


def pairs_within(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j of items that lie in the same group, for consecutive groups of these sizes."""
    item = np.arange(int(np.sum(sizes)))
    later = np.repeat(np.cumsum(sizes), sizes) - item - 1
    first = np.repeat(item, later)
    return first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(later) - later, later)


def batches(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of shapes to look at together, so that pairs of their vertices stay within a block; large shapes come alone."""
    pairs = np.asarray(sizes, np.int64) ** 2
    small = np.flatnonzero(pairs * 4 <= _BLOCK_PAIRS)
    blocks = np.cumsum(pairs[small]) // _BLOCK_PAIRS
    yield from np.split(small, np.flatnonzero(np.diff(blocks)) + 1) if len(small) else []
    yield from np.flatnonzero(pairs * 4 > _BLOCK_PAIRS)[:, None]


def contacts(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, tol: float) -> Iterator[tuple]:
    """Where segments a-b meet: blocks of (i, j, x, y, crossing), i < j.

    A crossing passes through the inside of both segments. Otherwise an end
    of one lies on the other, within ``tol``; segments that share a stretch
    meet at both ends of it.
    """
    for i, j in close_pairs(np.minimum(ax, bx), np.maximum(ax, bx), np.minimum(ay, by), np.maximum(ay, by)):
        yield meetings(ax, ay, bx, by, i, j, np.full(len(i), tol))


def contacts_within(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, sizes: np.ndarray, tol: np.ndarray) -> tuple:
    """The same for many small groups of segments at once, each with its own ``tol``; segments of two groups never meet."""
    i, j = pairs_within(sizes)
    near = ((np.minimum(ax, bx)[i] <= np.maximum(ax, bx)[j]) & (np.minimum(ax, bx)[j] <= np.maximum(ax, bx)[i])
            & (np.minimum(ay, by)[i] <= np.maximum(ay, by)[j]) & (np.minimum(ay, by)[j] <= np.maximum(ay, by)[i]))
    i, j = i[near], j[near]
    return meetings(ax, ay, bx, by, i, j, np.repeat(tol, sizes)[i])


def meetings(ax: np.ndarray, ay: np.ndarray, bx: np.ndarray, by: np.ndarray, i: np.ndarray, j: np.ndarray, tol: np.ndarray) -> tuple:
    """Contacts of the segment pairs i, j, each within its own ``tol``."""
    length = np.hypot(bx - ax, by - ay)

    def side(k, px, py):
        return ((bx[k] - ax[k]) * (py - ay[k]) - (by[k] - ay[k]) * (px - ax[k])) / length[k]

    def between(k, px, py):
        along = ((bx[k] - ax[k]) * (px - ax[k]) + (by[k] - ay[k]) * (py - ay[k])) / length[k]
        return (along >= -tol) & (along <= length[k] + tol)

    found = []
    ends = [(j, ax[i], ay[i]), (j, bx[i], by[i]), (i, ax[j], ay[j]), (i, bx[j], by[j])]
    off = [side(*end) for end in ends]
    for end, d in zip(ends, off):
        on = (np.abs(d) <= tol) & between(*end)
        found.append((i[on], j[on], end[1][on], end[2][on], np.zeros(on.sum(), bool)))
    cross = (np.min(np.abs(off), axis=0, initial=np.inf) > tol) & (off[0] * off[1] < 0) & (off[2] * off[3] < 0)
    i, j, t = i[cross], j[cross], (off[0] / np.where(cross, off[0] - off[1], 1.0))[cross]
    found.append((i, j, ax[i] + t * (bx[i] - ax[i]), ay[i] + t * (by[i] - ay[i]), np.ones(len(i), bool)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _distinct(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vertices of a closed ring without the closing one, and how often each stands in a row."""
    px, py = x[:-1], y[:-1]
    new = np.ones(len(px), dtype=bool)
    new[1:] = (px[1:] != px[:-1]) | (py[1:] != py[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(px)))
    if len(at) > 1 and px[at[-1]] == px[0] and py[at[-1]] == py[0]:
        times[0] += times[-1]
        at, times = at[:-1], times[:-1]
    return px[at], py[at], times


def _area(x: np.ndarray, y: np.ndarray) -> float:
    """Signed shoelace area of an unclosed ring near the origin; positive when counter-clockwise."""
    return float(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)) / 2.0


def _within(a: tuple, b: tuple, tol: float) -> bool:
    """Whether unclosed ring a lies inside ring b, for rings that do not cross."""
    (ax, ay), (bx, by) = a, b
    if ax.min() < bx.min() - tol or ax.max() > bx.max() + tol or ay.min() < by.min() - tol or ay.max() > by.max() + tol:
        return False
    ex, ey = np.roll(bx, -1) - bx, np.roll(by, -1) - by
    length = np.hypot(ex, ey)
    for px, py in zip(np.append(ax, (ax + np.roll(ax, -1)) / 2), np.append(ay, (ay + np.roll(ay, -1)) / 2)):
        along = np.clip((ex * (px - bx) + ey * (py - by)) / length**2, 0, 1)
        if np.hypot(bx + along * ex - px, by + along * ey - py).min() > tol:  # a point off the other ring decides
            above, below = by > py, by + ey > py
            right = px < ex * (py - by) / np.where(ey != 0, ey, 1.0) + bx
            return bool(np.count_nonzero((above != below) & right) % 2)
    return False


def enclosed_pieces(x: np.ndarray, y: np.ndarray) -> list[tuple[bool, np.ndarray, np.ndarray]]:
    """What a closed ring that crosses itself encloses: (inner, x, y) of closed rings that do not cross.

    The ring is cut where it meets itself and joined again without
    crossing. Of the resulting loops, those count that border the area the
    ring winds around, so a loop curled up inside the area is no piece of its
    own; ``inner`` ones surround a gap. Empty when the ring crosses nowhere.
    """
    px, py, times = _distinct(x, y)
    n = len(px)
    if n < 4:
        return []
    tol = max(np.ptp(px), np.ptp(py)) * _TOLERANCE
    cuts, crossed = {}, False
    for i, j, cx, cy, crossing in contacts(px, py, np.roll(px, -1), np.roll(py, -1), tol):
        crossed |= bool(crossing.any())
        apart = (j - i > 1) & (j - i < n - 1)
        for k in (i, j):
            for s, u, v in zip(k[apart].tolist(), cx[apart].tolist(), cy[apart].tolist()):
                cuts.setdefault(s, set()).add((u, v))
    if not cuts:
        return []
    walk, repeats = [], []
    for k, start in enumerate(zip(px.tolist(), py.tolist())):
        ends = {start, (px[(k + 1) % n], py[(k + 1) % n])}
        inserted = sorted(cuts.get(k, set()) - ends, key=lambda p: np.hypot(p[0] - start[0], p[1] - start[1]))
        walk += [start, *inserted]
        repeats += [int(times[k]), *[1] * len(inserted)]
    after = np.roll(np.arange(len(walk)), -1)
    visits = {}
    for position, point in enumerate(walk):
        visits.setdefault(point, []).append(position)
    for at in visits.values():
        after[at] = np.roll(after[at], -1)
    loops, seen = [], np.zeros(len(walk), bool)
    for start in range(len(walk)):
        loop = []
        while not seen[start]:
            seen[start] = True
            loop.append(start)
            start = after[start]
        if len(loop) > 2:
            lx, ly = np.array([walk[k] for k in loop]).T
            if abs(area := _area(lx, ly)) > tol * tol:
                loops.append((np.sign(area), lx, ly, [repeats[k] for k in loop]))
    outside = [sum(other[0] for other in loops if other is not loop and _within(loop[1:3], other[1:3], tol))
               for loop in loops]
    winds = {w for out, loop in zip(outside, loops) for w in (out, out + loop[0])}
    if not crossed and len(winds) <= 2:  # the ring only touches itself
        return []
    return [(out != 0, *(np.append(v := np.repeat(c, many), v[0]) for c in (lx, ly)))
            for out, (sign, lx, ly, many) in zip(outside, loops) if out == 0 or out + sign == 0]


def _rings(x, y, sizes) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rings from flat coordinates and ring sizes."""
    ends = np.cumsum(np.asarray(sizes, dtype=int))[:-1]
    return list(zip(np.split(np.asarray(x, dtype=float), ends), np.split(np.asarray(y, dtype=float), ends)))


def may_meet_itself(rings: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """False for closed rings that surely meet themselves nowhere, looking at many small ones at once."""
    found = np.ones(len(rings), bool)
    for at in batches(np.array([len(x) for x, _ in rings], int)):
        if len(at) == 1:
            continue  # as fast to look at closely
        sizes = np.array([len(rings[k][0]) for k in at])
        x, y = (np.concatenate([rings[k][axis] for k in at]) for axis in (0, 1))
        start = np.cumsum(sizes) - sizes
        x, y = x - np.repeat(x[start], sizes), y - np.repeat(y[start], sizes)
        inner = np.ones(len(x), bool)
        inner[start + sizes - 1] = False  # no segment starts at a closing vertex
        ax, ay, bx, by = x[inner], y[inner], np.roll(x, -1)[inner], np.roll(y, -1)[inner]
        extent = np.maximum(*(np.maximum.reduceat(v, start) - np.minimum.reduceat(v, start) for v in (x, y)))
        ring = np.repeat(np.arange(len(at)), sizes - 1)
        still = np.bincount(ring[(ax == bx) & (ay == by)], minlength=len(at)) > 0  # repeated vertices
        kept = ~still[ring]
        ring, sizes = ring[kept], np.where(still, 0, sizes - 1)
        i, j, *_ = contacts_within(ax[kept], ay[kept], bx[kept], by[kept], sizes, extent * _TOLERANCE)
        apart = (j - i > 1) & (j - i < sizes[ring[i]] - 1)
        found[at] = still | (np.bincount(ring[i[apart]], minlength=len(at)) > 0)
    return found


@pandas_udf(PIECE_TYPE)
def _crossed_rings(xs: pd.Series, ys: pd.Series, sizes: pd.Series) -> pd.Series:
    """Per area: the pieces of every closed ring that crosses itself; rings given as flat coordinates and sizes."""
    result = [[] for _ in xs]
    rings = [(area, number, ring) for area, (x, y, size) in enumerate(zip(xs, ys, sizes)) if size is not None and len(size)
             for number, ring in enumerate(_rings(x, y, size))]
    for k in np.flatnonzero(may_meet_itself([ring for *_, ring in rings])):
        area, number, (rx, ry) = rings[k]
        # Shift to the ring's first vertex so the products keep their precision.
        for inner, lx, ly in enclosed_pieces(rx - rx[0], ry - ry[0]):
            result[area].append({"ring": number, "inner": inner,
                                 "pts": [{"x": u, "y": v} for u, v in zip((lx + rx[0]).tolist(), (ly + ry[0]).tolist())]})
    return pd.Series(result)


def convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Counter-clockwise hull vertices (monotone chain); collinear points dropped."""
    pts = sorted(set(zip(x.tolist(), y.tolist())))  # plain numbers: the chain looks at one vertex at a time
    if len(pts) < 3:
        return np.array(pts, dtype=float).reshape(-1, 2)

    def chain(points):
        stack = []
        for p in points:
            while len(stack) >= 2:
                o, a = stack[-2], stack[-1]
                if (a[0] - o[0]) * (p[1] - o[1]) - (a[1] - o[1]) * (p[0] - o[0]) > 0:
                    break
                stack.pop()
            stack.append(p)
        return stack

    lower, upper = chain(pts), chain(pts[::-1])
    return np.array(lower[:-1] + upper[:-1])


def hull_area(h: np.ndarray) -> float:
    """Shoelace area of an unclosed polygon."""
    if len(h) < 3:
        return 0.0
    x, y = h[:, 0], h[:, 1]
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)) / 2.0)


def min_rectangle(h: np.ndarray) -> tuple[float, float]:
    """(long, short) side of the least-area enclosing rectangle; an edge of the hull lies on it.

    Ties go to the lowest edge index. (0, 0) when the hull has no area.
    """
    if len(h) < 3 or hull_area(h) <= 0:
        return 0.0, 0.0
    e = np.roll(h, -1, axis=0) - h
    u = e / np.hypot(e[:, 0], e[:, 1])[:, None]
    if len(h) <= _FEW_VERTICES:
        rx, ry = h[:, 0] - h[:, :1], h[:, 1] - h[:, 1:]
        along, across = rx * u[:, :1] + ry * u[:, 1:], ry * u[:, :1] - rx * u[:, 1:]
        return _least(*(r.max(axis=1) + (-r).max(axis=1) for r in (along, across)))
    # Edges turn one way around the hull, so the farthest vertex in a direction is found by its angle.
    turn = np.arctan2(e[:, 1], e[:, 0])
    turn = turn[0] + np.concatenate([[0], np.cumsum(np.diff(turn) % (2 * np.pi))])
    around = np.concatenate([turn, turn + 2 * np.pi])

    def farthest(quarters: int, size) -> np.ndarray:
        """Reach of the hull from each edge's start, that many quarter turns on; neighbours make up for rounded angles."""
        at = np.searchsorted(around, turn + quarters * np.pi / 2) % len(h)
        return np.max([size(h[(at + step) % len(h)] - h) for step in (-1, 0, 1)], axis=0)

    along = lambda r: r[:, 0] * u[:, 0] + r[:, 1] * u[:, 1]
    across = lambda r: r[:, 1] * u[:, 0] - r[:, 0] * u[:, 1]
    w = farthest(1, along) + farthest(3, lambda r: -along(r))
    d = farthest(2, across) + farthest(4, lambda r: -across(r))
    return _least(w, d)


def _least(w: np.ndarray, d: np.ndarray) -> tuple[float, float]:
    """(long, short) side of the first of the smallest rectangles."""
    k = int(np.argmin(w * d))
    return float(max(w[k], d[k])), float(min(w[k], d[k]))


@pandas_udf(HULL_TYPE)
def _hull_measures(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    """Per area: convex hull area and the minimum rectangle's sides, from flat coordinates."""
    area, length, width = [], [], []
    for x, y in zip(xs, ys):
        if x is None or len(x) == 0:
            area.append(None), length.append(None), width.append(None)
            continue
        x, y = np.asarray(x, dtype=float), np.asarray(y, dtype=float)
        h = convex_hull(x - x[0], y - y[0])
        a = hull_area(h)
        ln, wd = min_rectangle(h)
        area.append(a), length.append(ln), width.append(wd)
    return pd.DataFrame({"convex_area": area, "length": length, "width": width})


# Marked non-deterministic only so the optimizer keeps each kernel call in
# its own projection instead of inlining it into several consumers; the
# results are deterministic.
crossed_rings = _crossed_rings.asNondeterministic()
hull_measures = _hull_measures.asNondeterministic()


def _separate_holes(touching: dict[tuple, set], parts: np.ndarray) -> bool:
    """Whether touching rings leave the inside of each part in one piece: no chain of contacts closes."""
    home = {}

    def root(node):
        while (up := home.get(node, node)) != node:
            node = up
        return node

    for ring, point in {(r, (parts[r], p)) for pair, points in touching.items() if parts[pair[0]] == parts[pair[1]]
                        for p in points for r in pair}:
        a, b = root(ring), root(point)
        if a == b:
            return False
        home[a] = b
    return True


def polygon_is_valid(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, parts: np.ndarray,
                     holes: np.ndarray) -> bool:
    """Simple-features validity of closed rings (flat coordinates, ring sizes, part and hole per ring)."""
    if min(sizes, default=0) < 4:
        return False
    x, y = x - x[0], y - y[0]
    tol = max(float(np.ptp(x)), float(np.ptp(y))) * _TOLERANCE
    rings = [_distinct(*ring)[:2] for ring in _rings(x, y, sizes)]
    if any(len(rx) < 3 or _area(rx - rx[0], ry - ry[0]) == 0 for rx, ry in rings):
        return False
    many = np.array([len(rx) for rx, _ in rings])
    ring, place = np.repeat(np.arange(len(rings)), many), np.concatenate([np.arange(m) for m in many])
    ax, ay = (np.concatenate(c) for c in zip(*rings))
    bx, by = (np.concatenate([np.roll(v, -1) for v in c]) for c in zip(*rings))
    touching, shared = {}, {}
    for i, j, px, py, crossing in contacts(ax, ay, bx, by, tol):
        same = ring[i] == ring[j]
        follows, wraps = same & (place[j] == place[i] + 1), same & (place[i] == 0) & (place[j] == many[ring[i]] - 1)
        joint = (follows & (np.hypot(px - bx[i], py - by[i]) <= tol)) | (
            wraps & (np.hypot(px - ax[i], py - ay[i]) <= tol))
        if np.any(crossing | (same & ~joint)):
            return False
        for a, b, u, v in zip(*(c[~same].tolist() for c in (i, j, px, py))):
            point = (round(u / (1000 * tol)), round(v / (1000 * tol)))
            shared.setdefault((a, b), set()).add(point)
            touching.setdefault((int(ring[a]), int(ring[b])), set()).add(point)
    if any(len(points) > 1 for points in shared.values()) or not _separate_holes(touching, parts):
        return False
    outer = {parts[k]: k for k in range(len(rings)) if not holes[k]}
    inner = {part: [k for k in range(len(rings)) if holes[k] and parts[k] == part] for part in set(parts.tolist())}
    for part, own in inner.items():
        if part not in outer or any(not _within(rings[h], rings[outer[part]], tol) for h in own):
            return False
        if any(_within(rings[h], rings[k], tol) for h in own for k in own if h != k):
            return False
    return not any(_within(rings[a], rings[b], tol) and not any(_within(rings[a], rings[h], tol) for h in inner[part])
                   for a in outer.values() for part, b in outer.items() if a != b)


@pandas_udf(ArrayType(IntegerType()))
def _surrounding(xs: pd.Series, ys: pd.Series, sizes: pd.Series, parts: pd.Series, holes: pd.Series) -> pd.Series:
    """Per area and ring: for a hole, the exterior ring of its part that it lies in (-1: none); else the ring itself."""
    result = []
    for x, y, size, part, hole in zip(xs, ys, sizes, parts, holes):
        if size is None or not len(size):
            result.append([])
            continue
        rings = [_distinct(*ring)[:2] for ring in _rings(np.asarray(x) - x[0], np.asarray(y) - y[0], size)]
        tol = max(float(np.ptp(x)), float(np.ptp(y))) * _TOLERANCE
        result.append([next((k for k in range(len(rings)) if not hole[k] and part[k] == part[r] and len(rings[k][0]) > 2
                             and _within(rings[r], rings[k], tol)), -1) if hole[r] else r for r in range(len(rings))])
    return pd.Series(result)


surrounding = _surrounding.asNondeterministic()


@pandas_udf(BooleanType())
def _validity(xs: pd.Series, ys: pd.Series, sizes: pd.Series, parts: pd.Series, holes: pd.Series) -> pd.Series:
    """Per area: whether the closed rings form a valid polygon or multipolygon."""
    out = []
    for x, y, s, p, h in zip(xs, ys, sizes, parts, holes):
        out.append(bool(polygon_is_valid(np.asarray(x, float), np.asarray(y, float), np.asarray(s, int),
                                         np.asarray(p, int), np.asarray(h, bool))))
    return pd.Series(out)


validity = _validity.asNondeterministic()
