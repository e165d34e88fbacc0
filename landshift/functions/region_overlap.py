"""Area that several polygon regions have in common, holes left out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from landshift.functions.geometry_kernels import batches, contacts, contacts_within

_BLOCK_CELLS = 2_000_000  # strips times segments looked at in one step


def _edges(x, y, sizes, holes) -> np.ndarray:
    """Edges of closed rings from left to right, without upright ones: x0, y0, x1, y1, and +1 (the region lies above) or -1."""
    found, start = [], 0
    for size, hole in zip(sizes, holes):
        rx, ry = x[start:start + size], y[start:start + size]
        start += size
        turn = np.sum((rx[:-1] - rx[0]) * (ry[1:] - ry[0]) - (rx[1:] - rx[0]) * (ry[:-1] - ry[0]))
        begins = np.sign(rx[1:] - rx[:-1]) * np.sign(turn) * (-1 if hole else 1)
        right = rx[1:] > rx[:-1]
        a, b = np.stack([rx[:-1], ry[:-1]]), np.stack([rx[1:], ry[1:]])
        found.append(np.vstack([np.where(right, a, b), np.where(right, b, a), begins]))
    edges = np.concatenate(found, axis=1)
    return edges[:, edges[0] < edges[2]]


def common_area(regions: list[tuple]) -> float:
    """Area inside every region; a region is (x, y, ring sizes, hole flags) of closed rings that do not cross themselves.

    The plane is cut into upright strips at every vertex and crossing. In a
    strip the common part's height changes evenly, so its area is the
    height at the middle times the width.
    """
    x0, y0 = regions[0][0][0], regions[0][1][0]  # near the origin, products keep their precision
    parts = [_edges(np.asarray(x, float) - x0, np.asarray(y, float) - y0, sizes, holes) for x, y, sizes, holes in regions]
    if any(p.shape[1] == 0 for p in parts):
        return 0.0
    left, right = max(p[0].min() for p in parts), min(p[2].max() for p in parts)
    ax, ay, bx, by, begins = np.concatenate(parts, axis=1)
    region = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    near = (bx > left) & (ax < right)
    ax, ay, bx, by, begins, region = (v[near] for v in (ax, ay, bx, by, begins, region))
    if right <= left or not len(ax):
        return 0.0
    met = [block[2] for block in contacts(ax, ay, bx, by, 1e-12 * max(np.ptp(ax), np.ptp(ay), right - left))]
    cuts = np.unique(np.clip(np.concatenate([ax, bx, *met]), left, right))
    middle, width = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    area, step = 0.0, max(1, _BLOCK_CELLS // len(ax))
    for start in range(0, len(middle), step):
        m, w = middle[start:start + step], width[start:start + step]
        strip, edge = np.nonzero((ax <= m[:, None]) & (bx > m[:, None]))
        height = ay[edge] + (m[strip] - ax[edge]) * (by[edge] - ay[edge]) / (bx[edge] - ax[edge])
        order = np.lexsort((height, strip))
        strip, edge, height = strip[order], edge[order], height[order]
        inside = np.ones(len(edge), bool)
        for r in range(len(parts)):  # each strip's edges of a region cancel out, so one running sum serves all strips
            inside &= np.cumsum(np.where(region[edge] == r, begins[edge], 0)) > 0
        area += float(np.sum((np.diff(height) * w[strip[:-1]])[inside[:-1]]))
    return area


def small_common_areas(sides: list[list[tuple]]) -> np.ndarray:
    """``common_area`` of many small cases at once; ``sides`` has the first region of every case, then every second one."""
    cases, n = len(sides[0]), len(sides)
    regions = [r for case in zip(*sides) for r in case]
    x, y = (np.concatenate([np.asarray(r[axis], float) for r in regions]) for axis in (0, 1))
    sizes, holes = (np.concatenate([np.asarray(r[axis], kind) for r in regions]) for axis, kind in ((2, int), (3, bool)))
    region = np.repeat(np.arange(cases * n), [len(r[2]) for r in regions])  # of every ring
    points = np.array([len(r[0]) for r in regions])
    origin = np.repeat((np.cumsum(points) - points)[::n], points.reshape(-1, n).sum(axis=1))
    x, y = x - x[origin], y - y[origin]

    ring, start = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    a = np.flatnonzero(ring[:-1] == ring[1:])
    ring, first = ring[a], start[ring[a]]
    turn = np.bincount(ring, (x[a] - x[first]) * (y[a + 1] - y[first]) - (x[a + 1] - x[first]) * (y[a] - y[first]), len(sizes))
    begins = np.sign(x[a + 1] - x[a]) * (np.sign(turn) * np.where(holes, -1, 1))[ring]
    low, high = np.where(x[a + 1] > x[a], a, a + 1), np.where(x[a + 1] > x[a], a + 1, a)
    kept = x[low] < x[high]
    low, high, begins, region = low[kept], high[kept], begins[kept], region[ring[kept]]

    def ends(values: np.ndarray, groups: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        least, most = np.full(count, np.inf), np.full(count, -np.inf)
        np.minimum.at(least, groups, values)
        np.maximum.at(most, groups, values)
        return least, most

    left = ends(x[low], region, cases * n)[0].reshape(-1, n).max(axis=1)
    right = ends(x[high], region, cases * n)[1].reshape(-1, n).min(axis=1)
    near = (x[high] > left[region // n]) & (x[low] < right[region // n]) & (left < right)[region // n]
    ax, ay, bx, by, begins, region = x[low[near]], y[low[near]], x[high[near]], y[high[near]], begins[near], region[near]
    if not len(ax):
        return np.zeros(cases)
    case = region // n
    spans = [np.subtract(*ends(v, case, cases)[::-1]) for v in (ax, ay)]
    extent = np.where(left < right, np.maximum(np.maximum(*spans), right - left), 0)
    i, _, met, *_ = contacts_within(ax, ay, bx, by, np.bincount(case, minlength=cases), 1e-12 * extent)

    owner = np.concatenate([case, case, case[i]])
    cuts = np.clip(np.concatenate([ax, bx, met]), left[owner], right[owner])
    order = np.lexsort((cuts, owner))
    owner, cuts = owner[order], cuts[order]
    new = np.append(True, (np.diff(owner) > 0) | (np.diff(cuts) > 0))
    place = np.empty(len(order), int)
    place[order] = np.cumsum(new) - 1
    owner, cuts = owner[new], cuts[new]
    # An edge spans the strips between the cuts at its ends.
    begin, many = place[:len(ax)], place[len(ax):2 * len(ax)] - place[:len(ax)]
    edge = np.repeat(np.arange(len(ax)), many)
    strip = np.arange(len(edge)) - np.repeat(np.cumsum(many) - many - begin, many)
    middle = (cuts[strip] + cuts[strip + 1]) / 2
    height = ay[edge] + (middle - ax[edge]) * (by[edge] - ay[edge]) / (bx[edge] - ax[edge])
    order = np.lexsort((height, strip))
    strip, edge, height = strip[order], edge[order], height[order]
    inside = np.ones(len(edge), bool)
    for r in range(n):
        inside &= np.cumsum(np.where(region[edge] % n == r, begins[edge], 0)) > 0
    at = np.flatnonzero(inside[:-1])
    return np.bincount(owner[strip[at]], (height[at + 1] - height[at]) * (cuts[strip[at] + 1] - cuts[strip[at]]), cases)


def common_areas(*sides: list[tuple]) -> np.ndarray:
    """The area inside the first regions, the second regions and so on, case by case."""
    found = np.zeros(len(sides[0]))
    points = np.array([[len(r[0]) for r in side] for side in sides], int)
    full = np.flatnonzero(points.min(axis=0)) if len(found) else []
    for at in batches(points.sum(axis=0)[full]):
        at = full[at]
        chosen = [[side[k] for k in at] for side in sides]
        found[at] = small_common_areas(chosen) if len(at) > 1 else common_area([side[0] for side in chosen])
    return found


@pandas_udf(DoubleType())
def _enclosed_area(x: pd.Series, y: pd.Series, sizes: pd.Series, holes: pd.Series) -> pd.Series:
    """Area each region encloses."""
    return pd.Series(common_areas(list(zip(x, y, sizes, holes))), dtype=float)


@pandas_udf(DoubleType())
def _shared_area(ax: pd.Series, ay: pd.Series, a_sizes: pd.Series, a_holes: pd.Series,
                bx: pd.Series, by: pd.Series, b_sizes: pd.Series, b_holes: pd.Series) -> pd.Series:
    """Area that two regions have in common."""
    return pd.Series(common_areas(list(zip(ax, ay, a_sizes, a_holes)), list(zip(bx, by, b_sizes, b_holes))), dtype=float)


# Marked non-deterministic, which they are not, so that the optimizer computes each once and filters afterwards.
enclosed_area = _enclosed_area.asNondeterministic()
shared_area = _shared_area.asNondeterministic()
