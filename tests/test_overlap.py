"""Common ground of test and training areas on shapes with known areas."""

from __future__ import annotations

import numpy as np
import pytest

from landshift.functions import geometry_kernels, region_overlap
from landshift.functions.region_overlap import common_area, common_areas
from landshift.plans.overlap_jobs import overlaps, regions
from tests.helpers import area, ring, table


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


def found(spark, tmp_path, test, train):
    rows = [area(i, dataset="test", geometry=g) for i, g in enumerate(test)]
    rows += [area(1000 + i, dataset="train", geometry=g) for i, g in enumerate(train)]
    regions(table(spark, rows)).write.parquet(str(tmp_path / "regions"))
    got = overlaps(spark.read.parquet(str(tmp_path / "regions"))).collect()
    assert len({r[:2] for r in got}) == len(got)
    return {(r.test_area_id, r.train_area_id - 1000): (r.test_share, r.train_share) for r in got}


def test_shapes(spark, tmp_path):
    holed = [[box(20, 0, 30, 10), box(22, 2, 28, 8)]]
    clockwise = [[ring((50, 0), (50, 1), (51, 1), (51, 0), (50, 0))]]
    bow_tie = [[ring((60, 0), (62, 2), (62, 0), (60, 2))]]
    test = [[[box(0, 0, 2, 2)]], [[box(23, 3, 27, 7)]], clockwise, [[box(60, 0, 62, 2)]], None, [[ring((1, 1), (1, 1), (1, 1))]]]
    train = [[[box(1, 0, 5, 4)]], holed, [[box(50, 0, 51, 1)]], bow_tie, [[box(2, 0, 3, 0.5)]], [[box(20, -5, 25, 5)]]]
    want = {(0, 0): (0.5, 0.125), (2, 2): (1, 1), (3, 3): (0.5, 1), (1, 5): (0.25, 0.08), }
    got = found(spark, tmp_path, test, train)
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_boxes_of_all_sizes_equal_direct_computation(spark, tmp_path):
    draw = np.random.default_rng(3)
    size = 10.0 ** draw.uniform(-5, 2, (120, 2))
    low = draw.choice([0.0, 1.0, -3.0], (120, 2)) + draw.normal(size=(120, 2)) * size
    boxes = np.hstack([low, low + size])
    test, train = boxes[:60], boxes[60:]
    want = {}
    for i, a in enumerate(test):
        for j, b in enumerate(train):
            common = np.prod(np.maximum(0, np.minimum(a[2:], b[2:]) - np.maximum(a[:2], b[:2])))
            if common > 1e-6 * np.prod(a[2:] - a[:2]):
                want[i, j] = (common / np.prod(a[2:] - a[:2]), common / np.prod(b[2:] - b[:2]))
    got = found(spark, tmp_path, [[[box(*b)]] for b in test], [[[box(*b)]] for b in train])
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in want)


def test_turned_shapes_by_sampling():
    draw = np.random.default_rng(9)
    turn = np.linspace(0, 2 * np.pi, 41)

    def star(cx, cy):
        r = draw.uniform(0.4, 1.0, 41)
        r[-1] = r[0]
        return cx + r * np.cos(turn), cy + r * np.sin(turn)

    def inside(shape, px, py):
        x, y = shape
        crossed = [((y[i] > py) != (y[i + 1] > py)) & (px < x[i] + (py - y[i]) * (x[i + 1] - x[i]) / (y[i + 1] - y[i]))
                   for i in range(40)]
        return np.sum(crossed, axis=0) % 2 == 1

    a, b = star(0, 0), star(0.5, 0.3)
    px, py = draw.uniform(-1, 1, (2, 400_000))
    share = np.mean(inside(a, px, py) & inside(b, px, py)) * 4
    assert common_area([(*a, [41], [False]), (*b, [41], [False])]) == pytest.approx(share, abs=0.01)
    assert common_area([(*a, [41], [False])] * 2) == pytest.approx(common_area([(*a, [41], [False])]), rel=1e-12)


def test_small_shapes_are_measured_many_at_once(monkeypatch):
    draw = np.random.default_rng(6)

    def region(corners):
        turn, r = np.linspace(0, 2 * np.pi, corners + 1), draw.uniform(0.4, 1.0, corners + 1)
        r[-1] = r[0]
        x, y = r * np.cos(turn), r * np.sin(turn)
        at = draw.uniform(-1, 1, (2, 1)) + 50
        return *(np.stack([np.append(x, x / 4), np.append(y, y / 4)]) + at), np.array([corners + 1] * 2), np.array([False, True])

    a, b = ([region(n) for n in draw.integers(3, 30, 200)] for _ in "ab")
    nothing = (np.array([]), np.array([]), np.array([], int), np.array([], bool))
    flat = (np.array([50.0, 50, 50]), np.array([50.0, 51, 50]), np.array([3]), np.array([False]))
    a, b = [*a, nothing, flat, a[0]], [*b, b[0], b[0], a[0]]
    want = [common_area([r, s]) if len(r[0]) else 0.0 for r, s in zip(a, b)], [common_area([s]) for s in b]
    monkeypatch.setattr(region_overlap, "common_area", None)  # small shapes need no call of their own
    assert common_areas(a, b) == pytest.approx(want[0], rel=1e-9, abs=1e-15)
    assert common_areas(b) == pytest.approx(want[1], rel=1e-12) and len(common_areas([])) == 0


def test_only_rings_that_may_meet_themselves_are_looked_at_closely():
    draw = np.random.default_rng(7)
    rings = [np.append(v := draw.integers(0, 9, (n, 2)), v[:1], axis=0).T.astype(float) for n in draw.integers(1, 7, 600)]
    turn = np.linspace(0, 2 * np.pi, 9)
    rings += [np.stack([np.cos(turn), np.sin(turn)])] * 5
    rings[-1][:, -1] = rings[-1][:, 0]
    found = geometry_kernels.may_meet_itself(rings)
    assert 0 < found.sum() < 500 and not found[-5:].any()
    assert not any(geometry_kernels.enclosed_pieces(*r) for r, f in zip(rings, found) if not f)
