"""The minimum rectangle against one that tries every vertex for every edge, and on a very large hull."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from landshift.functions import geometry_kernels
from landshift.functions.geometry_kernels import convex_hull, min_rectangle


def plain(h):
    best = None
    for a, b in zip(h, np.roll(h, -1, axis=0)):
        u = (b - a) / np.hypot(*(b - a))
        along, across = (h - a) @ u, (h - a) @ np.array([-u[1], u[0]])
        sides = np.ptp(along), np.ptp(across)
        if best is None or sides[0] * sides[1] < best[0] * best[1] * (1 - 1e-12):
            best = sides
    return max(best), min(best)


@pytest.mark.parametrize("points", [3, 4, 7, 60, 900])
def test_equals_the_plain_version(points):
    rng = np.random.default_rng(points)
    for k in range(30):
        xy = rng.normal(size=(points, 2)) * [1, 10.0 ** -(k % 5)] + rng.normal(size=2)
        h = convex_hull(*(np.round(xy, 1 + k % 3).T if k % 2 else xy.T))
        if len(h) > 2:
            assert np.prod(min_rectangle(h)) == pytest.approx(np.prod(plain(h)), rel=1e-9)


def test_small_hulls_measured_directly_give_the_same_sides(monkeypatch):
    rng = np.random.default_rng(8)
    hulls = [convex_hull(*(rng.normal(size=(2, 5 + k)) * 1000)) for k in range(60)]
    directly = [min_rectangle(h) for h in hulls]
    monkeypatch.setattr(geometry_kernels, "_FEW_VERTICES", 0)
    assert [min_rectangle(h) for h in hulls] == directly


def test_a_hull_of_many_vertices_needs_little_memory():
    angle = np.arange(100_000) * 2 * np.pi / 100_000
    h = np.column_stack([3 * np.cos(angle), np.sin(angle)])
    tracemalloc.start()
    sides = min_rectangle(h)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sides == (pytest.approx(6, abs=1e-6), pytest.approx(2, abs=1e-6)) and peak < 100e6
