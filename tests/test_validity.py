"""Validity audit on hand-made shapes."""

from __future__ import annotations

import numpy as np
import pytest

from landshift.functions.geometry_kernels import enclosed_pieces, polygon_is_valid


def check(*rings, parts=None, holes=None):
    closed = [r if r[0] == r[-1] else r + [r[0]] for r in rings]
    x = np.array([p[0] for r in closed for p in r], float)
    y = np.array([p[1] for r in closed for p in r], float)
    sizes = np.array([len(r) for r in closed])
    parts = np.array(parts or [0] * len(rings))
    holes = np.array(holes or [False] + [True] * (len(rings) - 1))
    return polygon_is_valid(x, y, sizes, parts, holes)


SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10)]


@pytest.mark.parametrize("rings, parts, holes, valid", [
    ([SQUARE], None, None, True),
    ([[(0, 0), (10, 0), (10, 0), (10, 10), (0, 10)]], None, None, True),
    ([[(0, 0), (10, 10), (10, 0), (0, 10)]], None, None, False),
    ([[(0, 0), (10, 0), (0, 0)]], None, None, False),
    ([SQUARE, [(4, 4), (6, 4), (6, 6), (4, 6)]], None, None, True),
    ([SQUARE, [(14, 4), (16, 4), (16, 6), (14, 6)]], None, None, False),
    ([SQUARE, [(0, 4), (6, 4), (6, 6), (0, 6)]], None, None, False),
    ([SQUARE, [(20, 0), (30, 0), (30, 10), (20, 10)]], [0, 1], [False, False], True),
    ([SQUARE, [(10, 10), (20, 10), (20, 20), (10, 20)]], [0, 1], [False, False], True),
    ([SQUARE, [(10, 0), (20, 0), (20, 10), (10, 10)]], [0, 1], [False, False], False),
    ([SQUARE, [(5, 5), (15, 5), (15, 15), (5, 15)]], [0, 1], [False, False], False),
    ([[(0, 0), (10, 0), (10, 10), (5, 0), (0, 10)]], None, None, False),
    # An island in another part's hole; a hole in a hole; a U-shaped hole in a U; parts that touch at two points.
    ([SQUARE, [(2, 2), (8, 2), (8, 8), (2, 8)], [(4, 4), (6, 4), (6, 6), (4, 6)]], [0, 0, 1], [False, True, False], True),
    ([SQUARE, [(2, 2), (8, 2), (8, 8), (2, 8)], [(4, 4), (6, 4), (6, 6), (4, 6)]], None, None, False),
    ([[(0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9)],
      [(1, 1), (8, 1), (8, 8), (7, 8), (7, 2), (2, 2), (2, 8), (1, 8)]], None, None, True),
    ([SQUARE, [(10, 2), (14, 0), (14, 10), (10, 8), (12, 5)]], [0, 1], [False, False], True),
    ([SQUARE, [(0, 5), (5, 3), (10, 5), (5, 7)]], None, None, False),
    ([SQUARE, [(0, 5), (5, 3), (8, 5), (5, 7)]], None, None, True),
])
def test_validity(rings, parts, holes, valid):
    assert check(*rings, parts=parts, holes=holes) is valid


@pytest.mark.parametrize("ring, areas", [
    (SQUARE, []),
    ([(0, 0), (10, 10), (10, 0), (0, 10)], [(False, 25), (False, 25)]),
    ([(0, 0), (5, 5), (10, 10), (10, 0), (5, 5), (0, 10)], [(False, 25), (False, 25)]),
    # Curls into its own area: the inner loop is there once already.
    ([(0, 0), (10, 0), (10, 10), (2, 10), (2, 4), (6, 4), (6, 12), (0, 12)], None),
    # Ends that overlap around a gap.
    ([(0, 0), (10, 0), (10, 10), (0, 10), (0, 7), (7, 7), (7, 3), (2, 3), (2, 12), (-1, 12), (-1, 0)], None),
])
def test_pieces_cover_what_a_ring_winds_around(ring, areas):
    x, y = np.array([*ring, ring[0]], float).T
    found = [(inner, abs(float(np.dot(px[:-1], py[1:]) - np.dot(px[1:], py[:-1]))) / 2)
             for inner, px, py in enclosed_pieces(x, y)]
    if areas is not None:
        assert sorted(found) == [(inner, pytest.approx(area)) for inner, area in areas]
        return
    # Winding numbers on a fine grid of points state the covered area.
    gx, gy = (g.ravel() for g in np.meshgrid(np.arange(-1.95, 13, 0.1), np.arange(-1.95, 13, 0.1)))
    turns = np.zeros(len(gx))
    for x0, y0, x1, y1 in zip(x[:-1], y[:-1], x[1:], y[1:]):
        left = (x1 - x0) * (gy - y0) - (gx - x0) * (y1 - y0)
        turns += ((y0 <= gy) & (y1 > gy) & (left > 0)).astype(int) - ((y0 > gy) & (y1 <= gy) & (left < 0)).astype(int)
    covered = np.count_nonzero(turns) * 0.01
    assert sum(-area if inner else area for inner, area in found) == pytest.approx(covered, rel=0.01)
