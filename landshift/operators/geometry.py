"""Polygon measures of area geometries, computed in-row.

An area's geometry is ``array<array<array<struct<x, y>>>>`` (parts, rings,
vertices; ring 0 of a part is its exterior). Every measure here is a
higher-order-function expression over that one row, so the geometry
block is a map-only job: no vertex table, no shuffle, and the cost of an
area depends only on its own vertex count.

Cleaning rules: open rings are closed, and a ring that crosses itself
is split into the closed pieces it encloses (a bow-tie becomes two
triangles; a loop curled up inside the ring's area counts once). Planar measures use UTM metres; the centroid uses degrees.
The two super-linear searches (self-crossings, hull) are vectorised
kernels in ``functions.geometry_kernels``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from landshift.functions.projection import project_points

INF = float("inf")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps expression trees small when an intermediate array is used many
    times inside nested lambdas.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _pt(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def all_vertices(geometry: Column) -> Column:
    """Every vertex of every ring of every part."""
    return F.flatten(F.flatten(geometry))


def has_vertex(geometry: Column) -> Column:
    """True when the geometry is non-null and holds at least one vertex."""
    return geometry.isNotNull() & (F.size(all_vertices(geometry)) > 0)


def _bad_vertex(v: Column) -> Column:
    x, y = v["x"], v["y"]
    return (v.isNull() | x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y)
            | (F.abs(x) == F.lit(INF)) | (F.abs(y) == F.lit(INF)))


def bad_vertex_count(geometry: Column) -> Column:
    """Vertices with a NaN, infinite or missing ordinate; 0 for null geometry."""
    return F.coalesce(F.size(F.filter(all_vertices(geometry), _bad_vertex)), F.lit(0)).cast("int")


def is_nonfinite(geometry: Column) -> Column:
    """True when the geometry is null, has no vertex, or any ordinate is not finite."""
    return ~has_vertex(geometry) | F.coalesce(F.exists(all_vertices(geometry), _bad_vertex), F.lit(True))


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring does not end on it."""
    first, last = F.get(ring, 0), F.get(ring, F.size(ring) - 1)
    return F.when((F.size(ring) > 0) & ~first.eqNullSafe(last), F.concat(ring, F.array(first))).otherwise(ring)


def flat_rings(geometry: Column) -> Column:
    """Closed, non-empty rings as ``struct<part, hole, pts>`` in part and ring order."""
    per_part = F.transform(geometry, lambda part, pi: F.transform(
        part, lambda ring, ri: F.struct(pi.alias("part"), (ri > 0).alias("hole"), close_ring(ring).alias("pts"))))
    return F.filter(F.flatten(per_part), lambda r: F.size(r["pts"]) > 0)


def ring_coordinates(rings: Column) -> tuple[Column, Column, Column]:
    """Flat x and y arrays of all rings, and each ring's size, for the vectorised kernels."""
    xs = F.flatten(F.transform(rings, lambda r: F.transform(r["pts"], lambda p: p["x"])))
    ys = F.flatten(F.transform(rings, lambda r: F.transform(r["pts"], lambda p: p["y"])))
    return xs, ys, F.transform(rings, lambda r: F.size(r["pts"]))


def pieces(rings: Column, crossed: Column) -> Column:
    """Closed simple pieces as ``struct<part, hole, pts>``; ``crossed`` has those of self-crossing rings."""
    def ring_pieces(r: Column, idx: Column) -> Column:
        own = F.transform(F.filter(crossed, lambda c: c["ring"] == idx), lambda c: F.struct(
            r["part"].alias("part"), (r["hole"] != c["inner"]).alias("hole"), c["pts"].alias("pts")))
        return F.when(F.size(own) > 0, own).otherwise(F.array(r))
    return F.flatten(F.transform(rings, ring_pieces))


def project_pieces(ps: Column, zone: Column, south: Column) -> Column:
    """The pieces with their vertices in UTM metres."""
    return F.transform(ps, lambda p: p.withField("pts", project_points(p["pts"], zone, south)))


def _ring_sums(pts: Column, ref: Column) -> Column:
    """Twice the signed area, length and first moments of a closed ring, about ``ref``."""
    n = F.size(pts)
    segs = F.zip_with(F.slice(pts, 1, F.greatest(n - 1, F.lit(0))), F.slice(pts, 2, F.greatest(n - 1, F.lit(0))),
                      lambda a, b: F.struct(
                          ((a["x"] - ref["x"]) * (b["y"] - ref["y"])
                           - (b["x"] - ref["x"]) * (a["y"] - ref["y"])).alias("c"),
                          F.hypot(b["x"] - a["x"], b["y"] - a["y"]).alias("len"),
                          (a["x"] + b["x"] - F.lit(2.0) * ref["x"]).alias("sx"),
                          (a["y"] + b["y"] - F.lit(2.0) * ref["y"]).alias("sy")))
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("len"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"),
                    F.lit(0.0).alias("lx"), F.lit(0.0).alias("ly"))
    return F.aggregate(segs, zero, lambda acc, s: F.struct(
        (acc["a2"] + s["c"]).alias("a2"), (acc["len"] + s["len"]).alias("len"),
        (acc["mx"] + s["sx"] * s["c"]).alias("mx"), (acc["my"] + s["sy"] * s["c"]).alias("my"),
        (acc["lx"] + s["sx"] * s["len"]).alias("lx"), (acc["ly"] + s["sy"] * s["len"]).alias("ly")))


def shape_sums(ps: Column, ref: Column) -> Column:
    """See ``_shape_sums``; the first argument is evaluated once."""
    return let(ps, lambda v: _shape_sums(v, ref))


def _shape_sums(ps: Column, ref: Column) -> Column:
    """Area, perimeter and moment sums over pieces; holes subtract, any ring direction.

    Fields: ``area`` (m2 or deg2), ``perimeter``, ``mx``/``my`` (area
    moments about ``ref``), ``lx``/``ly`` (length moments), ``n_ext``
    (exterior positions, closing ones included).
    """
    per = F.transform(ps, lambda p: F.struct(p["hole"].alias("hole"), F.size(p["pts"]).alias("n"),
                                            _ring_sums(p["pts"], ref).alias("s")))
    zero = F.struct(*[F.lit(0.0).alias(n) for n in ("area", "perimeter", "mx", "my", "lx", "ly")],
                    F.lit(0).alias("n_ext"))

    def add(acc: Column, p: Column) -> Column:
        s = p["s"]
        w = F.when(p["hole"], F.lit(-1.0)).otherwise(F.lit(1.0)) * F.signum(s["a2"])
        return F.struct(
            (acc["area"] + w * s["a2"] / F.lit(2.0)).alias("area"),
            (acc["perimeter"] + s["len"]).alias("perimeter"),
            (acc["mx"] + w * s["mx"] / F.lit(6.0)).alias("mx"),
            (acc["my"] + w * s["my"] / F.lit(6.0)).alias("my"),
            (acc["lx"] + s["lx"] / F.lit(2.0)).alias("lx"),
            (acc["ly"] + s["ly"] / F.lit(2.0)).alias("ly"),
            (acc["n_ext"] + F.when(p["hole"], F.lit(0)).otherwise(p["n"])).alias("n_ext"))

    return F.aggregate(per, zero, add)


def centroid_of(sums: Column, ref: Column, points: Column) -> Column:
    """See ``_centroid_of``; the first argument is evaluated once."""
    return let(points, lambda pv: let(sums, lambda sv: _centroid_of(sv, ref, pv)))


def _centroid_of(sums: Column, ref: Column, points: Column) -> Column:
    """Area-weighted centre; falls back to the boundary's, then the vertices' mean."""
    n = F.size(points)
    mean_x = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["x"] - ref["x"]) / n
    mean_y = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p["y"] - ref["y"]) / n
    by_area = sums["area"] != 0
    by_length = sums["perimeter"] > 0
    cx = F.when(by_area, sums["mx"] / sums["area"]).when(by_length, sums["lx"] / sums["perimeter"]).otherwise(mean_x)
    cy = F.when(by_area, sums["my"] / sums["area"]).when(by_length, sums["ly"] / sums["perimeter"]).otherwise(mean_y)
    return _pt(cx + ref["x"], cy + ref["y"])


def point_coordinates(points: Column) -> tuple[Column, Column]:
    """Flat x and y arrays of a point array."""
    return F.transform(points, lambda p: p["x"]), F.transform(points, lambda p: p["y"])


def piece_points(ps: Column) -> Column:
    """All vertices of all pieces."""
    return F.flatten(F.transform(ps, lambda p: p["pts"]))


def max_distance(points: Column, centre: Column) -> Column:
    """See ``_max_distance``; the first argument is evaluated once."""
    return let(points, lambda v: _max_distance(v, centre))


def _max_distance(points: Column, centre: Column) -> Column:
    """Largest distance from ``centre`` to any point."""
    return F.coalesce(F.array_max(F.transform(points, lambda p: F.hypot(p["x"] - centre["x"],
                                                                         p["y"] - centre["y"]))), F.lit(0.0))


FOUR_PI = 4.0 * math.pi
