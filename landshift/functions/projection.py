"""WGS84 longitude/latitude to UTM metres as column arithmetic.

Ellipsoidal transverse Mercator by the Krueger series to fourth order in
the third flattening n (Karney, "Transverse Mercator with an accuracy of
a few nanometers", J. Geodesy 85, 2011). Pure column math, so it runs
inside Spark's generated code or inside array lambdas.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM grid constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_E = math.sqrt(WGS84_F * (2 - WGS84_F))
_RECT_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
# Series coefficients alpha_1..alpha_4 of the forward projection.
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
)


def utm_zone_of(lon: Column) -> Column:
    """UTM zone number of a longitude, 1..60."""
    return F.least(F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + F.lit(1), F.lit(60)).cast("int")


def central_meridian(zone: Column) -> Column:
    """Central meridian of a zone in degrees."""
    return zone.cast("double") * F.lit(6.0) - F.lit(183.0)


def conformal(lon: Column, lat: Column, zone: Column) -> tuple[Column, Column]:
    """Gauss-Schreiber coordinates (xi', eta') of a point relative to the zone's meridian."""
    phi = F.radians(lat)
    lam = F.radians(lon - central_meridian(zone))
    s = F.sin(phi)
    t = F.sinh(F.atanh(s) - F.lit(_E) * F.atanh(F.lit(_E) * s))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    return xi, eta


def grid(xi: Column, eta: Column, south: Column) -> tuple[Column, Column]:
    """Easting and northing from conformal coordinates."""
    sx, sy = xi, eta
    for j, a in enumerate(_ALPHA, start=1):
        sx = sx + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        sy = sy + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    k = F.lit(UTM_K0 * _RECT_A)
    easting = F.lit(UTM_FALSE_EASTING) + k * sy
    northing = F.when(south, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0)) + k * sx
    return easting, northing


def to_utm(lon: Column, lat: Column, zone: Column, south: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres of a longitude/latitude in degrees."""
    xi, eta = conformal(lon, lat, zone)
    return grid(xi, eta, south)


def project_points(points: Column, zone: Column, south: Column) -> Column:
    """Project an array of ``struct<x, y>`` in degrees to UTM metres.

    Two passes keep each lambda small: the first computes the conformal
    coordinates once per point, the second the series.
    """
    conf = F.transform(points, lambda p: F.struct(*[c.alias(n) for c, n in
                                                    zip(conformal(p["x"], p["y"], zone), ("xi", "eta"))]))
    return F.transform(conf, lambda c: F.struct(*[v.alias(n) for v, n in
                                                  zip(grid(c["xi"], c["eta"], south), ("x", "y"))]))
