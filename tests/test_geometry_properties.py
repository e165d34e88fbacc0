"""Properties of the shape measures on random star-shaped polygons."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landshift.functions import geometry_kernels as K
from landshift.operators import geometry as geo
from tests.helpers import POINT

radii = st.lists(st.floats(min_value=1.0, max_value=50.0), min_size=3, max_size=12)


def star(rs, cx=0.0, cy=0.0):
    n = len(rs)
    return [{"x": cx + r * math.cos(2 * math.pi * i / n), "y": cy + r * math.sin(2 * math.pi * i / n)}
            for i, r in enumerate(rs)]


def measures(spark, geometries):
    schema = T.StructType([T.StructField("k", T.IntegerType()),
                           T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(POINT))))])
    df = spark.createDataFrame(list(enumerate(geometries)), schema)
    out = (df.withColumn("rings", geo.flat_rings(F.col("geometry")))
             .withColumn("x", K.crossed_rings(*geo.ring_coordinates(F.col("rings"))))
             .withColumn("ps", geo.pieces(F.col("rings"), F.col("x")))
             .withColumn("pts", geo.piece_points(F.col("ps")))
             .withColumn("m", geo.shape_sums(F.col("ps"), F.get(F.col("pts"), 0)))
             .withColumn("h", K.hull_measures(*geo.point_coordinates(F.col("pts")))))
    rows = out.select("k", "m.area", "m.perimeter", "h.convex_area", "h.length", "h.width", "m.n_ext").collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["k"])]


@settings(max_examples=15, deadline=None)
@given(a=radii, b=radii)
def test_direction_and_part_order_do_not_matter(spark, a, b):
    p, q = star(a), star(b, cx=200.0)
    forward = [[p], [q]]
    backward = [[list(reversed(q))], [list(reversed(p))]]
    m1, m2 = measures(spark, [forward, backward])
    assert all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(m1, m2))
    area, _, convex, length, width, _ = m1
    assert area <= convex * (1 + 1e-9) + 1e-9 <= length * width * (1 + 1e-9) + 1e-6
