"""Shape measures on hand-made planar shapes, and the projection control points."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landshift.functions import geometry_kernels as K
from landshift.functions.projection import to_utm
from landshift.operators import geometry as geo
from tests.helpers import POINT, ring

SHAPES = {
    "rectangle": ([[ring((0, 0), (40, 0), (40, 30), (0, 30))]], 1200, 140, 40, 30, 1200, 5, 25),
    "rotated": ([[ring((0, 0), (40, 30), (25, 50), (-15, 20), (0, 0))]], 1250, 150, 50, 25, 1250, 5, 27.950850),
    "holed": ([[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0)), ring((4, 4), (6, 4), (6, 6), (4, 6), (4, 4))]],
              96, 48, 10, 10, 100, 5, 7.071068),
    "L": ([[ring((0, 0), (20, 0), (20, 10), (10, 10), (10, 20), (0, 20), (0, 0))]], 300, 80, 20, 20, 350, 7,
          14.337209),
    "two parts": ([[ring((0, 0), (10, 0), (10, 10), (0, 10), (0, 0))],
                   [ring((20, 0), (30, 0), (30, 10), (20, 10), (20, 0))]], 200, 80, 30, 10, 300, 10, 15.811388),
    "bow-tie": ([[ring((0, 0), (10, 10), (10, 0), (0, 10), (0, 0))]], 50, 48.284271, 10, 10, 100, 8, 7.071068),
    "curled": ([[ring((0, 0), (10, 0), (10, 10), (4, 10), (4, 4), (6, 4), (6, 12), (0, 12), (0, 0))]],
               112, 44, 12, 10, 116, 7, 7.957156),
    "clockwise": ([[ring((0, 0), (0, 30), (40, 30), (40, 0), (0, 0))]], 1200, 140, 40, 30, 1200, 5, 25),
}


@pytest.fixture(scope="module")
def measured(spark):
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(POINT))))])
    df = spark.createDataFrame([(k, v[0]) for k, v in SHAPES.items()], schema)
    out = (df.withColumn("rings", geo.flat_rings(F.col("geometry")))
             .withColumn("x", K.crossed_rings(*geo.ring_coordinates(F.col("rings"))))
             .withColumn("ps", geo.pieces(F.col("rings"), F.col("x")))
             .withColumn("pts", geo.piece_points(F.col("ps")))
             .withColumn("ref", F.get(F.col("pts"), 0))
             .withColumn("m", geo.shape_sums(F.col("ps"), F.col("ref")))
             .withColumn("hull", K.hull_measures(*geo.point_coordinates(F.col("pts"))))
             .withColumn("c", geo.centroid_of(F.col("m"), F.col("ref"), F.col("pts"))))
    rows = out.select("name", "m.area", "m.perimeter", "hull.length", "hull.width", "hull.convex_area",
                      "m.n_ext", geo.max_distance(F.col("pts"), F.col("c")).alias("radius")).collect()
    return {r["name"]: r for r in rows}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_shape(measured, name):
    _, area, perim, length, width, convex, n, radius = SHAPES[name]
    r = measured[name]
    assert r["area"] == pytest.approx(area, abs=1e-6)
    assert r["perimeter"] == pytest.approx(perim, abs=1e-6)
    assert (r["length"], r["width"]) == (pytest.approx(length, abs=1e-6), pytest.approx(width, abs=1e-6))
    assert r["convex_area"] == pytest.approx(convex, abs=1e-6)
    assert r["n_ext"] == n
    assert r["radius"] == pytest.approx(radius, abs=1e-6)
    assert r["area"] <= r["convex_area"] + 1e-9 <= r["length"] * r["width"] + 1e-6


def test_projection_control_points(spark):
    df = spark.createDataFrame([(3.0, 0.0), (0.0, 0.0), (3.0, 45.0)], "lon double, lat double")
    x, y = to_utm(F.col("lon"), F.col("lat"), F.lit(31), F.lit(False))
    got = [(round(a, 3), round(b, 3)) for a, b in df.select(x, y).collect()]
    assert got == [(500000.0, 0.0), (166021.443, 0.0), (500000.0, 4982950.4)]


def test_a_point_at_zero_is_no_placeholder(spark, tmp_path):
    from landshift.plans import geometry_jobs as gj
    rows = [(1, "train", [[ring((0, 0))]]), (2, "train", [[ring((0, float("nan")))]]), (3, "train", []), (4, "test", [[ring((1, 1))]])]
    spark.createDataFrame(rows, T.StructType([T.StructField("area_id", T.LongType()), T.StructField("dataset", T.StringType()), T.StructField(
        "geometry", T.ArrayType(T.ArrayType(T.ArrayType(POINT))))])).write.parquet(str(tmp_path / "parcels.parquet"))
    assert sorted(map(tuple, gj.placeholder_geometry(spark, str(tmp_path)).collect())) == [("test", 1, 0), ("train", 2, 1)]


def test_real_data_laws(spark, sf001):
    from landshift.plans import geometry_jobs as gj
    m = gj.geometry_measures(spark, sf001).toPandas()
    assert ((m.compactness >= 0) & (m.compactness <= 1 + 1e-9)).all()
    assert (m.area_sqm <= m.convex_area * (1 + 1e-9) + 1e-6).all()
    assert (m.convex_area <= m.length_m * m.width_m * (1 + 1e-9) + 1e-6).all()
    assert ((m.aspect_ratio == 0) | (m.aspect_ratio >= 1 - 1e-12)).all()
