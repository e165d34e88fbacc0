"""Geometry jobs: filtering, coordinate system, zone, projection and measures.

The only cross-row step is the choice of one UTM zone per input file:
a partial aggregate down to one row per dataset, broadcast back after a
size check. Everything else is computed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.functions import geometry_kernels as kernels
from landshift.functions.projection import to_utm, utm_zone_of
from landshift.operators import geometry as geo
from landshift.operators.labels import with_srid
from landshift.session import spread
from landshift.sources.tables import parcels as read_parcels

# Largest zone table that is broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_ZONES = 100_000

MEASURES = ["area_sqm", "perimeter_m", "compactness", "length_m", "width_m", "aspect_ratio", "centroid_lon",
            "centroid_lat", "convex_area", "bbox_height", "bbox_width", "num_vertices", "max_radius"]


def kept_areas(parcels: DataFrame) -> DataFrame:
    """Areas whose geometry holds a vertex, with the non-finite flag."""
    return (parcels.where(geo.has_vertex(F.col("geometry")))
                   .withColumn("nonfinite", geo.is_nonfinite(F.col("geometry"))))


def zones(kept: DataFrame) -> DataFrame:
    """One UTM zone per dataset from the centre of its total bounds.

    A non-finite area counts as the point (0, 0), as its geometry is
    replaced by that placeholder.
    """
    verts = geo.all_vertices(placed(F.col("geometry")))

    def bound(fn, field):
        return fn(F.transform(verts, lambda v: v[field]))

    per_area = kept.select("dataset", bound(F.array_min, "x").alias("x0"), bound(F.array_max, "x").alias("x1"),
                           bound(F.array_min, "y").alias("y0"), bound(F.array_max, "y").alias("y1"))
    box = per_area.groupBy("dataset").agg(F.min("x0").alias("x0"), F.max("x1").alias("x1"),
                                          F.min("y0").alias("y0"), F.max("y1").alias("y1"))
    lon = (F.col("x0") + F.col("x1")) / 2
    lat = (F.col("y0") + F.col("y1")) / 2
    zone = utm_zone_of(lon)
    hemi = F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S"))
    return box.select("dataset", lon.alias("center_lon"), lat.alias("center_lat"), zone.alias("zone"),
                      hemi.alias("hemisphere"),
                      (F.when(hemi == "N", F.lit(32600)).otherwise(F.lit(32700)) + zone).cast("int").alias("epsg"))


def with_zone(kept: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Attach each area's zone; the zone table is broadcast only when its size is checked small."""
    small = zone_table.select("dataset", "zone", "hemisphere").cache()
    side = F.broadcast(small) if small.count() <= MAX_BROADCAST_ZONES else small
    return kept.join(side, "dataset").withColumn("south", F.col("hemisphere") == "S")


def measure(df: DataFrame) -> DataFrame:
    """Add the thirteen shape measures; non-finite areas get 0 for all of them."""
    g = F.col("geometry")
    finite = df.withColumn("_rings", F.when(~F.col("nonfinite"), geo.flat_rings(g)))
    staged = (finite.withColumn("_x", kernels.crossed_rings(*geo.ring_coordinates(F.col("_rings"))))
                .withColumn("_ps", geo.pieces(F.col("_rings"), F.col("_x")))
                .withColumn("_ref_deg", F.get(geo.all_vertices(g), 0))
                .withColumn("_deg", geo.shape_sums(F.col("_ps"), F.col("_ref_deg")))
                .withColumn("_pps", geo.project_pieces(F.col("_ps"), F.col("zone"), F.col("south")))
                .withColumn("_pts", geo.piece_points(F.col("_pps")))
                .withColumn("_ref", F.get(F.col("_pts"), 0))
                .withColumn("_m", geo.shape_sums(F.col("_pps"), F.col("_ref")))
                .withColumn("_hull", kernels.hull_measures(*geo.point_coordinates(F.col("_pts"))))
                .withColumn("_c_deg", geo.centroid_of(F.col("_deg"), F.col("_ref_deg"),
                                                      geo.piece_points(F.col("_ps"))))
                .withColumn("_c_m", geo.centroid_of(F.col("_m"), F.col("_ref"), F.col("_pts"))))
    xs = F.transform(F.col("_pts"), lambda p: p["x"])
    ys = F.transform(F.col("_pts"), lambda p: p["y"])
    area = F.col("_m.area")
    perim = F.col("_m.perimeter")
    length, width = F.col("_hull.length"), F.col("_hull.width")
    values = {
        "area_sqm": area,
        "perimeter_m": perim,
        "compactness": F.when(perim > 0, F.lit(geo.FOUR_PI) * area / (perim * perim)).otherwise(F.lit(0.0)),
        "length_m": length,
        "width_m": width,
        "aspect_ratio": F.when(width > 0, length / width).otherwise(F.lit(0.0)),
        "centroid_lon": F.col("_c_deg.x"),
        "centroid_lat": F.col("_c_deg.y"),
        "convex_area": F.col("_hull.convex_area"),
        "bbox_height": F.array_max(ys) - F.array_min(ys),
        "bbox_width": F.array_max(xs) - F.array_min(xs),
        "num_vertices": F.col("_m.n_ext"),
        "max_radius": geo.max_distance(F.col("_pts"), F.col("_c_m")),
    }
    zero = {k: (F.lit(0) if k == "num_vertices" else F.lit(0.0)) for k in MEASURES}
    cols = [F.when(F.col("nonfinite"), zero[k]).otherwise(v).cast("int" if k == "num_vertices" else "double").alias(k)
            for k, v in values.items()]
    keep = list(df.columns)
    return staged.select(*keep, *cols)


def geometry_table(parcels: DataFrame, file_areas: DataFrame | None = None) -> DataFrame:
    """Kept areas with their zone and the thirteen measures; other input columns are carried along.

    ``file_areas`` holds all areas of the input files, where ``parcels``
    are only some of them: a file's zone follows from its total bounds.
    """
    kept = kept_areas(parcels)
    return measure(spread(with_zone(kept, zones(kept if file_areas is None else kept_areas(file_areas)))))


def _single(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    parcels = read_parcels(spark, data_dir).select("area_id", "dataset", "geom_type", "geometry")
    return geometry_table(parcels).select("area_id", *names)


def drop_empty_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with a geometry holding at least one vertex."""
    return read_parcels(spark, data_dir).where(geo.has_vertex(F.col("geometry"))).select("area_id", "dataset")


def nonfinite_geometry_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty or non-finite geometry, with the count of bad vertices."""
    g = F.col("geometry")
    return read_parcels(spark, data_dir).select(
        "area_id", geo.is_nonfinite(g).alias("nonfinite"), geo.bad_vertex_count(g).alias("n_bad_vertices"))


#: Stands for a geometry with unusable coordinates: the point (0, 0).
PLACEHOLDER = "array(array(array(named_struct('x', 0D, 'y', 0D))))"


def placed(geometry: Column) -> Column:
    """The geometry, or the placeholder where the area's coordinates are unusable."""
    return F.when(F.col("nonfinite"), F.expr(PLACEHOLDER)).otherwise(geometry)


def placeholder_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: kept areas, and those whose geometry becomes the point (0, 0)."""
    kept = kept_areas(read_parcels(spark, data_dir).select("area_id", "dataset", "geometry"))
    return kept.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_kept"), F.count_if("nonfinite").alias("n_placeholders"))


def crs_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's coordinate-system code, WGS84 when none is declared."""
    return with_srid(read_parcels(spark, data_dir)).select("area_id", "srid", "supported")


def utm_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTM zone chosen for each input file."""
    return zones(kept_areas(read_parcels(spark, data_dir).select("area_id", "dataset", "geometry")))


def utm_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex of kept, finite areas in UTM metres of its file's zone."""
    kept = kept_areas(read_parcels(spark, data_dir).select("area_id", "dataset", "geometry"))
    zoned = with_zone(kept, zones(kept)).where(~F.col("nonfinite"))
    parts = zoned.select("area_id", "zone", "south", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("area_id", "zone", "south", "part", F.posexplode("rings").alias("ring", "verts"))
    verts = rings.select("area_id", "zone", "south", "part", "ring", F.posexplode("verts").alias("pos", "v"))
    x, y = to_utm(F.col("v.x"), F.col("v.y"), F.col("zone"), F.col("south"))
    return verts.select("area_id", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("pos").cast("int"),
                        x.alias("x"), y.alias("y"))


def polygon_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar area in square metres."""
    return _single(spark, data_dir, "area_sqm")


def polygon_perimeter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary length in metres, holes included."""
    return _single(spark, data_dir, "perimeter_m")


def compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four pi area over perimeter squared."""
    return _single(spark, data_dir, "compactness")


def min_rotated_rectangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sides of the least-area enclosing rectangle."""
    return _single(spark, data_dir, "length_m", "width_m")


def aspect_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long side over short side of the minimum rectangle."""
    return _single(spark, data_dir, "aspect_ratio")


def centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid in degrees."""
    return _single(spark, data_dir, "centroid_lon", "centroid_lat")


def convex_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area of the convex hull in square metres."""
    return _single(spark, data_dir, "convex_area")


def bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Axis-aligned extent in metres."""
    return _single(spark, data_dir, "bbox_height", "bbox_width")


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exterior positions summed over parts, closing positions included."""
    return _single(spark, data_dir, "num_vertices")


def max_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest centroid-to-vertex distance in metres."""
    return _single(spark, data_dir, "max_radius")


def geometry_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """All thirteen shape measures of every kept area."""
    return _single(spark, data_dir, "dataset", *MEASURES)


def _ring_arrays(rings: Column) -> tuple[Column, ...]:
    """Flat coordinates, sizes, parts and hole flags of rings, as the kernels take them."""
    return (*geo.ring_coordinates(rings), F.transform(rings, lambda r: r["part"]),
            F.transform(rings, lambda r: r["hole"]))


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each kept, finite geometry is a valid polygon or multipolygon (rings closed first)."""
    kept = kept_areas(read_parcels(spark, data_dir).select("area_id", "geometry")).where(~F.col("nonfinite"))
    rings = spread(kept).withColumn("_r", geo.flat_rings(F.col("geometry")))
    return rings.select("area_id", kernels.validity(*_ring_arrays(F.col("_r"))).alias("valid"))


def geometry_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept geometries with self-crossing rings split into the pieces they enclose.

    Each exterior piece becomes a part, with the holes that lie in it; a hole
    outside its part is dropped. Unusable geometries become the point (0, 0).
    """
    kept = kept_areas(read_parcels(spark, data_dir).select("area_id", "dataset", "geometry"))
    return repair(spread(kept)).select(
        "area_id", "dataset", F.col("nonfinite").alias("placeholder"), "n_split_rings",
        F.when(F.col("nonfinite"), F.lit("Point")).when(F.size("geometry") > 1, F.lit("MultiPolygon"))
         .otherwise(F.lit("Polygon")).alias("geom_type"), "geometry")


def repair(kept: DataFrame) -> DataFrame:
    """Areas with their geometry repaired, and the number of rings that crossed themselves."""
    staged = (kept.withColumn("_r", F.when(~F.col("nonfinite"), geo.flat_rings(F.col("geometry"))))
              .withColumn("_x", kernels.crossed_rings(*geo.ring_coordinates(F.col("_r"))))
              .withColumn("_ps", geo.pieces(F.col("_r"), F.col("_x")))
              .withColumn("_in", kernels.surrounding(*_ring_arrays(F.col("_ps")))))
    rings = F.arrays_zip(F.col("_ps").alias("piece"), F.col("_in").alias("owner"))
    parts = F.filter(F.transform(F.col("_ps"), lambda p, i: F.when(~p["hole"], F.concat(
        F.array(p["pts"]), F.transform(F.filter(rings, lambda r: r["piece"]["hole"] & (r["owner"] == i)),
                                       lambda r: r["piece"]["pts"])))), lambda part: part.isNotNull())
    split = F.size(F.array_distinct(F.transform(F.col("_x"), lambda c: c["ring"])))
    return staged.select(*[c for c in kept.columns if c != "geometry"], split.alias("n_split_rings"),
                         placed(parts).alias("geometry"))
