"""Test areas that cover the same ground as training areas.

Areas meet in the cells of nested grids. An area belongs to the grid whose
cells are just larger than it, so it touches at most four of them, and
looks for larger areas in the coarser grids. Only pairs whose bounding
boxes overlap have their regions compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.functions.region_overlap import enclosed_area, shared_area
from landshift.operators import geometry as geo
from landshift.plans import geometry_jobs as gj
from landshift.session import fresh_path, spread
from landshift.sources.tables import parcels as read_parcels

FINEST_CELL = 1e-4  # degrees, some ten metres; each coarser grid has cells four times as wide
TOP_LEVEL = 12  # one cell holds everything
LEAST_SHARE = 1e-6
REGION = ["x", "y", "sizes", "holes"]
BOX = ["x0", "y0", "x1", "y1"]


def regions(parcels: DataFrame) -> DataFrame:
    """Repaired areas that enclose ground: closed rings as flat coordinates, enclosed area, bounding box and grid level."""
    kept = gj.kept_areas(parcels.select("area_id", "dataset", "geometry")).where(~F.col("nonfinite"))
    rings = gj.repair(spread(kept)).withColumn("rings", geo.flat_rings(F.col("geometry")))
    x, y, sizes = geo.ring_coordinates(F.col("rings"))
    flat = rings.select("area_id", "dataset", x.alias("x"), y.alias("y"), sizes.alias("sizes"),
                        F.transform("rings", lambda r: r["hole"]).alias("holes"))
    flat = flat.select("*", F.array_min("x").alias("x0"), F.array_min("y").alias("y0"), F.array_max("x").alias("x1"),
                       F.array_max("y").alias("y1"), enclosed_area(*REGION).alias("area"))
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"))
    level = F.ceil(F.log2(extent / FINEST_CELL) / 2)
    return flat.where("area > 0").withColumn("level", F.greatest(F.lit(0), F.least(F.lit(TOP_LEVEL), level)).cast("int"))


def _cell(place: Column, level: Column) -> Column:
    return F.when(level < TOP_LEVEL, F.floor(place / (FINEST_CELL * F.pow(F.lit(4.0), level)))).otherwise(0).cast("long")


def _in_cells(boxes: DataFrame, levels: list[int], prefix: str) -> DataFrame:
    """Each box once per cell it touches, in its own grid and the coarser ones of ``levels``."""
    grids = F.filter(F.array(*[F.lit(n) for n in levels]), lambda n: n >= F.col("own"))
    rows = boxes.select("area_id", *BOX, F.col("level").alias("own")).select("*", F.explode(grids).alias("level"))
    for axis in "xy":
        cells = F.sequence(*[_cell(F.col(f"{axis}{end}"), F.col("level")) for end in "01"])
        rows = rows.withColumn(f"cell_{axis}", F.explode(cells))
    return rows.select("level", "cell_x", "cell_y", *[F.col(c).alias(f"{prefix}_{c}") for c in ("area_id", "own", *BOX)])


def close_pairs(test: DataFrame, train: DataFrame, levels: list[int]) -> DataFrame:
    """(test_area_id, train_area_id) of areas whose bounding boxes overlap, each pair once."""
    a, b = _in_cells(test, levels, "test"), _in_cells(train, levels, "train")
    corner = {axis: F.greatest(f"test_{axis}0", f"train_{axis}0") for axis in "xy"}
    # A pair may share several cells; the one with the lower corner of the common box reports it.
    meet = ((corner["x"] < F.least("test_x1", "train_x1")) & (corner["y"] < F.least("test_y1", "train_y1"))
            & (F.col("cell_x") == _cell(corner["x"], F.col("level"))) & (F.col("cell_y") == _cell(corner["y"], F.col("level"))))
    keys, own_a, own_b = ["level", "cell_x", "cell_y"], F.col("test_own") == F.col("level"), F.col("train_own") == F.col("level")
    larger_train, larger_test = a.join(b.where(own_b), keys), a.where(own_a).join(b.where(~own_b), keys)
    return larger_train.unionByName(larger_test).where(meet).select("test_area_id", "train_area_id")


def overlaps(areas: DataFrame) -> DataFrame:
    """Pairs of a test and a training region with common ground, and its share of either; ``areas`` is a written table."""
    levels = sorted(r.level for r in areas.select("level").distinct().collect())  # at most TOP_LEVEL + 1 numbers
    if not levels:
        levels = [0]
    sides = {name: areas.where(F.col("dataset") == name) for name in ("test", "train")}
    pairs = close_pairs(sides["test"], sides["train"], levels)
    for name, side in sides.items():
        pairs = pairs.join(side.select(*[F.col(c).alias(f"{name}_{c}") for c in ("area_id", "area", *REGION)]), f"{name}_area_id")
    common = shared_area(*[F.col(f"{name}_{c}") for name in sides for c in REGION])
    found = pairs.select("test_area_id", "train_area_id", "test_area", "train_area", common.alias("common"))
    return found.where(F.col("common") > LEAST_SHARE * F.col("test_area")).select(
        "test_area_id", "train_area_id", *[F.least(F.lit(1.0), F.col("common") / F.col(f"{name}_area")).alias(f"{name}_share")
                                           for name in sides])


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test areas that share ground with training areas, which makes scores look better than they are."""
    path = fresh_path(spark, "regions")
    regions(read_parcels(spark, data_dir)).write.parquet(path)
    return overlaps(spark.read.parquet(path))
