"""Keeping a stored feature table up to date after deliveries."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.operators.geometry import has_vertex
from landshift.plans.feature_table import build_feature_table
from landshift.plans.geometry_jobs import kept_areas, zones
from landshift.plans.ingest_jobs import merge_accepted
from landshift.session import fresh_path
from landshift.sources import bucketed, geojson
from landshift.sources.tables import feature_lines, parcels as read_parcels

#: Columns that no feature depends on.
IRRELEVANT = {"area_id", "dataset", "index", "srid", "geom_type"}


def outdated_areas(before: DataFrame, after: DataFrame, delivered: DataFrame) -> DataFrame:
    """(area_id, dataset, action) of the areas whose features changed between two states of the area table.

    Only ``delivered`` areas can differ in their own values. All kept areas of
    a dataset are out of date when its UTM zone is another than before.
    """
    old, new = (df.join(delivered, "area_id", "left_semi") for df in (before, after))
    values = [c for c in before.columns if c not in IRRELEVANT]
    state = lambda df, name: df.select("area_id", F.struct("dataset", F.coalesce(has_vertex(F.col("geometry")), F.lit(False)).alias("kept"), *values).alias(name))
    both = state(old, "old").join(state(new, "new"), "area_id", "full_outer")
    was, is_ = (F.coalesce(F.col(f"{s}.kept"), F.lit(False)) for s in ("old", "new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values])
    own = both.select("area_id", F.coalesce("new.dataset", "old.dataset").alias("dataset"), F.when(is_ & ~was, "add").when(
        was & ~is_, "remove").when(was & is_ & ~same, "replace").alias("action")).where("action is not null")

    epsg = lambda df, name: zones(kept_areas(df)).select("dataset", F.col("epsg").alias(name))
    moved = epsg(before, "old").join(epsg(after, "new"), "dataset").where(~F.col("old").eqNullSafe(F.col("new"))).select("dataset")
    there = after.where(has_vertex(F.col("geometry"))).join(F.broadcast(moved), "dataset", "left_semi")  # one row per dataset
    rest = there.select("area_id", "dataset").join(own, "area_id", "left_anti").withColumn("action", F.lit("replace"))
    return own.unionByName(rest)


def refresh_features(before: DataFrame, after: DataFrame, delivered: DataFrame, features_root: str, work_path: str) -> DataFrame:
    """Bring the bucketed feature table under ``features_root`` from one state of the area table to the next.

    Only areas that are out of date are computed; the rows of all others stay
    as they are stored. Returns these areas with what was done to each.
    """
    spark = after.sparkSession
    outdated_areas(before, after, delivered).write.parquet(work_path)
    actions = spark.read.parquet(work_path)
    fresh = build_feature_table(after.join(actions, "area_id", "left_semi"), file_areas=after)
    bucketed.change(actions, features_root, lambda stored: stored.join(actions, "area_id", "left_anti").unionByName(fresh))
    return actions


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all deliveries to the areas and their features; returns the areas whose features changed."""
    root, parcels = fresh_path(spark, "refresh"), read_parcels(spark, data_dir)
    features = os.path.join(root, "features")
    bucketed.create(build_feature_table(parcels), features, "area_id")
    geojson.accepted_rows(geojson.validate(feature_lines(spark, data_dir))).write.parquet(os.path.join(root, "accepted"))
    accepted = spark.read.parquet(os.path.join(root, "accepted"))  # every line is parsed once
    after = merge_accepted(parcels, accepted, os.path.join(root, "parcels"))
    return refresh_features(parcels, after, accepted.select("area_id").distinct(), features, os.path.join(root, "actions"))
