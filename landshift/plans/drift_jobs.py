"""Comparison of the model inputs of training and test areas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.operators.drift import distribution_distance, value_counts
from landshift.operators.labels import sanitize
from landshift.plans.feature_table import build_feature_table, feature_groups
from landshift.session import fresh_path
from landshift.sources.tables import parcels as read_parcels
from landshift.vocab import raw_image_columns


def input_drift(parcels: DataFrame, work_path: str) -> DataFrame:
    """Per model input: distance between the training and the test distribution, and both medians.

    Inputs are the derived feature columns and the image columns as
    delivered, cleaned as for the model. The inputs and their value counts
    are written under ``work_path``, so that each is computed once.
    """
    spark, images = parcels.sparkSession, raw_image_columns()
    areas = parcels.withColumn("images", F.struct(*[F.col(c).alias(f"raw_{c}") for c in images]))
    table = build_feature_table(areas, keep=["images"])
    derived = [c for _, c in feature_groups(table, table)]
    inputs_path, counts_path = os.path.join(work_path, "inputs"), os.path.join(work_path, "counts")
    table.select("dataset", *derived, "images.*").write.parquet(inputs_path)
    inputs = spark.read.parquet(inputs_path)
    cleaned = inputs.select("dataset", *[sanitize(F.col(c)).alias(c) for c in inputs.columns[1:]])
    value_counts(cleaned, cleaned.columns[1:], F.col("dataset") == "train").write.parquet(counts_path)
    names = spark.createDataFrame(list(enumerate([*derived, *images])), "column_no int, column_name string")
    found = distribution_distance(spark.read.parquet(counts_path))
    return names.join(found, "column_no", "left").select(
        "column_name", "ks", F.col("first_median").alias("train_median"), F.col("second_median").alias("test_median"))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model inputs differ between training and test areas, and by how much."""
    return input_drift(read_parcels(spark, data_dir), fresh_path(spark, "input_drift"))
