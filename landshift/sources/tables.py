"""Readers for the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw areas, train and test together, one row per area."""
    return read_table(spark, data_dir, "parcels")


def site_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring feed of dated observations."""
    return read_table(spark, data_dir, "site_observations")


def feature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw GeoJSON Feature deliveries, one line per row."""
    return read_table(spark, data_dir, "feature_lines")


def cv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored class scores of cross-validation runs."""
    return read_table(spark, data_dir, "cv_predictions")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings and times of training runs."""
    return read_table(spark, data_dir, "model_runs")
