"""The feature table of the model: every derived block on one row per kept area.

All blocks come from the same parcels row (the geometry block also needs
its file's UTM zone, a broadcast one-row-per-dataset table), so the
whole table is one projection pass with no joins between blocks. The
table carries the sorted slot columns, the encoded target for training
rows and the 279 derived columns. Each derived column names its group in
its metadata, which says what the model takes as input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from landshift.operators import sequence as seq
from landshift.operators import spectral, tags
from landshift.operators.labels import label_encode
from landshift.operators.slots import observation_columns, with_slot_arrays
from landshift.plans import geometry_jobs as gj
from landshift.plans.timeline_jobs import status_flag_columns
from landshift.sources.tables import parcels as read_parcels
from landshift.vocab import IMAGE_FIELDS, N_SLOTS

TARGET = "target_change_type"
# Columns that identify rows or describe storage; never model features.
NON_FEATURES = {"area_id", "srid", "fold", "index", TARGET}


def sorted_slot_columns(n_slots: int = N_SLOTS) -> list:
    """The slot families in chronological order: parsed date, filled status, image values (0-based)."""
    out = []
    for i in range(n_slots):
        s = F.get(F.col("slots"), i)
        out.append(s["obs_date"].alias(f"date{i}"))
    for i in range(n_slots):
        out.append(F.get(F.col("slots"), i)["status_filled"].alias(f"change_status_date{i}"))
    for i in range(n_slots):
        s = F.get(F.col("slots"), i)
        out += [s[f].alias(f"img_{f}_date{i}") for f in IMAGE_FIELDS]
    return out


def feature_blocks() -> dict[str, list[Column]]:
    """The derived columns of each feature group, over an area table with measures and sequence columns."""
    tl, place = F.col("tl"), (F.col("urban_type"), F.col("geography_type"))
    return {
        "geometry": [F.col(m) for m in gj.MEASURES],
        "tags": tags.tag_flags(*place),
        "neighbourhood": tags.neighbourhood_scores(*place),
        "image": spectral.image_block(tl),
        "time": [*seq.sequence_block(tl, rs=F.col("runs"), tr=F.col("tr")), *seq.progress_block(tl)],
        "status_flags": status_flag_columns(F.col("slots")),
    }


def _table(measured: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    areas = seq.with_sequence_columns(with_slot_arrays(measured))
    target = F.when(F.col("dataset") == "train", label_encode(F.col("change_type"))).alias(TARGET)
    blocks = feature_blocks()
    table = areas.select("area_id", "dataset", *keep, *sorted_slot_columns(), "urban_type", "geography_type", "change_type",
                         target, *[column for block in blocks.values() for column in block])
    groups = [group for group, block in blocks.items() for _ in block]
    plain, derived = table.columns[:-len(groups)], table.columns[-len(groups):]
    return table.select(*plain, *[F.col(name).alias(name, metadata={"group": group})
                                  for name, group in zip(derived, groups)])


def build_feature_table(parcels: DataFrame, keep: Sequence[str] = (), file_areas: DataFrame | None = None) -> DataFrame:
    """Kept areas of all datasets with sorted slots, target and the derived feature blocks.

    Further input columns named in ``keep`` are carried along; ``file_areas``
    are all areas of the input files, where ``parcels`` are only some.
    Stops when a date, status or label column is missing, which would
    otherwise turn into default values.
    """
    missing = {*observation_columns(), "dataset", "geometry", "urban_type", "geography_type", "change_type"} - set(
        parcels.columns)
    if missing:
        raise ValueError(f"the area table lacks {', '.join(sorted(missing))}")
    return _table(gj.geometry_table(parcels, file_areas), keep)


def feature_schema(parcels: DataFrame) -> DataFrame:
    """An empty feature table for the columns of ``parcels``; makes no Spark job."""
    empty = parcels.sparkSession.createDataFrame([], parcels.schema)
    return _table(empty.withColumns({m: F.lit(0 if m == "num_vertices" else 0.0) for m in gj.MEASURES}))


def _shared(train: DataFrame, test: DataFrame) -> list[StructField]:
    return [f for f in train.schema.fields if f.name in set(test.columns) and f.name not in NON_FEATURES]


def feature_groups(train: DataFrame, test: DataFrame) -> list[tuple[str, str]]:
    """(group, column) of the derived columns that both tables have, group after group."""
    return [(f.metadata["group"], f.name) for f in _shared(train, test) if "group" in f.metadata]


def model_features(train: DataFrame, test: DataFrame) -> list[tuple[str, str]]:
    """(group, column) of every model input: the groups, then the other numeric columns of both tables."""
    other = [("other", f.name) for f in _shared(train, test) if "group" not in f.metadata]
    numeric = {f.name for f in train.schema.fields if isinstance(f.dataType, NumericType)}
    return [(g, c) for g, c in feature_groups(train, test) + other if c in numeric]


def align(test: DataFrame, features: list[str], keep: list[str] = ("area_id",)) -> DataFrame:
    """The test table with exactly the training features in order; absent ones are 0."""
    present = set(test.columns)
    return test.select(*keep, *[F.col(c) if c in present else F.lit(0.0).alias(c) for c in features])


def features_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test feature tables of a data folder, each computed from its own areas alone."""
    parcels = read_parcels(spark, data_dir)
    train, test = (build_feature_table(parcels.where(F.col("dataset") == name)).drop("dataset") for name in ("train", "test"))
    return train, test


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feature table, training and test rows."""
    return build_feature_table(read_parcels(spark, data_dir))


def feature_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of the grouped model columns: group, position, column."""
    table = feature_schema(read_parcels(spark, data_dir))
    rows = [(g, i, c) for i, (g, c) in enumerate(feature_groups(table, table))]
    return spark.createDataFrame(rows, "group string, position int, column string")


def numeric_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of all model inputs, other numeric columns included, with their types."""
    table = feature_schema(read_parcels(spark, data_dir))
    rows = [(g, i, c, table.schema[c].dataType.simpleString()) for i, (g, c) in enumerate(model_features(table, table))]
    return spark.createDataFrame(rows, "group string, position int, column string, data_type string")


def align_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test feature table aligned to the training features."""
    parcels = read_parcels(spark, data_dir)
    test = build_feature_table(parcels.where(F.col("dataset") == "test")).drop("dataset")
    return align(test, [c for _, c in model_features(feature_schema(parcels), test)])
