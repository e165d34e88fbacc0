"""Per-area jobs on tags, image indices, labels and input audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.functions.text import split_tags as split_tag_string
from landshift.operators import geometry as geo
from landshift.operators import labels as lab
from landshift.operators import spectral, tags
from landshift.operators.numbering import hashed_positions, ordered_positions
from landshift.operators.slots import observation_columns, with_slot_arrays
from landshift.session import spread
from landshift.sources.tables import parcels as read_parcels
from landshift.vocab import GEO_TAGS, IMAGE_FIELDS, URBAN_TAGS, raw_image_columns

FOLD_SEED = 42
N_FOLDS = 3


def _neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_parcels(spark, data_dir)
    return p.select("area_id", *tags.neighbourhood_block(F.col("urban_type"), F.col("geography_type")))


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urban and geography tag strings as tag lists."""
    return read_parcels(spark, data_dir).select(
        "area_id", split_tag_string(F.col("urban_type")).alias("urban_tags"),
        split_tag_string(F.col("geography_type")).alias("geo_tags"))


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per known urban and geography tag."""
    cols = ["urban_" + t.replace(" ", "_") for t in URBAN_TAGS] + ["geo_" + t.replace(" ", "_") for t in GEO_TAGS]
    return _neighbourhood(spark, data_dir).select("area_id", *cols)


def urban_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal density from the densest urban tag."""
    return _neighbourhood(spark, data_dir).select("area_id", "urban_density_score")


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of urban and geography tags."""
    return _neighbourhood(spark, data_dir).select("area_id", "n_urban_tags", "n_geo_tags")


def keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Water, dense forest, farms and rural substring flags."""
    return _neighbourhood(spark, data_dir).select("area_id", "has_water", "has_dense_forest", "has_farms", "is_rural")


def neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole neighbourhood block."""
    return _neighbourhood(spark, data_dir)


MEANS, DEVIATIONS = ([f for f in IMAGE_FIELDS if f.endswith(end)] for end in ("_mean", "_std"))


def _timeline(spark: SparkSession, data_dir: str, images: list[str] = IMAGE_FIELDS) -> DataFrame:
    return with_slot_arrays(spread(read_parcels(spark, data_dir).select(*observation_columns(images, statuses=False))))


def band_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six band statistics at chronological positions 1..5."""
    return _timeline(spark, data_dir).select("area_id", *spectral.band_timeline(F.col("tl")))


def _index(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        images = DEVIATIONS if name == "texture" else MEANS
        return _timeline(spark, data_dir, images).select("area_id", *spectral.index_timeline(F.col("tl"), name))
    job.__doc__ = f"The {name} index at chronological positions 1..5."
    job.__name__ = name
    return job


brightness = _index("brightness")
texture = _index("texture")
excess_green = _index("exg")
excess_red = _index("exr")
saturation = _index("saturation")


def index_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last minus first value of each image index."""
    return _timeline(spark, data_dir).select("area_id", *spectral.index_deltas(F.col("tl")))


def training_labels(parcels: DataFrame) -> DataFrame:
    """Training areas with their class name and encoded target."""
    return (parcels.where(F.col("dataset") == "train")
                   .select("area_id", "change_type", lab.label_encode(F.col("change_type")).alias("target_change_type")))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class name to class number for training areas."""
    return training_labels(read_parcels(spark, data_dir))


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of classes from the largest label, with labelled and unlabelled counts."""
    t = training_labels(read_parcels(spark, data_dir))
    return t.agg(F.coalesce(F.max("target_change_type") + 1, F.lit(0)).cast("int").alias("n_classes"),
                 F.count("target_change_type").alias("labelled_rows"),
                 F.count_if(F.col("target_change_type").isNull()).alias("null_label_rows"))


def fold_assignment(labelled: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Stratified folds: within each class, seeded hash order, then round robin."""
    positioned = hashed_positions(labelled, ["target_change_type"], "area_id", seed, out="_p")
    return positioned.withColumn("fold", (F.col("_p") % n_folds).cast("int")).drop("_p")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled training area in one of three class-balanced folds."""
    labelled = training_labels(read_parcels(spark, data_dir)).where(F.col("target_change_type").isNotNull())
    return fold_assignment(labelled.select("area_id", "target_change_type"))


def submission_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based ids of kept test areas in area_id order."""
    test = read_parcels(spark, data_dir).where((F.col("dataset") == "test") & geo.has_vertex(F.col("geometry")))
    return ordered_positions(test.select("area_id"), "area_id", out="Id").select("Id", "area_id")


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 raw image columns cleaned for the model."""
    p = read_parcels(spark, data_dir)
    return p.select("area_id", *[lab.sanitize(F.col(c)).alias(c) for c in raw_image_columns()])


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned image columns as one single-precision array per area."""
    p = read_parcels(spark, data_dir)
    return p.select("area_id", F.array(*[lab.sanitize(F.col(c)).cast("float") for c in raw_image_columns()])
                    .alias("features"))


def audit_columns(df: DataFrame, columns: list[str], clip: float = lab.CLIP) -> DataFrame:
    """Per column: nulls, NaN, infinities, clipped values, and non-finite values left after cleaning."""
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [F.count_if(x.isNull()).alias(f"{c}|n_null"), F.count_if(F.isnan(x)).alias(f"{c}|n_nan"),
                 F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"{c}|n_infinite"),
                 F.count_if(~lab.is_nonfinite(x) & (F.abs(x) > F.lit(clip))).alias(f"{c}|n_clipped"),
                 F.count_if(lab.is_nonfinite(lab.sanitize(x))).alias(f"{c}|n_nonfinite_after")]
    wide = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                       *[F.col(f"`{c}|{m}`").alias(m) for m in
                                         ("n_null", "n_nan", "n_infinite", "n_clipped", "n_nonfinite_after")])
                              for c in columns]))
    return wide.select(rows)


def require_finite(audit: DataFrame) -> DataFrame:
    """Fail when cleaning left any non-finite value; otherwise return the audit."""
    audit = audit.cache()
    bad = [r["column_name"] for r in audit.where(F.col("n_nonfinite_after") > 0).select("column_name").collect()]
    if bad:
        raise ValueError(f"non-finite model inputs remain in: {bad[:20]}")
    return audit


def finite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the raw image columns of training areas; fails on leftover non-finite values."""
    train = read_parcels(spark, data_dir).where(F.col("dataset") == "train")
    return require_finite(audit_columns(train, raw_image_columns()))


def schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and type of every input column the feature job needs."""
    rows = lab.schema_report(read_parcels(spark, data_dir))
    return spark.createDataFrame(rows, "column_name string, required boolean, present boolean, "
                                       "data_type string, ok boolean")


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: geometry, date and label faults that change the features."""
    p = read_parcels(spark, data_dir)
    g = F.col("geometry")
    faults = lab.date_faults()
    code = lab.label_encode(F.col("change_type"))
    return p.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(g.isNull()).alias("null_geometry"),
        F.count_if(g.isNotNull() & ~geo.has_vertex(g)).alias("empty_geometry"),
        F.count_if(geo.has_vertex(g) & geo.is_nonfinite(g)).alias("nonfinite_geometry"),
        F.sum(faults["bad_dates"]).cast("long").alias("bad_dates"),
        F.sum(faults["null_dates"]).cast("long").alias("null_dates"),
        F.count_if(faults["undated"]).alias("undated_areas"),
        F.count_if(F.col("change_type").isNotNull() & code.isNull()).alias("unknown_labels"),
        F.count_if(F.col("change_type").isNull()).alias("null_labels"))


def unlisted_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw statuses that are not exactly listed, with their trimmed form."""
    return lab.unlisted_status_counts(read_parcels(spark, data_dir))
