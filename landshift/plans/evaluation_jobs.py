"""Evaluation jobs over stored cross-validation scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landshift.operators import evaluation as ev
from landshift.operators.labels import label_encode
from landshift.sources.tables import cv_predictions, model_runs, parcels as read_parcels
from landshift.vocab import CLASSES

GROUPS = ["run_id", "fold"]
TARGET = "target_change_type"
METRICS = ["accuracy", "balanced_accuracy", "f1_weighted", "f1_macro"]


def latest_scores_of(preds: DataFrame) -> DataFrame:
    """The last written row per run and area."""
    return ev.latest_per_key(preds.select("run_id", "area_id", "pred_id", "fold", "scores", "scored_at"),
                             ["run_id", "area_id"], ["scored_at", "pred_id"])


def scored_rows(preds: DataFrame, parcels: DataFrame) -> DataFrame:
    """Latest score rows with prediction and truth; unusable rows left out."""
    truth = (parcels.where(F.col("dataset") == "train")
                    .select("area_id", label_encode(F.col("change_type")).alias("truth"))
                    .where(F.col("truth").isNotNull()))
    latest = latest_scores_of(preds).where(F.col("scores").isNotNull())
    return (latest.join(truth, "area_id")
                  .withColumn("prediction", ev.predict_argmax(F.col("scores")))
                  .where(F.col("prediction").isNotNull()))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_counts(scored_rows(cv_predictions(spark, data_dir), read_parcels(spark, data_dir)), GROUPS)


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.fold_metrics(_counts(spark, data_dir), GROUPS, ev.class_table(spark))


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score row per run and area: the latest written."""
    return latest_scores_of(cv_predictions(spark, data_dir))


def predict_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class of every stored score row."""
    p = cv_predictions(spark, data_dir)
    return p.select("pred_id", "run_id", "area_id", "fold", ev.predict_argmax(F.col("scores")).alias("prediction"))


def _metric(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _fold_metrics(spark, data_dir).select(*GROUPS, F.col("n_rows").cast("long"), name)
    job.__name__ = name
    job.__doc__ = f"{name} per run and fold of the latest held-out scores."
    return job


accuracy = _metric("accuracy")
balanced_accuracy = _metric("balanced_accuracy")
f1_weighted = _metric("f1_weighted")
f1_macro = _metric("f1_macro")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of all six classes per run and fold."""
    pc = ev.per_class(_counts(spark, data_dir), GROUPS, ev.class_table(spark))
    return pc.select(*GROUPS, "class", "class_name", "precision", "recall", "f1", "support")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-by-six confusion counts per run and fold."""
    return ev.confusion_matrix(_counts(spark, data_dir), GROUPS, ev.class_table(spark))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(run_id, fold, metric, value) for the four fold metrics and each class's F1."""
    counts = _counts(spark, data_dir)
    classes = ev.class_table(spark)
    fm = ev.fold_metrics(counts, GROUPS, classes)
    folds = fm.select(*GROUPS, F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                                  for m in METRICS])))
    per = ev.per_class(counts, GROUPS, classes).select(
        *GROUPS, F.concat(F.lit("f1_class_"), F.col("class").cast("string")).alias("metric"), F.col("f1").alias("value"))
    return folds.unionByName(per)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation across folds per run and metric."""
    return ev.summary(metrics_long(spark, data_dir), ["run_id"])


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run settings, completeness, scored rows and mean weighted F1."""
    runs = model_runs(spark, data_dir)
    latest = latest_scores_of(cv_predictions(spark, data_dir))
    scored = latest.groupBy("run_id").agg(F.count("scores").alias("n_scored"))
    mean_f1 = _fold_metrics(spark, data_dir).groupBy("run_id").agg(F.avg("f1_weighted").alias("mean_f1_weighted"))
    return (runs.join(scored, "run_id", "left").join(mean_f1, "run_id", "left")
                .select("run_id", "run_name", "rounds", "max_depth", "learning_rate",
                        F.col("finished_at").isNotNull().alias("finished"),
                        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"), "mean_f1_weighted"))


def disputed_labels(preds: DataFrame, parcels: DataFrame) -> DataFrame:
    """Training areas whose label is missing, unusable or not the class that the runs' mean scores favour.

    Mean scores are plain means over an area's runs, rounded to 6 decimals.
    """
    labels = parcels.where(F.col("dataset") == "train").select(
        "area_id", "change_type", label_encode(F.col("change_type")).alias(TARGET))
    scored = latest_scores_of(preds).withColumn("prediction", ev.predict_argmax(F.col("scores"))).where(
        F.col("prediction").isNotNull())
    means = F.array(*[F.round(F.avg(F.get("scores", F.lit(k))), 6) for k in range(len(CLASSES))])
    runs = scored.groupBy("area_id").agg(means.alias("means"), F.count(F.lit(1)).cast("int").alias("n_runs"),
                                         *[F.count_if(F.col("prediction") == k).alias(f"votes_{k}")
                                           for k in range(len(CLASSES))])
    votes = F.array(*[F.col(f"votes_{k}") for k in range(len(CLASSES))])
    suggested = F.col("suggested_class")
    return (runs.withColumn("suggested_class", ev.predict_argmax(F.col("means"))).join(labels, "area_id")
                .where(~suggested.eqNullSafe(F.col(TARGET)))
                .select("area_id", "change_type", TARGET, "suggested_class", "n_runs",
                        F.get(votes, suggested).cast("int").alias("n_agree"),
                        F.round(F.get("means", suggested) - F.get("means", F.col(TARGET)), 6).alias("margin")))


def label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training areas to relabel or check, with the class that the cross-validation runs suggest."""
    return disputed_labels(cv_predictions(spark, data_dir), read_parcels(spark, data_dir))


def calibration(preds: DataFrame, parcels: DataFrame, bins: int = 10) -> DataFrame:
    """Per run and confidence bin: mean confidence against accuracy, and the run's weighted mean gap between them.

    The confidence is the highest score as it stands; values outside 0 to 1 go to the outer bins.
    """
    unusable = F.exists("scores", lambda s: F.isnan(s) | (F.abs(s) == float("inf")))
    rows = scored_rows(preds, parcels).where(~F.coalesce(unusable, F.lit(False))).withColumn("confidence", F.array_max("scores"))
    number = sum((F.when(F.col("confidence") >= b / bins, 1).otherwise(0) for b in range(1, bins)), F.lit(0))
    table = rows.groupBy("run_id", number.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_areas"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"))
    run = Window.partitionBy("run_id")
    gap = F.col("n_areas") * F.abs(F.col("mean_confidence") - F.col("accuracy"))
    return table.withColumn("calibration_error", F.sum(gap).over(run) / F.sum("n_areas").over(run))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the class scores of each run can be read as probabilities."""
    return calibration(cv_predictions(spark, data_dir), read_parcels(spark, data_dir))
