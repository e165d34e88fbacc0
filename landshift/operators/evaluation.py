"""Classification metrics from (truth, prediction) rows, per group.

Every metric comes from one small table of confusion counts per group
(``groupBy(group, truth, prediction).count()``), so the only pass over
the scored rows is a partial aggregate; the rest works on at most
groups x classes x classes rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.vocab import CLASSES


def predict_argmax(scores: Column) -> Column:
    """0-based position of the largest score, lowest position on ties; nulls ignored."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values (a partial aggregate)."""
    cols = [c for c in df.columns]
    best = F.max_by(F.struct(*cols), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_row")).select("_row.*")


def confusion_counts(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Counts per group, truth and prediction."""
    return scored.groupBy(*groups, "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_table(spark: SparkSession, classes: list[str] = CLASSES) -> list[str]:
    """The class list, by number."""
    return list(classes)


def _with_classes(groups_df: DataFrame, classes: list[str], number: str = "class") -> DataFrame:
    """Each group row repeated once per class, with the class number and name."""
    listed = F.array(*[F.struct(F.lit(i).alias(number), F.lit(c).alias("class_name")) for i, c in enumerate(classes)])
    return groups_df.select("*", F.inline(listed))


def per_class(counts: DataFrame, groups: list[str], classes: list[str]) -> DataFrame:
    """Precision, recall, F1, support and predicted count for every class of every group."""
    truth = counts.groupBy(*groups, F.col("truth").alias("class")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n"))).alias("tp"))
    pred = counts.groupBy(*groups, F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    grid = _with_classes(counts.select(*groups).distinct(), classes)
    t = (grid.join(truth, [*groups, "class"], "left").join(pred, [*groups, "class"], "left")
             .fillna(0, ["support", "tp", "predicted"]))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return t.select(*groups, "class", "class_name", precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1"), F.col("support").cast("long").alias("support"),
                    F.col("predicted").cast("long").alias("predicted"), F.col("tp").cast("long").alias("tp"))


def fold_metrics(counts: DataFrame, groups: list[str], classes: list[str]) -> DataFrame:
    """accuracy, balanced_accuracy, f1_weighted and f1_macro with n_rows per group."""
    pc = per_class(counts, groups, classes)
    return pc.groupBy(*groups).agg(
        F.sum("support").alias("n_rows"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1_weighted"),
        F.avg(F.when(F.col("support") + F.col("predicted") > 0, F.col("f1"))).alias("f1_macro"))


def confusion_matrix(counts: DataFrame, groups: list[str], classes: list[str]) -> DataFrame:
    """Rows true class, columns ``pred_k``; all classes present, zeros filled."""
    wide = counts.groupBy(*groups, F.col("truth").alias("true_class")).pivot(
        "prediction", list(range(len(classes)))).agg(F.sum("n"))
    grid = _with_classes(counts.select(*groups).distinct(), classes, "true_class").drop("class_name")
    cols = [F.coalesce(F.col(str(k)), F.lit(0)).cast("long").alias(f"pred_{k}") for k in range(len(classes))]
    return grid.join(wide, [*groups, "true_class"], "left").select(*groups, "true_class", *cols)


def summary(metrics_long: DataFrame, groups: list[str]) -> DataFrame:
    """Mean and population deviation of each metric across folds."""
    return metrics_long.groupBy(*groups, "metric").agg(
        F.count("value").cast("int").alias("n_folds"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"))
