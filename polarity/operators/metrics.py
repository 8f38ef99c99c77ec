"""Evaluation of predictions against true labels.

Everything derives from one confusion table (one aggregation over the
predictions; one row per pair of labels), so the prediction pipeline runs once
for all metrics and the derived tables stay tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(predictions: DataFrame, true_col: str = "target", pred_col: str = "predicted_label") -> DataFrame:
    """``true_label, predicted_label, n_rows`` for every pair that occurs."""
    return predictions.groupBy(
        F.col(true_col).alias("true_label"), F.col(pred_col).alias("predicted_label")
    ).agg(F.count(F.lit(1)).alias("n_rows"))


def accuracy_from_confusion(conf: DataFrame) -> DataFrame:
    """One row: ``n``, ``n_correct`` and ``accuracy`` (null when ``n`` is 0)."""
    agg = conf.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(
            F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("n_rows"))), F.lit(0)
        ).cast("bigint").alias("n_correct"),
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n")))


def _ratio(num: str, den: str):
    # Any 0/0 counts as 0.
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).otherwise(F.lit(0.0))


def per_class(conf: DataFrame) -> DataFrame:
    """``label, tp, support, n_predicted, precision, recall, f1`` for every label
    that is true or predicted at least once."""
    sides = conf.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("true_label").alias("label"),
                    F.col("n_rows").alias("support"),
                    F.lit(0).cast("bigint").alias("n_predicted"),
                    F.when(F.col("true_label") == F.col("predicted_label"), F.col("n_rows"))
                    .otherwise(F.lit(0))
                    .cast("bigint")
                    .alias("tp"),
                ),
                F.struct(
                    F.col("predicted_label").alias("label"),
                    F.lit(0).cast("bigint").alias("support"),
                    F.col("n_rows").alias("n_predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    stats = sides.groupBy("label").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("n_predicted").alias("n_predicted")
    )
    stats = stats.withColumn("precision", _ratio("tp", "n_predicted")).withColumn(
        "recall", _ratio("tp", "support")
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return stats.withColumn("f1", f1)


def weighted_f1_from_confusion(conf: DataFrame) -> DataFrame:
    """One row: ``n`` and the support-weighted F1 over the true labels."""
    pc = per_class(conf)
    return pc.agg(
        F.sum("support").cast("bigint").alias("n"),
        F.try_divide(F.sum(F.col("support") * F.col("f1")), F.sum("support")).alias("weighted_f1"),
    )


def classification_report(conf: DataFrame) -> DataFrame:
    """Per-label precision, recall, F1 and support, then the ``accuracy``,
    ``macro avg`` and ``weighted avg`` rows (support = n in all three)."""
    pc = per_class(conf)
    labels = pc.select(
        F.col("label").alias("row_label"),
        "precision",
        "recall",
        "f1",
        F.col("support").cast("bigint").alias("support"),
    )
    totals = pc.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("n_correct"),
        F.avg("precision").alias("macro_p"),
        F.avg("recall").alias("macro_r"),
        F.avg("f1").alias("macro_f1"),
        F.sum(F.col("support") * F.col("precision")).alias("wp"),
        F.sum(F.col("support") * F.col("recall")).alias("wr"),
        F.sum(F.col("support") * F.col("f1")).alias("wf"),
    )
    n = F.col("n")
    acc = F.try_divide(F.col("n_correct").cast("double"), n)
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row_label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
                F.struct(
                    F.lit("macro avg").alias("row_label"),
                    F.col("macro_p").alias("precision"),
                    F.col("macro_r").alias("recall"),
                    F.col("macro_f1").alias("f1"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("row_label"),
                    F.try_divide(F.col("wp"), n).alias("precision"),
                    F.try_divide(F.col("wr"), n).alias("recall"),
                    F.try_divide(F.col("wf"), n).alias("f1"),
                ),
            )
        ).alias("r"),
        n.cast("bigint").alias("support"),
    ).select("r.*", "support")
    return labels.unionByName(summary)
