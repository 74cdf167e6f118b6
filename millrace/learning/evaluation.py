"""Exact metrics for multiple binary classifiers, computed from `score` and binary (0/1) `label` columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import clip, ratio_or_zero
from millrace.operators.ordering import running_sums

# Epsilon used to clip probabilities away from 0 and 1 when computing log loss.
PROBABILITY_FLOOR = 1e-15

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
RATE_COLUMNS = ("precision", "recall", "accuracy", "f1")


def with_rates(confusion_counts: DataFrame) -> DataFrame:
    """Add the `RATE_COLUMNS` derived from confusion matrix counts. A rate with a zero denominator is 0."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COLUMNS)
    return confusion_counts.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def count_by_threshold(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labels per model and distinct score, ranked by descending score, as input to all curves and metrics.

    `positives` and `negatives` count rows with exactly that score; `tp` and `fp` count rows at or above it.
    """
    label_counts = predictions.groupBy(*keys, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )
    return running_sums(
        label_counts,
        keys,
        [F.desc("score")],
        point_no=F.lit(1),
        tp=F.col("positives"),
        fp=F.col("negatives"),
    )


def compute_curves(threshold_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC and precision-recall curve points, starting at point 0 (no positive predictions)."""
    point = F.struct("point_no", F.col("score").alias("threshold"), "tp", "fp")
    origin = F.struct(
        F.lit(0).alias("point_no"),
        F.lit(None).alias("threshold"),
        F.lit(0).alias("tp"),
        F.lit(0).alias("fp"),
    )
    points = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return threshold_counts.select(
        *keys, F.inline(points), "tp_overall", "fp_overall"
    ).select(
        *keys,
        "point_no",
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "tp_overall").alias("recall"),
        F.try_divide("fp", "fp_overall").alias("false_positive_rate"),
        F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), F.lit(1.0)).alias(
            "precision"
        ),
    )


def compute_metrics(
    threshold_counts: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Compute confusion counts, rates, `log_loss` and `auc` per model and `rule` (a named predicate on `score`)."""
    positives = F.col("positives")
    negatives = F.col("negatives")

    def build_confusion_struct(name: str, predicts_positive: Column) -> Column:
        cells = (
            (predicts_positive, positives),
            (predicts_positive, negatives),
            (~predicts_positive, positives),
            (~predicts_positive, negatives),
        )
        counts = (
            F.sum(condition.cast("int") * row_count).alias(column)
            for column, (condition, row_count) in zip(
                CONFUSION_COLUMNS, cells, strict=True
            )
        )
        return F.struct(F.lit(name).alias("rule"), *counts)

    probability = clip(F.col("score"), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    cross_entropy = -(
        positives * F.log(probability) + negatives * F.log(1 - probability)
    )
    concordant_pairs = negatives * (F.col("tp") - positives / 2)
    totals = threshold_counts.groupBy(*keys).agg(
        F.array(
            *(build_confusion_struct(name, rule) for name, rule in rules.items())
        ).alias("rules"),
        (F.sum(cross_entropy) / F.sum(positives + negatives)).alias("log_loss"),
        F.try_divide(
            F.sum(concordant_pairs), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
    metrics = with_rates(totals.select(*keys, F.inline("rules"), "log_loss", "auc"))
    return metrics.select(
        *keys, "rule", *CONFUSION_COLUMNS, *RATE_COLUMNS, "log_loss", "auc"
    )
