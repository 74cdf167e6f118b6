"""Feature selection by mutual information with the label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ordering import number_rows

_RANKING_DECIMALS = 12


def explode_features(examples: DataFrame) -> DataFrame:
    """Return one row per example and `feature` (1-based index), with its `value` and the `label`."""
    exploded = examples.select(
        "label", F.posexplode("features").alias("index", "value")
    )
    return exploded.select((F.col("index") + 1).alias("feature"), "value", "label")


def rank_features(examples: DataFrame, keep: int, bins: int = 10) -> DataFrame:
    """Bin features in [0, 1], rank them by mutual information with the label, and flag the top `keep`.

    Examples are aggregated into a contingency table per feature, so each window spans at most 2 * `bins` rows.
    """
    bin_index = F.least(F.floor(bins * F.col("value")), F.lit(bins - 1)).alias("bin")
    contingency = (
        explode_features(examples)
        .groupBy("feature", bin_index, "label")
        .agg(F.count("*").cast("double").alias("rows"))
    )
    total, bin_total, class_total = (
        F.sum("rows").over(Window.partitionBy("feature", *keys))
        for keys in ([], ["bin"], ["label"])
    )
    mi_term = (
        F.col("rows") / total * F.log(F.col("rows") * total / (bin_total * class_total))
    )
    scores = (
        contingency.select("feature", mi_term.alias("information"))
        .groupBy("feature")
        .agg(F.sum("information").alias("mutual_information"))
    )
    ranked = number_rows(
        scores, [], [F.round("mutual_information", _RANKING_DECIMALS).desc(), "feature"]
    )
    return ranked.withColumns(
        {
            "position": F.col("position").cast("int"),
            "selected": F.col("position") <= keep,
        }
    )
