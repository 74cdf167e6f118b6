"""Machine learning jobs that run on the `molecules` and `embeddings` datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning.clustering import nearest_class_centroids
from millrace.learning.evaluation import (
    compute_curves,
    compute_metrics,
    count_by_threshold,
)
from millrace.learning.features import explode_features, rank_features
from millrace.learning.logistic import full_batch_curves, sweep_optimizers, train_sgd
from millrace.learning.molecules import molecule_examples
from millrace.learning.trees import compare_trees, decision_surfaces, screen_for_recall
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset, read_repartitioned

_MOLECULE_COLUMN_MAPPING = {
    "id": "molecule_id",
    "label": "activity",
    "feature": "descriptor",
}


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return molecule_examples(read_repartitioned(spark, data_dir, "molecules"))


def _descriptor_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    descriptor_scores = explode_features(_load_examples(spark, data_dir)).toDF(
        "descriptor", "score", "label"
    )
    return count_by_threshold(descriptor_scores, ["descriptor"])


def molecule_tree_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for two decision trees and two random forests."""
    return compare_trees(
        _load_examples(spark, data_dir), scratch_path(spark, "tree-curves")
    )


def molecule_high_recall_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen held-out molecules for activity with a high-recall random forest."""
    predictions = screen_for_recall(
        _load_examples(spark, data_dir), scratch_path(spark, "screening-metrics")
    )
    return predictions.withColumnsRenamed(_MOLECULE_COLUMN_MAPPING)


def tree_decision_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decision surfaces of four trees over descriptors 1 and 5."""
    feature_pair = F.array(F.get("features", 0), F.get("features", 4))
    return decision_surfaces(
        _load_examples(spark, data_dir).withColumn("features", feature_pair)
    )


def molecule_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank descriptors by mutual information with activity and flag the top 36 as selected."""
    return rank_features(_load_examples(spark, data_dir), keep=36).withColumnsRenamed(
        _MOLECULE_COLUMN_MAPPING
    )


def molecule_optimizer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logistic regression loss and accuracy for three optimisers and five learning rates."""
    return sweep_optimizers(
        _load_examples(spark, data_dir), scratch_path(spark, "sweep")
    )


def logistic_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per epoch for gradient descent and Adam."""
    return full_batch_curves(_load_examples(spark, data_dir))


def logistic_stochastic_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score held-out molecules with a logistic regression model trained by SGD."""
    predictions = train_sgd(
        _load_examples(spark, data_dir), scratch_path(spark, "logistic-model")
    )
    return predictions.withColumnsRenamed(_MOLECULE_COLUMN_MAPPING)


def score_threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each descriptor as an activity classifier at two thresholds."""
    rules = {">=0.2": F.col("score") >= 0.2, ">0.5": F.col("score") > 0.5}
    return compute_metrics(
        _descriptor_threshold_counts(spark, data_dir), ["descriptor"], rules
    )


def score_roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC and precision-recall curves for each descriptor."""
    return compute_curves(_descriptor_threshold_counts(spark, data_dir), ["descriptor"])


def embedding_nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest class centroid for each embedding."""
    return nearest_class_centroids(read_dataset(spark, data_dir, "embeddings"))
