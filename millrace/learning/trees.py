"""Decision trees and random forests, evaluated on held-out examples.

MLlib assembles a model in a single process, and a deep tree's size grows with its training data. Every job here
therefore fits on at most `max_training_rows` rows of the training split, and scores the full test split.
"""

import math
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.estimators import fit, score, run_experiments
from millrace.learning.evaluation import (
    CONFUSION_COLUMNS,
    RATE_COLUMNS,
    compute_curves,
    compute_metrics,
    count_by_threshold,
)
from millrace.learning.examples import (
    bounded_sample,
    split_examples,
    with_class_weights,
)
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate

# Tree depths to compare (the last is MLlib's maximum), and the number of trees per forest.
SHALLOW, DEEP, DEEPEST = 3, 20, 30
NUM_TREES = 100

MAX_TRAINING_ROWS = 20_000


def build_random_forest(
    max_depth: int, seed: int, trees: int = NUM_TREES
) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        minInstancesPerNode=5,
        cacheNodeIds=True,
        seed=seed,
    )


def compare_trees(
    examples: DataFrame,
    output: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Evaluate shallow and deep trees and forests, and write their ROC and precision-recall curves to `output`."""
    train_df, test_df = split_examples(examples)
    sample = bounded_sample(train_df, max_training_rows, seed)

    def fit_and_score(estimator: Estimator) -> DataFrame:
        return score(fit(estimator, sample), test_df)

    experiments = {
        "small_tree": partial(
            fit_and_score, DecisionTreeClassifier(maxDepth=SHALLOW, seed=seed)
        ),
        "deep_tree": partial(
            fit_and_score,
            DecisionTreeClassifier(maxDepth=DEEP, seed=seed, cacheNodeIds=True),
        ),
        "small_forest": partial(fit_and_score, build_random_forest(SHALLOW, seed)),
        "deep_forest": partial(fit_and_score, build_random_forest(DEEP, seed)),
    }
    threshold_counts = materialize(
        count_by_threshold(
            run_experiments(examples.sparkSession, experiments), ["model"]
        )
    )
    compute_curves(threshold_counts, ["model"]).write.parquet(
        output, partitionBy="model"
    )
    return compute_metrics(
        threshold_counts, ["model"], {">0.5": F.col("score") > 0.5}
    ).select(
        "model",
        F.lit(train_df.count()).cast("bigint").alias("train_rows"),
        sum(map(F.col, CONFUSION_COLUMNS)).alias("test_rows"),
        (F.col("tp") + F.col("fn")).alias("test_positives"),
        *CONFUSION_COLUMNS,
        *RATE_COLUMNS,
        "log_loss",
        "auc",
    )


def screen_for_recall(
    examples: DataFrame,
    output: str,
    threshold: float = 0.2,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Score the test split with a class-balanced forest and a low threshold, and write its metrics to `output`."""
    train_df, test_df = split_examples(examples)
    sample = with_class_weights(
        bounded_sample(train_df, max_training_rows, seed), F.col("label")
    )
    model = fit(build_random_forest(DEEP, seed).setWeightCol("class_weight"), sample)
    predictions = materialize(score(model, test_df))
    predicts_positive = F.col("score") >= threshold
    compute_metrics(
        count_by_threshold(predictions, []), [], {f">={threshold}": predicts_positive}
    ).write.parquet(output)
    return predictions.select(
        "id",
        "label",
        F.col("score").alias("probability"),
        predicts_positive.cast("int").alias("predicted"),
    )


def _build_feature_grid(examples: DataFrame, step: float, border: float) -> DataFrame:
    features = [F.col("features")[index] for index in (0, 1)]
    bounds = examples.agg(
        *(
            F.array(F.min(feature) - border, F.max(feature) + border)
            for feature in features
        )
    ).first()
    if bounds[0][0] is None:
        raise ValueError("There are no rows to learn from.")
    grid = examples.sparkSession.range(1, numPartitions=1).drop("id")
    for axis, (low, high) in zip("xy", bounds, strict=True):
        last_step = math.ceil((high - 1e-9 - low) / step) - 1
        grid = grid.withColumn(
            f"{axis}_step", F.explode(F.sequence(F.lit(0), F.lit(last_step)))
        )
        grid = grid.withColumn(axis, low + F.col(f"{axis}_step") * step)
    return grid.withColumn("features", F.array("x", "y"))


def decision_surfaces(
    examples: DataFrame,
    step: float = 0.05,
    border: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Predict on a grid covering a 2D feature space, using trees of several depths and minimum leaf sizes."""
    train_df, test_df = split_examples(examples, test_share=0.3, seed=seed)
    sample = bounded_sample(train_df, max_training_rows, seed)
    grid = _build_feature_grid(train_df, step, border)
    predicted = (F.col("score") > 0.5).cast("int")

    def compute_surface(max_depth: int, min_leaf_size: int = 1) -> DataFrame:
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=min_leaf_size,
            seed=seed,
            cacheNodeIds=True,
        )
        tree = fit(estimator, sample)
        accuracy = scalar_aggregate(
            score(tree, test_df), F.avg((predicted == F.col("label")).cast("int"))
        )
        return score(tree, grid).select(
            "x_step",
            "y_step",
            "x",
            "y",
            predicted.alias("predicted"),
            accuracy.alias("test_accuracy"),
        )

    experiments = {
        "depth_2": partial(compute_surface, 2),
        "depth_5": partial(compute_surface, 5),
        "deep": partial(compute_surface, DEEPEST),
        "leaf_5": partial(compute_surface, DEEPEST, min_leaf_size=5),
    }
    return run_experiments(examples.sparkSession, experiments)
