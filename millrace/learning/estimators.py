"""Helpers for fitting MLlib classifiers and training several models concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.lineage import materialize

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def fit(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a binary classifier, even if the training data contains only one class."""
    return estimator.fit(
        vectorize_features(train_df).withMetadata("label", _BINARY_LABEL_METADATA)
    )


def score(model: Model, examples: DataFrame) -> DataFrame:
    """Replace the `features` column with `score`, the predicted probability of label 1."""
    probability = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(vectorize_features(examples)).select(
        *examples.drop("features").columns, probability
    )


def run_experiments(
    spark: SparkSession, experiments: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Run experiments concurrently and union their results, with each experiment's name in the `model` column.

    Training a tree runs a sequence of small jobs, so training one model at a time would leave most cores idle.
    """

    def run_experiment(name: str) -> DataFrame:
        return materialize(experiments[name]().select(F.lit(name).alias("model"), "*"))

    with ThreadPoolExecutor(len(experiments)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_experiment), name)
            for name in experiments
        ]
        return reduce(DataFrame.unionByName, (future.result() for future in futures))
