"""Logistic regression with multiple optimisers and learning rates, trained in shared passes over the data."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import clip
from millrace.learning.descent import Adam, make_block_rng, log_losses, sigmoid
from millrace.learning.evaluation import PROBABILITY_FLOOR
from millrace.learning.examples import split_examples
from millrace.learning.features import rank_features
from millrace.operators.blocks import (
    Sums,
    cached_blocks,
    hashed_blocks,
    to_list_array,
    to_matrix,
)
from millrace.sources.files import materialize_parquet
from millrace.sources.local import create_local_dataframe

# Learning rates used in hyperparameter sweeps.
LEARNING_RATES = ("0.01", "0.05", "0.1", "0.5", "1")

_BLOCKS_PER_STEP = 16


class Run(NamedTuple):
    """A training configuration: 'gd', 'adam' or 'sgd', and a learning rate (a string, as it labels results)."""

    optimizer: str
    learning_rate: str


@dataclass(frozen=True)
class TrainedModels:
    """Training results. `weights` (bias last) and `losses` (one row per epoch) each have one column per run."""

    runs: Sequence[Run]
    weights: np.ndarray
    losses: np.ndarray

    def learning_curves(self, spark: SparkSession) -> DataFrame:
        """Return each run's mean training loss at the start of each epoch."""
        rows = [
            (*self.runs[run_index], epoch + 1, loss)
            for (epoch, run_index), loss in np.ndenumerate(self.losses)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "optimizer string, learning_rate string, epoch int, loss double",
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*run, weights[:-1], weights[-1])
            for run, weights in zip(self.runs, self.weights.T, strict=True)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "optimizer string, learning_rate string, weights array<double>, bias double",
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Return one row per example and run, replacing `features` with the positive-class `probability`."""
        weights = self.weights

        @F.arrow_udf("array<double>")
        def predict_proba(features: pa.Array) -> pa.Array:
            return to_list_array(sigmoid(_add_bias_column(features) @ weights))

        run_index = F.col("run")
        predictions = examples.select(
            "*", F.posexplode(predict_proba("features")).alias("run", "probability")
        )
        run_columns = {
            field: F.lit(list(values))[run_index]
            for field, values in zip(Run._fields, zip(*self.runs), strict=True)
        }
        return predictions.withColumns(run_columns).drop("features", "run")


def _add_bias_column(features: pa.Array) -> np.ndarray:
    return np.column_stack([to_matrix(features), np.ones(len(features))])


def _compute_sgd_updates(
    blocks: Sequence[tuple[np.ndarray, ...]],
    weights: np.ndarray,
    learning_rates: np.ndarray,
    batch_size: int,
    *seeds: int,
) -> np.ndarray:
    """Return each block's weight update after one epoch of mini-batches sampled from it with replacement.

    Steps are vectorized across blocks to amortize NumPy call overhead. Blocks that finish early get a step size of 0.
    """
    steps_per_block = [-(-len(inputs) // batch_size) for inputs, _ in blocks]
    batch_indices = np.zeros((max(steps_per_block), len(blocks), batch_size), dtype=int)
    step_sizes = np.zeros((max(steps_per_block), len(blocks), 1, len(learning_rates)))
    row_offset = 0
    for block_index, ((inputs, _), n_steps) in enumerate(
        zip(blocks, steps_per_block, strict=True)
    ):
        sampled_indices = make_block_rng(inputs, *seeds).integers(
            len(inputs), size=(n_steps, batch_size)
        )
        batch_indices[:n_steps, block_index], step_sizes[:n_steps, block_index] = (
            row_offset + sampled_indices,
            learning_rates / batch_size,
        )
        row_offset += len(inputs)

    inputs, labels = map(np.concatenate, zip(*blocks, strict=True))
    block_weights = np.repeat(weights[None], len(blocks), axis=0)
    for indices, batch_labels, step_size in zip(
        batch_indices, labels[batch_indices].astype(float), step_sizes, strict=True
    ):
        batch_inputs = inputs.take(indices, axis=0)
        block_weights -= step_size * (
            batch_inputs.mT @ (sigmoid(batch_inputs @ block_weights) - batch_labels)
        )
    return block_weights - weights


def train(
    examples: DataFrame,
    runs: Sequence[Run],
    epochs: int = 100,
    batch_size: int = 16,
    block_rows: int = 2000,
    seed: int = 42,
) -> TrainedModels:
    """Train unregularized, zero-initialized models with a bias term, using one pass over the examples per epoch.

    'gd' and 'adam' update once per epoch using the exact mean gradient. 'sgd' updates every `batch_size` rows
    within blocks of about `block_rows` rows, then averages across blocks; its result depends on these two parameters
    but not on the cluster. MLlib provides neither these optimisers nor their loss histories.
    """
    optimizers = np.array([run.optimizer for run in runs])
    if unknown := set(optimizers) - {"gd", "adam", "sgd"}:
        raise ValueError(f"Unknown optimisers: {sorted(map(str, unknown))}")
    learning_rates = np.array([float(run.learning_rate) for run in runs])
    is_stochastic = optimizers == "sgd"
    first_row = examples.select(F.size("features")).first()
    weights = np.zeros((first_row[0] + 1 if first_row else 1, len(runs)))

    def to_numpy_block(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _add_bias_column(batch["features"]), batch["label"].to_numpy()[:, None]

    def compute_partial_sums(
        bundle: Iterable[tuple[np.ndarray, ...]], weights: np.ndarray, epoch: int
    ) -> Iterator[Sums]:
        for block_group in batched(bundle, _BLOCKS_PER_STEP):
            sgd_updates = np.zeros((len(block_group), *weights.shape))
            if is_stochastic.any():
                sgd_updates[:, :, is_stochastic] = _compute_sgd_updates(
                    block_group,
                    weights[:, is_stochastic],
                    learning_rates[is_stochastic],
                    batch_size,
                    seed,
                    epoch,
                )
            for (inputs, labels), sgd_update in zip(
                block_group, sgd_updates, strict=True
            ):
                probabilities = sigmoid(inputs @ weights)
                loss = log_losses(probabilities, labels).sum(axis=0)
                yield loss, inputs.T @ (probabilities - labels), len(
                    inputs
                ) * sgd_update

    adam, losses = Adam(), []
    block_context = (
        hashed_blocks(examples, "id", block_rows, to_numpy_block)
        if is_stochastic.any()
        else cached_blocks(examples, to_numpy_block)
    )
    with block_context as blocks:
        for epoch in range(epochs if blocks.rows else 0):
            sums = blocks.sum_bundles(
                partial(compute_partial_sums, weights=weights, epoch=epoch)
            )
            loss, gradient, sgd_update = (total / blocks.rows for total in sums)
            direction = np.where(
                optimizers == "adam", adam.direction(gradient), gradient
            )
            weights = weights + np.where(
                is_stochastic, sgd_update, -learning_rates * direction
            )
            losses.append(loss)
    return TrainedModels(runs, weights, np.reshape(losses, (-1, len(runs))))


def _build_run_grid(*optimizers: str) -> list[Run]:
    return [Run(*params) for params in product(optimizers, LEARNING_RATES)]


def full_batch_curves(examples: DataFrame, epochs: int = 100) -> DataFrame:
    """Return learning curves for gradient descent and Adam at five learning rates on the training split."""
    train_df, _ = split_examples(examples)
    return train(train_df, _build_run_grid("gd", "adam"), epochs).learning_curves(
        examples.sparkSession
    )


def train_sgd(
    examples: DataFrame,
    output: str,
    learning_rate: str = "0.1",
    epochs: int = 100,
    batch_size: int = 16,
    block_rows: int = 2000,
) -> DataFrame:
    """Train one model with SGD, write its `weights` and `losses` under `output`, and score the test split."""
    train_df, test_df = split_examples(examples)
    models = train(
        train_df, [Run("sgd", learning_rate)], epochs, batch_size, block_rows
    )
    models.coefficients(examples.sparkSession).write.parquet(f"{output}/weights")
    models.learning_curves(examples.sparkSession).write.parquet(f"{output}/losses")
    predicted = (F.col("probability") > 0.5).cast("int").alias("predicted")
    return models.score(test_df).select("id", "label", "probability", predicted)


def sweep_optimizers(
    examples: DataFrame, output: str, keep_features: int = 36, epochs: int = 100
) -> DataFrame:
    """Compare three optimisers at five learning rates on the most informative features of the training split.

    Returns each run's final training loss and test accuracy, and writes `features` and `curves` under `output`.
    """
    train_df, test_df = split_examples(examples)
    selected = materialize_parquet(
        rank_features(train_df, keep_features).filter("selected"), f"{output}/features"
    )
    feature_subset = F.array(
        *(
            F.get("features", row.feature - 1)
            for row in sorted(selected.select("feature").collect())
        )
    )
    train_df = train_df.withColumn("features", feature_subset)
    test_df = test_df.withColumn("features", feature_subset)
    models = train(train_df, _build_run_grid("gd", "sgd", "adam"), epochs)
    models.learning_curves(examples.sparkSession).write.parquet(f"{output}/curves")

    is_test = F.col("is_test")
    is_positive = F.col("label") == 1
    probability = clip(F.col("probability"), PROBABILITY_FLOOR, 1 - PROBABILITY_FLOOR)
    loss = -F.log(F.when(is_positive, probability).otherwise(1 - probability))
    combined_df = train_df.withColumn("is_test", F.lit(False)).union(
        test_df.withColumn("is_test", F.lit(True))
    )
    return (
        models.score(combined_df)
        .groupBy(*Run._fields)
        .agg(
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.avg(F.when(~is_test, loss)).alias("train_loss"),
            F.avg(
                F.when(is_test, ((probability > 0.5) == is_positive).cast("int"))
            ).alias("accuracy"),
        )
    )
