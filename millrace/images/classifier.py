"""Binary image classification, using a small convolutional network or a frozen pretrained one.

The small network has one layer of 3x3 filters with ReLU, global average pooling, and a logistic output.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.rules import recode
from millrace.images.folder import with_folder_labels
from millrace.images.network import extract_features
from millrace.images.pixels import (
    CHANNELS,
    MAX_PIXEL_VALUE,
    IMAGE_FIELDS,
    split_into_batches,
    is_valid_image,
    resize_images,
)
from millrace.learning.descent import (
    Parameters,
    run_local_sgd_epoch,
    log_losses,
    sigmoid,
)
from millrace.learning.estimators import fit, score
from millrace.operators.blocks import Sums, cached_blocks, hashed_blocks
from millrace.plans.lineage import materialize
from millrace.sources.local import create_local_dataframe

CLASSES = ("cat", "dog")
IMAGE_SIZE = 16

_KERNEL_SIZE = 3
_PATCH_DIM = _KERNEL_SIZE * _KERNEL_SIZE * CHANNELS


def _extract_patches(images: np.ndarray) -> np.ndarray:
    """Return patches shaped (images, positions, patch size), scaled to [0, 1] and centred on each image's mean colour."""
    centred = (images - images.mean(axis=(1, 2), keepdims=True)) / MAX_PIXEL_VALUE
    return sliding_window_view(
        centred, (_KERNEL_SIZE, _KERNEL_SIZE), axis=(1, 2)
    ).reshape(len(images), -1, _PATCH_DIM)


def predict(parameters: Parameters, images: np.ndarray) -> np.ndarray:
    filters, biases, output_weights, output_bias = parameters
    pooled = np.vstack(
        [
            np.maximum(_extract_patches(batch) @ filters + biases, 0).mean(axis=1)
            for batch in split_into_batches(images)
        ]
    )
    return sigmoid(pooled @ output_weights + output_bias)


def compute_gradients(
    parameters: Parameters,
    _: np.random.Generator,
    images: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Return the gradient of the mean log loss with respect to each parameter."""
    filters, biases, output_weights, output_bias = parameters
    patches = _extract_patches(images)
    activations = np.maximum(patches @ filters + biases, 0)
    pooled = activations.mean(axis=1)
    logit_grads = (sigmoid(pooled @ output_weights + output_bias) - labels) / len(
        labels
    )
    conv_grads = (activations > 0) * (
        logit_grads[:, None, None] * output_weights / patches.shape[1]
    )
    filter_grads = np.tensordot(patches, conv_grads, [(0, 1), (0, 1)])
    return (
        filter_grads,
        conv_grads.sum(axis=(0, 1)),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    )


def _get_labelled_images(files: DataFrame, classes: Sequence[str]) -> DataFrame:
    label = recode(
        F.col("class_name"), {name: label for label, name in enumerate(classes)}
    )
    images = with_folder_labels(files.filter(is_valid_image())).withColumn(
        "label", label
    )
    return materialize(
        images.dropna(subset="label").select(
            "path", "data_split", "label", *IMAGE_FIELDS
        )
    )


def _filter_splits(images: DataFrame, *splits: str) -> DataFrame:
    return images.filter(F.col("data_split").isin(*splits))


def _batch_to_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        resize_images(*batch.select(IMAGE_FIELDS).columns, IMAGE_SIZE).astype(
            np.float32
        ),
        batch["label"].to_numpy(),
    )


def _sum_loss_and_correct(
    parameters: Parameters, images: np.ndarray, labels: np.ndarray
) -> Sums:
    probabilities = predict(parameters, images)
    return log_losses(probabilities, labels).sum(), np.count_nonzero(
        (probabilities > 0.5) == labels
    )


def _report_accuracy(scored: DataFrame, output: str) -> DataFrame:
    """Return the predictions, and write each split's accuracy to `<output>/accuracy`."""
    predicted = (F.col("probability") > 0.5).cast("int").alias("predicted")
    predictions = materialize(
        scored.select("path", "data_split", "label", "probability", predicted)
    )
    accuracy = F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
        "accuracy"
    )
    predictions.groupBy("data_split").agg(
        F.count("*").alias("images"), accuracy
    ).write.parquet(f"{output}/accuracy")
    return predictions


def train_classifier(
    files: DataFrame,
    output: str,
    classes: Sequence[str] = CLASSES,
    epochs: int = 10,
    filters: int = 16,
    learning_rate: float = 0.02,
    batch_size: int = 16,
    block_rows: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Train the network on the 'train' split and score the 'val' and 'test' splits.

    In every epoch, each block of about `block_rows` images trains a local model, and the models are averaged.
    Per-epoch loss and accuracy are written to `<output>/history`, and the final accuracy to `<output>/accuracy`.
    """
    images = _get_labelled_images(files, classes)
    rng = np.random.default_rng(seed)
    history = []
    parameters = [
        rng.normal(0, (2 / _PATCH_DIM) ** 0.5, (_PATCH_DIM, filters)),
        np.zeros(filters),
        rng.normal(0, filters**-0.5, filters),
        np.zeros(1),
    ]
    train_context = hashed_blocks(
        _filter_splits(images, "train"), "path", block_rows, _batch_to_arrays
    )
    with train_context as train_blocks, cached_blocks(
        _filter_splits(images, "val"), _batch_to_arrays
    ) as val_blocks:
        for epoch in range(1, epochs + 1):
            parameters = run_local_sgd_epoch(
                train_blocks,
                parameters,
                compute_gradients,
                (seed, epoch),
                learning_rate,
                batch_size,
            )
            for split, blocks in (("train", train_blocks), ("val", val_blocks)):
                if blocks.rows:
                    loss, num_correct = blocks.sum(
                        partial(_sum_loss_and_correct, parameters)
                    )
                    history.append(
                        (epoch, split, loss / blocks.rows, num_correct / blocks.rows)
                    )
    schema = "epoch int, data_split string, loss double, accuracy double"
    create_local_dataframe(files.sparkSession, history, schema).write.parquet(
        f"{output}/history"
    )

    @F.arrow_udf("double")
    def predict_proba(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        return pa.array(
            predict(parameters, resize_images(heights, widths, pixels, IMAGE_SIZE))
        )

    return _report_accuracy(
        _filter_splits(images, "val", "test").withColumn(
            "probability", predict_proba(*IMAGE_FIELDS)
        ),
        output,
    )


def train_on_frozen_features(
    files: DataFrame,
    network: DataFrame,
    output: str,
    side: int = IMAGE_SIZE,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Extract image features with a pretrained network, and train only a logistic regression head on them.

    See `extract_features` for the schema of `network`. Returns the scored 'val' and 'test' images.
    """
    images = _get_labelled_images(files, classes).withColumn(
        "features", extract_features(network, side)
    )
    examples = materialize(images.drop(*IMAGE_FIELDS))
    head = fit(
        LogisticRegression(maxIter=30, regParam=0.001),
        _filter_splits(examples, "train"),
    )
    return _report_accuracy(
        score(head, _filter_splits(examples, "val", "test")).withColumnRenamed(
            "score", "probability"
        ),
        output,
    )
