"""Image feature extraction with a frozen convolutional network whose weights are stored as a table of filters."""

from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.images.pixels import (
    CHANNELS,
    MAX_PIXEL_VALUE,
    IMAGE_FIELDS,
    split_into_batches,
    resize_images,
)
from millrace.operators.blocks import to_list_array
from millrace.operators.joins import fits_broadcast

_KERNEL = 3


def _collect_layers(network: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Collect each layer's weights (one row per filter) and biases. Missing, null and non-finite values become 0."""
    filters = network.select("layer", "filter_id", "bias", "weights")
    if not fits_broadcast(filters):
        raise ValueError("The network is larger than the broadcast limit.")
    layers, channels = [], CHANNELS
    for _, rows in groupby(
        filters.orderBy("layer", "filter_id").collect(), attrgetter("layer")
    ):
        patch_dim = channels * _KERNEL * _KERNEL
        parameters = np.array(
            [
                [row.bias, *(row.weights or []), *[0] * patch_dim][: 1 + patch_dim]
                for row in rows
            ],
            float,
        )
        parameters = np.nan_to_num(parameters, posinf=0, neginf=0)
        layers.append((parameters[:, 1:], parameters[:, 0]))
        channels = len(parameters)
    return layers


def _forward(
    layers: list[tuple[np.ndarray, np.ndarray]], activations: np.ndarray
) -> np.ndarray:
    for weights, biases in layers:
        batch_size, side = activations.shape[:2]
        padded = np.pad(activations, [(0, 0), (1, 1), (1, 1), (0, 0)])
        patches = sliding_window_view(padded, (_KERNEL, _KERNEL), axis=(1, 2)).reshape(
            batch_size, side, side, -1
        )
        activations = np.maximum(patches @ weights.T + biases, 0)
        if side > 1:
            activations = sliding_window_view(activations, (2, 2), axis=(1, 2))[
                :, ::2, ::2
            ].max(axis=(4, 5))
    return activations.reshape(len(activations), -1)


def extract_features(network: DataFrame, side: int = 16) -> Column:
    """Return the last layer's activations for a valid image, flattened in (row, column, channel) order.

    The image is first resized to `side` x `side` and scaled to [0, 1].
    `network` has one row per 3x3 filter: `layer`, `filter_id`, `bias`, and `weights` in (channel, row, column) order.
    Each layer applies a zero-padded convolution, ReLU and 2x2 max pooling.
    """
    layers = network.sparkSession.sparkContext.broadcast(_collect_layers(network))

    @F.arrow_udf("array<double>")
    def compute_features(
        heights: pa.Array, widths: pa.Array, pixels: pa.Array
    ) -> pa.Array:
        images = resize_images(heights, widths, pixels, side) / MAX_PIXEL_VALUE
        return to_list_array(
            np.vstack(
                [_forward(layers.value, batch) for batch in split_into_batches(images)]
            )
        )

    return compute_features(*IMAGE_FIELDS)
