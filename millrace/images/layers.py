"""Image convolution and pooling, with one row per output cell. Neither needs a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import relu, sigmoid
from millrace.images.pixels import (
    CHANNELS,
    MAX_PIXEL_VALUE,
    IMAGE_FIELDS,
    decode,
    is_valid_image,
)
from millrace.operators.blocks import iter_chunks

_CELLS_PER_BATCH = 100_000


def build_filter_bank(filters: int = 8, size: int = 3) -> np.ndarray:
    """Return deterministic, varied weights in [-0.5, 0.5], indexed by filter, kernel row, kernel column and channel."""
    weight_indices = np.arange(1, size * size * CHANNELS + 1).reshape(
        size, size, CHANNELS
    )
    return (np.multiply.outer(np.arange(1, filters + 1), weight_indices) % 11 - 5) / 10


def _apply_layer(
    images: DataFrame,
    layer_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    depth_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Apply `layer_fn`, which maps an image to arrays shaped (rows, columns, depth), and emit one row per cell."""
    axes = ["row_no", "col_no", depth_col]

    def compute_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, image in zip(
                batch["path"], decode(*batch.columns[1:]), strict=True
            ):
                outputs = layer_fn(image / MAX_PIXEL_VALUE)
                positions = np.indices(outputs[0].shape, np.int32).reshape(
                    len(axes), -1
                )
                columns = [
                    pa.repeat(path, outputs[0].size),
                    *positions,
                    *map(np.ravel, outputs),
                ]
                yield pa.record_batch(columns, ["path", *axes, *value_cols])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(compute_cells(batches), _CELLS_PER_BATCH):
            yield from chunk.to_batches(_CELLS_PER_BATCH)

    schema = ", ".join(
        [
            "path string",
            *(f"{axis} int" for axis in axes),
            *(f"{name} double" for name in value_cols),
        ]
    )
    return (
        images.filter(is_valid_image())
        .select("path", *IMAGE_FIELDS)
        .mapInArrow(process_partition, schema)
    )


def convolve(
    images: DataFrame,
    kernels: np.ndarray | None = None,
    bias: float | np.ndarray = 0.05,
    stride: int = 1,
    padding: int = 1,
) -> DataFrame:
    """Convolve each zero-padded image, scaled to [0, 1], and return `z`, `relu` and `sigmoid` per output cell.

    `kernels` defaults to `build_filter_bank()` and must use the same layout. `bias` is a scalar or one value per filter.
    """
    kernels = build_filter_bank() if kernels is None else kernels
    kernel_shape = kernels.shape[1:3]

    def convolve_image(image: np.ndarray) -> list[np.ndarray]:
        padded = np.pad(image, [(padding, padding), (padding, padding), (0, 0)])
        patches = sliding_window_view(padded, kernel_shape, axis=(0, 1))[
            ::stride, ::stride
        ]
        return [np.tensordot(patches, kernels, axes=[(3, 4, 2), (1, 2, 3)]) + bias]

    eligible_images = images.filter(
        (F.col("height") >= kernel_shape[0] - 2 * padding)
        & (F.col("width") >= kernel_shape[1] - 2 * padding)
    )
    z = F.col("z")
    return _apply_layer(eligible_images, convolve_image, "filter_no", ["z"]).select(
        "path",
        "filter_no",
        "row_no",
        "col_no",
        z,
        relu(z).alias("relu"),
        sigmoid(z).alias("sigmoid"),
    )


def pool(
    images: DataFrame, size: int = 3, strides: Sequence[int] = (1, 2)
) -> DataFrame:
    """Apply max and average pooling per channel at each stride, using square windows and no padding.

    Windows are computed once, at the strides' greatest common divisor, and reused for every stride.
    """
    base_stride = int(np.gcd.reduce(strides))

    def pool_image(image: np.ndarray) -> list[np.ndarray]:
        windows = sliding_window_view(image, (size, size), axis=(0, 1))[
            ::base_stride, ::base_stride
        ]
        return [windows.max(axis=(3, 4)), windows.mean(axis=(3, 4))]

    value_cols = ["max_value", "mean_value"]
    stride = F.col("stride")
    top = base_stride * F.col("row_no")
    left = base_stride * F.col("col_no")
    return (
        _apply_layer(
            images.filter(F.least("height", "width") >= size),
            pool_image,
            "channel",
            value_cols,
        )
        .withColumn("stride", F.explode(F.lit(list(strides))))
        .filter((top % stride == 0) & (left % stride == 0))
        .select(
            "path",
            stride,
            "channel",
            (top / stride).cast("int").alias("row_no"),
            (left / stride).cast("int").alias("col_no"),
            *value_cols,
        )
    )
