"""Helpers for validating, decoding, resizing and batching the pixel data of image rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.rules import is_true

CHANNELS = 3
MAX_PIXEL_VALUE = 255
IMAGE_FIELDS = ("height", "width", "pixels")

_IMAGES_PER_BATCH = 256


def is_valid_image() -> Column:
    """Check whether a row has positive dimensions and exactly one byte per pixel and channel."""
    height, width = F.col("height"), F.col("width")
    return is_true(
        (height > 0)
        & (width > 0)
        & (F.length("pixels") == height.cast("double") * width * CHANNELS)
    )


def decode(
    heights: pa.Array, widths: pa.Array, pixels: pa.Array
) -> Iterator[np.ndarray]:
    """Yield a uint8 view of each image, shaped (height, width, channels). The images must be valid."""
    for height, width, data in zip(
        heights.to_pylist(), widths.to_pylist(), pixels, strict=True
    ):
        yield np.frombuffer(data.as_buffer(), np.uint8).reshape(height, width, CHANNELS)


def _area_weights(input_size: int, output_size: int) -> np.ndarray:
    """Return the fraction of each output pixel covered by each input pixel, along one axis."""
    cumulative_overlap = np.clip(
        np.arange(input_size + 1) * output_size
        - np.arange(output_size)[:, None] * input_size,
        0,
        input_size,
    )
    return np.diff(cumulative_overlap, axis=1) / input_size


def resize_images(
    heights: pa.Array, widths: pa.Array, pixels: pa.Array, side: int
) -> np.ndarray:
    """Resize valid images to `side` x `side` by area interpolation and stack them. Pixel values are not rounded."""
    return np.stack(
        [
            _area_weights(image.shape[1], side)
            @ np.tensordot(_area_weights(image.shape[0], side), image, 1)
            for image in decode(heights, widths, pixels)
        ]
    )


def split_into_batches(images: np.ndarray) -> list[np.ndarray]:
    """Split images into batches to limit the memory used by convolution patches."""
    return np.split(images, range(_IMAGES_PER_BATCH, len(images), _IMAGES_PER_BATCH))
