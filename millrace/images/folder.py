"""Load images from a `<split>/<class>/<file>` directory tree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.rules import first_match
from millrace.images.pixels import MAX_PIXEL_VALUE, IMAGE_FIELDS, decode, is_valid_image
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import number_rows
from millrace.plans.lineage import materialize
from millrace.sources.files import file_path, materialize_parquet
from millrace.sources.folders import Folder

_PPM_HEADER = r"^P6\s+(\d{1,9})\s+(\d{1,9})\s+255\s"
_MAX_HEADER_BYTES = 64
_LABELLED_PATH = r"^([^/]+)/([^/]+)/[^/]+\z"
_CHANNEL_MEANS = ("mean_red", "mean_green", "mean_blue")


def _read_recursive(spark: SparkSession, root: str, file_format: str) -> DataFrame:
    return spark.read.format(file_format).option("recursiveFileLookup", True).load(root)


def _relative_path(spark: SparkSession, root: str) -> Column:
    return F.substr(
        file_path(), F.lit(len(Folder(spark, root).qualified_name()) + 2)
    ).alias("path")


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` as binary PPM images, with `path` relative to `root`.

    Files in other formats get a null height and width.
    """
    prefix = F.decode(F.substring("content", 1, _MAX_HEADER_BYTES), "ISO-8859-1")
    header, width, height = (
        F.regexp_extract(prefix, _PPM_HEADER, group) for group in range(3)
    )
    return _read_recursive(spark, root, "binaryFile").select(
        _relative_path(spark, root),
        height.try_cast("int").alias("height"),
        width.try_cast("int").alias("width"),
        F.substr("content", F.length(header) + 1).alias("pixels"),
    )


def read_photo_folder(spark: SparkSession, root: str) -> DataFrame:
    """Like `read_image_folder`, but for JPEG, PNG, GIF and BMP files. Other files get a height and width of -1."""

    @F.arrow_udf("binary")
    def to_rgb(data: pa.Array, channels: pa.Array) -> pa.Array:
        # Spark decodes images as greyscale, BGR or BGRA.
        images = (
            np.frombuffer(pixels, np.uint8).reshape(-1, abs(num_channels))[
                :, [2, 1, 0] if num_channels > 1 else [0, 0, 0]
            ]
            for pixels, num_channels in zip(
                data.to_pylist(), channels.to_pylist(), strict=True
            )
        )
        return pa.array((image.tobytes() for image in images), pa.binary())

    pixels = to_rgb("image.data", "image.nChannels").alias("pixels")
    return _read_recursive(spark, root, "image").select(
        _relative_path(spark, root), "image.height", "image.width", pixels
    )


def _rescale(heights: pa.Array, widths: pa.Array, pixels: pa.Array) -> pa.Array:
    images = list(decode(heights, widths, pixels))
    means = np.array([image.mean(axis=(0, 1)) / MAX_PIXEL_VALUE for image in images])
    values = pa.array([image.ravel() / np.float32(MAX_PIXEL_VALUE) for image in images])
    return pa.StructArray.from_arrays([*means.T, values], [*_CHANNEL_MEANS, "values"])


def with_folder_labels(files: DataFrame) -> DataFrame:
    """Add `data_split` and `class_name` from the path; both are empty for a file outside a class folder."""
    data_split, class_name = (
        F.regexp_extract("path", _LABELLED_PATH, group) for group in (1, 2)
    )
    return files.withColumns({"data_split": data_split, "class_name": class_name})


def load_labelled_images(files: DataFrame, output: str) -> DataFrame:
    """Label images by folder, and return their dimensions and channel means.

    Class ids are assigned in alphabetical order of class name. The images are written to `<output>/images`,
    partitioned by split, with `values` scaled to [0, 1]. Counts of skipped files are written to `<output>/skipped`.
    The many small input files are read once and compacted into normal-sized partitions.
    """
    skip_rules = {
        "not_an_image": ~is_valid_image(),
        "not_in_class_folder": ~F.col("path").rlike(_LABELLED_PATH),
    }
    files = materialize(
        files.withColumn("reason", first_match(skip_rules)).hint("rebalance")
    )
    skipped_counts = (
        files.dropna(subset="reason").groupBy("reason").agg(F.count("*").alias("files"))
    )
    skipped_counts.write.parquet(f"{output}/skipped")

    images = with_folder_labels(files.filter(F.col("reason").isNull()))
    classes = number_rows(images.select("class_name").distinct(), [], ["class_name"])
    class_id = (F.col("position") - 1).cast("int").alias("class_id")
    rescale = F.arrow_udf(
        _rescale,
        "".join(f"{name} double, " for name in _CHANNEL_MEANS) + "values array<float>",
    )
    labelled = (
        lookup_join(images, classes, ["class_name"])
        .withColumn("rescaled", rescale(*IMAGE_FIELDS))
        .select(
            "path",
            "data_split",
            "class_name",
            class_id,
            "height",
            "width",
            "rescaled.*",
        )
    )
    return materialize_parquet(
        labelled, f"{output}/images", partition_by="data_split"
    ).drop("values")
