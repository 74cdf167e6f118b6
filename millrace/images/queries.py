"""Image jobs that run on the `image_files` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.images.classifier import train_classifier, train_on_frozen_features
from millrace.images.generator import train_generator
from millrace.images.layers import convolve, pool
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset, read_repartitioned


def image_convolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply eight 3x3 filters to every image."""
    return convolve(read_repartitioned(spark, data_dir, "image_files"))


def image_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 3x3 max and average pooling at strides 1 and 2."""
    return pool(read_repartitioned(spark, data_dir, "image_files"))


def image_classifier_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a convolutional network from scratch and score the held-out images."""
    return train_classifier(
        read_repartitioned(spark, data_dir, "image_files"),
        scratch_path(spark, "classifier"),
    )


def image_transfer_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression head on the frozen network in `image_network` and score the held-out images."""
    files = read_repartitioned(spark, data_dir, "image_files")
    network = read_dataset(spark, data_dir, "image_network")
    return train_on_frozen_features(files, network, scratch_path(spark, "transfer"))


def image_generator_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a GAN on all images and generate 64 samples."""
    return train_generator(
        read_dataset(spark, data_dir, "image_files"),
        scratch_path(spark, "generator-losses"),
    )
