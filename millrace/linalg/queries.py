"""Matrix and vector jobs that run on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.learning.molecules import DESCRIPTORS, filter_valid_molecules
from millrace.linalg.products import to_coordinate_entries, gram_matrix, sparse_product
from millrace.linalg.vectors import reduce_vectors
from millrace.sources.files import read_dataset, read_repartitioned


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the part-by-order quantity matrix by the order-by-supplier price matrix."""
    line_items = read_dataset(spark, data_dir, "lineitem")
    return sparse_product(
        to_coordinate_entries(line_items, "l_partkey", "l_orderkey", "l_quantity"),
        to_coordinate_entries(line_items, "l_orderkey", "l_suppkey", "l_extendedprice"),
    )


def descriptor_dot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise dot products of the molecule descriptor columns."""
    return gram_matrix(
        filter_valid_molecules(read_repartitioned(spark, data_dir, "molecules")),
        "descriptors",
        DESCRIPTORS,
    )


def embedding_vector_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, product, maximum and polynomial value of each embedding."""
    return reduce_vectors(
        read_dataset(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
