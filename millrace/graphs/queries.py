"""Graph jobs that run on the `graph_edges` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.graphs.components import connected_components
from millrace.graphs.edges import build_adjacency_lists, build_adjacency_pages
from millrace.graphs.paths import find_bfs_paths, compute_weighted_distances
from millrace.sources.files import read_dataset, read_repartitioned


def graph_adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list of each vertex."""
    return build_adjacency_lists(read_dataset(spark, data_dir, "graph_edges"))


def graph_adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated adjacency lists with at most 1,000 neighbours per row."""
    return build_adjacency_pages(read_dataset(spark, data_dir, "graph_edges"))


def compute_bfs_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each vertex."""
    return connected_components(read_repartitioned(spark, data_dir, "graph_edges"))


def graph_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted shortest paths from the highest-degree vertex."""
    return find_bfs_paths(read_dataset(spark, data_dir, "graph_edges"))


def graph_weighted_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted shortest-path distances from the highest-degree vertex."""
    return compute_weighted_distances(read_dataset(spark, data_dir, "graph_edges"))
