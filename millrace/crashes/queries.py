"""Queries that run the crash jobs on the `crashes` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.crashes.hotspots import cluster_locations
from millrace.crashes.report import INJURY_COLUMNS, get_map_points
from millrace.crashes.tours import search_tours, compute_tour_legs, compute_tour_lengths
from millrace.operators.profiling import (
    approximate_column_profile,
    box_plot,
    correlation_matrix,
)
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset


def _read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "crashes")


def crash_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points to plot on the crash map."""
    return get_map_points(_read_crashes(spark, data_dir))


def crash_injury_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for injuries per speed limit."""
    crashes = _read_crashes(spark, data_dir).dropna(subset="posted_speed_limit")
    return box_plot(
        crashes, ["posted_speed_limit"], "injuries_total"
    ).withColumnRenamed("row_count", "crash_count")


def crash_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the injury counts and crash hour."""
    return correlation_matrix(
        _read_crashes(spark, data_dir), [*INJURY_COLUMNS, "crash_hour"]
    )


def crash_column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null and approximate distinct counts for each column."""
    return approximate_column_profile(_read_crashes(spark, data_dir))


def crash_location_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster crash locations using k-means with k = 100."""
    return cluster_locations(
        _read_crashes(spark, data_dir), scratch_path(spark, "crash-clusters")
    )


def crash_site_tour_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs of each chronological monthly tour, with their distances."""
    return compute_tour_legs(_read_crashes(spark, data_dir))


def crash_site_tour_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total distance of each chronological monthly tour."""
    return compute_tour_lengths(_read_crashes(spark, data_dir))


def crash_site_tour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate shortest route for each monthly tour."""
    return search_tours(_read_crashes(spark, data_dir))
