"""Detect crash hotspots with k-means clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.crashes.report import filter_geolocated
from millrace.learning.clustering import kmeans


def cluster_locations(
    crashes: DataFrame, output: str, clusters: int = 100, iterations: int = 100
) -> DataFrame:
    """Cluster deduplicated crashes by coordinates, write the cluster assignments, and return the centroids."""
    points = (
        filter_geolocated(crashes)
        .select("crash_id", F.array("longitude", "latitude").alias("location"))
        .distinct()
    )
    clustering = kmeans(points, "crash_id", "location", clusters, iterations)
    clustering.assignments.select("crash_id", "cluster").write.parquet(output)
    return clustering.centroids.select(
        "cluster",
        F.col("centroid")[0].alias("longitude"),
        F.col("centroid")[1].alias("latitude"),
        "point_count",
    )
