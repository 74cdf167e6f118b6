"""K-means clustering and nearest-centroid classification."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.linalg.vectors import finite_vector
from millrace.operators.blocks import Sums, cached_blocks, to_matrix, summarize_against
from millrace.operators.ordering import first_per_key
from millrace.plans.lineage import materialize
from millrace.sources.local import create_local_dataframe

# Compute distances in batches small enough to fit in the CPU cache.
_DISTANCES_PER_BATCH = 65_536


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index.

    Centroids are ranked with one matrix product. If a point's two best scores are within rounding error of each
    other, its distances are recomputed directly.
    """
    centre = centroids.mean(axis=0)
    augmented_points = np.column_stack([points - centre, np.ones(len(points))])
    centred_centroids = centroids - centre
    squared_norms = np.square(centred_centroids).sum(axis=1)
    coefficients = np.vstack([-2 * centred_centroids.T, squared_norms])
    tolerance = 1e-12 * (
        squared_norms.max()
        + np.square(augmented_points[:, :-1]).max() * points.shape[1]
    )

    nearest = np.empty(len(points), np.int32)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    for start in range(0, len(points), batch_size):
        scores = augmented_points[start : start + batch_size] @ coefficients
        rows = np.arange(len(scores))
        best = scores.argmin(axis=1)
        scores[rows, best] += tolerance
        near_ties = np.flatnonzero(scores.argmin(axis=1) != best)
        if len(near_ties):
            best[near_ties] = (
                np.square(points[start + near_ties, None] - centroids)
                .sum(axis=2)
                .argmin(axis=1)
            )
        nearest[start : start + batch_size] = best
    return nearest


def _compute_cluster_sums(points: np.ndarray, centroids: np.ndarray) -> Sums:
    nearest = _find_nearest_centroids(points, centroids)
    sums = [
        np.bincount(nearest, coordinates, len(centroids)) for coordinates in points.T
    ]
    return np.column_stack(sums), np.bincount(nearest, minlength=len(centroids))


@dataclass(frozen=True)
class KMeansResult:
    """`centroids` has `cluster`, `centroid` and `point_count`; `assignments` is the input plus a `cluster` column."""

    centroids: DataFrame
    assignments: DataFrame


def kmeans(
    points: DataFrame, key: str, vector_col: str, num_clusters: int, max_iterations: int
) -> KMeansResult:
    """Run Lloyd's algorithm, initialized with the distinct points that have the smallest keys.

    An empty cluster keeps its centroid, and the loop stops early on convergence. Points are cached as NumPy
    blocks, so an iteration transfers only the centroids and each task's partial sums. MLlib's estimator is not used
    because it does not accept initial centroids.
    """
    if num_clusters < 1 or max_iterations < 1:
        raise ValueError("K-means needs at least one cluster and one iteration.")
    points = materialize(points)
    seeds = (
        points.groupBy(vector_col)
        .agg(F.min(key).alias(key))
        .orderBy(key)
        .limit(num_clusters)
        .collect()
    )
    previous_centroids = centroids = np.array(
        [seed[vector_col] for seed in seeds], dtype=float
    )
    counts = []

    with cached_blocks(
        points.select(vector_col), lambda batch: (to_matrix(batch[vector_col]),)
    ) as blocks:
        for _ in range(max_iterations if seeds else 0):
            sums, counts = blocks.sum(
                partial(_compute_cluster_sums, centroids=centroids)
            )
            means = np.divide(
                sums, counts[:, None], out=centroids.copy(), where=counts[:, None] > 0
            )
            previous_centroids, centroids = centroids, means
            if np.array_equal(previous_centroids, centroids):
                break

    @F.arrow_udf("int")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_centroids(to_matrix(vectors), previous_centroids))

    rows = zip(range(len(centroids)), centroids, counts, strict=True)
    return KMeansResult(
        create_local_dataframe(
            points.sparkSession,
            rows,
            "cluster int, centroid array<double>, point_count bigint",
        ),
        points.withColumn("cluster", assign_clusters(vector_col)),
    )


def _assign_nearest_labels(vectors: pa.Table, centroids: pa.Table) -> pa.Table:
    centroids = centroids.sort_by("label")
    points = to_matrix(vectors["vector"])
    centroid_matrix = to_matrix(centroids["centroid"])
    nearest = _find_nearest_centroids(points, centroid_matrix)
    offsets = points - centroid_matrix[nearest]
    return pa.table(
        {
            "vec_id": vectors["vec_id"],
            "nearest_label": centroids["label"].take(nearest),
            "euclidean": np.linalg.norm(offsets, axis=1),
            "manhattan": np.abs(offsets).sum(axis=1),
        }
    )


def nearest_class_centroids(embeddings: DataFrame, dimensions: int = 64) -> DataFrame:
    """Return the nearest class centroid's label and distances for each finite embedding of length `dimensions`."""
    vectors = (
        embeddings.filter(F.array_size("embedding") == dimensions)
        .select("vec_id", "label", finite_vector(F.col("embedding")).alias("vector"))
        .dropna(subset="vector")
    )
    centroids = materialize(
        vectors.dropna(subset="label")
        .select("label", F.posexplode("vector").alias("axis", "coordinate"))
        .groupBy("label", "axis")
        .agg(F.avg("coordinate").alias("mean"))
        .groupBy("label")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias(
                "centroid"
            )
        )
    )
    schema = "vec_id bigint, nearest_label int, euclidean double, manhattan double"
    candidates = summarize_against(
        vectors.drop("label"), centroids, _assign_nearest_labels, schema
    )
    return first_per_key(candidates, ["vec_id"], ["euclidean", "nearest_label"])
