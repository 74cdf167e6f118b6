import numpy as np
import pytest

from millrace.learning.clustering import kmeans, nearest_class_centroids
from tests.single_machine import reference_kmeans
from tests.support import assert_rows_equal, make_df


def make_points_df(spark, points):
    return make_df(spark, enumerate(points), "id bigint, vector array<double>")


@pytest.mark.parametrize(
    ("clusters", "iterations"), [(5, 1), (5, 3), (12, 50), (500, 2)]
)
def test_kmeans_matches_reference_with_ties_and_duplicates(spark, clusters, iterations):
    points = np.random.default_rng(4).integers(0, 6, (300, 3)).astype(float)
    centroids, assignments = reference_kmeans(points, clusters, iterations)
    clustering = kmeans(
        make_points_df(spark, points.tolist()), "id", "vector", clusters, iterations
    )
    assert_rows_equal(
        clustering.centroids,
        [
            (i, centroid, int((assignments == i).sum()))
            for i, centroid in enumerate(centroids.tolist())
        ],
    )
    assert_rows_equal(
        clustering.assignments.select("id", "cluster"), enumerate(assignments.tolist())
    )


def test_empty_cluster_keeps_previous_centroid(spark):
    points = [[0.0], [1.0], [20.0], *[[0.4]] * 20, [10.0], *[[11.0]] * 20]
    centroids_df = kmeans(make_points_df(spark, points), "id", "vector", 3, 5).centroids
    assert_rows_equal(centroids_df.filter("cluster = 1"), [(1, [5.5], 0)])


def test_empty_input_returns_no_clusters(spark):
    clustering = kmeans(make_points_df(spark, []), "id", "vector", 3, 5)
    assert clustering.centroids.count() == clustering.assignments.count() == 0


def test_nearest_centroids_when_label_count_exceeds_block_size(any_scale):
    rows = [
        (2 * label + offset, [10.0 * label, offset], label)
        for label in range(20)
        for offset in (0, 1)
    ]
    edge_case_rows = [
        (100, [5.0, 0.5], None),
        (101, [float("nan"), 0.0], 0),
        (102, [None, 1.0], 0),
        (103, [1.0], 0),
        (104, None, 0),
    ]
    embeddings_df = make_df(
        any_scale,
        rows + edge_case_rows,
        "vec_id bigint, embedding array<float>, label int",
    )
    expected = [(vec_id, label, 0.5, 0.5) for vec_id, _, label in rows] + [
        (100, 0, 5.0, 5.0)
    ]
    assert_rows_equal(nearest_class_centroids(embeddings_df, dimensions=2), expected)
