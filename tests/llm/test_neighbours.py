import numpy as np
import pytest

from millrace.llm import queries
from millrace.llm.neighbours import build_index, recall_by_probes, search
from millrace.llm.router import partition_graph, build_knn_graph
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, read_dataset_rows, make_df, collect_rows


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        )


def recall(actual, ground_truth):
    expected_pairs = {(row[0], row[2]) for row in ground_truth}
    return len(expected_pairs & {(row[0], row[2]) for row in actual}) / len(
        expected_pairs
    )


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    points = rng.standard_normal((40, 16))[
        rng.integers(0, 40, count)
    ] + 0.3 * rng.standard_normal((count, 16))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, data_root, scale):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_dataset_rows(f"{data_root}/{scale}", "embeddings")
    }
    ground_truth = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = sorted(
        collect_rows(queries.embedding_neighbours(spark, f"{data_root}/{scale}"))
    )
    assert [row[:2] for row in actual] == sorted(row[:2] for row in ground_truth)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[2]]) for row in actual]
    )
    assert recall(actual, ground_truth) >= 0.9


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(make_clustered_vectors(2_003), 10)
    partition_ids = partition_graph(graph, 4, seed=0)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(3_000).tolist()))
    embeddings = make_embeddings_df(spark, vectors.items())
    index = build_index(embeddings, partitions=32, sample_rows=1_500)
    query_embeddings = embeddings.filter("vec_id < 200")
    assert index.sizes.sum() == 3_000
    measured_recall = recall(
        collect_rows(search(index, query_embeddings, probes=4)),
        brute_force_neighbours(vectors, range(200), 20),
    )
    assert measured_recall >= 0.9
    assert recall_by_probes(index, query_embeddings)[3] == pytest.approx(
        measured_recall
    )


def test_probing_all_partitions_is_exact_with_ties_and_duplicate_vectors(any_scale):
    vectors = dict(
        enumerate((make_clustered_vectors(40) * np.arange(1, 41)[:, None]).tolist())
    )
    vectors |= dict.fromkeys(range(40, 70), vectors[39])
    embeddings = make_embeddings_df(any_scale, vectors.items())
    result = search(build_index(embeddings, partitions=4), embeddings, k=5, probes=4)
    assert_rows_equal(result, brute_force_neighbours(vectors, vectors, 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    rows += [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0]), (3, [0.0, -1.0])]
    embeddings = make_embeddings_df(spark, rows)
    expected = brute_force_neighbours(
        {1: [1.0, 2.0], 2: [3.0, 0.0], 3: [0.0, -1.0]}, [1, 2, 3], 20
    )
    assert_rows_equal(search(build_index(embeddings), embeddings), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    non_empty_df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    assert_rows_equal(search(build_index(empty_df), non_empty_df), [])
    assert_rows_equal(search(build_index(non_empty_df), empty_df), [])
