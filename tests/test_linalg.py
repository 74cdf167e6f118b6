import numpy as np
import pytest

from millrace.linalg import duckdb_sql as sql
from millrace.linalg import queries
from millrace.linalg.products import to_coordinate_entries, gram_matrix, sparse_product
from millrace.linalg.vectors import reduce_vectors
from millrace.session import temporary_settings
from millrace.settings import GROUPED_ROWS
from tests.support import assert_matches_sql, assert_rows_equal, make_df


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.sparse_matrix_product, sql.SPARSE_PRODUCT),
        (queries.descriptor_dot_products, sql.DOT_PRODUCTS),
        (queries.embedding_vector_reductions, sql.VECTOR_REDUCTIONS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_sparse_product_sums_duplicates_keeps_zeros_and_skips_invalid_entries(
    any_scale,
):
    def make_entries_df(dense):
        duplicate_entries = [
            (*index, value / 2) for index, value in np.ndenumerate(dense)
        ] * 2
        invalid_entries = [
            (None, 0, 1.0),
            (0, 0, None),
            (0, 0, float("nan")),
            (0, 0, float("inf")),
        ]
        return to_coordinate_entries(
            make_df(
                any_scale, duplicate_entries + invalid_entries, "r int, c int, v double"
            ),
            "r",
            "c",
            "v",
        )

    left, right = np.random.default_rng(1).integers(-1, 2, (2, 6, 6)).astype(float)
    assert (left @ right == 0).any()
    assert_rows_equal(
        sparse_product(make_entries_df(left), make_entries_df(right)),
        [(*index, value) for index, value in np.ndenumerate(left @ right)],
    )


def test_gram_matrix_of_empty_input_is_zero(spark):
    assert_rows_equal(
        gram_matrix(make_df(spark, [], "row array<double>"), "row", 2),
        [(i, j, 0.0) for i in (1, 2) for j in (1, 2)],
    )


def test_invalid_vectors_reduce_to_null(spark):
    vectors_df = make_df(
        spark,
        enumerate([[1.0, 2.0, 3.0], [], None, [9.0, None], [float("inf")]]),
        "id int, v array<float>",
    )
    expected = [(0, 6.0, 6.0, 3.0, 10.75, 3.0)] + [
        (i, None, None, None, None, 3.0) for i in range(1, 5)
    ]
    assert_rows_equal(reduce_vectors(vectors_df, "id", "v"), expected)


@pytest.mark.parametrize("size", [60, 120])
def test_partition_count_scales_with_product_size(spark, size):
    diagonal_df = make_df(
        spark, [(i, i, 3.0) for i in range(size)], "i int, j int, value double"
    )
    with temporary_settings(spark, {GROUPED_ROWS.name: "20"}):
        squared_df = sparse_product(diagonal_df, diagonal_df)
    assert squared_df.rdd.getNumPartitions() == size // 5
    assert_rows_equal(squared_df, [(i, i, 9.0) for i in range(size)])
