import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from millrace.operators.blocks import hashed_blocks
from millrace.operators.joins import (
    as_of_join,
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    salted_join,
)
from millrace.operators.ordering import (
    number_rows,
    percentiles,
    running_minimum,
    running_sums,
    top_rows,
)
from millrace.operators.profiling import (
    approximate_column_profile,
    box_plot,
    column_profile,
    correlation_matrix,
    histogram,
)
from millrace.session import temporary_settings
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, make_df, collect_rows

SCHEMA = "key string, id int, value int"


def skewed_rows(count=200):
    """Generate rows where about half share one hot key and some have a null key."""
    rng = random.Random(1)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(9)}"]),
            i,
            rng.randrange(-9, 30),
        )
        for i in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def test_running_aggregates_span_partitions(any_scale):
    rows = skewed_rows()
    sums_df = running_sums(
        make_df(any_scale, rows, SCHEMA), ["key"], ["id"], total=F.col("value")
    )
    expected = []
    for group in group_by_key(rows).values():
        values = [row[2] for row in group]
        running_values = zip(
            group, accumulate(values), accumulate(values, min), strict=True
        )
        expected += [
            (*row, running_sum, sum(values), running_min)
            for row, running_sum, running_min in running_values
        ]
    assert_rows_equal(
        running_minimum(sums_df, ["key"], ["id"], "least", F.col("value")), expected
    )


def test_large_group_is_range_partitioned(spark):
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        sums_df = running_sums(spark.range(8_000), [], ["id"], position=F.lit(1))
        partitions = group_by_key(
            collect_rows(sums_df.select(F.spark_partition_id(), "position"))
        )
    assert len(partitions) == 8
    assert [
        position
        for partition_id in sorted(partitions)
        for _, position in sorted(partitions[partition_id])
    ] == list(range(1, 8_001))


def test_global_row_numbering_sorts_nan_after_numbers(any_scale):
    values = [*range(40), float("inf"), float("nan"), None]
    df = make_df(
        any_scale,
        [(value if value is None else float(value),) for value in values],
        "value double",
    )
    numbered_df = number_rows(df, [], [F.asc_nulls_last("value")]).select(
        "position", "value"
    )
    assert_rows_equal(
        numbered_df,
        [
            (i + 1, value if value is None else float(value))
            for i, value in enumerate(values)
        ],
    )


def test_top_rows_above_window_group_limit_threshold(spark):
    rows = skewed_rows()
    expected = [
        (*row, i + 1)
        for group in group_by_key(rows).values()
        for i, row in enumerate(group[:5])
    ]
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
    ):
        assert_rows_equal(
            top_rows(make_df(spark, rows, SCHEMA), ["key"], ["id"], 5), expected
        )


def test_percentiles_match_numpy(any_scale):
    rows = skewed_rows()
    percents = {"low": 0, "third": 33, "top": 100}
    expected = [
        (
            key,
            *(
                np.percentile([row[2] for row in group], p, method=m).item()
                for p in percents.values()
                for m in ("linear", "higher")
            ),
        )
        for key, group in group_by_key(rows).items()
    ]
    assert_rows_equal(
        percentiles(make_df(any_scale, rows, SCHEMA), ["key"], "value", percents),
        expected,
    )


def test_lookup_matches_null_keys_and_keeps_unmatched_rows(any_scale):
    rows = skewed_rows()
    names = {"hot": "H", None: "N", "k1": "K", "unused": "U"}
    lookup_df = make_df(any_scale, names.items(), "key string, name string")
    assert_rows_equal(
        lookup_join(make_df(any_scale, rows, SCHEMA), lookup_df, ["key"]),
        [(*row, names.get(row[0])) for row in rows],
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(4000).withColumn("key", F.when(F.col("id") > 9, "hot"))
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        lookup_df = make_df(spark, [("hot", 1)], "key string, flag int")
        joined_df = salted_join(
            skewed_df,
            lookup_df,
            ["key"],
            find_hot_keys(skewed_df.groupBy("key").count()),
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 3990
    assert max(partition_sizes) < 3990 / 3


def test_as_of_join_matches_latest_version_at_or_before_row_time(any_scale):
    rows = skewed_rows(80)
    versions = [
        ("hot", 0, 1, "a"),
        ("hot", 9, 2, "b"),
        ("hot", 9, 3, "c"),
        (None, 20, 1, "d"),
        ("k1", 99, 1, "e"),
    ]
    joined_df = as_of_join(
        make_df(any_scale, rows, SCHEMA),
        make_df(any_scale, versions, "key string, since int, number int, name string"),
        ["key"],
        at="value",
        since="since",
        ties=["number"],
    )
    expected = [
        (
            *row,
            *max(
                (v[1:] for v in versions if v[0] == row[0] and v[1] <= row[2]),
                default=(None,) * 3,
            ),
        )
        for row in rows
    ]
    assert_rows_equal(joined_df, expected)


def test_profiles_count_null_as_one_distinct_value(spark):
    df = make_df(
        spark,
        [("", [1, 2]), ("", [2, 1]), (None, [1, 2]), (None, []), ("a", [])],
        "s string, a array<int>",
    )
    for profile_fn in (column_profile, approximate_column_profile):
        assert_rows_equal(profile_fn(df), [("s", 3, 3), ("a", 5, 3)])
        assert_rows_equal(profile_fn(df.limit(0)), [("s", 0, 0), ("a", 0, 0)])


def test_histogram_edges_and_degenerate_ranges(spark):
    def build_histogram(*values):
        return histogram(
            make_df(spark, [(value,) for value in values], "v double"), "v", 3
        )

    assert_rows_equal(
        build_histogram(0.0, 0.5, 3.0, None, float("nan"), float("-inf")),
        [(0, 0.0, 1.0, 2), (1, 1.0, 2.0, 0), (2, 2.0, 3.0, 1)],
    )
    assert_rows_equal(
        build_histogram(2.0, 2.0),
        [(0, 2.0, 2.0, 2), (1, 2.0, 2.0, 0), (2, 2.0, 2.0, 0)],
    )
    assert_rows_equal(build_histogram(None), [])


def test_box_plot_finds_whiskers_and_outliers(spark):
    df = make_df(
        spark,
        [("a", value) for value in (1, 2, 3, 4, 100, None)] + [("b", 7)],
        "key string, v int",
    )
    assert_rows_equal(
        box_plot(df, ["key"], "v"),
        [("a", 5, 2.0, 3.0, 4.0, 1, 4, 1), ("b", 1, 7.0, 7.0, 7.0, 7, 7, 0)],
    )


def test_correlations_are_pairwise_and_undefined_for_constants(spark):
    df = make_df(
        spark,
        [(1, 6, 3, None), (2, 4, 3, None), (3, 2, 3, None), (9, None, 3, None)],
        "a int, b int, c int, d int",
    )
    correlations = {
        row[:2]: row[2:] for row in collect_rows(correlation_matrix(df, df.columns))
    }
    assert len(correlations) == 16
    assert correlations["a", "a"] == (4, 1.0)
    assert np.allclose([correlations["a", "b"], correlations["b", "a"]], (3, -1.0))
    assert correlations["a", "c"] == correlations["c", "c"] == (4, None)
    assert correlations["d", "a"] == (0, None)


def test_many_to_many_join_spreads_hot_keys_from_either_side_across_partitions(spark):
    sizes = {
        "left": (60, 1),
        "right": (1, 60),
        None: (9, 9),
        "light": (1, 2),
        "unmatched": (3, 0),
    }
    left, right = (
        [(key, i) for key, size in sizes.items() for i in range(size[side])]
        for side in (0, 1)
    )
    with temporary_settings(spark, LARGE_DATA_SETTINGS):
        input_dfs = make_df(spark, left, "key string, a int"), make_df(
            spark, right, "key string, b int"
        )
        joined_df = many_to_many_join(*input_dfs, ["key"])
        assert_rows_equal(
            joined_df,
            [
                (left_key, a, b)
                for left_key, a in left
                for right_key, b in right
                if left_key == right_key
            ],
        )
        partition_counts = Counter(
            key
            for key, _ in set(
                collect_rows(joined_df.select("key", F.spark_partition_id()))
            )
        )
    assert (
        min(partition_counts["left"], partition_counts["right"], partition_counts[None])
        > 2
        and partition_counts["light"] == 1
    )


def test_find_hot_keys_does_not_truncate_results(spark):
    assert (
        find_hot_keys(spark.range(12_000).withColumn("count", F.lit(10**7))).count()
        == 12_000
    )


def test_block_sum_aggregates_many_blocks_without_shuffle(spark, monkeypatch):
    with hashed_blocks(
        spark.range(6000), "id", 20, lambda batch: (batch["id"].to_numpy(),)
    ) as blocks:
        monkeypatch.delattr("pyspark.RDD.groupBy")
        assert blocks.sum(lambda ids: (1, len(ids), ids.sum())) == (
            300,
            6000,
            sum(range(6000)),
        )


def test_block_sum_includes_all_blocks_at_high_block_count(spark):
    with hashed_blocks(
        spark.range(22_000), "id", 20, lambda batch: (batch["id"].to_numpy(),)
    ) as blocks:
        assert blocks.sum(lambda ids: (1, len(ids), ids.sum())) == (
            1100,
            22_000,
            sum(range(22_000)),
        )
