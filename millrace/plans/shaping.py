"""Helpers for controlling partitioning and avoiding repeated expression evaluation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.settings import GROUPED_ROWS

_BYTES_PER_WORD = 6


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    A few small files produce only a few tasks, regardless of cluster size. Scans that already saturate the
    cluster are returned unchanged, so large inputs never incur this shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism)
    return df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, num_rows: float) -> int:
    """Estimate the partitions needed to group `num_rows` rows in memory, at least `spark.sql.shuffle.partitions`."""
    return max(get_shuffle_partitions(df), math.ceil(num_rows / GROUPED_ROWS.of(df)))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_rows: float = 0
) -> DataFrame:
    """Repartition by `keys` with an explicit partition count, replacing the shuffle of a downstream `groupBy`.

    AQE coalesces partitions by size, which reduces parallelism for compute-heavy stages with little data. It does
    not add partitions either, so pass `num_rows` to raise the count when downstream stages will group many rows.
    """
    return df.repartition(estimate_num_partitions(df, num_rows), *keys)


def repartition_by_text_size(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Compute the size of `text_col` and repartition by `keys` so each task can count its words in memory."""
    total_bytes = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return repartition_by_keys(df, keys, total_bytes / _BYTES_PER_WORD)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expression, which repeats a
    JSON parse for every field tested. Filters on a generator's output cannot be pushed down, so the columns
    go through a single-row generator. Filters on other columns are still pushed down to the scan.
    """
    packed = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, packed.alias("_packed")).select(
        *passthrough_cols, F.inline_outer("_packed")
    )


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of `df` as a scalar subquery, for use in any other DataFrame."""
    return df.agg(agg_expr).scalar()
