"""Joins that check input size before broadcasting and salt hot keys to mitigate skew.

Join keys are null-safe: as in `groupBy`, null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from millrace.operators.ordering import running_maximum
from millrace.plans.lineage import materialize
from millrace.plans.shaping import get_shuffle_partitions
from millrace.settings import BROADCAST_BYTES, ROWS_PER_TASK

# A broadcast as-of join scans all versions of a key for each row. Above this limit, sorting is cheaper.
_MAX_SCANNED_VERSIONS = 64


def _row_bytes(df: DataFrame) -> Column:
    size = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
            size += 4 * F.coalesce(
                F.octet_length(F.to_json(field.name)), F.lit(0)
            ).cast("bigint")
    return size


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's estimated size is within the broadcast threshold."""
    return (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES.of(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough, otherwise a sort-merge hint."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe key equality and an optional `extra_condition`, keeping the key columns from `left`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in key_aliases.items()
    ]
    if extra_condition is not None:
        conditions.append(extra_condition)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(key_counts: DataFrame, load: str = "count") -> DataFrame | None:
    """Given per-key row counts, return the hot keys with their salt bucket counts, or None if there are none."""
    rows_per_task = ROWS_PER_TASK.of(key_counts)
    num_buckets = F.least(
        F.ceil(F.col(load) / rows_per_task),
        F.lit(4 * get_shuffle_partitions(key_counts)),
    )
    hot = materialize(
        key_counts.filter(F.col(load) > rows_per_task)
        .withColumn("_pieces", num_buckets)
        .drop(load)
    )
    return None if hot.isEmpty() else hot


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the keys in `hot` to distribute their left rows across tasks.

    Right rows for those keys are replicated to every salt bucket. The salt is a hash of the left row, which
    keeps it deterministic across task retries; left rows should therefore include an ID.
    """
    if hot is None:
        return null_safe_join(left, right.hint("merge"), keys, how)
    hot = broadcast_if_small(hot)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            null_safe_join(side, hot, keys, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    num_buckets = F.coalesce("_pieces", F.lit(1))
    salted_left = add_salt(left, F.pmod(F.xxhash64(*left.columns), num_buckets))
    replicated_right = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return null_safe_join(
        salted_left, replicated_right.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two materialized DataFrames of distinct rows, handling key skew on either side.

    A key's cost is the product of its left and right row counts. If that exceeds the per-task limit, the key's
    rows are salted on the larger side and replicated on the smaller side.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    num_left = F.count_if("_is_left")
    num_right = F.count_if(~F.col("_is_left"))
    cost = (num_left.cast("double") * num_right).alias("_cost")
    salt_left = (num_left >= num_right).alias("_deals_left")
    hot = find_hot_keys(tagged_keys.groupBy(*keys).agg(cost, salt_left), "_cost")
    if hot is None:
        return null_safe_join(left, right, keys)
    hot = broadcast_if_small(hot)

    def add_salt(side: DataFrame, is_larger_side: Column) -> DataFrame:
        num_buckets = F.coalesce("_pieces", F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64(*side.columns), num_buckets))
        all_salts = F.sequence(F.lit(0), num_buckets - 1)
        salt = F.explode(F.when(is_larger_side, row_salt).otherwise(all_salts))
        return null_safe_join(side, hot, keys, "left").select(
            *side.columns, salt.alias("_salt")
        )

    salted_sides = add_salt(left, F.col("_deals_left")), add_salt(
        right, ~F.col("_deals_left")
    ).hint("merge")
    return null_safe_join(*salted_sides, [*keys, "_salt"]).drop("_salt")


def size_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Inner or left join `df` to a materialized table, choosing the join strategy by table size.

    A small table is broadcast; otherwise both sides are shuffled and the hot keys of `df` are salted.
    The table should have few rows per key; use `many_to_many_join` if that is not guaranteed.
    Without keys, the table must have at most one row, which is attached as a scalar subquery.
    """
    if not keys:
        return df.withColumn("_only", table.select(F.struct("*")).scalar()).select(
            *df.columns, "_only.*"
        )
    if fits_broadcast(table):
        return null_safe_join(df, F.broadcast(table), keys, how)
    return salted_join(df, table, keys, find_hot_keys(df.groupBy(*keys).count()), how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize `table`, then join it to `df` with `size_aware_join`."""
    return size_aware_join(df, materialize(table), keys, how)


def frequency_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], frequency: str
) -> DataFrame:
    """Inner join `df` to a table that holds each key's `frequency` in `df`. Both must be materialized.

    The most frequent keys are broadcast, up to the broadcast threshold, so only rows with rare keys are shuffled.
    """
    log_frequency = F.floor(F.log2(frequency))
    bytes_by_level = dict(
        table.groupBy(log_frequency).agg(F.sum(_row_bytes(table))).collect()
    )
    remaining_bytes = BROADCAST_BYTES.of(table)
    for level in sorted(bytes_by_level, reverse=True):
        remaining_bytes -= bytes_by_level[level]
        if remaining_bytes < 0:
            frequent = F.broadcast(table.filter(log_frequency > level))
            rare = table.filter(log_frequency <= level)
            unmatched = null_safe_join(df, frequent, keys, "left_anti")
            hot = find_hot_keys(rare.select(*keys, frequency), frequency)
            return null_safe_join(df, frequent, keys).unionByName(
                salted_join(unmatched, rare, keys, hot)
            )
    return null_safe_join(df, F.broadcast(table), keys)


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Join each row to the latest version of its key whose `since` is at or before the row's `at`.

    Ties on `since` are broken by the highest `ties` values. Unmatched rows get nulls. Short histories are
    broadcast as validity intervals to avoid shuffling `df`. Long histories are unioned with `df`, sorted and
    forward-filled, which scales linearly regardless of the number of versions per key.
    """
    versions = materialize(versions.filter(F.col(since).isNotNull()))
    value_cols = [
        name for name in versions.columns if name not in (*keys, since, *ties)
    ]
    version_cols = [since, *ties, *value_cols]

    max_versions_per_key = (
        versions.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    )
    if max_versions_per_key <= _MAX_SCANNED_VERSIONS and fits_broadcast(versions):
        version_window = Window.partitionBy(*keys).orderBy(since, *ties)
        intervals = versions.withColumn("_until", F.lead(since).over(version_window))
        is_current = (F.col(since) <= F.col(at)) & (
            F.col("_until").isNull() | (F.col(at) < F.col("_until"))
        )
        return null_safe_join(
            df, F.broadcast(intervals), keys, "left", is_current
        ).select(*df.columns, *version_cols)

    changes = versions.select(
        *keys, F.col(since).alias(at), F.struct(*version_cols).alias("_version")
    )
    # The hash lets rows with the same timestamp span partitions. It is null for versions, so they sort first.
    timeline = df.withColumn("_hash", F.xxhash64(*df.columns)).unionByName(
        changes, allowMissingColumns=True
    )
    forward_filled = running_maximum(
        timeline, keys, [at, "_hash"], "_current", F.col("_version")
    )
    return forward_filled.filter(F.col("_hash").isNotNull()).select(
        *df.columns, "_current.*"
    )
