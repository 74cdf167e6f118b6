"""Exact and greedy solvers for many 0/1 knapsack problems with small integer weights.

Groups may be of any size. The greedy prefix takes items by value-to-weight ratio until one does not fit (the
break item). Some optimal solution differs from that prefix in fewer than 2 * `MAX_WEIGHT` items (Eisenbrand
and Weismantel, 2018). For each weight, only that many items on either side of the break item need to be
considered, so a large group is reduced to this bounded core before any task collects it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import quotient
from millrace.operators.blocks import to_list_array, to_matrix
from millrace.operators.joins import size_aware_join
from millrace.operators.ordering import running_sums, top_rows
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate, repartition_by_keys

# Maximum weight and value of a valid item. The core size is quadratic in the maximum weight.
MAX_WEIGHT = 50
MAX_VALUE = 10**12

_MAX_BRUTE_FORCE_ITEMS = 9


def _solve_brute_force(
    weights: np.ndarray, values: np.ndarray, rooms: np.ndarray
) -> np.ndarray:
    """Solve a batch of problems with the same item count, one per row, by enumerating all subsets."""
    subset_weights = subset_values = np.zeros((len(rooms), 1), np.int64)
    for weight, value in zip(weights.T, values.T, strict=True):
        subset_weights = np.hstack([subset_weights, subset_weights + weight[:, None]])
        subset_values = np.hstack([subset_values, subset_values + value[:, None]])
    return subset_values.max(axis=1, where=subset_weights <= rooms[:, None], initial=0)


def _solve_dynamic_programming(
    weights: np.ndarray, values: np.ndarray, room: int
) -> int:
    best_values = np.zeros(room + 1, np.int64)
    for weight, value in zip(weights.tolist(), values.tolist(), strict=True):
        np.maximum(
            best_values[weight:],
            best_values[:-weight] + value,
            out=best_values[weight:],
        )
    return best_values[room]


def _solve_greedy(
    weights: np.ndarray, values: np.ndarray, rooms: np.ndarray
) -> np.ndarray:
    row_idx = np.arange(len(rooms))
    total_values = np.zeros(len(rooms), np.int64)
    for item_idx in np.lexsort([-weights, -values / weights]).T:
        fits = weights[row_idx, item_idx] <= rooms
        rooms = rooms - fits * weights[row_idx, item_idx]
        total_values = total_values + fits * values[row_idx, item_idx]
    return total_values


def _solve(items: pa.Array, rooms: pa.Array) -> pa.Array:
    """Return the optimal and greedy value of each problem. Each list in `items` alternates weights and values."""
    lengths = items.value_lengths().to_numpy()
    results = np.empty((len(items), 2), np.int64)
    for length in np.unique(lengths):
        row_idx = np.flatnonzero(lengths == length)
        item_matrix = to_matrix(items.take(row_idx))
        problems = item_matrix[:, 0::2], item_matrix[:, 1::2], rooms.to_numpy()[row_idx]
        if length <= 2 * _MAX_BRUTE_FORCE_ITEMS:
            results[row_idx, 0] = _solve_brute_force(*problems)
        else:
            results[row_idx, 0] = list(map(_solve_dynamic_programming, *problems))
        results[row_idx, 1] = _solve_greedy(*problems)
    return to_list_array(results)


def _build_problems(
    items: DataFrame,
    key: str,
    copies: Column,
    free_copies: Column,
    fixed_copies: Column,
) -> DataFrame:
    """Return one row per group with its totals, the value fixed in the solution and the free items to solve for."""
    weight, value = F.col("weight"), F.col("value")
    capacity = quotient(F.sum(copies * weight), 2)
    free_items = F.when(
        free_copies > 0,
        F.flatten(F.array_repeat(F.array(weight, value), free_copies.cast("int"))),
    )
    return items.groupBy(key).agg(
        F.sum(copies).alias("item_count"),
        capacity.alias("capacity"),
        (capacity - F.sum(fixed_copies * weight)).alias("room"),
        F.sum(fixed_copies * value).alias("packed_value"),
        F.flatten(F.collect_list(free_items)).alias("items"),
    )


def _build_core_problems(items: DataFrame, key: str) -> DataFrame:
    """Reduce each group, whatever its size, to its core: the items near the break item."""
    weight = F.col("weight")
    value = F.col("value")
    copies = F.col("copies")
    core_radius = 2 * MAX_WEIGHT
    item_counts = items.groupBy(key, "weight", "value").agg(
        F.count("*").alias("copies")
    )
    ranked = running_sums(
        item_counts,
        [key],
        [(value / weight).desc(), weight.desc()],
        load=copies * weight,
    )
    remaining_capacity = quotient(F.col("load_overall"), 2) - (
        F.col("load") - copies * weight
    )
    prefix_copies = F.least(
        copies, quotient(F.greatest(remaining_capacity, F.lit(0)), weight)
    )
    split_counts = F.explode(
        F.create_map(F.lit(True), prefix_copies, F.lit(False), copies - prefix_copies)
    )
    split_items = materialize(
        ranked.select(
            key, weight, value, split_counts.alias("in_prefix", "copies")
        ).filter(copies > 0)
    )

    partition_keys = [key, "weight", "in_prefix"]
    order_by = [F.when(F.col("in_prefix"), value).otherwise(-value)]
    preceding_copies = (
        F.sum(copies).over(Window.partitionBy(*partition_keys).orderBy("position"))
        - copies
    )
    core = top_rows(split_items, partition_keys, order_by, core_radius).select(
        *partition_keys,
        value,
        F.lit(0).alias("copies"),
        F.greatest(F.least(copies, core_radius - preceding_copies), F.lit(0)).alias(
            "open"
        )
    )
    fixed_copies = F.when(F.col("in_prefix"), copies - F.col("open")).otherwise(0)
    return _build_problems(
        split_items.withColumn("open", F.lit(0)).unionByName(core),
        key,
        copies,
        F.col("open"),
        fixed_copies,
    )


def solve_knapsacks(
    rows: DataFrame, key: str, weight: str, value: str, most_collected: int = 1000
) -> DataFrame:
    """Return each group's optimal value, greedy value and greedy accuracy, with half its total weight as capacity.

    Weights and values are rounded down; items outside 1 to `MAX_WEIGHT` or 1 to `MAX_VALUE` are skipped.
    Groups with more than `most_collected` items are first reduced to their core, which does not affect the results.
    """
    is_valid = (F.col(weight) >= 1) & (F.col(weight) < MAX_WEIGHT + 1)
    is_valid &= (F.col(value) >= 1) & (F.col(value) < MAX_VALUE + 1)
    items = rows.filter(is_valid).select(
        key,
        F.floor(weight).cast("bigint").alias("weight"),
        F.floor(value).cast("bigint").alias("value"),
    )

    large_groups = materialize(
        items.groupBy(key).count().filter(F.col("count") > most_collected)
    )
    has_large_groups = not large_groups.isEmpty()
    with_counts = (
        size_aware_join(items, large_groups, [key])
        if has_large_groups
        else items.withColumn("count", F.lit(None))
    )
    problems = _build_problems(
        repartition_by_keys(with_counts.filter(F.col("count").isNull()), [key]),
        key,
        F.lit(1),
        F.lit(1),
        F.lit(0),
    )
    if has_large_groups:
        problems = problems.unionByName(
            _build_core_problems(with_counts.filter(F.col("count").isNotNull()), key)
        )

    best_value, greedy_value = (
        F.col("packed_value") + F.col("values")[index] for index in (0, 1)
    )
    solutions = materialize(
        problems.withColumn(
            "values", F.arrow_udf(_solve, "array<bigint>")("items", "room")
        ).select(
            key,
            "item_count",
            "capacity",
            best_value.alias("best_value"),
            greedy_value.alias("greedy_value"),
            F.when(best_value == greedy_value, 100.0)
            .otherwise(100.0 * greedy_value / best_value)
            .alias("accuracy"),
        )
    )
    return solutions.withColumn(
        "mean_accuracy", scalar_aggregate(solutions, F.avg("accuracy"))
    )
