"""Distributed Pareto front (skyline) computation."""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from millrace.decisions.criteria import Criterion
from millrace.functions.numbers import quotient
from millrace.operators.blocks import iter_chunks
from millrace.operators.joins import lookup_join, many_to_many_join, size_aware_join
from millrace.operators.ordering import running_sums
from millrace.plans.lineage import materialize
from millrace.plans.shaping import repartition_by_keys
from millrace.settings import BLOCK_ROWS

_DOMINATORS_PER_SWEEP = 128


def _is_dominated(costs: pa.Table, candidates: pa.Table) -> np.ndarray:
    """Return a mask of the cost vectors dominated by any candidate.

    The best-ranked candidates are checked first so that most vectors are eliminated early.
    """
    columns = [
        (costs[name].to_numpy(), candidates[name].to_numpy())
        for name in costs.column_names
    ]
    rank_order = np.argsort(
        sum(
            np.searchsorted(np.sort(candidate_values), candidate_values)
            for _, candidate_values in columns
        )
    )
    dominated = np.zeros(costs.num_rows, bool)
    for start in range(0, len(rank_order), _DOMINATORS_PER_SWEEP):
        candidate_idx = rank_order[start : start + _DOMINATORS_PER_SWEEP, None]
        remaining_idx = np.flatnonzero(~dominated)
        no_worse, strictly_better = True, False
        for values, candidate_values in columns:
            no_worse = no_worse & (
                candidate_values[candidate_idx] <= values[remaining_idx]
            )
            strictly_better = strictly_better | (
                candidate_values[candidate_idx] < values[remaining_idx]
            )
        dominated[remaining_idx] = (no_worse & strictly_better).any(axis=0)
    return dominated


def _compute_local_fronts(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_chunks(batches, block_rows):
        distinct = block.group_by(block.column_names, use_threads=False).aggregate([])
        yield from distinct.filter(~_is_dominated(distinct, distinct)).to_batches()


def _prune_locally_dominated(costs: DataFrame) -> DataFrame:
    """Drop vectors dominated within their own block, repeating while each pass at least halves the row count."""
    block_rows = BLOCK_ROWS.of(costs)
    compute_fronts = partial(_compute_local_fronts, block_rows=block_rows)
    previous_count = float("inf")
    while True:
        costs = materialize(costs.mapInArrow(compute_fronts, costs.schema).distinct())
        row_count = costs.count()
        if row_count <= block_rows or row_count > previous_count / 2:
            return costs
        previous_count = row_count


def assign_boxes(costs: DataFrame) -> DataFrame:
    """Add a `box` id by range-partitioning on successive cost columns until each box has at most one block of rows."""
    boxed_costs = costs.withColumn("box", F.lit(0).cast("bigint"))
    num_blocks = costs.count() / BLOCK_ROWS.of(costs)
    # Skip the last cost column: on a Pareto front, the other costs already constrain it.
    axes = costs.columns[:-1] or costs.columns
    for axis_idx, axis in enumerate(axes):
        num_buckets = math.ceil(num_blocks ** (1 / (len(axes) - axis_idx)))
        if num_buckets > 1:
            ranked = running_sums(
                boxed_costs, ["box"], [axis, *costs.drop(axis).columns], place=F.lit(1)
            )
            bucket = quotient(
                (F.col("place") - 1) * num_buckets, F.col("place_overall")
            )
            boxed_costs = ranked.select(
                *costs.columns, (F.col("box") * num_buckets + bucket).alias("box")
            )
            num_blocks = num_blocks / num_buckets
    return materialize(boxed_costs)


def find_candidate_box_pairs(boxed_costs: DataFrame) -> DataFrame:
    """Pair each `box` with every `rival` box that could contain a dominating vector.

    A box qualifies only if its minimum is at most the maximum of `box` in every cost column.
    """
    cost_columns = boxed_costs.drop("box").columns
    min_costs, max_costs = (
        F.struct(*(agg_fn(name).alias(name) for name in cost_columns))
        for agg_fn in (F.min, F.max)
    )
    bounds = materialize(
        boxed_costs.groupBy("box").agg(
            min_costs.alias("best"), max_costs.alias("worst")
        )
    )
    all_box_ids = F.explode(
        F.sequence(F.lit(0), F.lit(bounds.agg(F.max("box")).first()[0]))
    )
    pairs = bounds.select("box", "worst", all_box_ids.alias("rival"))
    pairs = size_aware_join(
        pairs, bounds.select(F.col("box").alias("rival"), "best"), ["rival"], "inner"
    )
    may_dominate = reduce(
        and_, (F.col("best")[name] <= F.col("worst")[name] for name in cost_columns)
    )
    return materialize(
        pairs.filter(may_dominate).select("box", F.col("rival").cast("bigint"))
    )


def _filter_non_dominated(costs: DataFrame) -> DataFrame:
    """Return the distinct non-dominated vectors. If they exceed one block, only candidate box pairs are compared."""
    block_rows = BLOCK_ROWS.of(costs)
    cost_columns = costs.columns
    pair_keys = ["box", "rival"]
    if costs.count() <= block_rows:
        return costs.coalesce(1).mapInArrow(
            partial(_compute_local_fronts, block_rows=block_rows), costs.schema
        )
    boxed_costs = assign_boxes(costs)
    pairs = find_candidate_box_pairs(boxed_costs)

    def group_by_box_pair(join_key: str) -> GroupedData:
        replicated = many_to_many_join(
            boxed_costs.withColumnRenamed("box", join_key), pairs, [join_key]
        ).select(*cost_columns, *pair_keys)
        # `toDF` gives the columns new expression ids, which is required to cogroup a DataFrame with itself.
        return repartition_by_keys(
            replicated.toDF(*replicated.columns), pair_keys
        ).groupBy(*pair_keys)

    def find_dominated(block: pa.Table, candidates: pa.Table) -> pa.Table:
        return block.select(cost_columns).filter(
            _is_dominated(block.select(cost_columns), candidates)
        )

    return costs.subtract(
        group_by_box_pair("box")
        .cogroup(group_by_box_pair("rival"))
        .applyInArrow(find_dominated, costs.schema)
    )


def pareto_front(
    options: DataFrame, criteria: Sequence[Criterion], keep_equal: bool = True
) -> DataFrame:
    """Return the non-dominated options: those for which no other is at least as good on all criteria and better on one.

    If `keep_equal` is false, options that tie on all criteria are also dropped. Each block is pruned locally
    before any shuffle. The remaining vectors are then range-partitioned and compared across candidate ranges,
    so the front may be of any size.
    """

    def to_exact_cost(criterion: Criterion) -> Column:
        data_type = options.schema[criterion.column].dataType
        if isinstance(data_type, DecimalType):
            return (criterion.cost() * 10**data_type.scale).cast("bigint")
        return criterion.cost()

    cost_exprs = {
        f"_cost_{criterion.column}": to_exact_cost(criterion) for criterion in criteria
    }
    cost_columns = list(cost_exprs)
    with_costs = options.withColumns(cost_exprs)
    front = _filter_non_dominated(
        _prune_locally_dominated(with_costs.select(*cost_columns))
    )
    if not keep_equal:
        front = front.intersect(
            with_costs.groupBy(*cost_columns).count().filter("count = 1").drop("count")
        )
    return lookup_join(with_costs, front, cost_columns, "inner").drop(*cost_columns)
