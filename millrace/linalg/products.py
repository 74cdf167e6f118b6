"""Products of sparse matrices in coordinate (COO) format and of tall-and-skinny dense matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite
from millrace.operators.blocks import to_matrix
from millrace.operators.joins import find_hot_keys, salted_join
from millrace.plans.shaping import (
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_num_partitions,
)
from millrace.settings import ROWS_PER_TASK


def to_coordinate_entries(
    df: DataFrame, i_col: str, j_col: str, value_col: str
) -> DataFrame:
    """Select three columns as matrix entries (`i`, `j`, `value`), dropping rows with nulls or non-finite values."""
    entries = df.select(
        F.col(i_col).alias("i"),
        F.col(j_col).alias("j"),
        F.col(value_col).cast("double").alias("value"),
    )
    return entries.filter(
        F.col("i").isNotNull() & F.col("j").isNotNull() & is_finite(F.col("value"))
    )


def _estimate_output_cells(left: DataFrame, right: DataFrame) -> int:
    return (
        left.agg(F.approx_count_distinct("i")).first()[0]
        * right.agg(F.approx_count_distinct("j")).first()[0]
    )


def sparse_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two COO matrices (`i`, `j`, `value`), summing duplicate entries.

    The cost of a join key (the inner index) is the product of its entry counts on both sides. Hot keys too large for
    one task are salted by left row. The partition count scales with total cost to bound memory per task. If the
    output is known to be small, partial sums are combined map-side before the final shuffle.
    """
    left = left.toDF("i", "k", "a")
    right = right.toDF("k", "j", "b")
    key_costs = (
        left.select("k", F.lit(True).alias("is_left"))
        .union(right.select("k", F.lit(False)))
        .groupBy("k")
        .agg(
            (
                (F.count_if("is_left") + 1.0) * (F.count_if(~F.col("is_left")) + 1.0)
            ).alias("cost")
        )
    )
    stats = key_costs.agg(
        F.sum("cost"), F.max("cost"), F.count_if(F.col("k").isNull())
    ).first()
    total_cost, max_cost, n_null_keys = (stat or 0 for stat in stats)
    estimated_cells = (
        min(total_cost, _estimate_output_cells(left, right))
        if estimate_num_partitions(left, total_cost) > get_shuffle_partitions(left)
        else total_cost
    )
    hot_keys = (
        find_hot_keys(key_costs, "cost")
        if max_cost > ROWS_PER_TASK.of(key_costs)
        else None
    )
    # A plain join reuses each side's aggregation shuffle, whereas a null-safe join needs another shuffle.
    use_plain_join = hot_keys is None and not n_null_keys
    left = (
        repartition_by_keys(left, ["k"] if use_plain_join else ["i", "k"], total_cost)
        .groupBy("i", "k")
        .agg(F.sum("a").alias("a"))
    )
    right = (
        repartition_by_keys(right, ["k"] if use_plain_join else ["k", "j"], total_cost)
        .groupBy("k", "j")
        .agg(F.sum("b").alias("b"))
    )
    joined = (
        left.join(right.hint("merge"), "k")
        if use_plain_join
        else salted_join(left, right, ["k"], hot_keys)
    )
    terms = joined.select("i", "j", (F.col("a") * F.col("b")).alias("value"))
    if estimate_num_partitions(terms, estimated_cells) > get_shuffle_partitions(terms):
        terms = repartition_by_keys(terms, ["i", "j"], estimated_cells)
    return terms.groupBy("i", "j").agg(F.sum("value").alias("value"))


def gram_matrix(rows: DataFrame, vector: str, width: int) -> DataFrame:
    """Compute the dot product of every pair of columns (1-based) of a tall matrix stored as one array per row.

    Each task emits a single partial Gram matrix for its partition, so shuffle size does not grow with its row count.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in filter(len, batches):
            block = to_matrix(batch[vector])
            partial_gram += block.T @ block
        yield pa.record_batch(
            {"id": np.arange(partial_gram.size), "partial": partial_gram.ravel()}
        )

    partials = rows.select(F.col(vector).cast("array<double>")).mapInArrow(
        compute_partial_gram, "id bigint, partial double"
    )
    zeros = rows.sparkSession.range(width * width, numPartitions=1).withColumn(
        "partial", F.lit(0.0)
    )
    i = (F.col("id") / width).cast("int") + 1
    j = (F.col("id") % width).cast("int") + 1
    return (
        partials.union(zeros)
        .groupBy(i.alias("i"), j.alias("j"))
        .agg(F.sum("partial").alias("dot_product"))
    )
