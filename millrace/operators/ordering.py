"""Ranks, running aggregates and exact quantiles over groups of any size.

A standard window processes each group in a single task. These operators range-partition rows by group and sort
order, so a large group spans consecutive partitions (`_slice`). Each partition is aggregated independently, then
corrected with the aggregate of the preceding ones. Only a partition's first and last groups can cross its
boundaries, so there are at most two corrections per partition and they can always be broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import quotient
from millrace.plans.lineage import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each value's running aggregate as `<name>` and its whole-group aggregate as `<name>_overall`."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
            }
        )
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    corrections = (
        partitioned.groupBy("_group", "_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            "_group",
            "_slice",
            F.count("*").over(group_window).alias("_slices"),
            *(
                aggregate(F.col(name)).over(preceding_window).alias(f"_before_{name}")
                for name in values
            ),
            *(
                aggregate(F.col(name)).over(group_window).alias(f"_all_{name}")
                for name in values
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {}
    for name, value in values.items():
        output_cols[name] = combine(
            F.col(f"_before_{name}"), aggregate(value).over(running_window)
        )
        output_cols[f"{name}_overall"] = F.coalesce(
            f"_all_{name}", aggregate(value).over(unbounded_window)
        )
    # Spark cannot infer that `_slice` is the partition ID. Hash partitioning would redistribute the rows and could put
    # several partitions of a large group in one task. Repartitioning by ID maps partitions one-to-one.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_slice"
    )
    joined = repartitioned.join(F.broadcast(corrections), ["_group", "_slice"], "left")
    return joined.select(
        *df.columns, *(column.alias(name) for name, column in output_cols.items())
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Order, **values: Column
) -> DataFrame:
    """Add each value's running sum, including the current row, and its group total as `<name>_overall`.

    `order` must uniquely identify a row within its group; aggregate ties first.
    """
    return _running_aggregate(
        df,
        keys,
        order,
        values,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
    )


def running_minimum(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str, value: Column
) -> DataFrame:
    """Add the running minimum of non-null values, including the current row."""
    return _running_aggregate(
        df, keys, order, {output_col: value}, F.min, F.least
    ).drop(f"{output_col}_overall")


def running_maximum(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str, value: Column
) -> DataFrame:
    """Add the running maximum of non-null values, including the current row."""
    return _running_aggregate(
        df, keys, order, {output_col: value}, F.max, F.greatest
    ).drop(f"{output_col}_overall")


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys, this is a global sort with a single shuffle."""
    if keys:
        return running_sums(df, keys, order, **{output_col: F.lit(1)}).drop(
            f"{output_col}_overall"
        )

    local_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_group": F.lit(0),
                "_slice": F.spark_partition_id(),
                "_index": local_index,
            }
        )
    )
    running_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .count()
        .select(
            "_slice",
            (F.sum("count").over(running_window) - F.col("count")).alias("_offset"),
        )
    )
    row_number = F.col("_offset") + F.col("_index") + 1
    return partitioned.join(F.broadcast(offsets), "_slice").select(
        *df.columns, row_number.alias(output_col)
    )


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group with a 1-based row number.

    For small limits, Spark applies the window group limit before the shuffle, so large groups add no cost.
    Above the optimizer's threshold it does not, so the range-partitioned `number_rows` is used instead.
    """
    threshold = int(
        df.sparkSession.conf.get(
            "spark.sql.optimizer.windowGroupLimitThreshold", "1000"
        )
    )
    if limit <= threshold:
        ranked = df.withColumn(
            output_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = number_rows(df, keys, order, output_col)
    return ranked.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, keys, order, 1, "_rank").drop("_rank")


def percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentages: Mapping[str, int],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with exact, linearly interpolated percentiles of its non-null values.

    Each entry in `percentages` produces the columns `<name>` and `<name>_ceiling`. The latter is the smallest
    observed value at or above the percentile, for comparisons free of floating-point error. `weight` names a
    column of frequency weights. Unlike the built-in `percentile`, no task holds all values of a group.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.sum(weight or F.lit(1)).alias("_rows"))
    )
    ranked = running_sums(value_counts, keys, [value_col], _rank=F.col("_rows"))

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_rank") > rank, F.col(value_col)))

    agg_exprs = []
    for name, percentage in percentages.items():
        scaled_rank = (F.col("_rank_overall") - 1) * percentage
        lower = get_value_at_rank(quotient(scaled_rank, 100)).cast("double")
        upper = get_value_at_rank(quotient(scaled_rank + 99, 100))
        fraction = F.min(scaled_rank % 100) / 100
        agg_exprs += [
            (lower + fraction * (upper - lower)).alias(name),
            upper.alias(f"{name}_ceiling"),
        ]
    return ranked.groupBy(*keys).agg(*agg_exprs)
