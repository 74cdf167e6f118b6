"""Descriptive statistics for arbitrary DataFrames."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from millrace.functions.numbers import clip, is_finite, ratio_or_zero
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import percentiles
from millrace.plans.lineage import materialize

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_SKETCH_BITS = 14


def approximate_distinct(value: Column) -> Column:
    """Return an aggregate that estimates the non-null distinct count with a fixed-size HyperLogLog sketch."""
    hashed = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))


def column_profile(frame: DataFrame) -> DataFrame:
    """Compute each column's non-null and distinct counts in one scan. Null counts as a distinct value."""

    def to_string(field: StructField) -> Column:
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        return F.to_json(field.name) if is_nested else F.col(field.name).cast("string")

    unpivoted_df = frame.select(
        F.posexplode(F.array(*map(to_string, frame.schema))).alias("id", "value")
    )
    counts_df = (
        unpivoted_df.groupBy("id", "value")
        .agg(F.count("value").alias("filled"))
        .groupBy("id")
        .agg(
            F.sum("filled").alias("non_null_rows"), F.count("*").alias("unique_values")
        )
    )
    column_name = F.get(F.lit(frame.columns), F.col("id").cast("int"))
    return (
        frame.sparkSession.range(len(frame.columns))
        .join(counts_df, "id", "left")
        .select(column_name.alias("column_name"), "non_null_rows", "unique_values")
        .fillna(0)
    )


def approximate_column_profile(frame: DataFrame) -> DataFrame:
    """Like `column_profile`, but with approximate distinct counts, so only sketches are shuffled."""

    def profile_column(name: str) -> Column:
        has_null = (F.count(name) < F.count("*")).cast("bigint")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("non_null_rows"),
            (approximate_distinct(F.col(name)) + has_null).alias("unique_values"),
        )

    return frame.agg(
        F.array(*map(profile_column, frame.columns)).alias("profiles")
    ).select(F.inline("profiles"))


def histogram(frame: DataFrame, column: str, bins: int) -> DataFrame:
    """Count finite values in equal-width bins spanning their range. The last bin includes its right edge."""
    values_df = frame.select(F.col(column).cast("double").alias("value")).filter(
        is_finite(F.col("value"))
    )
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 0.0, 0

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    bin_index = F.least(
        F.floor(ratio_or_zero(bins * (F.col("value") - low), F.lit(high - low))),
        F.lit(bins - 1),
    )
    counts_df = values_df.groupBy(bin_index.alias("id")).count()
    return (
        frame.sparkSession.range(bins)
        .join(counts_df, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            bin_edge(F.col("id")).alias("bin_start"),
            bin_edge(F.col("id") + 1).alias("bin_end"),
            F.coalesce("count", F.lit(0)).alias("value_count"),
        )
    )


def box_plot(
    frame: DataFrame, keys: Sequence[str], column: str, reach: float = 1.5
) -> DataFrame:
    """Compute exact quartiles per group, with whiskers at the most extreme values within `reach` * IQR of the box."""
    value = F.col(column)
    counts_df = materialize(
        frame.filter(value.isNotNull()).groupBy(*keys, column).count()
    )
    quartiles_df = percentiles(
        counts_df, keys, column, {"q1": 25, "median": 50, "q3": 75}, weight="count"
    )
    margin = reach * (F.col("q3") - F.col("q1"))
    is_inlier = value.between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        lookup_join(counts_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("row_count"),
            *(F.min(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias("outliers"),
        )
    )


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of `columns`, using rows where both are non-null.

    The correlation is null if either column is constant on those rows.
    """
    column_pairs = list(combinations_with_replacement(columns, 2))
    points = F.array(
        *(
            F.struct(
                F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")
            )
            for a, b in column_pairs
        )
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    correlations_df = (
        frame.select(F.posexplode(points).alias("cell", "point"))
        .select("cell", "point.*")
        .dropna()
        .groupBy("cell")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    matrix_entries = [
        F.struct(
            F.lit(pair_index).alias("cell"),
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
        )
        for pair_index, pair in enumerate(column_pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    on_diagonal = (F.col("column_a") == F.col("column_b")) & F.col(
        "correlation"
    ).isNotNull()
    return (
        frame.sparkSession.tvf.inline(F.array(*matrix_entries))
        .join(correlations_df, "cell", "left")
        .select(
            "column_a",
            "column_b",
            F.coalesce("pair_count", F.lit(0)).alias("pair_count"),
            F.when(on_diagonal, 1.0)
            .otherwise(F.col("correlation"))
            .alias("correlation"),
        )
    )
