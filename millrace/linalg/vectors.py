"""Reductions of array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import is_finite, polynomial
from millrace.plans.shaping import scalar_aggregate


def finite_vector(vector: Column) -> Column:
    """Cast the vector to doubles, or return null if it is empty or contains a null, NaN or infinite element."""
    return F.when(
        (F.array_size(vector) > 0) & F.forall(vector, is_finite),
        vector.cast("array<double>"),
    )


def reduce_vectors(
    vectors: DataFrame, key: str, vector: str, x: float = 1.5
) -> DataFrame:
    """Compute each vector's sum, product, maximum and polynomial value at `x`, along with the global maximum."""
    cleaned = vectors.select(key, finite_vector(F.col(vector)).alias("elements"))
    return cleaned.select(
        key,
        F.aggregate("elements", F.lit(0.0), lambda acc, element: acc + element).alias(
            "element_sum"
        ),
        F.aggregate("elements", F.lit(1.0), lambda acc, element: acc * element).alias(
            "element_product"
        ),
        F.array_max("elements").alias("element_max"),
        polynomial(F.col("elements"), x).alias("polynomial"),
        scalar_aggregate(cleaned, F.max(F.array_max("elements"))).alias("overall_max"),
    )
