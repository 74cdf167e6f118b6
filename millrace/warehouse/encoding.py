"""Compact feature encoding for a high-cardinality categorical column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.hashing import hex_value
from millrace.operators.joins import lookup_join
from millrace.plans.shaping import scalar_aggregate


def encode_nations(
    customers: DataFrame, nations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Encode each customer's nation as a one-hot region vector and one of 16 hash buckets.

    This needs fewer features than one-hot encoding the nation, and nations in the same region share features.
    Customers with an unknown nation are retained with an all-zero region vector.
    """
    hierarchy = nations.join(
        regions, F.col("n_regionkey") == F.col("r_regionkey"), "left"
    ).select(
        F.col("n_nationkey").alias("c_nationkey"),
        F.col("n_name").alias("nation_name"),
        F.col("r_name").alias("region_name"),
        F.col("r_regionkey").alias("region_key"),
        hex_value(F.md5("n_name"), 0, 1).alias("nation_bucket"),
    )
    region_flags = F.transform(
        "region_keys", lambda key: key.eqNullSafe(F.col("region_key")).cast("int")
    )
    return (
        lookup_join(
            customers.select("c_custkey", "c_nationkey"), hierarchy, ["c_nationkey"]
        )
        .withColumn(
            "region_keys",
            scalar_aggregate(regions, F.sort_array(F.collect_list("r_regionkey"))),
        )
        .select(
            "c_custkey",
            "nation_name",
            "region_name",
            region_flags.alias("region_flags"),
            "nation_bucket",
        )
    )
