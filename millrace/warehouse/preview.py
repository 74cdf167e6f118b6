"""Result previews for ad hoc queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.shaping import scalar_aggregate


@contextmanager
def _temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register `tables` as temp views, then drop them and restore any shadowed temp views on exit."""
    catalog = spark.catalog
    existing_names = [name for name in tables if catalog.tableExists(name)]
    shadowed_views = {
        name: spark.table(name)
        for name in existing_names
        if catalog.getTable(name).isTemporary
    }
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            catalog.dropTempView(name)
        for name, view in shadowed_views.items():
            view.createTempView(name)


def preview_query(
    spark: SparkSession, sql: str, limit: int = 100, **tables: DataFrame
) -> DataFrame:
    """Return the first `limit` rows of a query in query order, with row numbers and the total row count.

    The SQL is executed as is and may reference catalog tables or any of `tables`. The full result is never sorted
    or collected: the preview is a top-k, and the count drops the ordering.
    """
    with _temporary_views(spark, tables):
        result = spark.sql(sql)
    # The limited result has a single partition, so these IDs are consecutive from 0.
    position = (F.monotonically_increasing_id() + 1).cast("int")
    return (
        result.limit(limit)
        .coalesce(1)
        .select(
            position.alias("position"),
            "*",
            scalar_aggregate(result, F.count("*")).alias("row_count"),
        )
    )
