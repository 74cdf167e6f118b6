"""Event counts and mean values per type and time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.events.messages import EVENT_TOPIC, parse_events
from millrace.functions import times
from millrace.plans.lineage import materialize
from millrace.sources.logs import filter_by_topic
from millrace.sources.tables import Table


def aggregate_by_window(
    events: DataFrame, window_minutes: int = 5, slide_minutes: int = 1
) -> DataFrame:
    """Aggregate batch or streaming events over sliding windows, or tumbling windows if size and slide are equal."""
    window = F.window("ts", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    return (
        events.groupBy(window, "event_type")
        .agg(F.count("*").alias("event_count"), F.avg("value").alias("avg_value"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "event_type",
            "event_count",
            "avg_value",
        )
    )


def merge_daily_loads(
    log: DataFrame, table: str, topic: str = EVENT_TOPIC, window_minutes: int = 5
) -> DataFrame:
    """Merge complete days of the log into a tumbling-window summary table and return the summary.

    Each UTC arrival date is one load. Its partial counts and sums are stored in `<table>/loads`,
    overwriting any earlier run for that date, and the affected summary partitions are recomputed
    from all their partial aggregates. As a result, late events update past windows, averages are never
    averages of averages, and loads are idempotent and can be applied in any order.
    """
    spark = log.sparkSession
    group_keys = ["window_date", "window_start", "event_type"]
    partial_aggregates = materialize(
        parse_events(filter_by_topic(log, topic))
        .groupBy(
            times.utc_date(F.col("appended_at")).alias("load_date"),
            times.floor_timestamp(F.col("ts"), 60 * window_minutes).alias(
                "window_start"
            ),
            "event_type",
        )
        .agg(
            F.count("*").alias("event_count"),
            F.count("value").alias("value_count"),
            F.sum("value").alias("value_sum"),
        )
        .withColumn("window_date", times.utc_date(F.col("window_start")))
    )
    loads_table = Table.create(
        spark,
        f"{table}/loads",
        partial_aggregates.schema,
        "load_date",
        sort_by=["window_start"],
    )
    loads_table.replace_partitions(partial_aggregates)

    merged = (
        loads_table.read()
        .join(
            partial_aggregates.select("window_date").distinct(),
            "window_date",
            "left_semi",
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("value_count").alias("value_count"),
            F.try_divide(F.sum("value_sum"), F.sum("value_count")).alias("avg_value"),
            F.count("*").cast("int").alias("loads"),
        )
    )
    summary_table = Table.create(spark, table, merged.schema, "window_date")
    summary_table.replace_partitions(merged)
    return summary_table.read().drop("window_date")
