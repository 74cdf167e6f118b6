"""Summary reports on stored events and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.events.messages import EVENT_TOPIC, lag_seconds, parse_events
from millrace.functions import times
from millrace.operators.ordering import top_rows
from millrace.operators.profiling import approximate_distinct
from millrace.plans.shaping import scalar_aggregate
from millrace.sources.logs import filter_by_topic


def compute_daily_totals(events: DataFrame) -> DataFrame:
    """Return the row count, distinct user count, value sum and timestamp range for each event date."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("value_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def get_top_event_types(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent event types along with the total event count."""
    counts = events.groupBy("event_type").agg(F.count("*").alias("event_count"))
    ranked = top_rows(
        counts, [], [F.desc("event_count"), F.asc_nulls_last("event_type")], limit
    )
    total = scalar_aggregate(events, F.count("*"))
    return ranked.select(
        "position", "event_type", "event_count", total.alias("total_events")
    )


def approximate_lag_quantiles(
    log: DataFrame, topic: str = EVENT_TOPIC, accuracy: int = 2000
) -> DataFrame:
    """Estimate median and 99th-percentile lag and distinct users per arrival date and event type.

    Only sketches are shuffled. A percentile's rank error is at most the group size divided by `accuracy`.
    """
    return (
        parse_events(filter_by_topic(log, topic))
        .groupBy(times.utc_date(F.col("appended_at")).alias("log_date"), "event_type")
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx(lag_seconds(), [0.5, 0.99], accuracy).alias("lags"),
            approximate_distinct(F.col("user_id")).alias("users"),
        )
        .select(
            "log_date",
            "event_type",
            "event_count",
            F.col("lags")[0].alias("lag_p50"),
            F.col("lags")[1].alias("lag_p99"),
            "users",
        )
    )
