"""Streaming throughput and arrival lag metrics for a topic."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.events.messages import EVENT_TOPIC, check_messages, lag_seconds
from millrace.functions import times
from millrace.sources.logs import LogSource
from millrace.sources.tables import Table
from millrace.streaming.running import start

_GROUP_KEYS = ("log_date", "minute_start")
_SUM_COLUMNS = ("messages", "payload_bytes", "event_count", "lag_sum")
_PROGRESS_SCHEMA = (
    "batch_id bigint, finished_at timestamp, input_rows bigint, duration_seconds double"
)


def _extract_message_metrics(messages: DataFrame) -> DataFrame:
    is_valid_event = F.col("defect").isNull()
    return check_messages(messages).select(
        times.utc_date(F.col("appended_at")).alias("log_date"),
        times.floor_timestamp(F.col("appended_at"), 60).alias("minute_start"),
        F.lit(1).alias("messages"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("payload_bytes"),
        is_valid_event.cast("int").alias("event_count"),
        F.when(is_valid_event, lag_seconds()).alias("lag_sum"),
        F.when(is_valid_event, lag_seconds()).alias("max_lag"),
    )


def _aggregate_by_minute(partial_metrics: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return partial_metrics.groupBy(*_GROUP_KEYS).agg(
        *sum_exprs, F.max("max_lag").alias("max_lag")
    )


def start_lag_monitor(
    source: LogSource,
    table: str,
    topic: str = EVENT_TOPIC,
    batch_size: int | None = None,
    interval_seconds: int | None = 10,
) -> StreamingQuery:
    """Append each micro-batch's per-minute throughput and lag to `table`, and log the batch in `<table>/progress`.

    The table stores partial aggregates that `read_lag_metrics` merges, so the query needs no state or watermark.
    """
    message_metrics = _extract_message_metrics(source.stream(topic, batch_size))
    spark = message_metrics.sparkSession
    metrics_table = Table.create(
        spark, table, _aggregate_by_minute(message_metrics).schema, "log_date"
    )
    progress_table = Table.create(spark, f"{table}/progress", _PROGRESS_SCHEMA)

    def write_batch_metrics(batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        commit_id = f"batch-{batch_id}"
        minute_metrics = _aggregate_by_minute(batch_df).persist()
        try:
            metrics_table.append(minute_metrics, commit_id)
            progress_df = minute_metrics.agg(
                F.lit(batch_id).alias("batch_id"),
                F.current_timestamp().alias("finished_at"),
                F.coalesce(F.sum("messages"), F.lit(0)).alias("input_rows"),
                F.lit(time.monotonic() - start_time).alias("duration_seconds"),
            )
            progress_table.append(progress_df, commit_id)
        finally:
            minute_metrics.unpersist()

    return start(
        spark,
        message_metrics.writeStream.foreachBatch(write_batch_metrics),
        table,
        interval_seconds,
    )


def read_lag_metrics(spark: SparkSession, table: str) -> DataFrame:
    """Return message, byte and event counts, and mean and maximum event lag in seconds, per minute of arrival."""
    mean_lag = F.try_divide("lag_sum", "event_count").alias("mean_lag")
    metrics = _aggregate_by_minute(Table(spark, table).read())
    return metrics.select(
        "minute_start", "messages", "payload_bytes", "event_count", mean_lag, "max_lag"
    )
