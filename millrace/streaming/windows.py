"""Windowed aggregations of the event stream, either updated as events arrive or emitted once when final."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.events.messages import (
    EVENT_TOPIC,
    LATENESS_MINUTES,
    is_late,
    lag_seconds,
    parse_events,
)
from millrace.events.windows import aggregate_by_window
from millrace.functions.times import utc_date
from millrace.sources.jdbc import Publisher
from millrace.sources.logs import LogSource
from millrace.sources.tables import Table
from millrace.streaming.running import for_each_batch, start

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, event_count bigint, avg_value double"


def _with_arrival_watermark(events: DataFrame, lateness_minutes: int) -> DataFrame:
    """Apply a watermark to `ts` that advances with the broker's append time.

    With producer timestamps, a single future-dated event would expire every open window. The watermark is
    therefore defined on `appended_at`, whose metadata is copied to `ts` to mark it as the event-time column.
    """
    watermarked_df = events.withWatermark("appended_at", f"{lateness_minutes} minutes")
    event_time = F.col("ts").alias(
        "ts", metadata=watermarked_df.schema["appended_at"].metadata
    )
    return watermarked_df.select(event_time, "event_type", "value")


def start_sliding_windows(
    source: LogSource,
    table: str,
    topic: str = EVENT_TOPIC,
    window_minutes: int = 5,
    slide_minutes: int = 1,
    lateness_minutes: int = LATENESS_MINUTES,
    batch_size: int | None = None,
    interval_seconds: int | None = 30,
    publish: Publisher | None = None,
) -> StreamingQuery:
    """Upsert event counts and mean values per event type and sliding window into `table`.

    Events that reach the log more than `lateness_minutes` after their timestamp are dropped. Each micro-batch
    writes only updated windows, which supersede earlier rows because their event count is higher.
    Updates are also passed to `publish`, if given.
    """
    events = parse_events(source.stream(topic, batch_size)).filter(
        ~is_late(lateness_minutes)
    )
    windows = aggregate_by_window(
        _with_arrival_watermark(events, lateness_minutes), window_minutes, slide_minutes
    )
    spark = events.sparkSession
    schema = f"{WINDOW_SCHEMA}, window_date date"
    keys = ["window_date", "window_start", "event_type"]
    target_table = Table.create(
        spark, table, schema, "window_date", keys=keys, newest_by=["event_count"]
    )

    def upsert_windows(batch_df: DataFrame, commit_id: str) -> None:
        target_table.append(
            batch_df.withColumn("window_date", utc_date(F.col("window_start"))),
            commit_id,
        )
        if publish:
            publish(batch_df)

    return start(
        spark,
        for_each_batch(windows, upsert_windows, "update"),
        table,
        interval_seconds,
    )


def start_closed_windows(
    source: LogSource,
    output: str,
    topic: str = EVENT_TOPIC,
    window_minutes: int = 5,
    lateness_minutes: int = LATENESS_MINUTES,
    batch_size: int | None = None,
    interval_seconds: int | None = 30,
) -> StreamingQuery:
    """Append each tumbling window to a Parquet directory once, after the watermark closes it.

    A window closes when an event `lateness_minutes` past its end has been seen. Late events are dropped,
    as are events timestamped after their arrival, which would close windows early.
    """
    events = (
        parse_events(source.stream(topic, batch_size))
        .filter((lag_seconds() >= 0) & ~is_late(lateness_minutes))
        .withWatermark("ts", f"{lateness_minutes} minutes")
    )
    windows = aggregate_by_window(events, window_minutes, window_minutes)
    writer = windows.writeStream.format("parquet").option("path", output)
    return start(events.sparkSession, writer, output, interval_seconds)
