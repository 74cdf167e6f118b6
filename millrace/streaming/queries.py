"""Queries that run the streaming jobs to completion on a replay of a directory's `topic_log` or `audit_log`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.audit.repeats import REQUEST_ORDER, filter_state_changing_requests
from millrace.functions.strings import preview
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset
from millrace.sources.logs import ReplayedLog, replay_as_stream
from millrace.streaming.repeats import start_duplicate_detection
from millrace.streaming.throughput import read_lag_metrics, start_lag_monitor
from millrace.streaming.windows import (
    WINDOW_SCHEMA,
    start_closed_windows,
    start_sliding_windows,
)


def _replayed_log(spark: SparkSession, data_dir: str) -> ReplayedLog:
    return ReplayedLog(read_dataset(spark, data_dir, "topic_log"))


def event_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tumbling windows that have closed by the end of the log."""
    output_path = scratch_path(spark, "closed-windows")
    start_closed_windows(
        _replayed_log(spark, data_dir), output_path, interval_seconds=None
    ).awaitTermination()
    return spark.read.schema(WINDOW_SCHEMA).parquet(output_path)


def event_lag_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute throughput and lag metrics for the event topic."""
    table_path = scratch_path(spark, "lag")
    start_lag_monitor(
        _replayed_log(spark, data_dir), table_path, interval_seconds=None
    ).awaitTermination()
    return read_lag_metrics(spark, table_path)
