"""Topic jobs that run on the `topic_log` and `audit_log` datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset
from millrace.topics.monitoring import (
    compute_hourly_backlog,
    publish_dashboard,
    reconcile_produced,
)
from millrace.topics.upkeep import compact_log, expire_messages, peek


def _read_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "topic_log"), read_dataset(
        spark, data_dir, "audit_log"
    )


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten messages of each topic."""
    return peek(read_dataset(spark, data_dir, "topic_log"))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to the latest message per key."""
    return compact_log(
        read_dataset(spark, data_dir, "topic_log"), scratch_path(spark, "compacted-log")
    )


def topic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and expired messages per topic, as of the latest message timestamp."""
    return expire_messages(
        *_read_logs(spark, data_dir), scratch_path(spark, "retention")
    )


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backlog (produced minus consumed messages) per topic and hour."""
    return compute_hourly_backlog(*_read_logs(spark, data_dir))


def produced_message_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile acknowledged messages against the log."""
    return reconcile_produced(*_read_logs(spark, data_dir))


def topic_status_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return one status row per topic."""
    return publish_dashboard(
        *_read_logs(spark, data_dir), scratch_path(spark, "dashboard")
    )
