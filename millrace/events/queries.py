"""Entry points that run the event jobs on the `topic_log` dataset in a directory."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.events.backfill import backfill_events
from millrace.events.reconciliation import reconcile_load
from millrace.events.reports import (
    approximate_lag_quantiles,
    compute_daily_totals,
    get_top_event_types,
)
from millrace.events.synthetic import generate_load
from millrace.events.windows import merge_daily_loads, aggregate_by_window
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_dataset, read_repartitioned
from millrace.sources.logs import filter_by_topic


def event_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dates, reload the latest partition and return daily totals."""
    log = read_repartitioned(spark, data_dir, "topic_log")
    table = scratch_path(spark, "events")
    latest_date = backfill_events(log, table).agg(F.max("event_date")).first()[0]
    return compute_daily_totals(backfill_events(log, table, latest_date, latest_date))


def event_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events, then report the five most frequent types from the table."""
    return get_top_event_types(
        backfill_events(
            read_repartitioned(spark, data_dir, "topic_log"),
            scratch_path(spark, "events"),
        )
    )


def event_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the events, then reconcile the table against the log."""
    log = read_repartitioned(spark, data_dir, "topic_log")
    stored = backfill_events(log, scratch_path(spark, "events"))
    return reconcile_load(log, stored, scratch_path(spark, "reconciliation"))


def event_aggregate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all daily loads from the log and return the window summary."""
    return merge_daily_loads(
        read_repartitioned(spark, data_dir, "topic_log"), scratch_path(spark, "summary")
    )


def event_lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily lag percentiles and distinct users per event type."""
    return approximate_lag_quantiles(read_repartitioned(spark, data_dir, "topic_log"))
