"""Monitoring reports that compare the message log with the audit trail."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.audit.job_runs import get_submissions
from millrace.audit.trail import (
    ERROR,
    OK,
    argument_field,
    parse_json_columns,
    is_call,
    result_field,
    parse_timestamps,
)
from millrace.functions import json
from millrace.functions.times import floor_timestamp
from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize
from millrace.schemas.proposals import SCHEMA_TOPIC
from millrace.sources.logs import MESSAGE_ID, filter_by_topic
from millrace.sources.tables import Table

_HOUR_SECONDS = 3600


def compute_hourly_backlog(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Return produced and consumed message counts per topic and hour, with the cumulative backlog.

    The running sum is computed after aggregation, so the window sees one row per topic and hour regardless of volume.
    """
    produced = log.select(
        "topic",
        F.col("appended_at").alias("ts"),
        F.lit(1).alias("produced"),
        F.lit(0).alias("consumed"),
    )
    consumed = parse_json_columns(
        parse_timestamps(audit.filter(is_call("consume_sample", OK)).distinct())
    ).select(
        json.string(argument_field("topic")).alias("topic"),
        "ts",
        F.lit(0).alias("produced"),
        json.integer(result_field("count")).alias("consumed"),
    )
    cumulative_window = Window.partitionBy("topic").orderBy("hour_start")
    return (
        produced.unionByName(consumed.dropna())
        .groupBy(
            "topic", floor_timestamp(F.col("ts"), _HOUR_SECONDS).alias("hour_start")
        )
        .agg(F.sum("produced").alias("produced"), F.sum("consumed").alias("consumed"))
        .withColumn(
            "backlog",
            F.sum(F.col("produced") - F.col("consumed")).over(cumulative_window),
        )
    )


def reconcile_produced(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Reconcile the acknowledged and logged counts of each message sent with `produce_sample`."""
    keys = ["topic", "message"]
    ack_counts = materialize(
        parse_json_columns(audit.filter(F.col("tool") == "produce_sample"))
        .select(
            *(json.string(argument_field(key)).alias(key) for key in keys),
            "status",
            "request_id"
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count_distinct(F.when(F.col("status") == OK, F.col("request_id"))).alias(
                "acknowledged"
            )
        )
    )
    messages = log.select(*MESSAGE_ID, F.col("payload").alias("message"))
    log_counts = (
        size_aware_join(messages, ack_counts.select(*keys), keys, "inner")
        .groupBy(*keys)
        .agg(F.count("*").alias("logged"))
    )
    count_diff = F.col("logged") - F.col("acknowledged")
    return (
        ack_counts.join(log_counts, keys, "left")
        .fillna({"logged": 0})
        .withColumn(
            "verdict",
            F.when(count_diff < 0, "missing")
            .when(count_diff > 0, "surplus")
            .otherwise("ok"),
        )
    )


def publish_dashboard(log: DataFrame, audit: DataFrame, table: str) -> DataFrame:
    """Overwrite the dashboard table with traffic, proposal, job and failure metrics, one row per known topic."""
    traffic = log.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.count_distinct("partition_no").alias("partitions_used"),
        F.max("appended_at").alias("last_appended_at"),
    )
    proposal_counts = (
        filter_by_topic(log, SCHEMA_TOPIC)
        .select(F.col("msg_key").alias("topic"))
        .dropna()
        .groupBy("topic")
        .agg(F.count("*").alias("proposals"))
    )
    failure_counts = (
        parse_json_columns(audit)
        .select(
            json.string(argument_field("topic")).alias("topic"), "status", "request_id"
        )
        .dropna(subset="topic")
        .groupBy("topic")
        .agg(
            F.count_distinct(
                F.when(F.col("status") == ERROR, F.col("request_id"))
            ).alias("failed_requests")
        )
    )
    job_counts = (
        get_submissions(audit)
        .groupBy(F.col("input_topic").alias("topic"))
        .agg(F.count_distinct("submission_id").alias("jobs"))
    )
    topic_metrics = reduce(
        lambda left, right: left.join(right, "topic", "full"),
        [traffic, proposal_counts, failure_counts],
    )
    status = topic_metrics.join(job_counts, "topic", "left").select(
        *traffic.columns, "proposals", "jobs", "failed_requests"
    )
    dashboard = Table.create(log.sparkSession, table, status.schema)
    dashboard.replace(status.fillna(0))
    return dashboard.read()
