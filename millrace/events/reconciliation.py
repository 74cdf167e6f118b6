"""Source-to-target reconciliation that checks a load for missing and duplicated events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.events.messages import EVENT_TOPIC, check_messages
from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize
from millrace.sources.logs import LOG_ORDER, filter_by_topic


def reconcile_load(
    log: DataFrame, stored: DataFrame, output: str, topic: str = EVENT_TOPIC
) -> DataFrame:
    """Reconcile the topic's messages against any table with an `event_id` column.

    Returns one row per log partition. Messages are counted as `rejected` (invalid), `repeats` (duplicates of an
    earlier id) or `expected` (first occurrences, which should be in the table). `conflicts` counts repeats whose
    payload differs from the first occurrence. `missing` and `duplicated` count expected events that are absent
    or stored more than once; their ids are written to `<output>/missing` and `<output>/duplicated`.
    """
    messages = materialize(
        check_messages(filter_by_topic(log, topic)).select(
            *LOG_ORDER,
            F.when(F.col("defect").isNull(), F.col("event_id")).alias("event_id"),
            F.unhex(F.sha2("payload", 256)).alias("digest"),
        )
    )
    valid_events = messages.filter(F.col("event_id").isNotNull())
    stored_counts = stored.groupBy("event_id").agg(F.count("*").alias("copies"))
    expected_events = materialize(
        valid_events.groupBy("event_id")
        .agg(
            F.min(F.struct(*LOG_ORDER, F.col("digest").alias("first_digest"))).alias(
                "first"
            ),
            (F.min("digest") != F.max("digest")).alias("is_disputed"),
        )
        .join(stored_counts, "event_id", "left")
        .select(
            "event_id",
            "first.*",
            "is_disputed",
            F.coalesce("copies", F.lit(0)).alias("copies"),
        )
    )
    checks = {"missing": F.col("copies") == 0, "duplicated": F.col("copies") > 1}
    for name, condition in checks.items():
        discrepancies = expected_events.filter(condition).select(
            "event_id", "partition_no", "log_offset", "copies"
        )
        discrepancies.write.parquet(f"{output}/{name}")

    conflicting_events = expected_events.filter("is_disputed").select(
        "event_id", "first_digest"
    )
    source_metrics = (
        size_aware_join(messages, conflicting_events, ["event_id"])
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("messages"),
            F.count("event_id").alias("events"),
            F.count_if(F.col("digest") != F.col("first_digest")).alias("conflicts"),
        )
    )
    target_metrics = expected_events.groupBy("partition_no").agg(
        F.count("*").alias("expected"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return (
        source_metrics.join(target_metrics, "partition_no", "left")
        .fillna(0)
        .select(
            "partition_no",
            "messages",
            (F.col("messages") - F.col("events")).alias("rejected"),
            (F.col("events") - F.col("expected")).alias("repeats"),
            "conflicts",
            "expected",
            *checks,
        )
    )
