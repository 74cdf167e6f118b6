"""Message log maintenance: sampling, compaction and retention."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.audit.trail import (
    OK,
    argument_field,
    parse_json_columns,
    is_call,
    parse_timestamps,
)
from millrace.functions import json
from millrace.functions.rules import is_true
from millrace.functions.times import micros_between
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import first_per_key, top_rows
from millrace.sources.files import materialize_parquet
from millrace.sources.logs import LOG_ORDER
from millrace.topics.limits import DEFAULT_RETENTION_MS, RETENTION_RANGE_MS


def peek(log: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` messages of each topic, with the topic's sample size."""
    sample_count = (
        F.max("position").over(Window.partitionBy("topic")).alias("sample_count")
    )
    sample = top_rows(log, ["topic"], LOG_ORDER, limit)
    return sample.select(
        "topic",
        "position",
        "partition_no",
        "log_offset",
        "msg_key",
        "payload",
        sample_count,
    )


def compact_log(log: DataFrame, output: str) -> DataFrame:
    """Compact the log to the latest message per key, preserving offsets, then write and return it.

    A null payload in the latest message is a tombstone that deletes its key. Messages with a null key are all
    retained and bypass the shuffle.
    """
    has_key = F.col("msg_key").isNotNull()
    latest = first_per_key(
        log.filter(has_key), ["topic", "msg_key"], [F.desc(name) for name in LOG_ORDER]
    )
    return materialize_parquet(
        latest.filter(F.col("payload").isNotNull()).unionByName(log.filter(~has_key)),
        output,
    )


def extract_retention_changes(audit: DataFrame) -> DataFrame:
    """Return each acknowledged retention change with its `ts`, `topic`, `retention_ms` and an `is_valid` flag."""
    topic = json.string(argument_field("topic"))
    retention = json.integer(argument_field("retention_ms"))
    return parse_json_columns(
        parse_timestamps(audit.filter(is_call("set_retention", OK)))
    ).select(
        "request_id",
        "ts",
        "args",
        topic.alias("topic"),
        retention.alias("retention_ms"),
        (topic.isNotNull() & is_true(retention.between(*RETENTION_RANGE_MS))).alias(
            "is_valid"
        ),
    )


def _latest_message_timestamp(log: DataFrame) -> Column:
    micros = log.agg(F.unix_micros(F.max("appended_at"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def expire_messages(
    log: DataFrame, audit: DataFrame, output: str, cutoff: datetime | None = None
) -> DataFrame:
    """Apply each topic's latest valid retention setting and return retained and expired counts per topic.

    Message age is measured as of `cutoff`, which defaults to the latest message timestamp. Retained messages are
    written to `<output>/retained`, and invalid or out-of-range settings to `<output>/refused_settings`.
    """
    settings = extract_retention_changes(audit)
    settings.filter(~F.col("is_valid")).drop("is_valid").write.parquet(
        f"{output}/refused_settings"
    )
    latest_settings = first_per_key(
        settings.filter("is_valid"), ["topic"], [F.desc("ts"), F.desc("retention_ms")]
    )

    as_of_ts = F.lit(cutoff) if cutoff else _latest_message_timestamp(log)
    flagged_messages = (
        lookup_join(log, latest_settings.select("topic", "retention_ms"), ["topic"])
        .fillna({"retention_ms": DEFAULT_RETENTION_MS})
        .withColumn(
            "is_kept",
            micros_between(F.col("appended_at"), as_of_ts)
            <= 1000 * F.col("retention_ms"),
        )
    )
    flagged_messages.filter("is_kept").select(*log.columns).write.parquet(
        f"{output}/retained"
    )
    return flagged_messages.groupBy("topic", "retention_ms").agg(
        F.count_if("is_kept").alias("kept"),
        F.count_if(~F.col("is_kept")).alias("expired"),
        F.min(F.when(F.col("is_kept"), F.col("appended_at"))).alias("oldest_kept"),
    )
