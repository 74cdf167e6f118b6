"""Reconstruct service counters, gauges and latency histograms from the audit log."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.audit.trail import (
    ERROR,
    OK,
    STARTED,
    argument_field,
    parse_json_columns,
    is_call,
    result_field,
    parse_timestamps,
)
from millrace.functions import json
from millrace.functions.rules import recode
from millrace.functions.times import MICROS_PER_SECOND, micros_between
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import first_per_key

# Upper bounds, in seconds, of the request latency buckets.
LATENCY_BOUNDS = (
    "0.005",
    "0.01",
    "0.025",
    "0.05",
    "0.1",
    "0.25",
    "0.5",
    "1",
    "2.5",
    "5",
    "10",
    "30",
    "60",
)

_LABELS = ("label1", "label2", "label3")


def _metric_sample(
    metric: str, condition: Column, labels: Sequence[Column], value: Column | int = 1
) -> Column:
    """Build a row's metric sample. Return null unless `condition` holds and all labels and the value are non-null."""
    for required_column in (*labels, F.lit(value)):
        condition &= required_column.isNotNull()
    padded_labels = [
        *labels,
        *[F.lit(None).cast("string")] * (len(_LABELS) - len(labels)),
    ]
    label_columns = (
        label.alias(name) for label, name in zip(padded_labels, _LABELS, strict=True)
    )
    return F.when(
        condition,
        F.struct(
            F.lit(metric).alias("metric"),
            *label_columns,
            F.lit(value).cast("bigint").alias("value")
        ),
    )


def compute_labelled_metrics(audit: DataFrame) -> DataFrame:
    """Return one row per metric and label combination. Duplicate rows count once; each retry counts separately."""
    status = F.col("status")
    topic = json.string(argument_field("topic"))

    def get_parsed_events(condition: Column) -> DataFrame:
        return parse_json_columns(parse_timestamps(audit.filter(condition).distinct()))

    increments = [
        _metric_sample(
            "requests",
            status.isin(OK, ERROR),
            [
                F.col("source"),
                F.col("tool"),
                recode(status, {OK: "success", ERROR: "error"}),
            ],
        ),
        _metric_sample(
            "jobs_submitted",
            is_call("submit_job", STARTED, OK),
            [
                json.string(argument_field("job_type")),
                recode(status, {STARTED: "submitted", OK: "success"}),
            ],
        ),
        _metric_sample("messages_produced", is_call("produce_sample", OK), [topic]),
        _metric_sample(
            "messages_consumed",
            is_call("consume_sample", OK),
            [topic],
            json.integer(result_field("count")),
        ),
        _metric_sample(
            "rows_written",
            is_call("write", OK),
            [json.string(argument_field("table"))],
            json.integer(result_field("written")),
        ),
    ]
    counters = (
        get_parsed_events(status.isin(OK, ERROR) | is_call("submit_job", STARTED))
        .select(F.inline(F.array(*increments)))
        .filter(F.col("metric").isNotNull())
        .groupBy("metric", *_LABELS)
        .agg(F.sum("value").alias("value"))
    )

    creates_topic = is_call("create_topic", STARTED)
    gauge_sample = _metric_sample(
        "topic_partitions",
        creates_topic,
        [topic],
        json.integer(argument_field("partitions")),
    )
    gauge_samples = (
        get_parsed_events(creates_topic)
        .select("ts", F.inline(F.array(gauge_sample)))
        .filter(F.col("metric").isNotNull())
    )
    gauges = first_per_key(
        gauge_samples, ["metric", *_LABELS], [F.desc("ts"), F.desc("value")]
    )
    return counters.unionByName(gauges.drop("ts"))


def build_duration_histogram(
    spans: DataFrame, keys: Sequence[str], bounds: Sequence[str]
) -> DataFrame:
    """Build a cumulative histogram of `ended_at` minus `started_at` per group, with a final '+Inf' bucket.

    Bounds are decimal strings, in seconds, and are compared exactly.
    """
    duration_micros = micros_between(F.col("started_at"), F.col("ended_at"))
    bucket_counts = {
        bound: F.count_if(duration_micros <= int(Decimal(bound) * MICROS_PER_SECOND))
        for bound in bounds
    }
    bucket_counts["+Inf"] = F.count("*")
    return (
        spans.filter(F.col("ended_at").isNotNull())
        .groupBy(*keys)
        .agg(
            F.map_from_arrays(
                F.lit(list(bucket_counts)), F.array(*bucket_counts.values())
            ).alias("buckets"),
            F.count("*").alias("call_count"),
            (F.sum(duration_micros.cast("double")) / MICROS_PER_SECOND).alias(
                "duration_sum"
            ),
        )
        .select(
            *keys,
            F.explode("buckets").alias("upper_bound", "bucket_count"),
            "call_count",
            "duration_sum"
        )
    )


def build_latency_histogram(
    audit: DataFrame, bounds: Sequence[str] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a latency histogram per service and tool, timing each call from its first start to the next OK or ERROR."""
    call_keys = ["source", "tool", "request_id"]
    events = parse_timestamps(audit.select(*call_keys, "status", "ts"))
    call_starts = (
        events.filter(F.col("status") == STARTED)
        .groupBy(*call_keys)
        .agg(F.min("ts").alias("started_at"))
    )
    spans = (
        lookup_join(
            events.filter(F.col("status").isin(OK, ERROR))
            .select(*call_keys, "ts")
            .distinct(),
            call_starts,
            call_keys,
            "inner",
        )
        .filter(F.col("ts") >= F.col("started_at"))
        .groupBy(*call_keys, "started_at")
        .agg(F.min("ts").alias("ended_at"))
    )
    return build_duration_histogram(spans, ["source", "tool"], bounds)
