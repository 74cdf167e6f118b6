"""Idempotency keys and cached results that let a service handle a duplicate request without re-executing it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.audit.trail import (
    OK,
    STARTED,
    STATE_CHANGING_TOOLS,
    argument_field,
    parse_timestamps,
)
from millrace.functions import json
from millrace.functions.canonical import canonical_json
from millrace.functions.hashing import short_digest
from millrace.functions.rules import first_match
from millrace.functions.strings import concat_parts
from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown

# Accepted names of the request id header, in order of precedence.
REQUEST_ID_HEADERS = ("X-Request-ID", "x-request-id")

# Operation name that the warehouse service uses in idempotency keys for its `write` tool.
WRITE_OPERATION = "clickhouse_write"


def extract_request_id(headers: Column) -> Column:
    """Return the first non-empty request id in a map of HTTP headers."""
    return F.coalesce(
        *(F.nullif(headers[name], F.lit("")) for name in REQUEST_ID_HEADERS)
    )


def assign_request_ids(
    calls: DataFrame, headers: str = "headers", prefix: str = "agent-"
) -> DataFrame:
    """Add `header_id`, a non-null `request_id` and that id's `origin` to each call.

    If the `headers` map has no id, the origin is 'generated' and the id is `prefix` followed by ten random hex digits.
    The result is materialized so that ids stay stable across repeated reads and task retries.
    """
    header_map = F.col(headers)
    origin = first_match(
        {
            **{name: header_map[name] != "" for name in REQUEST_ID_HEADERS},
            "generated": F.lit(True),
        }
    )
    request_id = F.coalesce(
        extract_request_id(header_map),
        concat_parts(prefix, F.right(F.uuid(), F.lit(10))),
    )
    id_columns = {
        "header_id": extract_request_id(header_map),
        "origin": origin,
        "request_id": request_id,
    }
    return materialize(calls.withColumns(id_columns))


def idempotency_key(operation: Column, args: Column) -> Column:
    """Hash an operation and its JSON arguments, ignoring key order and whitespace."""
    return short_digest(concat_parts(operation, ":", canonical_json(args)))


def compute_idempotency_keys(audit: DataFrame) -> DataFrame:
    """Compute an idempotency key for each distinct state-changing request, and hash its `data` array if present."""
    started_calls = audit.filter(
        (F.col("status") == STARTED) & F.col("tool").isin(*STATE_CHANGING_TOOLS)
    )
    requests = with_columns_no_pushdown(
        started_calls.select("request_id", "tool", "args").distinct(),
        arguments=json.parse(F.col("args")),
    ).filter(json.is_object(F.col("arguments")))
    operation = F.coalesce(
        F.when(
            F.col("tool") == "submit_job",
            concat_parts("submit_", json.string(argument_field("job_type"))),
        ),
        F.when(F.col("tool") == "write", WRITE_OPERATION),
        "tool",
    )
    args_with_data = F.when(
        json.array(argument_field("data")).isNotNull(), F.col("args")
    )
    return requests.select(
        "request_id",
        "tool",
        idempotency_key(operation, F.col("args")).alias("idempotency_key"),
        short_digest(canonical_json(args_with_data, key="data", sort_keys=False)).alias(
            "data_hash"
        ),
    )


def get_cached_results(audit: DataFrame) -> DataFrame:
    """Return the first successful result per request id and tool, and count later deliveries as cache hits.

    Errors are never cached and the cache never expires.
    """
    keys = ["request_id", "tool"]
    result = F.struct(
        "ts", F.col("result_preview").isNull().alias("is_empty"), "result_preview"
    )
    successful_result = F.when(F.col("status") == OK, result).alias("success")
    events = materialize(
        parse_timestamps(audit.distinct()).select(
            *keys, "ts", "status", successful_result
        )
    )
    calls = materialize(
        events.groupBy(*keys)
        .agg(
            F.count_if(F.col("status") == STARTED).alias("deliveries"),
            F.min("success").alias("cached"),
        )
        .select(
            *keys,
            "deliveries",
            F.col("cached.ts").alias("cached_at"),
            F.col("cached.result_preview").alias("cached_result"),
        )
    )
    deliveries = (
        events.filter(F.col("status") == STARTED)
        .groupBy(*keys, "ts")
        .agg(F.count("*").alias("deliveries"))
    )
    cache_hits = (
        size_aware_join(deliveries, calls.select(*keys, "cached_at"), keys)
        .filter(F.col("ts") > F.col("cached_at"))
        .groupBy(*keys)
        .agg(F.sum("deliveries").alias("repeats"))
    )
    return calls.join(cache_hits, keys, "left").fillna({"repeats": 0})
