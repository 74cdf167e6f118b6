"""Exactly-once processing of logged write requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.audit.trail import (
    STARTED,
    argument_field,
    parse_json_columns,
    is_call,
    parse_timestamps,
)
from millrace.functions import json
from millrace.operators.ordering import first_per_key
from millrace.plans.lineage import materialize
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.sources.tables import Table


def parse_write_requests(audit: DataFrame) -> DataFrame:
    """Return the earliest well-formed write for each request ID, with its parsed `arguments`."""
    started = parse_json_columns(
        parse_timestamps(audit.filter(is_call("write", STARTED)))
    )
    well_formed = started.filter(
        json.string(argument_field("table")).isNotNull()
        & json.array(argument_field("data")).isNotNull()
    )
    return first_per_key(well_formed, ["request_id"], ["ts", "args"]).select(
        "request_id", "ts", "arguments"
    )


def _explode_request_rows(requests: DataFrame) -> DataFrame:
    record = F.col("record")
    records = (
        requests.select(
            "request_id",
            F.col("ts").alias("written_at"),
            json.string(argument_field("table")).alias("table_name"),
            json.string(argument_field("deduplication_key")).alias("key_name"),
            "arguments",
        )
        .select(
            "*",
            F.posexplode(json.array(argument_field("data"))).alias(
                "position", "record"
            ),
        )
        .filter(json.is_object(record))
    )
    has_key = F.col("key_value").isNotNull()
    return with_columns_no_pushdown(
        records, key_value=json.string(json.members(record)[F.col("key_name")])
    ).select(
        "request_id",
        "position",
        "table_name",
        F.when(has_key, F.col("key_name")).alias("key_name"),
        "key_value",
        F.when(has_key, F.unix_seconds("written_at")).alias("version"),
        json.string(record, "event_type").alias("event_type"),
        json.number(record, "value").alias("value"),
        F.to_json(record).alias("record"),
        "written_at",
    )


def apply_writes(audit: DataFrame, table: str) -> DataFrame:
    """Merge pending write requests into `table` and return its rows.

    Rows with a deduplication key are upserted; other rows are appended. Only rows from new requests are written.
    Applied request IDs are committed to `<table>/applied` last. Unkeyed rows are identified by `origin`, so the
    merge is idempotent and a crash before that commit loses no data. Row counts per target table are logged in
    `<table>/report`.
    """
    spark = audit.sparkSession
    applied_table = Table.create(spark, f"{table}/applied", "request_id string")
    pending_requests = materialize(
        parse_write_requests(audit).join(
            applied_table.read(), "request_id", "left_anti"
        )
    )
    origin = F.when(F.col("key_value").isNull(), F.struct("request_id", "position"))
    rows = _explode_request_rows(pending_requests).withColumn("origin", origin)

    merge_keys = ["table_name", "key_name", "key_value", "origin"]
    order_columns = ["written_at", "request_id", "position"]
    target_table = Table.create(
        spark, table, rows.schema, keys=merge_keys, newest_by=order_columns
    )
    report = rows.groupBy("table_name").agg(
        F.count("*").alias("written"), F.current_timestamp().alias("applied_at")
    )
    if not pending_requests.isEmpty():
        target_table.append(rows)
        Table.create(spark, f"{table}/report", report.schema).append(report)
        applied_table.append(pending_requests)
    return target_table.read().drop("origin")
