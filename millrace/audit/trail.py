"""Audit log schema, with helpers for parsing and archiving its rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json, times
from millrace.functions.strings import preview
from millrace.plans.shaping import with_columns_no_pushdown

AUDIT_FIELDS = (
    "ts",
    "user_id",
    "request_id",
    "source",
    "tool",
    "args",
    "status",
    "error",
    "result_preview",
)
AUDIT_SCHEMA = ", ".join(f"{name} string" for name in AUDIT_FIELDS)

STARTED, OK, ERROR = "STARTED", "OK", "ERROR"

# Tools with side effects, for which duplicate execution matters.
STATE_CHANGING_TOOLS = (
    "create_topic",
    "set_retention",
    "submit_job",
    "kill_job",
    "write",
)


def is_call(tool: str, *statuses: str) -> Column:
    return (F.col("tool") == tool) & F.col("status").isin(*statuses)


def parse_timestamps(audit: DataFrame) -> DataFrame:
    """Parse `ts` as a timestamp and drop rows where parsing fails."""
    return with_columns_no_pushdown(
        audit, ts=times.parse_iso_timestamp(F.col("ts"))
    ).filter(F.col("ts").isNotNull())


def parse_json_columns(audit: DataFrame) -> DataFrame:
    """Parse the JSON columns once: `args` as `arguments` and `result_preview` as `result`."""
    return with_columns_no_pushdown(
        audit,
        arguments=json.parse(F.col("args")),
        result=json.parse(F.col("result_preview")),
    )


def argument_field(*path: str) -> Column:
    """Extract a field from the `arguments` column added by `parse_json_columns`."""
    return json.member(F.col("arguments"), *path)


def result_field(*path: str) -> Column:
    """Extract a field from the `result` column added by `parse_json_columns`."""
    return json.member(F.col("result"), *path)


def archive_audit_log(audit: DataFrame, output: str) -> None:
    """Append audit rows, including null fields, to a JSON Lines directory. Existing files are not modified."""
    audit.select(*AUDIT_FIELDS).write.json(
        output, mode="append", encoding="UTF-8", ignoreNullFields=False
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, AUDIT_SCHEMA, mode="FAILFAST")


def get_audit_log_overview(audit: DataFrame) -> DataFrame:
    """Return each event's timestamp, user, request, source, tool and status, with errors truncated for display."""
    return audit.select(
        times.parse_iso_timestamp(F.col("ts")).alias("ts"),
        "user_id",
        "request_id",
        "source",
        "tool",
        "status",
        preview(F.col("error")).alias("error_preview"),
    )
