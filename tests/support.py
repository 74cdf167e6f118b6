"""Test helpers for comparing results and building small input datasets."""

import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from millrace.audit.trail import AUDIT_SCHEMA
from millrace.settings import BLOCK_ROWS, BROADCAST_BYTES, ROWS_PER_TASK
from millrace.sources.local import create_local_dataframe
from millrace.sources.logs import LOG_SCHEMA

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

# Force small inputs through the large-data code paths: shuffle joins, key splitting and many partitions.
LARGE_DATA_SETTINGS = {
    BROADCAST_BYTES.name: "0",
    ROWS_PER_TASK.name: "5",
    BLOCK_ROWS.name: "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with several partitions so that the code under test cannot rely on row order."""
    return create_local_dataframe(spark, rows, schema).repartition(3)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _row_sort_key(row: tuple) -> tuple[str, str]:
    """Return a sort key with non-float columns first so that rounding errors cannot misalign compared rows."""
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the session and system time zones."""
    return [_normalize_value(row) for row in df.toArrow().to_pylist()]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        )
    return found == wanted


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual_rows = sorted(collect_rows(result), key=_row_sort_key)
    expected_rows = sorted(map(_normalize_value, expected), key=_row_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet datasets in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    columns, expected = run_sql(sql, data_dir)
    assert (
        result.columns == columns
    ), f"found the columns {result.columns}, wanted {columns}"
    assert_rows_equal(result, expected)


def read_dataset_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_event_payload(
    event_id: str, seconds: float, event_type: str | None = "click", **fields
) -> str:
    """Build the JSON payload for an event timestamped `seconds` after `NOON`."""
    return json.dumps(
        {
            "event_id": event_id,
            "timestamp": timestamp_at(seconds).timestamp(),
            "event_type": event_type,
            **fields,
        }
    )


def make_message(
    offset: int,
    seconds: float,
    payload: str | None,
    topic="raw_events",
    key=None,
    partition=0,
) -> tuple:
    return topic, partition, offset, timestamp_at(seconds), key, payload


def make_log_df(spark: SparkSession, messages: Iterable[tuple]) -> DataFrame:
    return make_df(spark, messages, LOG_SCHEMA)


def make_audit_row(
    seconds: float,
    request_id: str,
    tool: str,
    args,
    status="STARTED",
    result=None,
    error=None,
) -> tuple:
    """Build an audit row, serializing `args` as JSON unless it is already a string."""
    args_text = args if isinstance(args, str) else json.dumps(args)
    result_text = None if result is None else json.dumps(result)
    return (
        timestamp_at(seconds).isoformat(),
        "tester",
        request_id,
        "service",
        tool,
        args_text,
        status,
        error,
        result_text,
    )


def make_audit_df(spark: SparkSession, calls: Iterable[tuple]) -> DataFrame:
    return make_df(spark, calls, AUDIT_SCHEMA)
