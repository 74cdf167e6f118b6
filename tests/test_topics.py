import pytest

from millrace.topics import duckdb_sql as sql
from millrace.topics import queries
from millrace.topics.monitoring import publish_dashboard
from millrace.topics.upkeep import compact_log, expire_messages
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_audit_row,
    make_log_df,
    make_message,
    make_audit_df,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.topic_peek, sql.FIRST_MESSAGES),
        (queries.topic_compaction, sql.COMPACTED_LOG),
        (queries.topic_retention, sql.RETENTION_OUTCOME),
        (queries.topic_backlog, sql.HOURLY_BACKLOG),
        (queries.produced_message_reconciliation, sql.PRODUCED_RECONCILIATION),
        (queries.topic_status_dashboard, sql.DASHBOARD),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_compaction_applies_tombstones_and_is_idempotent(spark, tmp_path):
    entries = [
        ("a", "1"),
        ("a", None),
        ("b", None),
        ("b", ""),
        (None, None),
        (None, "2"),
    ]
    messages = [
        make_message(i, 0, payload, key=key, partition=i)
        for i, (key, payload) in enumerate(entries)
    ]
    compacted_df = compact_log(make_log_df(spark, messages), str(tmp_path / "once"))
    assert_rows_equal(compacted_df, messages[3:])
    assert_rows_equal(compact_log(compacted_df, str(tmp_path / "twice")), messages[3:])


def test_retention_rejects_out_of_range_settings(any_scale, tmp_path):
    messages = [
        make_message(0, -0.001, "old"),
        make_message(1, 0, "edge"),
        make_message(2, -9999, "default", topic="other"),
    ]
    retention_requests = [
        (0, 7_200_000),
        (1, 3_600_000),
        (2, 3_599_999),
        (3, 7_200_000.0),
    ]
    audit_df = make_audit_df(
        any_scale,
        [
            make_audit_row(
                t,
                f"r{t}",
                "set_retention",
                {"topic": "raw_events", "retention_ms": ms},
                "OK",
            )
            for t, ms in retention_requests
        ],
    )
    summary_df = expire_messages(
        make_log_df(any_scale, messages),
        audit_df,
        str(tmp_path),
        cutoff=timestamp_at(3600),
    )
    assert_rows_equal(
        summary_df,
        [
            ("raw_events", 3_600_000, 1, 1, timestamp_at(0)),
            ("other", 604_800_000, 1, 0, timestamp_at(-9999)),
        ],
    )
    assert_rows_equal(any_scale.read.parquet(str(tmp_path / "retained")), messages[1:])
    assert_rows_equal(
        any_scale.read.parquet(str(tmp_path / "refused_settings")).select("request_id"),
        [("r2",), ("r3",)],
    )


def test_publish_dashboard_overwrites_previous_output(spark, tmp_path):
    audit_df = make_audit_df(
        spark, [make_audit_row(0, "r", "list_acls", {"topic": "unborn"}, "ERROR")] * 2
    )
    publish_dashboard(
        make_log_df(spark, [make_message(0, 0, "x", topic="gone")]),
        audit_df,
        str(tmp_path),
    )
    dashboard_df = publish_dashboard(
        make_log_df(spark, [make_message(0, 5, "x")]), audit_df, str(tmp_path)
    )
    assert_rows_equal(
        dashboard_df,
        [
            ("raw_events", 1, 1, timestamp_at(5), 0, 0, 0),
            ("unborn", 0, 0, None, 0, 0, 1),
        ],
    )
