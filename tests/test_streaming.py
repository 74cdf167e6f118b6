from pathlib import Path

import pytest

from millrace.audit.trail import archive_audit_log
from millrace.sources.logs import FolderLog
from millrace.streaming import duckdb_sql as sql
from millrace.streaming import queries
from millrace.streaming.delivery import start_delivery
from millrace.streaming.repeats import watch_archive_for_duplicates
from millrace.streaming.running import run_concurrent_writes
from millrace.streaming.throughput import start_lag_monitor
from millrace.streaming.windows import start_closed_windows, start_sliding_windows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_event_payload,
    make_log_df,
    make_message,
)


def delete_last_commit(output: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(output, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path, output):
    """Run a streaming job on each batch of messages, restarting it after each run to replay the last micro-batch."""

    def run_job(job, *message_batches, **options):
        source = FolderLog(spark, str(tmp_path / "inbox"))
        progress = []
        for messages in message_batches:
            make_log_df(spark, messages).coalesce(1).write.parquet(
                source.path, mode="append"
            )
            for simulate_crash in (True, False):
                query = job(source, output, interval_seconds=None, **options)
                query.awaitTermination()
                progress += query.recentProgress
                if simulate_crash:
                    delete_last_commit(output)
        return progress

    return run_job


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.event_closed_windows_stream, sql.CLOSED_WINDOWS),
        (queries.event_lag_throughput_stream, sql.LAG_PER_MINUTE),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_windows_are_emitted_exactly_once_after_closing(spark, feed, output):
    first_batch = [
        make_message(0, 10, make_event_payload("a", 10, value=1)),
        make_message(1, 20, make_event_payload("early", 9000)),
    ]
    second_batch = [
        make_message(2, 500, make_event_payload("b", 299, value=3)),
        make_message(3, 900, make_event_payload("c", 900)),
    ]
    feed(start_closed_windows, first_batch, second_batch)
    assert_rows_equal(
        spark.read.parquet(output),
        [(timestamp_at(0), timestamp_at(300), "click", 2, 2.0)],
    )


def test_write_failure_is_raised_after_concurrent_writes_finish(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrent_writes(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]
