import math
from datetime import date

import pytest

from millrace.events import duckdb_sql as sql
from millrace.events import queries
from millrace.events.backfill import backfill_events
from millrace.events.reconciliation import reconcile_load
from millrace.events.synthetic import generate_load
from millrace.events.windows import merge_daily_loads
from tests.support import (
    NOON,
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_event_payload,
    make_df,
    make_log_df,
    make_message,
    collect_rows,
    run_sql,
)

DAY_SECONDS = 86_400


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.event_daily_backfill, sql.DAILY_TOTALS),
        (queries.event_top_types, sql.TOP_TYPES),
        (queries.event_load_reconciliation, sql.LOAD_RECONCILIATION),
        (queries.event_aggregate_merge, sql.MERGED_SUMMARY),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_daily_log(value):
        return make_log_df(
            spark,
            [
                make_message(
                    day,
                    day * DAY_SECONDS,
                    make_event_payload(f"e{day}", day * DAY_SECONDS, value=value),
                )
                for day in range(3)
            ],
        )

    backfill_events(make_daily_log(1), str(tmp_path))
    events_df = backfill_events(
        make_daily_log(2), str(tmp_path), date(2025, 3, 2), date(2025, 3, 2)
    )
    assert_rows_equal(
        events_df.select("event_id", "value"), [("e0", 1.0), ("e1", 2.0), ("e2", 1.0)]
    )


def test_daily_load_merge_is_order_independent_and_idempotent(spark, tmp_path):
    first_batch = [
        make_message(0, 0, make_event_payload("a", 0, value=1)),
        make_message(1, 1, make_event_payload("b", 1, value=2)),
        make_message(2, 2, make_event_payload("c", 2)),
    ]
    late_batch = [
        make_message(3, DAY_SECONDS, make_event_payload("d", 3, value=9)),
        make_message(4, DAY_SECONDS, make_event_payload("e", DAY_SECONDS, None)),
    ]
    for batch in (late_batch, first_batch, first_batch):
        summary_df = merge_daily_loads(make_log_df(spark, batch), str(tmp_path))
    assert_rows_equal(
        summary_df,
        [
            (NOON, "click", 4, 3, 4.0, 2),
            (timestamp_at(DAY_SECONDS), None, 1, 0, None, 1),
        ],
    )


def test_reconciliation_finds_missing_and_duplicated_ids(any_scale, tmp_path):
    payloads = [
        make_event_payload("a", 0),
        make_event_payload("a", 0),
        make_event_payload("a", 0, value=5),
        "junk",
        make_event_payload("b", 0),
        make_event_payload("c", 0),
    ]
    log_df = make_log_df(
        any_scale,
        [
            make_message(i, i, payload, partition=i // 2)
            for i, payload in enumerate(payloads)
        ],
    )
    stored_df = make_df(
        any_scale, [("a",), ("c",), ("c",), ("other",)], "event_id string"
    )
    expected = [
        (0, 2, 0, 1, 0, 1, 0, 0),
        (1, 2, 1, 1, 1, 0, 0, 0),
        (2, 2, 0, 0, 0, 2, 1, 1),
    ]
    assert_rows_equal(reconcile_load(log_df, stored_df, str(tmp_path)), expected)
    assert_rows_equal(
        any_scale.read.parquet(str(tmp_path / "missing")).select("event_id"), [("b",)]
    )
    assert_rows_equal(
        any_scale.read.parquet(str(tmp_path / "duplicated")).select("event_id"),
        [("c",)],
    )


def test_approx_lag_quantiles_are_within_rank_error(spark, data_dir):
    exact = {row[:2]: row[2:] for row in run_sql(sql.SORTED_LAGS, data_dir)[1]}
    estimates = collect_rows(queries.event_lag_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(exact)
    for day, event_type, count, median, p99, approx_users in estimates:
        lags, exact_users = exact[day, event_type]
        assert count == len(lags)
        assert abs(approx_users - exact_users) <= max(2, 0.05 * exact_users)
        for quantile, estimate in ((0.5, median), (0.99, p99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                lags[max(min_rank, 1) - 1] <= estimate <= lags[min(max_rank, count) - 1]
            )
