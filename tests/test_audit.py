import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from millrace.audit import duckdb_sql as sql
from millrace.audit import queries
from millrace.audit.action_plans import validate_actions, extract_plans
from millrace.audit.executions import trace_plans
from millrace.audit.idempotency import (
    assign_request_ids,
    get_cached_results,
    idempotency_key,
    compute_idempotency_keys,
    extract_request_id,
)
from millrace.audit.job_runs import count_active_jobs, build_sla_report
from millrace.audit.metrics import build_latency_histogram
from millrace.audit.repeats import (
    flag_duplicate_requests,
    filter_state_changing_requests,
)
from millrace.audit.trail import STATE_CHANGING_TOOLS, archive_audit_log, read_archive
from tests.single_machine import reference_duplicate_verdicts
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_audit_row,
    read_dataset_rows,
    make_df,
    collect_rows,
    make_audit_df,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()[:16]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.audit_log_archive, sql.AUDIT_LOG_OVERVIEW),
        (queries.request_id_dedup, sql.CACHED_RESULTS),
        (queries.service_metrics, sql.LABELLED_METRICS),
        (queries.request_latency_histogram, sql.LATENCY_HISTOGRAM),
        (queries.active_jobs_gauge, sql.ACTIVE_JOBS),
        (queries.job_sla_report, sql.SLA_REPORT),
        (queries.job_duration_histogram, sql.RUN_TIME_HISTOGRAM),
        (queries.job_topic_relation, sql.TOPIC_RELATIONS),
        (queries.plan_extraction, sql.EXTRACTED_PLANS),
        (queries.plan_prerequisite_check, sql.VALIDATED_ACTIONS),
        (queries.plan_execution_trace, sql.TRACED_ACTIONS),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_archive_appends_and_preserves_text(spark, tmp_path):
    rows = [
        make_audit_row(
            0, "a", "query", {"sql": "é"}, "ERROR", error='line\r\n"quoted" ' * 50
        ),
        make_audit_row(1, "", "query", ""),
    ]
    for _ in range(2):
        archive_audit_log(make_audit_df(spark, rows), str(tmp_path))
    assert_rows_equal(read_archive(spark, str(tmp_path)), rows * 2)


def test_idempotency_keys_match_stdlib_reference(spark, data_dir):
    expected = {}
    for row in read_dataset_rows(data_dir, "audit_log"):
        if row["status"] == "STARTED" and row["tool"] in STATE_CHANGING_TOOLS:
            args = json.loads(row["args"])
            operation = row["tool"].replace("write", "clickhouse_write")
            if operation == "submit_job" and isinstance(args.get("job_type"), str):
                operation = f"submit_{args['job_type']}"
            key = digest(f"{operation}:{json.dumps(args, sort_keys=True)}")
            data_hash = (
                digest(json.dumps(args["data"]))
                if isinstance(args.get("data"), list)
                else None
            )
            expected[row["request_id"], row["tool"], row["args"]] = (
                row["request_id"],
                row["tool"],
                key,
                data_hash,
            )
    assert_rows_equal(
        queries.request_idempotency_keys(spark, data_dir), expected.values()
    )


def test_json_key_order_affects_payload_hash_but_not_idempotency_key(spark):
    assert_rows_equal(
        spark.range(1).select(idempotency_key(F.lit("test"), F.lit('{ "a":1 }'))),
        [("0e54df1315f13730",)],
    )
    args_by_request = {
        "a": '{"data":[{"y":1.0,"x":2}]}',
        "b": '{"data": [{"x": 2, "y": 1.0}]}',
        "list": "[1]",
        "cut": '{"data"',
    }
    key = digest('clickhouse_write:{"data": [{"x": 2, "y": 1.0}]}')
    assert_rows_equal(
        compute_idempotency_keys(
            make_audit_df(
                spark,
                [
                    make_audit_row(0, request_id, "write", args)
                    for request_id, args in args_by_request.items()
                ],
            )
        ),
        [
            ("a", "write", key, digest('[{"y": 1.0, "x": 2}]')),
            ("b", "write", key, digest('[{"x": 2, "y": 1.0}]')),
        ],
    )


def test_extracts_request_id_from_either_header(spark):
    headers = [
        {"X-Request-ID": "a", "x-request-id": "b"},
        {"X-Request-ID": "", "x-request-id": "c"},
        {},
    ]
    headers_df = make_df(
        spark,
        [(list(header_map.items()),) for header_map in headers],
        "headers map<string, string>",
    )
    assert_rows_equal(
        headers_df.select(extract_request_id(F.col("headers"))),
        [("a",), ("c",), (None,)],
    )


def test_only_successes_are_cached(any_scale):
    statuses = ["STARTED", "ERROR", "STARTED", "OK", "STARTED", "OK"]
    calls = [
        make_audit_row(i, "a", "query", {}, status, {"n": i})
        for i, status in enumerate(statuses)
    ]
    calls += [
        calls[4],
        make_audit_row(3, "a", "query", {}, "OK"),
        make_audit_row(0, "b", "query", {}, "ERROR"),
        ("soon", *calls[0][1:]),
    ]
    expected = [
        ("a", "query", 3, timestamp_at(3), '{"n": 3}', 1),
        ("b", "query", 0, None, None, 0),
    ]
    assert_rows_equal(get_cached_results(make_audit_df(any_scale, calls)), expected)


def test_duplicate_flags_match_reference_for_hot_key(any_scale):
    rng = random.Random(3)
    args_variants = [
        '{"a": 1, "b": 2}',
        '{"b":2,"a":1}',
        '{"a": 1, "b": 2}',
        "{not json",
        '{"a": 2}',
    ]
    calls = [
        make_audit_row(
            rng.randrange(60),
            f"r{rng.randrange(20)}",
            "write",
            rng.choice(args_variants),
        )
        for _ in range(150)
    ]
    flagged_df = flag_duplicate_requests(
        filter_state_changing_requests(make_audit_df(any_scale, calls)).distinct(),
        10,
        listed_per_period=2,
    )
    verdicts_df = flagged_df.select(
        "request_id", "tool", "ts", "is_repeat", "anchor_request_id", "anchor_ts"
    )
    assert_rows_equal(verdicts_df, reference_duplicate_verdicts(calls, 10))


def test_latency_ignores_outcomes_before_request_start(spark):
    rows = [
        (0, "a", "OK"),
        (1, "a", "STARTED"),
        (1.005, "a", "ERROR"),
        (9, "a", "OK"),
        (0, "b", "STARTED"),
        (0.005001, "b", "OK"),
        (0, "c", "STARTED"),
    ]
    histogram_df = build_latency_histogram(
        make_audit_df(
            spark,
            [
                make_audit_row(t, request_id, "query", {}, status)
                for t, request_id, status in rows
            ],
        ),
        ["0.005"],
    )
    assert_rows_equal(
        histogram_df.drop("source", "tool"),
        [("0.005", 1, 2, 0.010001), ("+Inf", 2, 2, 0.010001)],
    )


def test_jobs_end_at_first_terminal_status(spark):
    submissions = [(10, "a"), (15, "a"), (20, "b"), (30, "c")]
    status_reports = [
        (5, "a", "FAILED"),
        (30, "a", "TERMINATED"),
        (30, "a", "COMPLETED"),
        (40, "a", "FAILED"),
        (20, "b", "COMPLETED"),
        (35, "c", "RUNNING"),
        (1, "unknown", "FAILED"),
    ]
    audit_df = make_audit_df(
        spark,
        [
            make_audit_row(
                t, "r", "submit_job", {"job_type": 7}, "OK", {"submission_id": job_id}
            )
            for t, job_id in submissions
        ]
        + [
            make_audit_row(
                t,
                "r",
                "job_status",
                {},
                "OK",
                {"submission_id": job_id, "status": status},
            )
            for t, job_id, status in status_reports
        ],
    )
    assert_rows_equal(
        count_active_jobs(audit_df),
        [
            (None, timestamp_at(10), 1, 0, 1),
            (None, timestamp_at(20), 1, 1, 1),
            (None, timestamp_at(30), 1, 1, 1),
        ],
    )
    expected = [
        (None, "COMPLETED", 2, 10.0, 19.8, 20.0, False),
        (None, "RUNNING", 1, None, None, None, None),
    ]
    assert_rows_equal(build_sla_report(audit_df, limit_seconds=19), expected)


def test_unparseable_replies_fall_back_to_keywords(spark):
    # The requests and model replies are synthetic test data.
    exchanges = {
        "fenced": (
            "hello",
            '<think>{"actions": 1}\n</think>```json\n{"actions": [{"tool": "x"}, 3, {"tool": 4}]}\n```',
        ),
        "asks": ("hello", '{"clarify": ["which?"]}'),
        "two": ("LIST and create a Topic", "{} or {}"),
        "cut": ("list my topics", '{"actions": ['),
        "none": (None, None),
    }
    audit_df = make_audit_df(
        spark,
        [
            make_audit_row(
                0, request_id, "make_plan", {"content": prompt}, "OK", {"reply": reply}
            )
            for request_id, (prompt, reply) in exchanges.items()
        ],
    )
    expected = [
        ("fenced", "model", ["x"], False),
        ("asks", "model", [], True),
        ("two", "fallback", ["kafka_create_topic"], False),
        ("cut", "fallback", ["kafka_list_topics"], False),
        ("none", "fallback", [], True),
    ]
    assert_rows_equal(extract_plans(audit_df), expected)


def test_validates_action_arguments_at_boundary_values(spark):
    cases = [
        ("kafka_create_topic", {"topic": "t"}, []),
        ("kafka_create_topic", {"topic": "t", "partitions": 100}, []),
        (
            "kafka_create_topic",
            {"topic": "", "partitions": 101},
            ["topic", "partitions"],
        ),
        ("kafka_create_topic", {"topic": "t", "partitions": None}, ["partitions"]),
        ("kafka_create_topic", "not an object", ["topic"]),
        *(
            ("kafka_set_retention", {"retention_ms": ms}, [])
            for ms in (None, 0, 3_600_000, 2_592_000_000)
        ),
        *(
            ("kafka_set_retention", {"retention_ms": ms}, ["retention_ms"])
            for ms in (3_599_999, 2_592_000_001, "7d")
        ),
        ("spark_kill_job", {"submission_id": "job-1"}, ["submission_id"]),
        ("spark_kill_job", {"submission_id": 1}, []),
        (None, {}, []),
    ]
    reply = json.dumps(
        {"actions": [None, *({"tool": tool, "args": args} for tool, args, _ in cases)]}
    )
    validated_df = validate_actions(
        make_audit_df(
            spark, [make_audit_row(0, "r", "make_plan", {}, "OK", {"reply": reply})]
        )
    )
    assert_rows_equal(
        validated_df.select("position", "errors", "all_ok"),
        [(i + 1, case[2], False) for i, case in enumerate(cases)],
    )


def test_traces_actions_starting_from_earliest_plan(spark, tmp_path):
    def make_plan_row(seconds, request_id, *actions):
        # The model reply is synthetic test data.
        reply = "<think>{no}</think>" + json.dumps({"actions": actions})
        return make_audit_row(
            seconds, request_id, "make_plan", {}, "OK", {"reply": reply}
        )

    tools = [
        "kafka_early",
        "kafka_retried",
        "spark_hung",
        "clickhouse_broken",
        "kafka_later",
        "other",
    ]
    calls = [
        make_plan_row(10, "r", 7, *({"tool": tool} for tool in tools)),
        make_plan_row(20, "r", {}),
        make_plan_row(0, "idle"),
    ]
    calls += [
        make_audit_row(9, "r", "early", {}, "OK"),
        make_audit_row(10, "r", "hung", {}),
        make_audit_row(10, "r", "hung", {}),
    ]
    calls += [
        make_audit_row(n, "r", "retried", {}, status)
        for n, status in enumerate(["STARTED", "ERROR", "STARTED", "OK"], 11)
    ]
    errors = [(15, "a"), (16, None), (16, "c"), (16, "b")]
    calls += [
        make_audit_row(seconds, "r", "broken", {}, "ERROR", error=error)
        for seconds, error in errors
    ]
    traced_df = trace_plans(make_audit_df(spark, calls), str(tmp_path / "summaries"))
    outcomes = [
        (0, "not_run"),
        (2, "succeeded"),
        (1, "unfinished"),
        (0, "failed"),
        (0, "blocked"),
        (0, "unknown_tool"),
    ]
    expected = [
        ("r", n + 1, tools[n], *outcome, "b" if n == 3 else None)
        for n, outcome in enumerate(outcomes)
    ]
    assert_rows_equal(traced_df, expected)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "summaries")), [("r", 6, 3), ("idle", 0, 0)]
    )


def test_generates_stable_request_ids_when_header_is_missing(spark):
    headers_with_id = [
        {"X-Request-ID": " a", "x-request-id": "b"},
        {"X-Request-ID": "", "x-request-id": "b"},
    ]
    headers_without_id = [{"X-REQUEST-ID": "c"}, {"x-request-id": None}, {}, None, None]
    assigned_df = assign_request_ids(
        make_df(
            spark, zip(headers_with_id + headers_without_id), "sent map<string, string>"
        ),
        "sent",
    ).drop("sent")
    assert_rows_equal(
        assigned_df.dropna(), [(" a", "X-Request-ID", " a"), ("b", "x-request-id", "b")]
    )
    generated_df = assigned_df.filter(
        "header_id IS NULL AND origin = 'generated' AND request_id RLIKE '^agent-[0-9a-f]{10}$'"
    )
    assert len(
        {*collect_rows(generated_df), *collect_rows(generated_df.repartition(2))}
    ) == len(headers_without_id)
