import json
import random
from collections import Counter

import pytest

from millrace.schemas import duckdb_sql as sql
from millrace.schemas import queries
from millrace.schemas.conformance import validate_messages
from millrace.schemas.registry import (
    MIGRATION_HINTS,
    build_registry,
    diff_schema_fields,
    evaluate_proposals,
)
from millrace.schemas.validity import build_validity_report
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_log_df,
    make_message,
)


def make_proposal(offset, fields, subject="t"):
    pairs = fields.items() if isinstance(fields, dict) else fields
    payload = json.dumps(
        {"fields": [{"name": name, "type": field_type} for name, field_type in pairs]}
    )
    return make_message(offset, offset, payload, topic="_schemas", key=subject)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.schema_registry_replay, sql.PROPOSAL_VERDICTS),
        (queries.schema_field_changes, sql.FIELD_CHANGES),
        (queries.message_schema_validation, sql.MESSAGE_VERDICTS),
        (queries.message_schema_as_of, sql.SCHEMAS_AS_OF),
        (queries.schema_validity_report, sql.VALIDITY_REPORT),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_proposal_verdicts_match_sequential_replay(any_scale):
    rng = random.Random(5)
    field_types = ["int", ["null", "int"], ["null", "int"], ["int", "null"], ["int"]]
    proposals = [
        (
            rng.choice("ttu"),
            {
                name: rng.choice(field_types)
                for name in "abc"[: rng.randint(1, 1 + i // 25)]
            },
        )
        for i in range(75)
    ]
    latest_schemas = {}
    versions = Counter()
    expected = []
    for offset, (subject, fields) in enumerate(proposals):
        previous_fields = latest_schemas.get(subject, {})
        if removed := sorted(previous_fields.keys() - fields):
            expected.append((offset, "fields_removed", None, removed))
        elif retyped := [
            name
            for name, field_type in previous_fields.items()
            if fields[name] != field_type and "null" not in field_type
        ]:
            expected.append((offset, "type_changed", None, retyped))
        else:
            latest_schemas[subject] = fields
            versions[subject] += 1
            expected.append((offset, "registered", versions[subject], []))
    log_df = make_log_df(
        any_scale,
        [
            make_proposal(offset, fields, subject)
            for offset, (subject, fields) in enumerate(proposals)
        ],
    )
    assert_rows_equal(
        evaluate_proposals(log_df, queue_length=3).select(
            "log_offset", "verdict", "version", "offending_fields"
        ),
        expected,
    )


def test_registry_writes_versions_and_migration_hints(spark, tmp_path):
    schemas = [
        [("a", "int"), ("a", "int")],
        {"a": "int"},
        {"a": "int", "b": ["null", "long"]},
        {"b": "long"},
        {"a": [1]},
    ]
    build_registry(
        make_log_df(spark, [make_proposal(*args) for args in enumerate(schemas)]),
        str(tmp_path),
    )
    expected_latest = [("t", 2, "a", "int", False), ("t", 2, "b", "null|long", True)]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "latest")), expected_latest)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "registry")),
        [("t", 1, "a", "int", False), *expected_latest],
    )
    expected_hints = [
        (0, MIGRATION_HINTS["unreadable"]),
        (3, MIGRATION_HINTS["fields_removed"]),
        (4, MIGRATION_HINTS["unreadable"]),
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "refusals")).select("log_offset", "hint"),
        expected_hints,
    )


def test_single_type_union_differs_from_bare_type(spark):
    log_df = make_log_df(
        spark,
        [
            make_proposal(0, {"a": "null", "b": ["null"]}),
            make_proposal(1, {"b": "null", "a": ["null"]}),
        ],
    )
    assert_rows_equal(
        diff_schema_fields(log_df).select("field_name", "change", "breaking"),
        [("a", "retyped", True), ("b", "retyped", False)],
    )


def test_message_validation_enforces_field_types(spark):
    schema = {
        "i": "int",
        "l": ["null", "long"],
        "d.x": ["null", "double"],
        "o": ["null", "record", "boolean"],
    }
    expected_by_payload = {
        '{"i": 2147483647, "l": 2147483648, "d.x": 1, "o": true, "extra": []}': (
            "valid",
            [],
            [],
        ),
        '{"i": 2147483648, "l": 9223372036854775808, "d.x": "1", "o": {}}': (
            "invalid",
            [],
            ["d.x", "i", "l", "o"],
        ),
        '{"i": null, "l": 1.0, "d.x": true, "o": 1}': (
            "invalid",
            [],
            ["d.x", "i", "l", "o"],
        ),
        '{"I": 1, "l": null}': ("invalid", ["i"], []),
        "null": ("not_json_object", [], []),
    }
    messages = [
        make_message(i, 0, payload, topic="t")
        for i, payload in enumerate(expected_by_payload)
    ]
    verdicts_df = validate_messages(
        make_log_df(
            spark,
            [*messages, make_message(9, 0, None, topic="u"), make_proposal(99, schema)],
        )
    )
    expected = [(i, *verdict) for i, verdict in enumerate(expected_by_payload.values())]
    assert_rows_equal(
        verdicts_df.drop("topic", "partition_no"), [*expected, (9, "no_schema", [], [])]
    )


def test_validity_report_returns_first_error_per_schema(spark):
    def make_schema(*fields, **overrides):
        return {
            "type": "record",
            "name": "Node",
            "fields": [dict(zip(("name", "type"), f)) for f in fields],
        } | overrides

    cases = [
        (None, "not_json_object", []),
        ([1], "not_json_object", []),
        (make_schema(type="Record"), "not_record", []),
        (make_schema(name=""), "not_record", []),
        (make_schema(name=5), "not_record", []),
        (make_schema(fields={}), "no_fields", []),
        (make_schema(fields=["a"]), "malformed_field", []),
        (make_schema(("a",), ("a", "int")), "malformed_field", []),
        (make_schema((1, "int")), "malformed_field", []),
        (make_schema(("a", ["int", None])), "malformed_field", []),
        (make_schema(("a", [["int"]])), "malformed_field", []),
        (make_schema(*[(name, {}) for name in "bbbcaa"]), "repeated_field", ["a", "b"]),
        (
            make_schema(("b", ["null", {}]), ("a", {"type": "map"}), ("c", "strng")),
            "nested_type",
            ["a", "b"],
        ),
        (
            make_schema(("b", ["null", "strng"]), ("a", "String"), ("c", "int")),
            "unknown_type",
            ["a", "b"],
        ),
        (
            make_schema(("next", ["null", "Node"]), ("Next", []), ("", "bytes")),
            "valid",
            [],
        ),
        (make_schema(), "valid", []),
    ]
    messages = [
        make_message(n, n, case[0] and json.dumps(case[0]), topic="_schemas")
        for n, case in enumerate(cases)
    ]
    assert_rows_equal(
        build_validity_report(make_log_df(spark, messages)),
        [(0, n, None, *case[1:]) for n, case in enumerate(cases)],
    )
