from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.functions import geo, json, numbers, strings, times
from millrace.functions.canonical import canonical_json
from tests.support import assert_rows_equal, make_df


def assert_column_outputs(spark, column_fn, cases: dict, schema="a string"):
    """Assert that `column_fn` maps each input in `cases` to its expected output."""
    input_df = make_df(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    result_df = input_df.select(
        "*", column_fn(*map(F.col, input_df.columns)).alias("result")
    )
    assert_rows_equal(
        result_df,
        [
            (*(key if isinstance(key, tuple) else (key,)), value)
            for key, value in cases.items()
        ],
    )


def test_parse_accepts_exactly_one_strict_json_value(spark):
    # These inputs are intentionally malformed.
    malformed_inputs = [
        "",
        None,
        "{} x",
        "{} {}",
        "{},{}",
        "{}]",
        "{},1]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":',
    ]
    cases = {
        ' {"a": [1, null]}\n': '{"a":[1,null]}',
        "7": "7",
        **dict.fromkeys(malformed_inputs),
    }
    assert_column_outputs(spark, lambda text: F.to_json(json.parse(text)), cases)


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            json.string,
            {
                '"é"': "é",
                '""': "",
                "5": None,
                "null": None,
                "true": None,
                '["x"]': None,
            },
        ),
        (
            json.integer,
            {
                "5": 5,
                "-0": 0,
                "5.0": None,
                "1e2": None,
                '"5"': None,
                str(2**63): None,
                "true": None,
            },
        ),
        (
            json.number,
            {
                "5": 5.0,
                "1.25": 1.25,
                "1e2": 100.0,
                str(2**64): 2.0**64,
                '"5"': None,
                "true": None,
            },
        ),
        (json.boolean, {"true": True, "false": False, "1": None, '"true"': None}),
        (
            json.string_array,
            {
                "[]": [],
                '["a","b"]': ["a", "b"],
                '["a",null]': None,
                "[1]": None,
                '"a"': None,
            },
        ),
    ],
)
def test_json_accessors_do_not_coerce_types(spark, read, cases):
    assert_column_outputs(
        spark,
        lambda text: read(json.parse(F.format_string('{"k": %s}', text)), "k"),
        cases,
    )


def test_json_text_preserves_key_order(spark):
    cases = {
        '{"k": {"z": 1.0, "a": [1, "x"]}}': '{"z":1.0,"a":[1,"x"]}',
        '{"k": 5}': "5",
        '{"k": "null"}': "null",
    }
    assert_column_outputs(
        spark,
        lambda text: json.text(json.parse(text), text, "k"),
        {**cases, '{"k": null}': None, "{}": None},
    )


def test_canonical_json_sorts_keys_and_preserves_number_literals(spark):
    cases = {
        '{"b":1.50,"a":{"y":1E3,"x":["é😀",null]}}': '{"a": {"x": ["\\u00e9\\ud83d\\ude00", null], "y": 1E3}, "b": 1.50}'
    }
    assert_column_outputs(
        spark, canonical_json, {**cases, "{": None, '{"a": NaN}': None, None: None}
    )


def test_iso_timestamps_require_timezone_and_valid_date(spark):
    invalid_inputs = [
        "2025-03-01T12:00:00",
        "2025-02-30T12:00:00Z",
        "2025-03-01 12:00:00Z",
        "2025-03-01T12:00:00Z\n",
        None,
    ]
    cases = {
        "2025-03-01T12:00:00.5+01:30": datetime(2025, 3, 1, 10, 30, 0, 500_000),
        **dict.fromkeys(invalid_inputs),
    }
    assert_column_outputs(spark, times.parse_iso_timestamp, cases)


def test_parses_epoch_seconds_and_milliseconds(spark):
    cases = {
        "1700000000.2500006": datetime(2023, 11, 14, 22, 13, 20, 250_001),
        "1700000000250": datetime(2023, 11, 14, 22, 13, 20, 250_000),
        "100000000000": datetime(1973, 3, 3, 9, 46, 40),
        "0": datetime(1970, 1, 1),
        "-1": None,
        "100000000000000": None,
    }
    assert_column_outputs(
        spark,
        lambda text: times.parse_epoch_timestamp(text.cast("decimal(27, 12)")),
        cases,
    )


def test_parses_twelve_hour_timestamps(spark):
    invalid_inputs = [
        "02/30/2024 01:00:00 AM",
        "03/27/2024 13:45:00 PM",
        "3/27/2024 05:45:00 PM",
        "03/27/2024",
        "",
        None,
    ]
    cases = {
        "03/27/2024 12:05:00 AM": datetime(2024, 3, 27, 0, 5),
        "03/27/2024 12:05:00 PM": datetime(2024, 3, 27, 12, 5),
        "02/29/2024 05:45:01 PM": datetime(2024, 2, 29, 17, 45, 1),
    }
    assert_column_outputs(
        spark,
        times.parse_twelve_hour_timestamp,
        {**cases, **dict.fromkeys(invalid_inputs)},
    )


def test_extracts_dates_in_utc(spark):
    cases = {
        "2025-03-01T23:59:59Z": date(2025, 3, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert_column_outputs(
        spark, lambda text: times.utc_date(times.parse_iso_timestamp(text)), cases
    )


def test_parses_only_plain_unsigned_decimals(spark):
    invalid_inputs = [
        "",
        "1,5",
        "3%",
        "-1",
        "1.",
        ".5",
        "1e3",
        "1 204",
        "1\n",
        "\t1",
        "١",
        "1.1234567",
        "1" * 13,
        None,
    ]
    assert_column_outputs(
        spark,
        numbers.parse_decimal,
        {" 2.50 ": Decimal("2.5"), "007": Decimal(7), **dict.fromkeys(invalid_inputs)},
    )


def test_ceiling_division_is_exact_for_all_signs(spark):
    pairs = [
        (5, 2),
        (4, 2),
        (-5, 2),
        (5, -2),
        (-5, -2),
        (0, 3),
        (7, -1),
        (2**63 - 1, 2),
        (-(2**63), 3),
    ]
    cases = {(a, b): -(-a // b) for a, b in pairs} | {
        (5, 0): None,
        (-(2**63), -1): None,
    }
    assert_column_outputs(spark, numbers.ceil_quotient, cases, "a bigint, b bigint")


def test_bucket_index_uses_inclusive_lower_bounds(spark):
    cases = {-1.0: 0, 0.0: 1, 9.99: 1, 10.0: 2, 1000.0: 3}
    assert_column_outputs(
        spark,
        lambda value: numbers.bucket_index(value, [0, 10, 1000]),
        cases,
        "a double",
    )


def test_preview_length_includes_ellipsis(spark):
    assert_column_outputs(
        spark,
        lambda text: strings.preview(text, 5),
        {"abcd😀": "abcd😀", "a😀cdef": "a😀...", None: ""},
    )


def test_tokenization_and_word_counts(spark):
    assert_column_outputs(
        spark,
        strings.words,
        {"L’Été 2x_y": ["l", "été", "x", "y"], "12": [], None: None},
    )
    assert_column_outputs(
        spark, strings.word_count, {"": 0, " \t": 0, None: 0, "a  b\vc": 3, "a b": 1}
    )


def test_great_circle_distances(spark):
    def normalized_distance_from_origin(latitude, longitude):
        origin = F.struct(F.lit(0.0).alias("latitude"), F.lit(0.0).alias("longitude"))
        return geo.great_circle_km(origin, F.struct(latitude, longitude)) / (
            geo.EARTH_RADIUS_KM * F.pi()
        )

    cases = {(0.0, 0.0): 0.0, (90.0, 7.0): 0.5, (0.0, -180.0): 1.0, (None, 1.0): None}
    assert_column_outputs(
        spark,
        normalized_distance_from_origin,
        cases,
        "latitude double, longitude double",
    )
