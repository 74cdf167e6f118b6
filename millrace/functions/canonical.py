"""Canonicalise JSON strings that differ only in formatting."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class _RawNumber(str):
    """A JSON number literal preserved verbatim."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _serialize(value: object, sort_keys: bool) -> str:
    if isinstance(value, _RawNumber):
        return str(value)
    if isinstance(value, list):
        return "[" + ", ".join(_serialize(item, sort_keys) for item in value) + "]"
    if isinstance(value, dict):
        keys = sorted(value) if sort_keys else value
        return (
            "{"
            + ", ".join(
                f"{json.dumps(key)}: {_serialize(value[key], sort_keys)}"
                for key in keys
            )
            + "}"
        )
    return json.dumps(value)


def canonical_json(
    text: Column, key: str | None = None, sort_keys: bool = True
) -> Column:
    """Reserialise JSON with ', ' and ': ' separators and ASCII escapes, preserving number literals.

    If `key` is given, return only that field of the top-level object. Invalid JSON returns null. This uses
    a pandas UDF because Spark's JSON functions all normalise numbers, which would change hashes.
    """

    @F.pandas_udf("string")
    def canonicalize_udf(texts: pd.Series) -> pd.Series:
        decoder = json.JSONDecoder(
            parse_float=_RawNumber,
            parse_int=_RawNumber,
            parse_constant=_reject_constant,
        )

        def canonicalize(raw_json: str) -> str | None:
            try:
                value = decoder.decode(raw_json)
                return _serialize(value if key is None else value[key], sort_keys)
            except (ValueError, LookupError, TypeError, RecursionError):
                return None

        return texts.map(canonicalize, na_action="ignore")

    return canonicalize_udf(text)
