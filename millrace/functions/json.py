"""Strict JSON accessors for VARIANT columns.

Unlike `from_json`, these functions do not coerce values, accept single quotes or ignore trailing text.
A value that does not match the requested type is returned as null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Parse a string containing exactly one JSON value; return null otherwise.

    Spark's parser stops after the first value. To detect trailing content, the input is wrapped in an
    array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    return F.get(wrapped.try_cast("array<variant>"), F.when(is_single_value, 0))


def parse_embedded(text: Column) -> Column:
    """Parse the substring from the first '{' to the last '}', ignoring surrounding prose and code fences."""
    return parse(F.regexp_extract(text, r"(?s)^[^{]*(\{.*\})", 1))


def member(document: Column, *path: str, as_type: str = "variant") -> Column:
    """Return the value at a key path: SQL null if missing, or a variant null for an explicit JSON null.

    `as_type` casts the value using Spark's lenient rules. The typed accessors below build on this.
    """
    if not path:
        return document if as_type == "variant" else document.try_cast(as_type)
    return F.try_variant_get(
        document, "$" + "".join(f'["{key}"]' for key in path), as_type
    )


def members(document: Column) -> Column:
    """Convert a JSON object to a map, for keys that are only known at runtime."""
    return document.try_cast("map<string, variant>")


def is_object(document: Column) -> Column:
    return document.try_cast("struct<any_key: variant>").isNotNull()


def is_null(document: Column, *path: str) -> Column:
    """Check whether the value is missing or an explicit JSON null."""
    value = member(document, *path)
    return value.isNull() | F.is_variant_null(value)


def string(document: Column, *path: str) -> Column:
    # Only JSON strings can be cast to binary, whereas every value can be cast to string.
    return member(document, *path, as_type="binary").cast("string")


def boolean(document: Column, *path: str) -> Column:
    is_boolean = F.schema_of_variant(member(document, *path)) == "BOOLEAN"
    return F.when(is_boolean, member(document, *path, as_type="boolean"))


def integer(document: Column, *path: str) -> Column:
    """Return the value if it is a 64-bit integer literal with no fraction or exponent, otherwise null."""
    is_integer = F.schema_of_variant(member(document, *path)) == "BIGINT"
    return F.when(is_integer, member(document, *path, as_type="bigint"))


def number(document: Column, *path: str, as_type: str = "double") -> Column:
    # Strings and booleans can also be cast to numbers. The expensive boolean check only runs on 0 and 1.
    is_boolean = (
        member(document, *path, as_type="double").isin(0, 1)
        & boolean(document, *path).isNotNull()
    )
    return F.when(
        string(document, *path).isNull() & ~is_boolean,
        member(document, *path, as_type=as_type),
    )


def array(document: Column, *path: str) -> Column:
    return member(document, *path, as_type="array<variant>")


def string_array(document: Column, *path: str) -> Column:
    """Return the array if all its elements are strings, otherwise null."""
    elements = array(document, *path)
    return F.when(
        F.forall(elements, lambda element: string(element).isNotNull()),
        elements.try_cast("array<string>"),
    )


def text(document: Column, raw_json: Column, key: str) -> Column:
    """Return a string field unchanged and any other non-null field as compact JSON.

    VARIANT sorts object keys and normalises decimals, so those values are extracted from `raw_json`,
    the string that `document` was parsed from.
    """
    raw_value = F.when(
        ~is_null(document, key), F.get_json_object(raw_json, f"$['{key}']")
    )
    integer_value = F.when(
        member(document, key, as_type="bigint").isNotNull(), integer(document, key)
    )
    return F.coalesce(string(document, key), integer_value.cast("string"), raw_value)
