"""Match messages to their topic schemas and validate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.functions.rules import first_match, recode
from millrace.operators.joins import as_of_join, lookup_join
from millrace.operators.ordering import first_per_key
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.schemas.proposals import (
    SCHEMA_TOPIC,
    number_readable_proposals,
    read_proposals,
)
from millrace.sources.logs import LOG_ORDER, MESSAGE_ID

# JSON types are bit flags, so a union's allowed types are the bitwise OR of its members' masks.
_NULL, _BOOLEAN, _STRING, _INTEGER_32, _INTEGER_64, _OTHER_NUMBER = (
    1 << bit for bit in range(6)
)
_ANY_NUMBER = _INTEGER_32 | _INTEGER_64 | _OTHER_NUMBER
_ALLOWED_JSON_TYPES = {
    "null": _NULL,
    "boolean": _BOOLEAN,
    "string": _STRING,
    "int": _INTEGER_32,
    "long": _INTEGER_32 | _INTEGER_64,
    "float": _ANY_NUMBER,
    "double": _ANY_NUMBER,
}


def _json_type(value: Column) -> Column:
    """Return the type flag of a JSON value, or 0 for arrays and objects, which no schema type allows."""
    integer_type = F.when(value.try_cast("int").isNull(), _INTEGER_64).otherwise(
        _INTEGER_32
    )
    return (
        F.when(json.string(value).isNotNull(), _STRING)
        .when(F.is_variant_null(value), _NULL)
        .when(value.try_cast("double").isNull(), 0)
        .when(json.integer(value).isNotNull(), integer_type)
        .when(json.boolean(value).isNotNull(), _BOOLEAN)
        .otherwise(_OTHER_NUMBER)
    )


def _build_field_rule(field: Column) -> Column:
    allowed_mask = F.aggregate(
        field["types"],
        F.lit(0),
        lambda acc, name: acc.bitwiseOR(recode(name, _ALLOWED_JSON_TYPES, 0)),
    )
    return F.struct(field["name"].alias("name"), allowed_mask.alias("admitted"))


def validate_messages(log: DataFrame) -> DataFrame:
    """Validate each message against its topic's latest readable schema, listing missing and mistyped fields.

    A field may be absent if its type allows null. Fields that are not in the schema are ignored.
    """
    readable_df = read_proposals(log).filter(F.col("fields").isNotNull())
    latest_df = first_per_key(
        readable_df, ["subject"], [F.desc(name) for name in LOG_ORDER]
    )
    rules_df = latest_df.select(
        F.col("subject").alias("topic"),
        F.transform("fields", _build_field_rule).alias("rules"),
    )
    messages_df = lookup_join(
        log.filter(F.col("topic") != SCHEMA_TOPIC).select(*MESSAGE_ID, "payload"),
        rules_df,
        ["topic"],
    )

    values = F.col("values")
    payload_to_validate = F.when(F.col("rules").isNotNull(), F.col("payload"))
    parsed_df = with_columns_no_pushdown(
        messages_df, values=json.members(json.parse(payload_to_validate))
    )

    def is_missing(rule: Column) -> Column:
        return (rule["admitted"].bitwiseAND(_NULL) == 0) & values[rule["name"]].isNull()

    def is_mistyped(rule: Column) -> Column:
        value = values[rule["name"]]
        return value.isNotNull() & (rule["admitted"].bitwiseAND(_json_type(value)) == 0)

    empty_array = F.array().cast("array<string>")
    validated_df = with_columns_no_pushdown(
        parsed_df,
        missing_fields=F.when(values.isNull(), empty_array).otherwise(
            F.filter("rules", is_missing)["name"]
        ),
        mistyped_fields=F.when(values.isNull(), empty_array).otherwise(
            F.filter("rules", is_mistyped)["name"]
        ),
    )
    verdict = first_match(
        {
            "no_schema": F.col("rules").isNull(),
            "not_json_object": values.isNull(),
            "invalid": F.size("missing_fields") + F.size("mistyped_fields") > 0,
            "valid": F.lit(True),
        }
    )
    return validated_df.select(
        *MESSAGE_ID, verdict.alias("verdict"), "missing_fields", "mistyped_fields"
    )


def join_schemas_as_of(log: DataFrame) -> DataFrame:
    """Join each message to the latest readable schema proposed for its topic at or before its append time."""
    versions_df = number_readable_proposals(log).select(
        F.col("subject").alias("topic"),
        F.col("appended_at").alias("schema_at"),
        F.col("schema_no").cast("int"),
        F.size("fields").alias("field_count"),
    )
    messages_df = log.filter(F.col("topic") != SCHEMA_TOPIC).select(
        *MESSAGE_ID, "appended_at"
    )
    joined_df = as_of_join(
        messages_df,
        versions_df,
        ["topic"],
        at="appended_at",
        since="schema_at",
        ties=["schema_no"],
    )
    return joined_df.select(*MESSAGE_ID, "schema_no", "schema_at", "field_count")
