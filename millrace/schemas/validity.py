"""Check that each proposed schema is a well-formed record, independently of the registry's contents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.functions.rules import first_match, is_true, recode
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.schemas.proposals import SCHEMA_TOPIC
from millrace.sources.logs import filter_by_topic

# Avro's primitive types.
PRIMITIVE_TYPES = (
    "null",
    "boolean",
    "int",
    "long",
    "float",
    "double",
    "bytes",
    "string",
)


def _parse_field(declaration: Column) -> Column:
    """Parse a field into its `name`, its `types` (null for a nested type) and `is_sound` (true if well-formed)."""
    name = json.string(declaration, "name")
    members = F.coalesce(
        json.array(declaration, "type"), F.array(json.member(declaration, "type"))
    )
    is_well_formed = name.isNotNull() & F.forall(
        members, lambda x: json.string(x).isNotNull() | json.is_object(x)
    )
    types = F.transform(members, lambda x: json.string(x))
    return F.struct(
        name.alias("name"), types.alias("types"), is_well_formed.alias("is_sound")
    )


def _fields_with_type(predicate: Callable[[Column], Column]) -> Column:
    return F.filter("fields", lambda field: F.exists(field["types"], predicate))["name"]


def build_validity_report(log: DataFrame) -> DataFrame:
    """Assign each message in the schema topic a `verdict`: its first validation error, or 'valid'.

    A type must be a primitive or the record's own name. Nested types are reported but not inspected. For duplicate
    names, nested types and unknown types, `offending_fields` lists the affected fields.
    """
    document = F.col("document")
    record_name = F.col("record")
    field_names = F.col("names")
    parsed_df = with_columns_no_pushdown(
        filter_by_topic(log, SCHEMA_TOPIC), document=json.parse(F.col("payload"))
    )
    schemas_df = with_columns_no_pushdown(
        parsed_df,
        record=json.string(document, "name"),
        fields=F.transform(json.array(document, "fields"), _parse_field),
    )
    fields_by_error = {
        "repeated_field": F.filter(
            field_names, lambda name, index: name == F.get(field_names, index + 1)
        ),
        "nested_type": _fields_with_type(lambda dtype: dtype.isNull()),
        "unknown_type": _fields_with_type(
            lambda dtype: ~dtype.isin(*PRIMITIVE_TYPES) & (dtype != record_name)
        ),
    }
    verdict_rules = {
        "not_json_object": ~json.is_object(document),
        "not_record": ~is_true(
            (json.string(document, "type") == "record") & (record_name != "")
        ),
        "no_fields": F.col("fields").isNull(),
        "malformed_field": F.array_contains("fields.is_sound", False),
        **{
            error: F.array_size(fields) > 0 for error, fields in fields_by_error.items()
        },
        "valid": F.lit(True),
    }
    violations = F.coalesce(
        F.sort_array(F.array_distinct(recode(F.col("verdict"), fields_by_error))),
        F.array(),
    )
    validated_df = with_columns_no_pushdown(
        schemas_df, names=F.sort_array("fields.name")
    ).withColumn("verdict", first_match(verdict_rules))
    return validated_df.select(
        "partition_no",
        "log_offset",
        F.col("msg_key").alias("subject"),
        "verdict",
        violations.alias("offending_fields"),
    )
