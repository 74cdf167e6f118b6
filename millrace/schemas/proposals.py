"""Parse proposed record schemas and check backward compatibility between them.

A schema is an array of fields sorted by name. Each field has a `name`, its `types` (a single type, or the union
members in declared order), and `is_union`, which distinguishes a single-member union from the plain type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json
from millrace.operators.ordering import number_rows
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.sources.logs import LOG_ORDER, filter_by_topic

SCHEMA_TOPIC = "_schemas"


def _parse_field(declaration: Column) -> Column:
    single_type = json.string(declaration, "type")
    types = F.when(
        single_type.isNull(), json.string_array(declaration, "type")
    ).otherwise(F.array(single_type))
    return F.struct(
        json.string(declaration, "name").alias("name"),
        types.alias("types"),
        single_type.isNull().alias("is_union"),
    )


def read_proposals(log: DataFrame) -> DataFrame:
    """Return one row per keyed message in the schema topic, with its `subject` and `fields` (null if unreadable)."""
    messages_df = filter_by_topic(log, SCHEMA_TOPIC).filter(
        F.col("msg_key").isNotNull()
    )
    parsed_df = with_columns_no_pushdown(
        messages_df, document=json.parse(F.col("payload"))
    )
    schemas_df = with_columns_no_pushdown(
        parsed_df,
        fields=F.transform(json.array(F.col("document"), "fields"), _parse_field),
    )
    is_complete = F.forall(
        "fields", lambda field: field["name"].isNotNull() & field["types"].isNotNull()
    )
    has_distinct_names = F.array_size(F.array_distinct("fields.name")) == F.array_size(
        "fields"
    )
    fields = F.when(is_complete & has_distinct_names, F.sort_array("fields"))
    return schemas_df.select(
        F.col("msg_key").alias("subject"), *LOG_ORDER, fields.alias("fields")
    )


def number_readable_proposals(log: DataFrame) -> DataFrame:
    """Return all readable proposals, compatible or not, with a 1-based `schema_no` per subject."""
    readable_df = read_proposals(log).filter(F.col("fields").isNotNull())
    return number_rows(readable_df, ["subject"], LOG_ORDER, "schema_no")


def is_nullable(field: Column) -> Column:
    return field["is_union"] & F.array_contains(field["types"], "null")


def type_name(field: Column) -> Column:
    return F.array_join(field["types"], "|")


def removed_fields(old: Column, new: Column) -> Column:
    """Return the sorted names of old fields that are missing from the new schema."""
    return F.array_except(old["name"], new["name"])


def altered_required_fields(old: Column, new: Column) -> Column:
    """Return the sorted names of non-nullable old fields that the new schema removes or retypes."""
    return F.array_except(F.filter(old, lambda field: ~is_nullable(field)), new)["name"]


def is_compatible(old: Column, new: Column) -> Column:
    """Check that the new schema only adds fields or retypes nullable ones; any other change is breaking."""
    return (
        F.array_size(
            F.concat(removed_fields(old, new), altered_required_fields(old, new))
        )
        == 0
    )
