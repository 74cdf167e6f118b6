"""Schema jobs that run on the `topic_log` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.lineage import scratch_path
from millrace.schemas.conformance import join_schemas_as_of, validate_messages
from millrace.schemas.registry import build_registry, diff_schema_fields
from millrace.schemas.validity import build_validity_report
from millrace.sources.files import read_dataset, read_repartitioned


def schema_registry_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the schema registry and return the verdict for each proposed schema."""
    return build_registry(
        read_dataset(spark, data_dir, "topic_log"), scratch_path(spark, "registry")
    )


def schema_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level differences between consecutive schemas."""
    return diff_schema_fields(read_dataset(spark, data_dir, "topic_log"))


def message_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against its topic's latest schema."""
    return validate_messages(read_repartitioned(spark, data_dir, "topic_log"))


def message_schema_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the schema that was current when it arrived."""
    return join_schemas_as_of(read_dataset(spark, data_dir, "topic_log"))


def schema_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each proposed schema independently."""
    return build_validity_report(read_dataset(spark, data_dir, "topic_log"))
