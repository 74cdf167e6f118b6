"""Build the schema registry by evaluating all proposals in log order.

Each proposal is checked against the last registered schema, so evaluation is sequential. However, the registered
schema's constraints (its field names and the types of its required fields) grow monotonically. A rejected schema
can therefore never be accepted later, and a duplicate proposal adds no constraints. Only distinct schemas need
to be evaluated sequentially, in bounded batches. All other proposals are checked in parallel against the schema
that was active at their log position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.rules import first_match, recode
from millrace.operators.joins import as_of_join, size_aware_join
from millrace.operators.ordering import first_per_key, running_sums, top_rows
from millrace.plans.lineage import IncrementalUnion, materialize, materialize_to_parquet
from millrace.schemas.proposals import (
    altered_required_fields,
    is_compatible,
    is_nullable,
    number_readable_proposals,
    read_proposals,
    removed_fields,
    type_name,
)
from millrace.sources.logs import LOG_ORDER

MIGRATION_HINTS = {
    "unreadable": "Send a JSON record whose fields each have a distinct name and a type.",
    "fields_removed": "Keep the listed fields, or publish the new layout to a new topic.",
    "type_changed": "Keep the types of the listed fields, and add fields with the new types beside them.",
}


def _accept_compatible_schemas(candidates: Column) -> Column:
    """Accept the first of the sorted candidates, then each one that is compatible with the last accepted schema."""

    def append_if_compatible(accepted: Column, candidate: Column) -> Column:
        compatible = is_compatible(
            F.element_at(accepted, -1)["fields"], candidate["fields"]
        )
        return F.when(compatible, F.array_append(accepted, candidate)).otherwise(
            accepted
        )

    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)),
        F.slice(candidates, 1, 1),
        append_if_compatible,
    )


def _resolve_active_schemas(proposals_df: DataFrame, queue_length: int) -> DataFrame:
    """Return each subject's accepted schemas (`in_force`) and the log position where each became active (`since`)."""
    readable_df = proposals_df.filter(F.col("fields").isNotNull())
    pending_df = readable_df.groupBy("subject", "fields").agg(
        F.min("position").alias("position")
    )
    accepted_schemas = IncrementalUnion()
    while True:
        evaluated_df = materialize(
            top_rows(pending_df, ["subject"], ["position"], queue_length, "turn")
            .groupBy("subject")
            .agg(
                _accept_compatible_schemas(
                    F.sort_array(F.collect_list(F.struct("position", "fields")))
                ).alias("accepted"),
                F.max("position").alias("judged_up_to"),
                (F.max("turn") == queue_length).alias("has_more"),
            )
        )
        accepted_schemas.add(evaluated_df.select("subject", F.inline("accepted")))
        unfinished_df = evaluated_df.filter("has_more").select(
            "subject",
            "judged_up_to",
            F.element_at("accepted", -1)["fields"].alias("in_force"),
        )
        if unfinished_df.isEmpty():
            return accepted_schemas.rows().withColumnsRenamed(
                {"position": "since", "fields": "in_force"}
            )
        pending_df = materialize_to_parquet(
            size_aware_join(pending_df, unfinished_df, ["subject"], "inner")
            .filter(
                (F.col("position") > F.col("judged_up_to"))
                & is_compatible(F.col("in_force"), F.col("fields"))
            )
            .select("subject", "fields", "position")
        )


def evaluate_proposals(log: DataFrame, queue_length: int = 256) -> DataFrame:
    """Assign each proposal a `verdict`, plus a `version` if registered or its `offending_fields` if rejected.

    `queue_length` limits the distinct schemas evaluated per subject in each pass; it does not affect the result.
    """
    proposals_df = materialize(
        read_proposals(log).withColumn("position", F.struct(*LOG_ORDER))
    )
    joined_df = as_of_join(
        proposals_df,
        _resolve_active_schemas(proposals_df, queue_length),
        ["subject"],
        at="position",
        since="since",
    )

    removed = removed_fields(F.col("in_force"), F.col("fields"))
    altered = altered_required_fields(F.col("in_force"), F.col("fields"))
    verdict = first_match(
        {
            "unreadable": F.col("fields").isNull(),
            "fields_removed": F.array_size(removed) > 0,
            "type_changed": F.array_size(altered) > 0,
            "registered": F.lit(True),
        }
    )
    violations = recode(
        verdict,
        {"fields_removed": removed, "type_changed": altered},
        F.array().cast("array<string>"),
    )
    evaluated_df = joined_df.select(
        "subject",
        *LOG_ORDER,
        "fields",
        verdict.alias("verdict"),
        violations.alias("offending_fields"),
    )
    is_registered = F.col("verdict") == "registered"
    counts_df = running_sums(
        evaluated_df, ["subject"], LOG_ORDER, registered=is_registered.cast("int")
    )
    return counts_df.select(
        *evaluated_df.columns,
        F.when(is_registered, F.col("registered").cast("int")).alias("version"),
    )


def _explode_fields(schemas_df: DataFrame) -> DataFrame:
    field = F.col("field")
    return schemas_df.select(
        "subject", "version", F.explode_outer("fields").alias("field")
    ).select(
        "subject",
        "version",
        field["name"].alias("field_name"),
        type_name(field).alias("field_type"),
        is_nullable(field).alias("nullable"),
    )


def build_registry(log: DataFrame, output: str) -> DataFrame:
    """Return the verdict for each proposal, and write `registry`, `latest` and `refusals` under `output`."""
    evaluated_df = materialize(evaluate_proposals(log))
    registered_df = evaluated_df.filter(F.col("version").isNotNull())
    _explode_fields(registered_df).write.parquet(f"{output}/registry")
    _explode_fields(
        first_per_key(registered_df, ["subject"], [F.desc("version")])
    ).write.parquet(f"{output}/latest")

    verdicts_df = evaluated_df.select(
        "partition_no",
        "log_offset",
        "subject",
        "verdict",
        "version",
        "offending_fields",
    )
    rejected_df = verdicts_df.filter(F.col("version").isNull()).drop("version")
    rejected_df.withColumn(
        "hint", recode(F.col("verdict"), MIGRATION_HINTS)
    ).write.parquet(f"{output}/refusals")
    return verdicts_df


def diff_schema_fields(log: DataFrame) -> DataFrame:
    """List the fields added, removed or retyped between consecutive readable proposals for each subject."""
    proposals_df = materialize(number_readable_proposals(log))
    previous_df = proposals_df.select(
        "subject",
        (F.col("schema_no") + 1).alias("schema_no"),
        F.col("fields").alias("before"),
    )

    def index_by_name(fields_col: str) -> Column:
        return F.map_from_arrays(f"{fields_col}.name", fields_col)

    field_pairs = F.map_zip_with(
        index_by_name("before"),
        index_by_name("fields"),
        lambda _, old, new: F.array(old, new),
    )
    old, new = F.col("sides")[0], F.col("sides")[1]
    return (
        proposals_df.join(previous_df, ["subject", "schema_no"])
        .select(
            "partition_no",
            "log_offset",
            "subject",
            F.explode(field_pairs).alias("field_name", "sides"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "partition_no",
            "log_offset",
            "field_name",
            "subject",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("retyped")
            .alias("change"),
            type_name(old).alias("old_type"),
            type_name(new).alias("new_type"),
            (old.isNotNull() & (new.isNull() | ~is_nullable(old))).alias("breaking"),
        )
    )
