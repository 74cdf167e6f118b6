"""Extract action plans from an assistant's raw replies and validate their actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.audit.trail import (
    ERROR,
    OK,
    argument_field,
    parse_json_columns,
    is_call,
    result_field,
)
from millrace.functions import json
from millrace.functions.rules import all_matches, first_match, is_true
from millrace.plans.shaping import with_columns_no_pushdown
from millrace.topics.limits import PARTITION_RANGE, RETENTION_RANGE_MS

# Tool names are prefixed with the name of the service that runs them.
SERVICES = ("kafka", "spark", "clickhouse")
JOB_TOOLS = ("spark_submit_job", "spark_job_status", "spark_kill_job", "spark_job_logs")
SUBMISSION_PREFIX = "spark-"

# If no plan can be parsed, fall back to the first tool whose keywords all occur in the user's request.
FALLBACK_KEYWORDS = {
    "kafka_create_topic": ("topic", "create"),
    "kafka_list_topics": ("topic", "list"),
}

_THINK_BLOCK_PATTERN = r"(?s)<think>.*?</think>"


def with_plan(calls: DataFrame) -> DataFrame:
    """Parse planning calls and add `plan`: the JSON in the reply outside any `<think>` blocks, or null."""
    cleaned_reply = F.regexp_replace(
        json.string(result_field("reply")), _THINK_BLOCK_PATTERN, ""
    )
    return with_columns_no_pushdown(
        parse_json_columns(calls), plan=json.parse_embedded(cleaned_reply)
    )


def _get_plans(audit: DataFrame, *statuses: str) -> DataFrame:
    return with_plan(audit.filter(is_call("make_plan", *statuses)).distinct())


def extract_plans(audit: DataFrame) -> DataFrame:
    """Return the tools to run for each finished planning call, and whether it needs user clarification.

    `origin` is 'model' if the reply contains a JSON plan, and 'fallback' if keyword matching was used.
    """
    plan = F.col("plan")
    empty_tools = F.array().cast("array<string>")
    planned_tools = F.array_compact(
        F.transform(
            json.array(plan, "actions"), lambda action: json.string(action, "tool")
        )
    )

    request = F.lower(json.string(argument_field("content")))
    fallback_tool = first_match(
        {
            tool: request.contains(noun) & request.contains(verb)
            for tool, (noun, verb) in FALLBACK_KEYWORDS.items()
        }
    )
    return _get_plans(audit, OK, ERROR).select(
        "request_id",
        F.when(plan.isNull(), "fallback").otherwise("model").alias("origin"),
        F.when(plan.isNull(), F.array_compact(F.array(fallback_tool)))
        .otherwise(F.coalesce(planned_tools, empty_tools))
        .alias("tools"),
        F.when(plan.isNull(), fallback_tool.isNull())
        .otherwise(is_true(F.array_size(json.array(plan, "clarify")) > 0))
        .alias("needs_clarification"),
    )


def _invalid_arguments(tool: Column, args: Column) -> Column:
    creates_topic = tool == "kafka_create_topic"
    partitions = json.member(args, "partitions")
    retention = json.member(args, "retention_ms")
    is_valid_retention = (json.number(retention) == 0) | json.number(retention).between(
        *RETENTION_RANGE_MS
    )
    submission_id = json.string(args, "submission_id")
    return all_matches(
        {
            "topic": creates_topic & ~is_true(json.string(args, "topic") != ""),
            "partitions": creates_topic
            & partitions.isNotNull()
            & ~is_true(json.number(partitions).between(*PARTITION_RANGE)),
            "retention_ms": (tool == "kafka_set_retention")
            & ~json.is_null(retention)
            & ~is_true(is_valid_retention),
            "submission_id": tool.isin(*JOB_TOOLS)
            & (submission_id != "")
            & ~submission_id.startswith(SUBMISSION_PREFIX),
        }
    )


def validate_actions(audit: DataFrame) -> DataFrame:
    """Return one row per proposed action with its service, invalid arguments, and whether the whole plan is valid."""

    def validate_action(action: Column, position: Column) -> Column:
        tool = json.string(action, "tool")
        validation_result = F.struct(
            position.alias("position"),
            tool.alias("tool"),
            first_match(
                {service: tool.startswith(f"{service}_") for service in SERVICES}
            ).alias("server"),
            _invalid_arguments(tool, json.member(action, "args")).alias("errors"),
        )
        return F.when(json.is_object(action), validation_result)

    actions = F.array_compact(
        F.transform(json.array(F.col("plan"), "actions"), validate_action)
    )
    all_ok = F.forall("actions", lambda action: F.size(action["errors"]) == 0)
    plans = with_columns_no_pushdown(_get_plans(audit, OK), actions=actions).withColumn(
        "all_ok", all_ok
    )
    return plans.select("request_id", F.inline("actions"), "all_ok")
