"""Match planned actions to calls in the audit log to determine their execution outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.audit.action_plans import SERVICES, with_plan
from millrace.audit.trail import ERROR, OK, STARTED, is_call, parse_timestamps
from millrace.functions import json
from millrace.functions.rules import first_match
from millrace.operators.joins import size_aware_join
from millrace.operators.ordering import first_per_key
from millrace.plans.lineage import materialize

_CALL_KEYS = ["request_id", "called_tool"]
_EXECUTED_OUTCOMES = ("succeeded", "failed", "unfinished")


def _get_first_plans(audit: DataFrame) -> DataFrame:
    """Return the `actions` of each request's earliest successful planning call, if its reply contains a plan."""
    planning_calls = parse_timestamps(audit.filter(is_call("make_plan", OK)))
    first_calls = with_plan(
        first_per_key(
            planning_calls, ["request_id"], ["ts", F.asc_nulls_last("result_preview")]
        )
    )
    actions = F.transform(
        json.array(F.col("plan"), "actions"),
        lambda action, position: F.when(
            json.is_object(action),
            F.struct(
                position.alias("position"), json.string(action, "tool").alias("tool")
            ),
        ),
    )
    parsed_plans = first_calls.filter(F.col("plan").isNotNull())
    return parsed_plans.select(
        "request_id",
        F.col("ts").alias("planned_at"),
        F.array_compact(actions).alias("actions"),
    )


def _summarize_calls_since_plan(audit: DataFrame, plans: DataFrame) -> DataFrame:
    """Aggregate the distinct calls made at or after each request's plan, by request and tool."""
    status, error = F.col("status"), F.col("error")
    error_sort_key = F.struct(
        (-F.unix_micros("ts")).alias("age"), error.isNull().alias("is_silent"), error
    )
    calls = materialize(
        parse_timestamps(audit.distinct()).select(
            "request_id", "tool", "ts", "status", "error"
        )
    )
    return (
        size_aware_join(calls, plans.drop("actions"), ["request_id"], "inner")
        .filter(F.col("ts") >= F.col("planned_at"))
        .groupBy("request_id", F.col("tool").alias("called_tool"))
        .agg(
            F.count_if(status == STARTED).alias("attempts"),
            F.bool_or(status == OK).alias("has_succeeded"),
            F.min(F.when(status == ERROR, error_sort_key)).alias("failure"),
        )
    )


def trace_plans(audit: DataFrame, output: str) -> DataFrame:
    """Return one row per planned action with its `attempts`, its `outcome` and, if it failed, the latest `error`.

    Actions are joined to calls on request id and tool name, with the service prefix stripped. An action that was never
    called is 'blocked' if an earlier action failed or had no known service prefix, and 'not_run' otherwise. Counts of
    planned and executed actions per request are written to `output`.
    """
    plans = materialize(_get_first_plans(audit))
    tool = F.col("tool")
    outcome = F.col("outcome")
    prefix_pattern = f"^({'|'.join(SERVICES)})_"
    actions = plans.select("request_id", F.inline("actions")).withColumn(
        "called_tool",
        F.when(tool.rlike(prefix_pattern), F.regexp_replace(tool, prefix_pattern, "")),
    )
    outcome_rules = {
        "unknown_tool": F.col("called_tool").isNull(),
        "succeeded": F.col("has_succeeded"),
        "failed": F.col("failure").isNotNull(),
        "unfinished": F.col("attempts") > 0,
    }
    # A request's actions all come from one row, so each window partition is small.
    request_window = Window.partitionBy("request_id").orderBy("position")
    fallback_outcome = F.when(
        F.bool_or(outcome.isin("failed", "unknown_tool")).over(request_window),
        "blocked",
    ).otherwise("not_run")
    traced_actions = materialize(
        actions.join(_summarize_calls_since_plan(audit, plans), _CALL_KEYS, "left")
        .withColumn("outcome", first_match(outcome_rules))
        .select(
            "request_id",
            "position",
            "tool",
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.coalesce(outcome, fallback_outcome).alias("outcome"),
            F.when(outcome == "failed", F.col("failure.error")).alias("error"),
        )
    )
    action_counts = traced_actions.groupBy("request_id").agg(
        F.count("*").alias("planned_actions"),
        F.count_if(outcome.isin(*_EXECUTED_OUTCOMES)).alias("executed_actions"),
    )
    plans.select("request_id").join(action_counts, "request_id", "left").fillna(
        0
    ).write.parquet(output)
    return traced_actions
