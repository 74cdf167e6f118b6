"""Lifecycle reports for submitted jobs: active job counts, run times and topic usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.audit.metrics import build_duration_histogram
from millrace.audit.trail import (
    OK,
    argument_field,
    parse_json_columns,
    is_call,
    result_field,
    parse_timestamps,
)
from millrace.functions import json
from millrace.functions.times import seconds_between
from millrace.operators.joins import null_safe_join, many_to_many_join, size_aware_join
from millrace.operators.ordering import first_per_key, percentiles, running_sums
from millrace.plans.lineage import materialize

# Status reports with the same timestamp take precedence in this order, which is also alphabetical.
FINAL_STATUSES = ("COMPLETED", "FAILED", "TERMINATED")

# Upper bounds, in seconds, of the job duration buckets.
DURATION_BOUNDS = ("5", "10", "30", "60", "120", "300", "600", "1800", "3600")


def get_submissions(audit: DataFrame) -> DataFrame:
    """Return successful submissions with their `submission_id`, `job_type` and `input_topic`."""
    fields = {
        "submission_id": json.string(result_field("submission_id")),
        "job_type": json.string(argument_field("job_type")),
        "input_topic": json.string(argument_field("parameters", "input_topic")),
    }
    submissions = parse_json_columns(
        audit.filter(is_call("submit_job", OK))
    ).withColumns(fields)
    return submissions.filter(F.col("submission_id").isNotNull()).select(
        *audit.columns, *fields
    )


def build_job_runs(audit: DataFrame) -> DataFrame:
    """Return one row per job with its `job_type`, `started_at`, `ended_at` and `final_status`.

    A job starts at its first submission and ends at the first final status reported at or after that time.
    Jobs with no such report are marked RUNNING.
    """
    keys = ["submission_id"]
    job_starts = materialize(
        first_per_key(
            parse_timestamps(get_submissions(audit)), keys, ["ts", "args"]
        ).select(*keys, "job_type", F.col("ts").alias("started_at"))
    )
    status_reports = (
        parse_json_columns(audit.filter(F.col("status") == OK))
        .select(
            json.string(result_field("submission_id")).alias("submission_id"),
            json.string(result_field("status")).alias("final_status"),
            "ts",
        )
        .filter(F.col("final_status").isin(*FINAL_STATUSES))
        .distinct()
    )
    job_ends = (
        size_aware_join(
            parse_timestamps(status_reports), job_starts.drop("job_type"), keys, "inner"
        )
        .filter(F.col("ts") >= F.col("started_at"))
        .groupBy(*keys)
        .agg(
            F.min(F.struct(F.col("ts").alias("ended_at"), "final_status")).alias("end")
        )
        .select(*keys, "end.*")
    )
    return job_starts.join(job_ends, keys, "left").fillna({"final_status": "RUNNING"})


def count_active_jobs(audit: DataFrame) -> DataFrame:
    """Count the running jobs of each type at every timestamp where one starts or ends."""
    changes = (
        build_job_runs(audit)
        .select(
            "job_type",
            F.posexplode(F.array("started_at", "ended_at")).alias("is_end", "ts"),
        )
        .filter(F.col("ts").isNotNull())
        .groupBy("job_type", "ts")
        .agg(
            F.count_if(F.col("is_end") == 0).alias("started"),
            F.sum("is_end").alias("ended"),
        )
    )
    active_counts = running_sums(
        changes, ["job_type"], ["ts"], active=F.col("started") - F.col("ended")
    )
    return active_counts.select(*changes.columns, "active")


def build_sla_report(audit: DataFrame, limit_seconds: float = 3600.0) -> DataFrame:
    """Count jobs by type and final status, and check the exact p99 run time against the SLA limit."""
    keys = ["job_type", "final_status"]
    duration_seconds = seconds_between(F.col("started_at"), F.col("ended_at"))
    runs = materialize(
        build_job_runs(audit).select(*keys, duration_seconds.alias("seconds"))
    )
    run_stats = runs.groupBy(*keys).agg(
        F.count("*").alias("jobs"),
        F.avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    return null_safe_join(
        run_stats, percentiles(runs, keys, "seconds", {"p99_seconds": 99}), keys, "left"
    ).select(
        *keys,
        "jobs",
        "mean_seconds",
        "p99_seconds",
        "max_seconds",
        (F.col("p99_seconds") < limit_seconds).alias("within_sla"),
    )


def build_run_time_histogram(audit: DataFrame) -> DataFrame:
    """Build a cumulative histogram of run times for finished jobs, per job type."""
    buckets = build_duration_histogram(
        build_job_runs(audit), ["job_type"], DURATION_BOUNDS
    )
    return buckets.withColumnRenamed("call_count", "job_count")


def get_topic_relations(audit: DataFrame) -> DataFrame:
    """Map each job to its input topic and to the topic operations of the request that submitted it."""
    job_columns = ["submission_id", "job_type"]
    submissions = materialize(
        get_submissions(audit)
        .select("request_id", *job_columns, "input_topic")
        .distinct()
    )
    input_topics = submissions.select(
        *job_columns,
        F.col("input_topic").alias("topic"),
        F.lit("consume").alias("operation"),
    )
    operations = materialize(
        parse_json_columns(audit.filter(F.col("status") == OK))
        .select(
            "request_id",
            json.string(argument_field("topic")).alias("topic"),
            F.col("tool").alias("operation"),
        )
        .dropna()
        .distinct()
    )
    related_operations = many_to_many_join(
        submissions.drop("input_topic"), operations, ["request_id"]
    ).drop("request_id")
    return (
        input_topics.dropna(subset="topic").unionByName(related_operations).distinct()
    )
