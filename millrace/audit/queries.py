"""Entry points that run the audit jobs on the `audit_log` dataset in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.audit.action_plans import validate_actions, extract_plans
from millrace.audit.executions import trace_plans
from millrace.audit.idempotency import get_cached_results, compute_idempotency_keys
from millrace.audit.job_runs import (
    count_active_jobs,
    build_run_time_histogram,
    build_sla_report,
    get_topic_relations,
)
from millrace.audit.metrics import compute_labelled_metrics, build_latency_histogram
from millrace.audit.trail import archive_audit_log, read_archive, get_audit_log_overview
from millrace.plans.lineage import scratch_path
from millrace.sources.files import read_repartitioned


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "audit_log")


def audit_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the audit log as JSON Lines and read it back as a typed overview."""
    archive_path = scratch_path(spark, "audit-archive")
    archive_audit_log(_read_audit_log(spark, data_dir), archive_path)
    return get_audit_log_overview(read_archive(spark, archive_path))


def request_idempotency_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idempotency key and payload hash of each state-changing request."""
    return compute_idempotency_keys(_read_audit_log(spark, data_dir))


def request_id_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached result and cache hit count for each request id and tool."""
    return get_cached_results(_read_audit_log(spark, data_dir))


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute service counters and gauges."""
    return compute_labelled_metrics(_read_audit_log(spark, data_dir))


def request_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per service and tool."""
    return build_latency_histogram(_read_audit_log(spark, data_dir))


def active_jobs_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running jobs per type over time."""
    return count_active_jobs(_read_audit_log(spark, data_dir))


def job_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job outcomes and run times against a one-hour SLA."""
    return build_sla_report(_read_audit_log(spark, data_dir))


def job_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative run-time histogram per job type."""
    return build_run_time_histogram(_read_audit_log(spark, data_dir))


def job_topic_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topics and topic operations associated with each job."""
    return get_topic_relations(_read_audit_log(spark, data_dir))


def plan_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tools proposed by each planning call."""
    return extract_plans(_read_audit_log(spark, data_dir))


def plan_prerequisite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposed action with its service and validation errors."""
    return validate_actions(_read_audit_log(spark, data_dir))


def plan_execution_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned action and whether it ran, failed or never started."""
    return trace_plans(
        _read_audit_log(spark, data_dir), scratch_path(spark, "plan-summaries")
    )
