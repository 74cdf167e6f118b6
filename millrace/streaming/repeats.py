"""Streaming detection of duplicate requests within a fixed TTL of their first occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.audit.repeats import (
    REQUEST_FIELDS,
    TTL_SECONDS,
    flag_duplicate_requests,
    filter_state_changing_requests,
)
from millrace.audit.trail import AUDIT_SCHEMA
from millrace.functions.times import seconds_between
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate
from millrace.sources.tables import Table
from millrace.streaming.running import for_each_batch, start

_VERDICT_SCHEMA = (
    "request_id string, tool string, ts timestamp, is_repeat boolean, anchor_request_id string, "
    "anchor_ts timestamp"
)


def start_duplicate_detection(
    requests: DataFrame,
    table: str,
    ttl_seconds: int = TTL_SECONDS,
    interval_seconds: int | None = 10,
) -> StreamingQuery:
    """Flag duplicates in a time-ordered stream from `filter_state_changing_requests`, appending results to `table`.

    Anchors (first occurrences) are stored in `<table>/anchors`, prepended to each micro-batch and evicted when
    their TTL expires. Using a table instead of grouped state lets `flag_duplicate_requests` distribute a
    hot key across many tasks.
    """
    spark = requests.sparkSession
    result_table = Table.create(spark, table, _VERDICT_SCHEMA)
    anchor_table = Table.create(
        spark, f"{table}/anchors", requests.select(*REQUEST_FIELDS).schema
    )

    def detect_duplicates(batch_df: DataFrame, commit_id: str) -> None:
        if anchor_table.has(commit_id):
            return
        combined_df = (
            anchor_table.read()
            .withColumn("is_new", F.lit(False))
            .unionByName(batch_df.select(*REQUEST_FIELDS, F.lit(True).alias("is_new")))
            .groupBy(*REQUEST_FIELDS)
            .agg(F.bool_and("is_new").alias("is_new"))
        )
        flagged_df = materialize(flag_duplicate_requests(combined_df, ttl_seconds))
        result_table.append(flagged_df.filter("is_new"), commit_id)
        age_seconds = seconds_between(
            F.col("ts"), scalar_aggregate(flagged_df, F.max("ts"))
        )
        anchor_table.replace(
            flagged_df.filter(~F.col("is_repeat") & (age_seconds < ttl_seconds)),
            commit_id,
        )

    return start(
        spark, for_each_batch(requests, detect_duplicates), table, interval_seconds
    )


def watch_archive_for_duplicates(
    spark: SparkSession,
    archive: str,
    table: str,
    ttl_seconds: int = TTL_SECONDS,
    interval_seconds: int | None = 10,
) -> StreamingQuery:
    """Flag duplicate requests in JSON Lines audit log files that arrive in a directory in time order."""
    requests = filter_state_changing_requests(
        spark.readStream.json(archive, AUDIT_SCHEMA)
    )
    return start_duplicate_detection(requests, table, ttl_seconds, interval_seconds)
