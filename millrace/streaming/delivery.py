"""Message delivery to an unreliable sink, with bounded retries and a dead-letter table."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.sources.jdbc import Publisher
from millrace.sources.logs import LOG_SCHEMA, LogSource
from millrace.sources.tables import Table
from millrace.streaming.running import for_each_batch, start

# A sink receives messages with their attempt count in `tries`, and a commit ID that stays the same when the call
# is replayed after a crash. It writes accepted messages and returns rejected ones with an `error` column.
Sink = Callable[[DataFrame, str], DataFrame]

_ATTEMPT_SCHEMA = f"{LOG_SCHEMA}, tries int"
_REJECTED_SCHEMA = f"{_ATTEMPT_SCHEMA}, error string"

_log = logging.getLogger(__name__)


def table_sink(
    spark: SparkSession, path: str, error_expr: Column | None = None
) -> Sink:
    """Create an idempotent table sink that rejects messages for which `error_expr` yields an error message."""
    table = Table.create(spark, path, _ATTEMPT_SCHEMA)

    def deliver(messages: DataFrame, commit_id: str) -> DataFrame:
        checked_df = messages.withColumn("error", F.lit(error_expr).cast("string"))
        table.append(checked_df.filter(F.col("error").isNull()), commit_id)
        return checked_df.filter(F.col("error").isNotNull())

    return deliver


def publishing_sink(publish: Publisher) -> Sink:
    """Create a sink that accepts the whole batch, or none of it if publishing fails."""

    def deliver(messages: DataFrame, _commit_id: str) -> DataFrame:
        publish(messages)
        return messages.withColumn("error", F.lit("")).limit(0)

    return deliver


def _try_deliver(sink: Sink, messages: DataFrame, commit_id: str) -> DataFrame:
    """Send messages to the sink and return the rejected ones. If the sink raises, treat all as rejected."""
    try:
        return sink(messages, commit_id)
    except Exception as exc:
        _log.warning("The sink failed on %s.", commit_id, exc_info=True)
        error_summary = " ".join(f"{type(exc).__name__}: {exc}".splitlines()[:2])
        return messages.withColumn("error", F.lit(error_summary))


def start_delivery(
    source: LogSource,
    sink: Sink,
    output: str,
    topic: str | None = None,
    max_tries: int = 3,
    backoff_seconds: float = 1.0,
    batch_size: int | None = None,
    interval_seconds: int | None = 10,
) -> StreamingQuery:
    """Deliver each message to `sink`, dead-lettering it to `<output>/parked` after `max_tries` failed attempts.

    Retries use exponential backoff starting at `backoff_seconds`. Rejected messages are persisted before the
    next attempt, so a restart resumes with those messages instead of resending the whole batch.
    """
    if max_tries < 1:
        raise ValueError("A message needs at least one try.")
    messages = source.stream(topic, batch_size)
    spark = messages.sparkSession
    retry_table = Table.create(spark, f"{output}/retried", _REJECTED_SCHEMA)
    dead_letter_table = Table.create(spark, f"{output}/parked", _REJECTED_SCHEMA)

    def deliver_with_retries(pending_df: DataFrame, batch_commit_id: str) -> None:
        for attempt in range(1, max_tries + 1):
            rejected_table = dead_letter_table if attempt == max_tries else retry_table
            commit_id = f"{batch_commit_id}-try-{attempt}"
            if not rejected_table.has(commit_id):
                attempt_df = pending_df.drop("error").withColumn(
                    "tries", F.lit(attempt)
                )
                rejected_table.append(
                    _try_deliver(sink, attempt_df, commit_id), commit_id
                )
            pending_df = rejected_table.read(commit_id)
            if attempt == max_tries or pending_df.isEmpty():
                return
            time.sleep(backoff_seconds * 2 ** (attempt - 1))

    return start(
        spark, for_each_batch(messages, deliver_with_retries), output, interval_seconds
    )


def build_delivery_report(
    log_df: DataFrame, delivered_df: DataFrame, dead_letter_df: DataFrame
) -> DataFrame:
    """Count logged, delivered and dead-lettered messages, and total attempts, per topic and partition."""

    def tag_with_category(df: DataFrame, category: str) -> DataFrame:
        return df.select(
            "topic", "partition_no", "tries", F.lit(category).alias("place")
        )

    categories = ("messages", "delivered", "parked")
    return (
        tag_with_category(log_df.withColumn("tries", F.lit(0)), "messages")
        .union(tag_with_category(delivered_df, "delivered"))
        .union(tag_with_category(dead_letter_df, "parked"))
        .groupBy("topic", "partition_no")
        .agg(
            *(F.count_if(F.col("place") == name).alias(name) for name in categories),
            F.sum("tries").alias("tries"),
        )
    )
