"""Deterministic synthetic events for load tests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.events.messages import EVENT_TOPIC
from millrace.functions.hashing import hash_bucket
from millrace.functions.strings import concat_parts
from millrace.functions.times import MICROS_PER_SECOND

# Possible field values for generated events.
EVENT_TYPES = ["click", "purchase", "view", "add_to_cart", "login", "logout"]
NUM_USERS = 100
LEAST_CENTS, MOST_CENTS = 100, 100_000
METADATA = '{"source":"generator","version":"1.0"}'


def generate_events(
    spark: SparkSession, count: int, start: datetime, rate: float, seed: int
) -> DataFrame:
    """Generate `count` events at `rate` per second, each determined only by its sequence number and the seed."""
    seq = F.col("id")
    ts = F.timestamp_micros(
        F.unix_micros(F.lit(start))
        + F.round(seq * (MICROS_PER_SECOND / rate)).cast("bigint")
    )
    cents = LEAST_CENTS + hash_bucket(seq, seed, "value", MOST_CENTS - LEAST_CENTS + 1)
    return spark.range(count).select(
        seq.alias("seq"),
        concat_parts("evt_", F.unix_seconds(ts), "_", seq).alias("event_id"),
        ts.alias("ts"),
        F.lit(EVENT_TYPES)[hash_bucket(seq, seed, "type", len(EVENT_TYPES))].alias(
            "event_type"
        ),
        concat_parts("user_", 1 + hash_bucket(seq, seed, "user", NUM_USERS)).alias(
            "user_id"
        ),
        (cents / 100).alias("value"),
        F.lit(METADATA).alias("metadata"),
    )


def to_log_messages(events: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Serialize generated events as log messages keyed by user id."""
    payload = F.struct(
        "event_id",
        (F.unix_micros("ts").cast("decimal(20, 0)") / MICROS_PER_SECOND)
        .cast("decimal(20, 6)")
        .alias("timestamp"),
        "event_type",
        "user_id",
        "value",
        F.parse_json("metadata").alias("metadata"),
    )
    return events.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.hash("user_id"), F.lit(partitions)).alias("partition_no"),
        F.col("seq").alias("log_offset"),
        F.col("ts").alias("appended_at"),
        F.col("user_id").alias("msg_key"),
        F.to_json(payload).alias("payload"),
    )


def generate_load(
    spark: SparkSession,
    output: str,
    count: int,
    start: datetime,
    topic: str = EVENT_TOPIC,
    rate: float = 10.0,
    seed: int = 42,
    partitions: int = 3,
) -> DataFrame:
    """Write synthetic events to `output` as a log directory that the ingest job can read, and return them."""
    events = generate_events(spark, count, start, rate, seed)
    to_log_messages(events, topic, partitions).write.parquet(output)
    return events
