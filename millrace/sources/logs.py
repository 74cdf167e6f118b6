"""Streaming sources for message logs: a Kafka cluster, a landing directory, or a replayed archive."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.lineage import scratch_path
from millrace.sources.folders import Folder

LOG_SCHEMA = "topic string, partition_no int, log_offset bigint, appended_at timestamp, msg_key string, payload string"
LOG_ORDER = ("appended_at", "partition_no", "log_offset")
MESSAGE_ID = ("topic", "partition_no", "log_offset")

_DEFAULT_REPLAY_BATCH_ROWS = 1_000_000
_MIN_ROWS_PER_FILE = 2_500

# Object stores record modification times with one-second resolution.
_CLOCK_TICK_SECONDS = 1.0


class LogSource(Protocol):
    def stream(self, topic: str | None, batch_size: int | None) -> DataFrame:
        """Stream a topic (all topics if None) from the earliest offset, as rows of `LOG_SCHEMA`.

        Each micro-batch contains about `batch_size` messages; None uses the source's default.
        """


def filter_by_topic(log_df: DataFrame, topic: str | None) -> DataFrame:
    return log_df if topic is None else log_df.filter(F.col("topic") == topic)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `LOG_SCHEMA`."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
    )


def replay_as_stream(
    df: DataFrame, order: Sequence[str], batch_size: int | None = None
) -> DataFrame:
    """Replay a static DataFrame in order, in micro-batches of about `batch_size` rows (default: one million).

    The rows are range-partitioned into files in the shared scratch directory. Spark's file source orders files
    by modification time, so each file is assigned an increasing mtime. If the storage does not support setting
    mtimes, the same batches are rewritten sequentially instead.
    """
    spark = df.sparkSession
    total_rows = max(1, df.count())
    batch_size = min(total_rows, batch_size or _DEFAULT_REPLAY_BATCH_ROWS)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(batch_size / _MIN_ROWS_PER_FILE),
    )

    path = scratch_path(spark, "replay")
    df.repartitionByRange(
        math.ceil(total_rows / batch_size) * files_per_batch, *order
    ).write.parquet(path)
    folder = Folder(spark, path)
    part_files = [name for name in folder.names() if name.startswith("part-")]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    reader = spark.readStream.schema(df.schema)
    base_mtime_ms = int(time.time() * 1000) - len(part_files)
    if all(
        folder.set_modified(name, base_mtime_ms + index)
        for index, name in enumerate(part_files)
    ):
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    fallback_path = scratch_path(spark, "replay")
    for batch_files in batched(part_files, files_per_batch):
        batch_df = spark.read.schema(df.schema).parquet(
            *(f"{path}/{name}" for name in batch_files)
        )
        batch_df.coalesce(1).write.parquet(fallback_path, mode="append")
        time.sleep(_CLOCK_TICK_SECONDS)
    return reader.option("maxFilesPerTrigger", 1).parquet(fallback_path)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka log source. Requires Spark's Kafka connector; `options` are passed through unchanged."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(
        self, topic: str | None, batch_size: int | None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
        }
        options |= (
            {"subscribePattern": "(?!__).*"} if topic is None else {"subscribe": topic}
        )
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return {**options, **self.options}

    def stream(self, topic: str | None, batch_size: int | None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(topic, batch_size)
        )
        return from_kafka_records(reader.load())


@dataclass(frozen=True)
class FolderLog:
    """A landing directory where Parquet files of about `messages_per_file` messages arrive in log order."""

    spark: SparkSession
    path: str
    messages_per_file: int = 10_000

    def stream(self, topic: str | None, batch_size: int | None) -> DataFrame:
        reader = self.spark.readStream.schema(LOG_SCHEMA)
        if batch_size:
            reader = reader.option(
                "maxFilesPerTrigger", math.ceil(batch_size / self.messages_per_file)
            )
        return filter_by_topic(reader.parquet(self.path), topic)


@dataclass(frozen=True)
class ReplayedLog:
    """A source that replays an archived log in log order."""

    log: DataFrame

    def stream(self, topic: str | None, batch_size: int | None) -> DataFrame:
        return replay_as_stream(filter_by_topic(self.log, topic), LOG_ORDER, batch_size)
