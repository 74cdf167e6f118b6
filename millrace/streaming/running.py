"""Helpers for running streaming queries with a checkpoint and a trigger."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.session import local_shuffle_settings, temporary_settings

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# With changelog checkpointing, a micro-batch writes only changed keys instead of snapshotting every state store.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_ROWS_PER_TASK = 2_500


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    interval_seconds: int | None,
    batch_size: int | None = None,
) -> StreamingQuery:
    """Start a query that triggers every `interval_seconds`, or processes all available data and stops if None.

    Every micro-batch opens one state store per shuffle partition, and the partition count is fixed at first start.
    If `batch_size` is given, the count is capped to avoid underused partitions.
    """
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    num_partitions = int(
        local_shuffle_settings(spark).get(_SHUFFLE_PARTITIONS_KEY)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )
    if batch_size:
        num_partitions = min(num_partitions, math.ceil(batch_size / _MIN_ROWS_PER_TASK))
    with temporary_settings(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
        return writer.option("checkpointLocation", f"{output}/_checkpoint").start()


def run_concurrent_writes(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run independent writes concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Cache each non-empty micro-batch and pass it to `handler` with a commit ID that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # count() evaluates every partition, which commits the streaming state even if `handler` reads none.
            if batch_df.count():
                # Stateful streams disable adaptive query execution; without it, small batches write many small files.
                with temporary_settings(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    handler(batch_df, f"batch-{batch_id}")
        finally:
            batch_df.unpersist()

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    return temporary_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_SETTINGS.items()
        },
    )
