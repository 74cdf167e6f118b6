"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from millrace.session import temporary_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, a finished query's shuffle files stay on the executors until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and return it with its lineage truncated."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but backed by Parquet, which is slower to write and faster to read.

    This also replaces the plan's size estimate with the actual size. A checkpoint keeps the estimate, which
    would be squared on every iteration of a loop that joins a DataFrame to its own aggregate. Upstream
    shuffle files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "spill")
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IncrementalUnion:
    """Union the materialized results of a loop, using tiered compaction to keep the query plan small."""

    _FAN_IN = 32

    def __init__(self) -> None:
        self._tiers: list[list[DataFrame]] = []

    def add(self, df: DataFrame) -> None:
        for tier in self._tiers:
            tier.append(df)
            if len(tier) < self._FAN_IN:
                return
            df = materialize(reduce(DataFrame.unionByName, tier).hint("rebalance"))
            tier.clear()
        self._tiers.append([df])

    def rows(self) -> DataFrame:
        return reduce(DataFrame.unionByName, chain.from_iterable(self._tiers))
