"""Aggregate partial counts into a hash-partitioned table and join the totals back to the source rows.

A sender, such as a block of documents, has distinct 64-bit keys with counts. It partitions them by hash range into
one compressed row of partial counts (a parcel) per shard. Each shard sums its rows and returns the totals for each
row's keys. Keys are pre-aggregated per sender, so frequent keys do not create hot shards.

With very many shards, each row would shrink to a single key. To avoid this, a sender's fan-out is bounded, and
intermediate aggregators (relays) merge the counts of several senders and repartition them into narrower ranges.
Each relay acts as a sender for the next level.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.numbers import quotient
from millrace.llm.batches import offsets, pack, runs, unpack
from millrace.plans.shaping import repartition_by_keys

PARTIAL_COUNTS_SCHEMA = "shard bigint, sender bigint, keys binary, counts binary"
_TOTALS_SCHEMA = "shard bigint, sender bigint, totals binary"


def plan_levels(shards: int, max_fan_out: int) -> tuple[int, int]:
    """Return the minimum number of aggregation levels needed to reach `shards`, and the fan-out per level."""
    levels = next(depth for depth in count(1) if max(max_fan_out, 2) ** depth >= shards)
    return levels, math.ceil(shards ** (1 / levels))


def partition_counts(
    sender: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.Table:
    """Partition keys and counts into `shards` equal hash ranges. `keys` must be non-empty and sorted ascending."""
    shard_ids = (keys >> 32) * shards >> 32
    parts = runs(shard_ids)
    return pa.table(
        {
            "shard": [int(shard_ids[part.start]) for part in parts],
            "sender": [sender] * len(parts),
            "keys": [pack(np.diff(keys[part], prepend=np.uint64(0))) for part in parts],
            "counts": [pack(counts[part]) for part in parts],
        }
    )


def _merge_counts(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each input row's indices into those arrays."""
    keys = [np.cumsum(unpack(packed.as_py(), np.uint64)) for packed in parcels["keys"]]
    counts = np.concatenate([unpack(packed.as_py()) for packed in parcels["counts"]])
    distinct_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    indices_by_row = np.split(inverse, offsets([len(part) for part in keys])[1:-1])
    return distinct_keys, np.bincount(inverse, counts).astype(np.int64), indices_by_row


def _build_totals_table(
    parcels: pa.Table, totals: np.ndarray, indices_by_row: list[np.ndarray]
) -> pa.Table:
    packed_totals = pa.array(
        [pack(totals[indices]) for indices in indices_by_row], pa.binary()
    )
    return parcels.select(["shard", "sender"]).append_column("totals", packed_totals)


def _sum_and_join(parcels: pa.Table) -> pa.Table:
    _, totals, indices_by_row = _merge_counts(parcels)
    return _build_totals_table(parcels, totals, indices_by_row)


def _propagate_totals(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [unpack(packed.as_py()) for packed in answers.sort_by("finer_shard")["totals"]]
    )
    return _build_totals_table(parcels, totals, _merge_counts(parcels)[2])


def join_totals(
    parcels: DataFrame, levels: int, fan_out: int, level: int = 1
) -> DataFrame:
    """Return the global `totals` for each row's keys, given partial counts partitioned into `fan_out` shards."""
    if level == levels:
        return (
            repartition_by_keys(parcels, ["shard"])
            .groupBy("shard")
            .applyInArrow(_sum_and_join, _TOTALS_SCHEMA)
        )

    def group_by_relay(df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, ["shard", "relay"]).groupBy("shard", "relay")

    def merge_and_repartition(partial_counts: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_counts(partial_counts)
        return partition_counts(
            partial_counts["relay"][0].as_py(), keys, counts, fan_out ** (level + 1)
        )

    relay_id = F.pmod(F.xxhash64("sender"), F.lit(fan_out ** (levels - level)))
    relay_groups = group_by_relay(parcels.withColumn("relay", relay_id))
    next_level_counts = relay_groups.applyInArrow(
        merge_and_repartition, PARTIAL_COUNTS_SCHEMA
    )
    totals = join_totals(next_level_counts, levels, fan_out, level + 1).toDF(
        "finer_shard", "relay", "totals"
    )
    totals = totals.withColumn("shard", quotient(F.col("finer_shard"), fan_out))
    return relay_groups.cogroup(group_by_relay(totals)).applyInArrow(
        _propagate_totals, _TOTALS_SCHEMA
    )
