"""Connected components by iterative graph contraction.

Each task finds the local components of its own edges. A vertex shared by several tasks links their
components, and those links form a much smaller graph that is contracted at the next level. Representatives
are chosen by a different hash at each level, so the number of levels grows with the logarithm of the
graph's size rather than with its diameter.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.blocks import iter_chunks
from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate
from millrace.settings import ROWS_PER_TASK


def _find_local_representatives(edges: pa.Table, level: int) -> pa.RecordBatch:
    """Map each vertex in `edges` to its representative: the vertex with the smallest hash in its local component."""
    endpoints, vertex_ids = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(vertex_ids) + np.uint64(level))
    )
    vertex_ids, (src, dst) = vertex_ids[hash_order], np.argsort(hash_order)[
        endpoints
    ].reshape(2, -1)

    parents = np.arange(len(vertex_ids))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return pa.record_batch({"vertex": vertex_ids, "leader": vertex_ids[parents]})


def _contract(edges: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Return each vertex's `label` at this level and the remaining edges between labels."""
    edges_per_chunk = ROWS_PER_TASK.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, edges_per_chunk):
            yield _find_local_representatives(chunk, level)

    # Sort so that a retried task produces the same chunks and representatives. Window partitions stay small:
    # a vertex has one representative per chunk, regardless of its degree.
    assignments = materialize(
        edges.sortWithinPartitions("src", "dst")
        .mapInArrow(contract_partition, "vertex bigint, leader bigint")
        .withColumn("label", F.min("leader").over(Window.partitionBy("vertex")))
        .distinct()
    )
    is_min_leader = F.col("leader") == F.col("label")
    remaining_edges = assignments.where(~is_min_leader).select(
        F.col("label").alias("src"), F.col("leader").alias("dst")
    )
    return assignments.where(is_min_leader).select("vertex", "label"), remaining_edges


def label_components(edges: DataFrame) -> DataFrame:
    """Assign each `vertex` a `label` that uniquely identifies its connected component."""
    remaining_edges = edges.select(
        F.coalesce("src", "dst").alias("src"), F.coalesce("dst", "src").alias("dst")
    ).dropna()
    labels_by_level = []
    for level in count():
        labels, remaining_edges = _contract(remaining_edges, level)
        labels_by_level.append(labels)
        # Larger partitions merge more vertices, so reduce the partition count as the graph shrinks.
        num_partitions = math.ceil(remaining_edges.count() / ROWS_PER_TASK.of(edges))
        if not num_partitions:
            break
        remaining_edges = remaining_edges.hint("rebalance", "src").coalesce(
            num_partitions
        )

    labels = labels_by_level.pop()
    while labels_by_level:
        relabelled = size_aware_join(
            labels_by_level.pop(), labels.toDF("label", "merged_into"), ["label"]
        )
        labels = materialize(
            relabelled.select(
                "vertex", F.coalesce("merged_into", "label").alias("label")
            )
        )
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex with its `component` (minimum vertex ID), the component size and the component count."""
    labels = label_components(edges)
    components = materialize(
        labels.groupBy("label").agg(
            F.min("vertex").alias("component"), F.count("*").alias("component_size")
        )
    )
    return size_aware_join(labels, components, ["label"]).select(
        "vertex",
        "component",
        "component_size",
        scalar_aggregate(components, F.count("*")).alias("component_count"),
    )
