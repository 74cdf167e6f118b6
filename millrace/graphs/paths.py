"""Single-source shortest paths by iterative frontier expansion."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.graphs.edges import symmetrize_edges, get_vertices
from millrace.operators.joins import broadcast_if_small, find_hot_keys, lookup_join
from millrace.plans.lineage import IncrementalUnion, materialize, materialize_to_parquet
from millrace.plans.shaping import repartition_by_keys
from millrace.settings import BROADCAST_BYTES
from millrace.sources.local import create_local_dataframe

# Estimated broadcast size of one frontier row.
_ROW_BYTES = 48

_SALTED_KEYS = ["vertex", "piece"]


def _salt_hub_vertices(
    df: DataFrame, hubs: DataFrame | None, salt: Column
) -> DataFrame:
    with_salt_counts = (
        df.withColumn("_pieces", F.lit(1))
        if hubs is None
        else df.join(hubs, "vertex", "left")
    )
    return (
        with_salt_counts.fillna({"_pieces": 1})
        .withColumn("piece", salt)
        .drop("_pieces")
    )


@dataclass(frozen=True)
class Network:
    """Cached arcs, unique per (`vertex`, `neighbour`) and partitioned by vertex. Arcs from `hubs` are salted."""

    arcs: DataFrame
    hubs: DataFrame | None

    def arcs_from(self, frontier: DataFrame, frontier_size: int) -> DataFrame:
        """Return the frontier's outgoing arcs. Only the frontier is broadcast (if small) or shuffled."""
        if frontier_size * _ROW_BYTES <= BROADCAST_BYTES.of(frontier):
            return self.arcs.join(F.broadcast(frontier), "vertex")
        all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_pieces") - 1))
        return self.arcs.join(
            _salt_hub_vertices(frontier, self.hubs, all_salts).hint("merge"),
            _SALTED_KEYS,
        )

    def origin(self, edges: DataFrame, start: int | None) -> DataFrame:
        """Return `start` as a one-row DataFrame, defaulting to the highest-degree vertex (smallest ID on ties)."""
        if start is None:
            hub = (
                self.arcs.groupBy("vertex")
                .count()
                .orderBy(F.desc("count"), "vertex")
                .first()
            )
            start = (
                hub.vertex
                if hub
                else get_vertices(edges).agg(F.min("vertex")).first()[0]
            )
        return create_local_dataframe(edges.sparkSession, [(start,)], "vertex bigint")


@contextmanager
def cached_network(arcs: DataFrame) -> Iterator[Network]:
    arcs = arcs.filter(F.col("neighbour").isNotNull())
    hubs = find_hot_keys(arcs.groupBy("vertex").count())
    hubs = None if hubs is None else broadcast_if_small(hubs)
    salted_arcs = _salt_hub_vertices(
        arcs, hubs, F.pmod(F.xxhash64("neighbour"), "_pieces")
    )
    arcs = (
        repartition_by_keys(salted_arcs, _SALTED_KEYS)
        .sortWithinPartitions(*_SALTED_KEYS)
        .persist()
    )
    try:
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        arcs.count()
        yield Network(arcs, hubs)
    finally:
        arcs.unpersist()


def _paths_from_parents(tree: DataFrame, depth: int) -> DataFrame:
    """Reconstruct paths by pointer doubling: each iteration prepends the `path` of the ancestor stored in `above`."""
    paths = tree.select(
        "vertex", F.col("parent").alias("above"), F.array("vertex").alias("path")
    )
    completed = IncrementalUnion()
    for _ in range(depth.bit_length()):
        completed.add(paths.filter(F.col("above").isNull()))
        pending = paths.dropna(subset="above")
        ancestors = completed.rows().unionByName(paths.dropna(subset="above"))
        joined = lookup_join(
            pending, ancestors.toDF("above", "further", "lead"), ["above"]
        )
        paths = materialize_to_parquet(
            joined.select(
                "vertex",
                F.col("further").alias("above"),
                F.concat("lead", "path").alias("path"),
            )
        )
    completed.add(paths)
    return completed.rows()


def find_bfs_paths(edges: DataFrame, start: int | None = None) -> DataFrame:
    """Run breadth-first search and return each vertex's `hops`, `parent` and `path` (all null if unreachable).

    The parent is the smallest neighbour ID in the previous level. `start` defaults to the highest-degree vertex.
    In an undirected graph, expansion can only revisit the last two levels, so only those are checked.
    """
    levels = IncrementalUnion()
    with cached_network(symmetrize_edges(edges).distinct()) as network:
        frontier = network.origin(edges, start).withColumn(
            "parent", F.lit(None).cast("bigint")
        )
        previous_frontier, frontier_size = frontier, 1
        for depth in count():
            levels.add(frontier)
            candidates = (
                network.arcs_from(frontier, frontier_size)
                .select("neighbour", "vertex")
                .toDF("vertex", "parent")
            )
            previous_frontier, frontier = frontier, materialize(
                candidates.union(
                    frontier.union(previous_frontier).select("vertex", F.lit(None))
                )
                .groupBy("vertex")
                .agg(
                    F.min("parent").alias("parent"),
                    F.bool_and(F.col("parent").isNotNull()).alias("is_new"),
                )
                .filter("is_new")
                .drop("is_new")
            )
            frontier_size = frontier.count()
            if not frontier_size:
                paths = _paths_from_parents(levels.rows(), depth)
                break
    return (
        get_vertices(edges)
        .join(paths, "vertex", "left")
        .select(
            "vertex",
            (F.array_size("path") - 1).alias("hops"),
            F.try_element_at("path", F.lit(-2)).alias("parent"),
            "path",
        )
    )


def compute_weighted_distances(edges: DataFrame, start: int | None = None) -> DataFrame:
    """Compute the weighted shortest-path distance from `start` to each vertex (null if unreachable).

    Edges with a null or zero weight are ignored, and parallel edges use the minimum weight. The frontier holds
    only vertices whose distance just improved. Vertices whose distance is more than the maximum edge weight below
    the frontier's minimum cannot be reached again, so they are settled and excluded from later iterations.
    A reachable negative edge forms a negative cycle in an undirected graph, so the search stops on finding one
    and sets `negative_cycle` with null distances.
    """
    weighted_arcs = symmetrize_edges(edges.filter(F.col("weight") != 0), "weight")
    settled = IncrementalUnion()
    with cached_network(
        weighted_arcs.groupBy("vertex", "neighbour").agg(
            F.min("weight").alias("weight")
        )
    ) as network:
        max_weight = (
            network.arcs.agg(F.max(F.greatest("weight", F.lit(0)))).first()[0] or 0
        )
        distances = network.origin(edges, start).select(
            "vertex",
            F.lit(0).cast("bigint").alias("distance"),
            F.lit(True).alias("improved"),
        )
        frontier_size, min_distance = 1, 0
        while frontier_size and min_distance >= 0:
            is_settled = F.col("distance") < min_distance - max_weight
            settled.add(distances.filter(is_settled))
            # Relaxing a negative edge yields a sentinel distance of -1, which no valid path has, and ends the loop.
            candidate_distance = F.when(F.col("weight") < 0, -1).otherwise(
                F.col("distance") + F.col("weight")
            )
            candidates = network.arcs_from(
                distances.filter("improved"), frontier_size
            ).select(
                F.col("neighbour").alias("vertex"),
                candidate_distance.alias("distance"),
                F.lit(None).alias("known"),
            )
            distances = materialize(
                candidates.union(
                    distances.filter(~is_settled).select(
                        "vertex", "distance", F.col("distance").alias("known")
                    )
                )
                .groupBy("vertex")
                .agg(
                    F.min("distance").alias("distance"),
                    (~F.min("known").eqNullSafe(F.min("distance"))).alias("improved"),
                )
            )
            frontier_size, min_distance = (
                distances.filter("improved")
                .agg(F.count("*"), F.min("distance"))
                .first()
            )
    settled.add(distances)
    negative_cycle = F.lit(frontier_size > 0)
    return (
        get_vertices(edges)
        .join(settled.rows(), "vertex", "left")
        .select(
            "vertex",
            F.when(~negative_cycle, F.col("distance")).alias("distance"),
            negative_cycle.alias("negative_cycle"),
        )
    )
