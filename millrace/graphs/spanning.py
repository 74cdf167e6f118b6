"""Minimum spanning forests and depth-first tree traversal, each in a logarithmic number of joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.graphs.components import label_components
from millrace.graphs.edges import symmetrize_edges
from millrace.operators.joins import size_aware_join
from millrace.plans.lineage import IncrementalUnion, materialize, materialize_to_parquet


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges (`src`, `dst`, `weight`) of the minimum spanning forest, using Boruvka's algorithm.

    In each iteration, every component selects its minimum-weight outgoing edge, which at least halves the number of
    components.
    """
    edge = F.struct(
        "weight",
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    )
    cross_edges = materialize_to_parquet(
        edges.filter("src != dst").select("src", "dst", edge.alias("edge"))
    )
    forest = IncrementalUnion()
    forest.add(cross_edges.limit(0))
    while not cross_edges.isEmpty():
        min_edges = materialize(
            cross_edges.withColumn("fragment", F.explode(F.array("src", "dst")))
            .groupBy("fragment")
            .agg(F.min(F.struct("edge", "src", "dst")).alias("taken"))
            .select("taken.*")
            .distinct()
        )
        forest.add(min_edges)
        components = label_components(min_edges)
        for endpoint in ("src", "dst"):
            joined = size_aware_join(
                cross_edges, components.toDF(endpoint, "fragment"), [endpoint]
            )
            cross_edges = joined.withColumn(endpoint, F.col("fragment")).drop(
                "fragment"
            )
        cross_edges = materialize_to_parquet(cross_edges.filter("src != dst"))
    return forest.rows().select("edge.src", "edge.dst", "edge.weight")


def compute_dfs_order(forest: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each `vertex` of a forest a `step` that sorts each tree's vertices in depth-first order.

    `roots` contains one `vertex` per tree, and vertices must have a low degree. An Euler tour of each tree is built
    by linking the arc from one neighbour to the arc to the next greater neighbour, cyclically. Each arc's distance
    to the end of the tour is then computed by pointer jumping.
    """
    neighbour_window = Window.partitionBy("vertex").orderBy("neighbour")
    wraparound = F.when(
        F.col("is_root").isNull(), F.first("neighbour").over(neighbour_window)
    )
    next_neighbour = F.coalesce(F.lead("neighbour").over(neighbour_window), wraparound)
    arcs = materialize_to_parquet(
        symmetrize_edges(forest)
        .join(roots.select("vertex", F.lit(True).alias("is_root")), "vertex", "left")
        .select(
            F.array("neighbour", "vertex").alias("arc"),
            F.when(next_neighbour.isNotNull(), F.array("vertex", next_neighbour)).alias(
                "ahead"
            ),
            F.lit(1).cast("bigint").alias("to_end"),
        )
    )
    while not (active_arcs := arcs.dropna(subset="ahead")).isEmpty():
        updated_arcs = active_arcs.join(arcs.toDF("ahead", "further", "rest"), "ahead")
        updated_arcs = updated_arcs.select(
            "arc", "further", F.col("to_end") + F.col("rest")
        )
        arcs = materialize_to_parquet(
            arcs.filter(F.col("ahead").isNull()).union(updated_arcs).hint("rebalance")
        )
    return arcs.groupBy(F.col("arc")[0].alias("vertex")).agg(
        (-F.max("to_end")).alias("step")
    )
