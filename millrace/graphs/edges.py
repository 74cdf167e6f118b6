"""Build a simple undirected graph from raw `src` and `dst` pairs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import quotient
from millrace.operators.ordering import running_sums


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return distinct non-null endpoints, including those that appear only in self-loops or paired with null."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
        .dropna()
        .distinct()
    )


def symmetrize_edges(edges: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit each edge in both directions as `vertex` and `neighbour` (null for self-loops and null endpoints)."""

    def make_directed_edge(src_col: str, dst_col: str) -> Column:
        return F.struct(
            F.col(src_col).alias("vertex"),
            F.nullif(dst_col, src_col).alias("neighbour"),
        )

    directed_edges = F.inline(
        F.array(make_directed_edge("src", "dst"), make_directed_edge("dst", "src"))
    )
    return edges.select(directed_edges, *passthrough_cols).filter(
        F.col("vertex").isNotNull()
    )


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return each vertex's distinct neighbours, ascending. See `build_adjacency_pages` for high-degree vertices."""
    return (
        symmetrize_edges(edges)
        .groupBy("vertex")
        .agg(F.sort_array(F.collect_set("neighbour")).alias("neighbours"))
        .select(
            "vertex", F.size("neighbours").cast("bigint").alias("degree"), "neighbours"
        )
    )


def build_adjacency_pages(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate adjacency lists so that no row or task holds all neighbours of a high-degree vertex."""
    has_neighbour = F.col("neighbour").isNotNull().cast("int")
    numbered_edges = running_sums(
        symmetrize_edges(edges).distinct(),
        ["vertex"],
        ["neighbour"],
        seen=has_neighbour,
    )
    page = quotient(F.col("seen") - has_neighbour, page_size).alias("page")
    return numbered_edges.groupBy(
        "vertex", page, F.col("seen_overall").alias("degree")
    ).agg(F.sort_array(F.collect_list("neighbour")).alias("neighbours"))
