"""Shortest paths across many grids with obstacles."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.lineage import materialize
from millrace.plans.shaping import scalar_aggregate


def _shortest_path_length(is_free: np.ndarray, width: int) -> int:
    """Run breadth-first search from the first free cell to the last, storing cell sets as integer bitmasks."""
    padded_grid = np.pad(is_free.reshape(-1, width), ((0, 0), (0, 1)))
    unvisited = int.from_bytes(
        np.packbits(padded_grid, bitorder="little").tobytes(), "little"
    )
    goal = (1 << unvisited.bit_length()) >> 1
    frontier, path_length = unvisited & -unvisited, 1
    while frontier and not frontier & goal:
        unvisited &= ~frontier
        frontier = (
            frontier << 1
            | frontier >> 1
            | frontier << (width + 1)
            | frontier >> (width + 1)
        ) & unvisited
        path_length += 1
    return path_length if frontier else 0


def compute_grid_path_lengths(grids: DataFrame) -> DataFrame:
    """Compute the shortest path length from each grid's first free cell to its last, without diagonal moves.

    Each row is a grid with a `width` and a row-major `is_free` array. These columns are replaced by `free_cells`,
    `route_cells` (including both endpoints, or 0 if there is no path) and `mean_route_cells` over all grids.
    """

    @F.pandas_udf("free_cells int, route_cells int")
    def path_stats_udf(cells: pd.Series, widths: pd.Series) -> pd.DataFrame:
        lengths = [
            _shortest_path_length(is_free, int(width))
            for is_free, width in zip(cells, widths, strict=True)
        ]
        return pd.DataFrame(
            {"free_cells": cells.map(np.count_nonzero), "route_cells": lengths}
        )

    passthrough_cols = [
        name for name in grids.columns if name not in ("width", "is_free")
    ]
    path_stats = materialize(
        grids.withColumn("crossing", path_stats_udf("is_free", "width")).select(
            *passthrough_cols, "crossing.*"
        )
    )
    return path_stats.withColumn(
        "mean_route_cells", scalar_aggregate(path_stats, F.avg("route_cells"))
    )
