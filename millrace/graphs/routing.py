"""Approximate travelling salesman (TSP) tours for many groups of geographic locations.

Each tour is a preorder traversal of the group's minimum spanning tree (MST), giving a 2-approximation. Python UDFs only
generate candidate MST edges from spatial tiles of bounded size; the tree, traversal and tour are built with joins. An
interior point, which has a neighbour closer than the tile boundary in every direction, cannot have an MST edge leaving
its tile, so only boundary points (`is_exposed`) advance to the next tiling level. The MST remains exact. Groups that
fit in a single tile skip these joins: their MST is built and traversed locally.
"""

from bisect import bisect
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.geo import great_circle_km
from millrace.functions.numbers import quotient
from millrace.graphs.spanning import minimum_spanning_forest, compute_dfs_order
from millrace.operators.joins import null_safe_join, size_aware_join
from millrace.operators.ordering import first_per_key, number_rows, running_sums
from millrace.plans.lineage import IncrementalUnion, materialize, materialize_to_parquet
from millrace.plans.shaping import with_columns_no_pushdown, repartition_by_keys

_EDGE_SCHEMA = "src bigint, dst bigint, weight double"

# Below this squared angular distance, floating-point error dominates the bearing to a neighbour.
_DISTANCE_EPSILON = 1e-26

_PLACES_PER_BATCH = 20_000


def _unit_vectors(latitude: np.ndarray, longitude: np.ndarray) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _compute_mst_parents(points: np.ndarray) -> np.ndarray:
    """Return each point's parent in its tile's MST, running Prim's algorithm on a batch of equal-sized tiles."""
    tile_indices = np.arange(len(points))
    min_distances = np.full(points.shape[:2], np.inf)
    parents = np.zeros(points.shape[:2], dtype=int)
    unvisited = points.copy()
    current = np.zeros_like(tile_indices)
    for _ in range(points.shape[1] - 1):
        unvisited[tile_indices, current] = min_distances[tile_indices, current] = np.inf
        distances = np.square(unvisited - points[tile_indices, current][:, None]).sum(
            axis=2
        )
        np.copyto(parents, current[:, None], where=distances < min_distances)
        current = np.minimum(min_distances, distances, out=min_distances).argmin(axis=1)
    return parents


def _traverse_preorder(parents: Sequence[int]) -> list[int]:
    """Return the vertices of a tree rooted at 0 in preorder, matching `compute_dfs_order`."""
    children = [[] for _ in parents]
    for vertex in range(1, len(parents)):
        children[parents[vertex]].append(vertex)
    order, stack = [], [0]
    while stack:
        order.append(vertex := stack.pop())
        if child_ids := children[vertex]:
            split_index = bisect(child_ids, parents[vertex])
            stack += reversed(child_ids[split_index:] + child_ids[:split_index])
    return order


def _traverse_tiles(latitudes: pa.Array, longitudes: pa.Array) -> pa.Array:
    """Return each tile's point indices in MST preorder."""
    points = _unit_vectors(
        latitudes.flatten().to_numpy(), longitudes.flatten().to_numpy()
    )
    sizes = latitudes.value_lengths().to_numpy()
    offsets = np.append(0, sizes.cumsum())
    order = np.zeros(len(points), np.int32)
    for size in np.unique(sizes[sizes > 0]):
        indices = offsets[:-1][sizes == size, None] + np.arange(size)
        for batch in np.array_split(
            indices, min(len(indices), -(-indices.size // _PLACES_PER_BATCH))
        ):
            order[batch] = list(
                map(_traverse_preorder, _compute_mst_parents(points[batch]).tolist())
            )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), order)


def _build_mst_edges(tile: pa.Table) -> pa.Table:
    """Return an edge from each point to its parent in the tile's local MST, with a self-loop for the root."""
    tile = tile.sort_by("place_id")
    points = _unit_vectors(tile["latitude"].to_numpy(), tile["longitude"].to_numpy())
    (parents,) = _compute_mst_parents(points[None])
    squared_chords = np.square(points - points[parents]).sum(axis=1)
    return pa.table(
        {
            "src": tile["place_id"],
            "dst": tile["place_id"].take(parents),
            "weight": squared_chords,
        }
    )


def _solve_tile(tile: pa.Table) -> pa.Table:
    """Build a tile's MST edges and flag the boundary points that may connect to other tiles."""
    tile = tile.sort_by("place_id")
    latitude = tile["latitude"].to_numpy()
    longitude = tile["longitude"].to_numpy()
    points = _unit_vectors(latitude, longitude)
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    lat_margin = np.minimum(lat_rad - lat_rad.min(), lat_rad.max() - lat_rad)
    lon_margin = np.minimum(
        np.minimum(lon_rad - lon_rad.min(), lon_rad.max() - lon_rad), np.pi / 2
    )
    margin = np.minimum(lat_margin, np.arcsin(np.cos(lat_rad) * np.sin(lon_margin)))

    # Two neighbours in the same octant are closer to each other than the farther one is to the centre point.
    eastward = _unit_vectors(np.zeros_like(latitude), longitude + 90) @ points.T
    northward = _unit_vectors(latitude + 90, longitude) @ points.T
    squared_sines = eastward * eastward + northward * northward
    is_near = (
        (squared_sines > _DISTANCE_EPSILON)
        & (squared_sines < np.sin(margin[:, None]) ** 2)
        & (points @ points.T > 0)
    )
    octants = (
        np.uint8(4) * (eastward > 0)
        + np.uint8(2) * (northward > 0)
        + (abs(eastward) > abs(northward))
    )
    is_boundary = (
        np.bitwise_or.reduce(is_near.view(np.uint8) << octants, axis=1) != 0xFF
    )
    return _build_mst_edges(tile).append_column("is_exposed", pa.array(is_boundary))


def _solve_map_tiles(
    places: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Partition each group of `count` points into strips by longitude, then tiles by latitude, and solve each tile."""
    strip_size = tile_size * F.ceil(F.sqrt(F.col("count") / tile_size))
    strips = number_rows(places, keys, ["longitude", "place_id"], "x")
    strips = strips.withColumn("strip", quotient(F.col("x") - 1, strip_size))
    tiles = number_rows(strips, [*keys, "strip"], ["latitude", "place_id"], "y")
    tile_keys = [*keys, "strip", "tile"]
    tiles = repartition_by_keys(
        tiles.withColumn("tile", quotient(F.col("y") - 1, tile_size)), tile_keys
    )
    return tiles.groupBy(*tile_keys).applyInArrow(
        _solve_tile, f"{_EDGE_SCHEMA}, is_exposed boolean"
    )


def _build_tile_pair_edges(
    places: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Build MST edges for each pair of tiles in a group. A group has one tile unless its points lie along a line."""
    num_tiles = F.coalesce(F.ceil(F.col("count") / tile_size), F.lit(1))
    tile_id = F.pmod(F.xxhash64("place_id"), num_tiles)
    pair_keys = [*keys, "low", "high"]
    paired = places.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).withColumns(
        {"low": F.least(tile_id, "other"), "high": F.greatest(tile_id, "other")}
    )
    return (
        repartition_by_keys(paired, pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(_build_mst_edges, _EDGE_SCHEMA)
    )


def _build_candidate_edges(
    places: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Build candidate MST edges, pruning interior points until no group exceeds `tile_size` or progress stalls."""
    active_places = places.select(*keys, "place_id", "latitude", "longitude")
    edges = IncrementalUnion()
    previous_count = float("inf")
    while True:
        large_groups = materialize(
            active_places.groupBy(*keys).count().filter(F.col("count") > tile_size)
        )
        remaining_count = large_groups.agg(F.sum("count")).first()[0]
        if not remaining_count or remaining_count > 0.9 * previous_count:
            edges.add(
                _build_tile_pair_edges(
                    size_aware_join(active_places, large_groups, keys), keys, tile_size
                )
            )
            return edges.rows()
        tile_edges = materialize(
            _solve_map_tiles(
                size_aware_join(active_places, large_groups, keys, "inner"),
                keys,
                tile_size,
            )
        )
        edges.add(tile_edges.drop("is_exposed"))
        interior_ids = tile_edges.filter(~F.col("is_exposed")).select(
            F.col("src").alias("place_id")
        )
        active_places = materialize_to_parquet(
            active_places.join(interior_ids, "place_id", "left_anti")
        )
        previous_count = remaining_count


def _assign_visit_order(
    places: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Return two rows per place, giving its position (`turn`) in MST preorder and in first-visit order."""
    roots = places.groupBy(*keys).agg(F.min("place_id").alias("vertex"))
    dfs_order = compute_dfs_order(
        minimum_spanning_forest(_build_candidate_edges(places, keys, tile_size)), roots
    )
    visits = (
        places.join(dfs_order.toDF("place_id", "step"), "place_id", "left")
        .withColumn("by_time", F.explode(F.lit([False, True])))
        .withColumn("step", F.when(~F.col("by_time"), F.col("step")))
    )
    return running_sums(
        visits, [*keys, "by_time"], ["step", "first_visit"], turn=F.lit(1)
    )


def _build_multi_tile_tours(
    places: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Return the stop `ids` and `tour_km` of the MST and chronological (`by_time`) tours for groups of any size."""
    visits = materialize(_assign_visit_order(places, keys, tile_size))
    tour_keys = [*keys, "by_time"]
    coordinates = F.struct("latitude", "longitude")
    next_position = F.col("turn") % F.col("turn_overall") + 1
    previous_visits = visits.select(
        *tour_keys, next_position.alias("turn"), coordinates.alias("before")
    )
    return (
        null_safe_join(visits, previous_visits, [*tour_keys, "turn"])
        .groupBy(*tour_keys)
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("turn", "stop_ids")))["stop_ids"]
            ).alias("ids"),
            F.sum(great_circle_km(F.col("before"), coordinates)).alias("tour_km"),
        )
    )


def _build_single_tile_tours(places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the MST and chronological tours for groups that fit in one tile, and therefore in one row."""
    place_struct = F.struct(
        "place_id", "latitude", "longitude", "first_visit", "stop_ids"
    )
    tiles = (
        repartition_by_keys(places, keys, places.count())
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(place_struct)).alias("places"))
        .filter(F.size("places") > 0)
        .withColumn(
            "walk",
            F.arrow_udf(_traverse_tiles, "array<int>")(
                "places.latitude", "places.longitude"
            ),
        )
    )
    time_order = F.sort_array(
        F.transform(
            "places",
            lambda place, index: F.struct(place.first_visit, index.alias("index")),
        )
    )
    orders = F.create_map(F.lit(False), F.col("walk"), F.lit(True), time_order["index"])
    tours = tiles.select(*keys, "places", F.explode(orders).alias("by_time", "order"))
    previous_visits = F.concat(
        F.slice("visits", -1, 1), F.slice("visits", 1, F.size("visits") - 1)
    )
    tour_km = F.aggregate(
        F.zip_with(previous_visits, "visits", great_circle_km),
        F.lit(0.0),
        lambda acc, km: acc + km,
    )
    return with_columns_no_pushdown(
        tours, visits=F.transform("order", lambda index: F.get("places", index))
    ).select(
        *keys,
        "by_time",
        F.flatten("visits.stop_ids").alias("ids"),
        tour_km.alias("tour_km"),
    )


def find_short_tours(
    stops: DataFrame, keys: Sequence[str], tile_size: int = 2000
) -> DataFrame:
    """Return one closed tour per group with its stop count (`stops`), ordered stop IDs (`route`) and `tour_km`.

    The input must have a unique `stop_id`, plus `latitude`, `longitude` and `visited_at`. Each tour starts at the
    smallest stop ID and is no longer than either twice the MST weight or the tour ordered by `visited_at`.
    """
    places = materialize(
        stops.groupBy(*keys, "latitude", "longitude").agg(
            F.min(F.struct("visited_at", "stop_id")).alias("first_visit"),
            F.min("stop_id").alias("place_id"),
            F.sort_array(F.collect_list("stop_id")).alias("stop_ids"),
        )
    )
    large_groups = materialize(
        places.groupBy(*keys).count().filter(F.col("count") > tile_size)
    )
    if large_groups.isEmpty():
        tours = _build_single_tile_tours(places, keys)
    else:
        with_counts = size_aware_join(places, large_groups, keys)
        is_small_group = F.col("count").isNull()
        multi_tile_tours = _build_multi_tile_tours(
            materialize(with_counts.filter(~is_small_group).drop("count")),
            keys,
            tile_size,
        )
        tours = _build_single_tile_tours(
            with_counts.filter(is_small_group), keys
        ).unionByName(multi_tile_tours)
    start_position = F.array_position("ids", F.array_min("ids"))
    num_stops = F.size("ids")
    route = F.concat(
        F.slice("ids", start_position, num_stops), F.slice("ids", 1, start_position - 1)
    )
    return first_per_key(tours, keys, ["tour_km", "by_time"]).select(
        *keys, num_stops.cast("bigint").alias("stops"), route.alias("route"), "tour_km"
    )
