import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.functions.geo import EARTH_RADIUS_KM
from millrace.graphs import duckdb_sql as sql
from millrace.graphs import queries
from millrace.graphs.components import connected_components
from millrace.graphs.edges import build_adjacency_pages, symmetrize_edges
from millrace.graphs.grids import compute_grid_path_lengths
from millrace.graphs.paths import (
    cached_network,
    find_bfs_paths,
    compute_weighted_distances,
)
from millrace.graphs.routing import find_short_tours
from millrace.graphs.spanning import minimum_spanning_forest, compute_dfs_order
from millrace.session import temporary_settings
from tests.single_machine import reference_shortest_distances, expected_crossing
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows_equal,
    read_dataset_rows,
    make_df,
    collect_rows,
)

EDGES_SCHEMA = "src bigint, dst bigint, weight int"
DEGENERATE_EDGES = [
    (-5, -5, 1),
    (None, -6, 1),
    (None, None, 1),
    (0, 1, None),
    (1, 0, 0),
    (-7, 2**63 - 1, -3),
]


def build_adjacency(edges, weighted=False):
    graph = defaultdict(dict)
    for src, dst, weight in edges:
        for u, v in ((src, dst), (dst, src)):
            neighbours = graph[u]
            if v not in (None, u) and (weight or not weighted):
                neighbours[v] = (
                    min(weight, neighbours.get(v, weight)) if weighted else 1
                )
    graph.pop(None, None)
    return graph


def max_degree_vertex(graph):
    return min(graph, key=lambda vertex: (-len(graph[vertex]), vertex))


def expected_components(edges):
    graph, components = build_adjacency(edges), {}
    for vertex in sorted(graph):
        if vertex not in components:
            reachable = reference_shortest_distances(graph, vertex)
            components |= dict.fromkeys(reachable, (vertex, len(reachable)))
    component_count = len(set(components.values()))
    return [
        (vertex, *component, component_count)
        for vertex, component in components.items()
    ]


def expected_paths(edges):
    graph, paths = build_adjacency(edges), {}
    hops = reference_shortest_distances(graph, max_degree_vertex(graph))
    for vertex, hop_count in hops.items():
        parent = min(
            (neighbour for neighbour in graph[vertex] if hops[neighbour] < hop_count),
            default=None,
        )
        paths[vertex] = (
            hop_count,
            parent,
            [*(paths[parent][2] if hop_count else []), vertex],
        )
    return [(vertex, *paths.get(vertex, [None] * 3)) for vertex in graph]


def expected_distances(edges):
    graph = build_adjacency(edges, weighted=True)
    distances = reference_shortest_distances(graph, max_degree_vertex(graph))
    has_negative_cycle = any(
        weight < 0 for vertex in distances for weight in graph[vertex].values()
    )
    return [
        (
            vertex,
            None if has_negative_cycle else distances.get(vertex),
            has_negative_cycle,
        )
        for vertex in graph
    ]


SEARCH_CASES = [
    (queries.compute_bfs_paths, connected_components, expected_components),
    (queries.graph_hop_paths, find_bfs_paths, expected_paths),
    (queries.graph_weighted_distances, compute_weighted_distances, expected_distances),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.graph_adjacency_lists, sql.ADJACENCY_LISTS),
        (queries.graph_adjacency_pages, sql.ADJACENCY_PAGES),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize(("query", "_job", "expected"), SEARCH_CASES)
def test_queries_match_sequential_reference(spark, data_dir, query, _job, expected):
    assert_rows_equal(
        query(spark, data_dir),
        expected(
            [tuple(row.values()) for row in read_dataset_rows(data_dir, "graph_edges")]
        ),
    )


@pytest.mark.parametrize(("_query", "job", "expected"), SEARCH_CASES)
def test_searches_handle_skewed_graph_with_degenerate_edges(
    any_scale, _query, job, expected
):
    rng = random.Random(7)
    edges = [
        (
            rng.choice([3, rng.randrange(90), rng.randrange(90)]),
            rng.randrange(90),
            rng.randint(1, 20),
        )
        for _ in range(110)
    ]
    assert_rows_equal(
        job(make_df(any_scale, edges + DEGENERATE_EDGES, EDGES_SCHEMA)),
        expected(edges + DEGENERATE_EDGES),
    )


@pytest.mark.parametrize(("_query", "job", "expected"), SEARCH_CASES)
def test_searches_without_edges(spark, _query, job, expected):
    assert_rows_equal(
        job(make_df(spark, DEGENERATE_EDGES[:3], EDGES_SCHEMA)),
        expected(DEGENERATE_EDGES[:3]),
    )
    assert_rows_equal(job(make_df(spark, [], EDGES_SCHEMA)), [])


def test_long_chain_is_single_component(spark):
    chain_df = make_df(
        spark, [(vertex, vertex + 1, 1) for vertex in range(20_000)], EDGES_SCHEMA
    )
    assert_rows_equal(
        connected_components(chain_df).drop("vertex").distinct(), [(0, 20_001, 1)]
    )


def test_negative_cycle_is_reported_only_when_reachable(spark):
    edges_df = make_df(
        spark, [(1, 2, 50), (2, 3, 9), (3, 2, -1), (8, 9, 4)], EDGES_SCHEMA
    )
    assert_rows_equal(
        compute_weighted_distances(edges_df, start=1).drop("vertex").distinct(),
        [(None, True)],
    )
    assert_rows_equal(
        compute_weighted_distances(edges_df, start=9).dropna(),
        [(9, 0, False), (8, 4, False)],
    )


@pytest.mark.parametrize(("_query", "job", "expected"), SEARCH_CASES[1:])
def test_searches_handle_large_diameter_graph(spark, _query, job, expected):
    edges = [
        (vertex, vertex + offset, 1 + (vertex * offset) % 3)
        for vertex in range(36)
        for offset in (1, 2)
    ]
    assert_rows_equal(job(make_df(spark, edges, EDGES_SCHEMA)), expected(edges))


def test_large_frontier_join_does_not_shuffle_cached_arcs(spark, capsys):
    arcs_df = symmetrize_edges(
        make_df(spark, [(0, dst, 1) for dst in range(1, 60)], EDGES_SCHEMA)
    )
    with temporary_settings(spark, LARGE_DATA_SETTINGS), cached_network(
        arcs_df
    ) as network:
        outgoing_df = network.arcs_from(spark.range(2).toDF("vertex"), 2)
        assert len(outgoing_df.collect()) == 60
        assert (
            outgoing_df.filter("vertex = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 1
        )
        outgoing_df.explain()
    plan_above_scan = capsys.readouterr().out.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_spanning_forest_is_minimal_with_tied_weights(any_scale):
    weights = np.random.default_rng(4).integers(1, 9, (14, 14))
    edges_df = make_df(
        any_scale,
        [
            (*map(int, endpoints), int(weight))
            for endpoints, weight in np.ndenumerate(weights)
        ],
        EDGES_SCHEMA,
    )
    forest = collect_rows(minimum_spanning_forest(edges_df))
    assert (
        len(forest) == 13
        and len(reference_shortest_distances(build_adjacency(forest), 0)) == 14
    )
    assert sum(edge[2] for edge in forest) == spanning_tree_length(
        np.minimum(weights, weights.T) * (1 - np.eye(14))
    )


def test_dfs_order_traverses_each_tree_from_its_root(spark):
    forest_df = make_df(
        spark,
        [(1, 5, 0), (1, 2, 0), (2, 3, 0), (2, 0, 0), (3, 4, 0), (8, 9, 0)],
        EDGES_SCHEMA,
    )
    visit_order = [
        row[0]
        for row in collect_rows(
            compute_dfs_order(
                forest_df, make_df(spark, [(1,), (9,)], "vertex bigint")
            ).sort("step")
        )
    ]
    assert sorted(visit_order, key=lambda vertex: vertex > 5) == [
        1,
        2,
        3,
        4,
        0,
        5,
        9,
        8,
    ]


def test_high_degree_adjacency_list_is_paginated(any_scale):
    pages_df = build_adjacency_pages(
        make_df(any_scale, [(0, dst, 1) for dst in range(8)], EDGES_SCHEMA), page_size=3
    )
    assert_rows_equal(
        pages_df.filter("vertex = 0"),
        [(0, 0, 7, [1, 2, 3]), (0, 1, 7, [4, 5, 6]), (0, 2, 7, [7])],
    )


def test_grid_path_lengths_match_sequential_reference(spark):
    rng = np.random.default_rng(1)
    grids = [
        rng.random(rng.integers(1, 9, 2)) < free_fraction
        for free_fraction in (0, 0.6, 0.8, 1)
        for _ in range(15)
    ]
    grids_df = make_df(
        spark,
        [(i, grid.shape[1], grid.ravel().tolist()) for i, grid in enumerate(grids)],
        "id int, width int, is_free array<boolean>",
    )
    crossings = list(map(expected_crossing, grids))
    mean_length = sum(path_length for _, path_length in crossings) / len(grids)
    assert_rows_equal(
        compute_grid_path_lengths(grids_df),
        [(i, *crossing, mean_length) for i, crossing in enumerate(crossings)],
    )


def distance_matrix(coords):
    lat, lon = np.radians(coords).T
    haversine = (
        np.sin((lat[:, None] - lat) / 2) ** 2
        + np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine))


def spanning_tree_length(matrix):
    min_distances, total = dict(enumerate(matrix[0])), 0
    while min_distances:
        nearest = min(min_distances, key=min_distances.get)
        total += min_distances.pop(nearest)
        min_distances = {
            vertex: min(distance, matrix[nearest, vertex])
            for vertex, distance in min_distances.items()
        }
    return total


def make_stops_df(spark, groups):
    rows = [
        (name, 10_000 * group_index + i, *point, i)
        for group_index, (name, coords) in enumerate(groups.items())
        for i, point in enumerate(coords.tolist())
    ]
    return make_df(
        spark,
        rows,
        "name string, stop_id bigint, latitude double, longitude double, visited_at int",
    )


def test_tour_length_is_at_most_twice_mst_length(spark):
    rng = np.random.default_rng(2)
    groups = {
        "one": np.array([[1.0, 2.0]]),
        "two": np.array([[1.0, 179.9], [1.0, -179.9]]),
        "line": np.column_stack([rng.permutation(450) / 100, np.zeros(450)]),
        "crowded": rng.integers(0, 3, (60, 2)).astype(float),
        "globe": rng.uniform([-89, -180], [89, 180], (500, 2)),
    }
    tours = collect_rows(
        find_short_tours(make_stops_df(spark, groups), ["name"], tile_size=150)
    )
    assert len(tours) == len(groups)
    for name, stop_count, route, length in tours:
        matrix = distance_matrix(groups[name])
        order = np.array(route) % 10_000
        assert (
            order[0] == 0
            and sorted(order) == list(range(stop_count))
            and stop_count == len(matrix)
        )
        assert length == pytest.approx(matrix[order, np.roll(order, 1)].sum())
        assert length <= 2 * spanning_tree_length(matrix) + 1e-6


def test_tiling_large_group_does_not_change_tour(spark):
    rng = np.random.default_rng(3)
    stops_df = make_stops_df(
        spark,
        {
            "towns": rng.uniform(40, 60, (6, 2)).repeat(500, axis=0)
            + rng.normal(0, 1, (3000, 2))
        },
    )
    assert_rows_equal(
        find_short_tours(stops_df, ["name"], tile_size=400),
        collect_rows(find_short_tours(stops_df, ["name"], tile_size=3000)),
    )


def test_small_groups_produce_same_tours_without_iterative_joins(spark, monkeypatch):
    rng = np.random.default_rng(4)
    sizes = {"a": 12, "b": 12, "c": 25, None: 12}
    stops_df = make_stops_df(
        spark, {name: rng.uniform(40, 41, (size, 2)) for name, size in sizes.items()}
    )
    join_based_tours = collect_rows(find_short_tours(stops_df, ["name"], tile_size=11))
    monkeypatch.delattr("millrace.graphs.routing.minimum_spanning_forest")
    assert_rows_equal(find_short_tours(stops_df, ["name"]), join_based_tours)
