"""Compare road graphs, tours and maps with brute-force references, for both single-tile and multi-tile areas."""

import json
import math
import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from coilyard.operators import geocoding, partitioning, paths, spatial, tours
from coilyard.operators.graph import TILE_EDGES, TiledGraph
from coilyard.operators.paths import compute_group_distances, shortest_paths
from coilyard.plans import deliveries, deliveries_sql, provinces, roads, roads_sql
from coilyard.workspace import get_workspace_root
from tests import brute_force
from tests.odd_tables import EDGE_CASE_AREA_ID
from tests.support import (
    assert_same_rows,
    group_rows_by_key,
    read_rows,
    collect_sorted_tuples,
    run_sql,
    write_tables,
)

SMALL_TILES = 200
both_tilings = pytest.mark.parametrize("tile_edges", [TILE_EDGES, SMALL_TILES])


class ReferenceRoadNetwork:
    """Reference road graph, snapped delivery points and all-pairs distances, computed without Spark."""

    def __init__(self, data_dir: str):
        rows = run_sql(data_dir, roads_sql.ROAD_GRAPH_EDGES).to_pylist()
        self.edges = {
            row["segment_id"]: (
                *((row["area_id"], row[f"x_{end}"], row[f"y_{end}"]) for end in "ab"),
                row["longueur"],
            )
            for row in rows
        }
        self.distances = {}
        for area_id in {row["area_id"] for row in rows}:
            self.distances |= brute_force.all_pairs_distances(
                [edge for edge in self.edges.values() if edge[0][0] == area_id]
            )
        points = {
            row["point_id"]: row for row in read_rows(data_dir, "delivery_points")
        }
        self.nodes = {
            row["point_id"]: (
                points[row["point_id"]]["area_id"],
                row["node_x"],
                row["node_y"],
            )
            for row in run_sql(
                data_dir, deliveries_sql.SNAP_DELIVERY_POINTS
            ).to_pylist()
        }
        self.routes = defaultdict(list)
        self.departs = {
            point_id
            for point_id, point in points.items()
            if point["stop_type"] == "depart"
        }
        for point_id in sorted(points):
            self.routes[points[point_id]["route_id"]].append(point_id)

    def between(self, a: int, b: int) -> float | None:
        return self.distances.get((self.nodes[a], self.nodes[b]))


@pytest.fixture(scope="module")
def atlas(plant) -> ReferenceRoadNetwork:
    return ReferenceRoadNetwork(plant)


def assert_good_tour(rows: list, distances: np.ndarray) -> None:
    """Assert that the tour is consistent and optimal or near-optimal. ``distances`` must be ordered by tour position."""
    n_stops = len(rows)
    legs = np.diagonal(np.roll(distances, -1, axis=1))
    assert [(row.position, row.n_stops) for row in rows] == [
        (i + 1, n_stops) for i in range(n_stops)
    ]
    assert [row.leg for row in rows] == approx(legs) and all(
        row.tour_length == approx(legs.sum()) for row in rows
    )
    if n_stops <= 9:
        assert legs.sum() == approx(brute_force.shortest_tour_length(distances))
    else:
        distinct_stops = np.unique((distances == 0).argmax(axis=1))
        assert legs.sum() <= 1.1 * brute_force.tour_lower_bound(
            distances[np.ix_(distinct_stops, distinct_stops)], legs.sum()
        )


@both_tilings
def test_road_distances_match_reference(spark, plant, atlas, tmp_path, tile_edges):
    expected = [
        (route, a, b, atlas.between(a, b))
        for route, stops in atlas.routes.items()
        for a, b in combinations(stops, 2)
    ]
    matrix_df = deliveries.road_distance_matrix(spark, plant, tmp_path, tile_edges)
    assert_same_rows(matrix_df, pd.DataFrame(expected, columns=matrix_df.columns))
    valid_ids, quarantined_ids = (
        set(pd.read_parquet(tmp_path / name).segment_id)
        for name in ("edges", "quarantine")
    )
    assert valid_ids == set(atlas.edges) and valid_ids ^ quarantined_ids == {
        row["segment_id"] for row in read_rows(plant, "road_segments")
    }


@both_tilings
def test_shortest_paths_are_contiguous_and_match_reference_distances(
    spark, plant, atlas, tile_edges
):
    actual = {
        row.point_id: row
        for row in deliveries.route_shortest_paths(spark, plant, tile_edges).collect()
    }
    starts = {
        route: min(atlas.departs.intersection(stops), default=None)
        for route, stops in atlas.routes.items()
    }
    assert set(actual) == {
        stop
        for route, stops in atlas.routes.items()
        for stop in stops
        if starts[route] not in (None, stop)
    }
    for point_id, row in actual.items():
        assert row.distance == approx(atlas.between(starts[row.route_id], point_id))
        assert (row.segments is None) == (row.distance is None)
        if row.distance is not None:
            current_node = atlas.nodes[starts[row.route_id]]
            for a, b, _ in map(atlas.edges.get, row.segments):
                current_node = {a: b, b: a}[current_node]
            assert current_node == atlas.nodes[point_id] and sum(
                atlas.edges[segment_id][2] for segment_id in row.segments
            ) == approx(row.distance)


def test_road_tours_visit_all_reachable_stops(spark, plant, atlas, tmp_path):
    tours_by_route = group_rows_by_key(
        deliveries.delivery_road_tours(spark, plant, tmp_path), "route_id"
    )
    excluded_stops = set(pd.read_parquet(tmp_path / "left_off").point_id)
    for route, stops in atlas.routes.items():
        snapped_stops = [
            stop for stop in stops if atlas.between(stop, stop) is not None
        ]
        start = min(
            snapped_stops,
            key=lambda stop: (stop not in atlas.departs, stop),
            default=None,
        )
        rows = sorted(tours_by_route.get(route, []), key=lambda row: row.position)
        order = [row.point_id for row in rows]
        assert (
            sorted(order)
            == [
                stop for stop in snapped_stops if atlas.between(start, stop) is not None
            ]
            == sorted(set(stops) - excluded_stops)
        )
        if rows:
            assert order[0] == start
            assert_good_tour(
                rows, np.array([[atlas.between(a, b) for b in order] for a in order])
            )


@both_tilings
def test_junction_colouring_is_greedy_and_deterministic(
    spark, plant, atlas, tile_edges
):
    neighbours = defaultdict(set)
    for a, b, _ in atlas.edges.values():
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    rows = collect_sorted_tuples(roads.junction_colouring(spark, plant, tile_edges))
    colours = {row[:3]: row[4] for row in rows}
    assert [row[:3] for row in rows] == sorted(
        neighbours
    ) and rows == collect_sorted_tuples(
        roads.junction_colouring(spark, plant, tile_edges)
    )
    for *node, n_neighbours, colour, over_limit in rows:
        neighbour_colours = [
            colours[neighbour] for neighbour in neighbours[tuple(node)]
        ]
        assert (n_neighbours, over_limit) == (
            len(neighbour_colours),
            colour > 4,
        ) and colour == min(set(range(1, 99)) - set(neighbour_colours))


@pytest.mark.parametrize(
    "job, tile_edges, statement",
    [
        (roads.road_components, 15, roads_sql.ROAD_COMPONENTS),
        (
            deliveries.route_fewest_segments,
            SMALL_TILES,
            deliveries_sql.ROUTE_FEWEST_SEGMENTS,
        ),
        (deliveries.subtour_check, 6, deliveries_sql.SUBTOUR_CHECK),
    ],
    ids=["components", "fewest_segments", "subtours"],
)
def test_small_tiles_preserve_results(spark, plant, job, tile_edges, statement):
    assert_same_rows(
        job(spark, plant, tile_edges=tile_edges), run_sql(plant, statement)
    )


@pytest.mark.parametrize(
    "name", ["snap_delivery_points", "stop_pair_distances", "geocode_addresses"]
)
def test_large_group_strategies_preserve_results(spark, plant, monkeypatch, name):
    for limit_name, value in {
        "MAX_BROADCAST_BYTES": 0,
        "JOIN_BLOCK_ROWS": 40,
        "MAX_WINDOW_ROWS": 0,
        "PAIR_BLOCK_ROWS": 5,
    }.items():
        monkeypatch.setattr(partitioning, limit_name, value)
    monkeypatch.setattr(spatial, "FAN_OUT", 5)
    monkeypatch.setattr(geocoding, "STREETS_PER_PAGE", 3)
    assert_same_rows(
        getattr(deliveries, name)(spark, plant),
        run_sql(plant, getattr(deliveries_sql, name.upper())),
    )


def test_long_chain_across_tiles_is_one_connected_component(spark):
    edges_df = spark.range(2000).selectExpr(
        "id % 97 AS tile", "id * 7919 % 2003 AS a", "(id + 1) * 7919 % 2003 AS b"
    )
    assert collect_sorted_tuples(
        TiledGraph(edges_df).components.groupBy("component").count()
    ) == [(0, 2001)]


def test_shortest_paths_raises_if_not_converged(spark):
    graph = TiledGraph(
        spark.range(6).selectExpr(
            "id AS tile", "id AS a", "id + 1 AS b", "1D AS length", "id AS edge_id"
        )
    )
    with pytest.raises(RuntimeError, match="still improving"):
        shortest_paths(graph, spark.sql("SELECT 0L AS source, 6L AS node"), max_steps=2)


def test_path_along_tile_boundary_does_not_need_one_iteration_per_crossing(spark):
    # The shortest path alternates between two tiles at every node. Each tile also has its own longer parallel road.
    short_edges_df = spark.range(30).selectExpr(
        "id % 2 AS tile", "id AS a", "id + 1 AS b", "1D AS length", "id AS edge_id"
    )
    long_edges_df = spark.range(60).selectExpr(
        "id % 2", "id DIV 2", "id DIV 2 + 1", "9D", "id + 100"
    )
    pair_df = spark.sql("SELECT 0L AS source, 30L AS node")
    paths_df = shortest_paths(
        TiledGraph(short_edges_df.union(long_edges_df)),
        pair_df,
        with_edges=True,
        max_steps=3,
    )
    assert collect_sorted_tuples(paths_df.select("distance", "path")) == [
        (30.0, list(range(30)))
    ]


def test_single_search_from_hub_returns_all_inbound_paths_in_traversal_order(
    spark, monkeypatch
):
    search_requests = []
    original_search = paths._search
    monkeypatch.setattr(
        paths,
        "_search",
        lambda *args: search_requests.append(args[1]) or original_search(*args),
    )
    graph = TiledGraph(
        spark.range(20).selectExpr(
            "id DIV 10 AS tile", "id a", "id + 1 b", "2D length", "id edge_id"
        )
    )
    pairs = [(3, 1), (20, 0), *((source, 20) for source in range(21))]
    paths_df = shortest_paths(
        graph, spark.createDataFrame(pairs, "source long, node long"), True, True
    )
    expected_paths = {
        (a, b): list(range(a, b) or range(a - 1, b - 1, -1)) for a, b in pairs
    }
    assert collect_sorted_tuples(paths_df) == sorted(
        (*pair, len(path), 2.0 * len(path), path)
        for pair, path in expected_paths.items()
    )
    assert collect_sorted_tuples(search_requests[0].select("source").distinct()) == [
        (3,),
        (20,),
    ]


def test_remote_node_is_used_as_source_instead_of_target(spark, monkeypatch):
    search_requests = []
    original_search = paths._search
    monkeypatch.setattr(
        paths,
        "_search",
        lambda *args: search_requests.append(args[1]) or original_search(*args),
    )
    graph = TiledGraph(
        spark.range(20).selectExpr(
            "id DIV 10 AS tile", "id a", "id + 1 b", "2D length", "id edge_id"
        )
    )
    members = [
        ("far", 0, 1.0),
        ("far", 1, 2.0),
        ("far", 20, 9.0),
        ("near", 0, 2.0),
        ("near", 1, 1.0),
    ]
    members = spark.createDataFrame(
        members, "name string, node long, remoteness double"
    )
    actual = collect_sorted_tuples(compute_group_distances(graph, members, ["name"]))
    assert actual == [
        (a, b, 2.0 * (b - a)) for a in (0, 1, 20) for b in (0, 1, 20) if a <= b
    ]
    assert collect_sorted_tuples(
        search_requests[0].where("node = 20").select("source")
    ) == [(20,)]


def test_chunked_group_distances_are_deduplicated_and_leave_only_result_tables(
    spark, monkeypatch
):
    monkeypatch.setattr("coilyard.operators.paths.NODES_PER_LIST", 3)
    # Two disconnected chains: nodes 0 to 20 and 21 to 30. The first spans two tiles.
    edge_ids_df = spark.range(30).where("id != 20")
    graph = TiledGraph(
        edge_ids_df.selectExpr(
            "id DIV 10 AS tile", "id a", "id + 1 b", "2D length", "id edge_id"
        )
    )
    groups = {
        "long": [*range(0, 31, 3), 3, 3],
        "same": [0, 3, 19],
        "adrift": [None, 99, 7],
    }
    members_df = spark.createDataFrame(
        [(name, node) for name in groups for node in groups[name]],
        "name string, node long",
    )
    pairs = {
        (a, b)
        for nodes in groups.values()
        for a in range(31)
        for b in range(a, 31)
        if {a, b} <= set(nodes)
    }
    assert graph.components.count() == 31
    tables_before = set(os.listdir(get_workspace_root(spark)))
    actual = collect_sorted_tuples(compute_group_distances(graph, members_df, ["name"]))
    assert actual == sorted(
        (a, b, 2.0 * (b - a)) for a, b in pairs if (a > 20) == (b > 20)
    )
    # Each of the two iterations retains only the table holding its partial result.
    assert len(set(os.listdir(get_workspace_root(spark))) - tables_before) == 2


def test_road_geometries_are_assigned_validation_status(spark, plant, tmp_path):
    geometries_df = roads.read_road_geometries(spark, plant, tmp_path).where(
        f"area_id = {EDGE_CASE_AREA_ID}"
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            geometries_df.select("segment_id", "status").distinct()
        )
    ]
    remaining_errors = [
        "not_a_line",
        "bad_coordinates",
        "unreadable",
        "unreadable",
        "not_a_line",
        "unreadable",
    ]
    assert (
        statuses == ["ok"] * 5 + ["bad_coordinates"] * 6 + remaining_errors + ["ok"] * 6
    )
    assert "[1]" in set(pd.read_parquet(tmp_path / "quarantine").geojson)


def test_strict_mode_rejects_non_line_geometries(spark, plant):
    with pytest.raises(Exception, match="is not a line"):
        roads.read_road_geometries(spark, plant, strict=True)


def test_capital_tours_visit_all_eligible_capitals(spark, plant):
    def parse_coordinates(entry) -> tuple | None:
        try:
            position = tuple(float(str(entry[name])) for name in ("lat", "long"))
        except (KeyError, TypeError, ValueError):
            return None
        return position if all(map(math.isfinite, position)) else None

    tours_by_map = group_rows_by_key(provinces.capital_tours(spark, plant), "map_id")
    for province_map in read_rows(plant, "province_maps"):
        try:
            entries = dict(json.loads(province_map["capitals"]))
        except (TypeError, ValueError):
            entries = {}
        stops = sorted(
            code
            for code, entry in entries.items()
            if code not in province_map["left_out"] and parse_coordinates(entry)
        )
        rows = sorted(
            tours_by_map.get(province_map["map_id"], []), key=lambda row: row.position
        )
        assert sorted(row.province for row in rows) == stops
        if stops:
            assert rows[0].province == stops[0] and all(
                row.capital == entries[row.province].get("capital") for row in rows
            )
            coords = np.array(
                [parse_coordinates(entries[row.province]) for row in rows]
            )
            assert_good_tour(rows, np.linalg.norm(coords[:, None] - coords, axis=2))


@pytest.mark.parametrize("size", [7, 8, 21, 900])
def test_long_tour_is_solved_in_sections(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(tours, "SECTION_PLACES", 400 if size == 900 else 7)
    # The tour length of a 30 by 30 unit lattice has a lower bound of 900.
    coords = np.random.default_rng(0).permutation(
        np.indices((30, 30)).reshape(2, -1).T
    )[:size]
    capitals = {
        f"{i:03}": {"lat": x / 100, "long": y / 100}
        for i, (x, y) in enumerate(coords.tolist())
    }
    data_dir = write_tables(
        tmp_path,
        province_maps=[{"map_id": 1, "capitals": json.dumps(capitals), "left_out": []}],
    )
    tour = provinces.capital_tours(spark, data_dir).toPandas().sort_values("position")
    tour_coords = coords[tour.province.astype(int)] / 100
    assert sorted(tour.province) == list(capitals) and tour.province.iloc[0] == "000"
    assert list(tour.position) == list(range(1, size + 1)) and set(tour.n_stops) == {
        size
    }
    np.testing.assert_allclose(
        tour.leg, np.linalg.norm(tour_coords - np.roll(tour_coords, -1, axis=0), axis=1)
    )
    assert (
        tour.tour_length.to_numpy() == approx(tour.leg.sum())
        and tour.leg.sum() <= 1.1 * 9
    )


def _make_ring_points(n_points: int) -> np.ndarray:
    angles = 2 * np.pi * np.arange(n_points) / n_points
    return 10 * np.c_[np.cos(angles), np.sin(angles)]


def test_large_capital_tours_are_within_ten_percent_of_optimal(spark, tmp_path):
    rng = np.random.default_rng(0)
    lattice, corners = (
        np.indices(shape).reshape(2, -1).T for shape in ((13, 13), (2, 4))
    )
    layouts = [
        rng.permutation(layout)
        for layout in (
            _make_ring_points(1500),
            _make_ring_points(2500),
            np.vstack(30 * corners[:, None] + lattice),
        )
    ]
    # Legs within the eight lattices have length >= 1; the eight or more legs between lattices have length >= 18.
    lower_bounds = [20 * math.pi, 20 * math.pi, 8 * (13 * 13 - 1) + 8 * 18]
    capitals = (
        json.dumps(
            {i: {"lat": x, "long": y} for i, (x, y) in enumerate(layout.tolist())}
        )
        for layout in layouts
    )
    maps = [
        {"map_id": map_id, "capitals": capitals_json, "left_out": []}
        for map_id, capitals_json in enumerate(capitals)
    ]
    data_dir = write_tables(tmp_path, province_maps=maps)
    tours_by_map = (
        provinces.capital_tours(spark, data_dir)
        .toPandas()
        .sort_values("position")
        .groupby("map_id")
        .province
    )
    for map_id, coords in enumerate(layouts):
        order = tours_by_map.get_group(map_id).astype(int)
        length = np.linalg.norm(
            coords[order] - np.roll(coords[order], 1, axis=0), axis=1
        ).sum()
        assert (
            sorted(order) == list(range(len(coords)))
            and length <= 1.1 * lower_bounds[map_id]
        )


def test_tour_traverses_long_ring_road_once(spark, tmp_path):
    ring = _make_ring_points(1500).tolist()
    lines = (
        json.dumps({"type": "LineString", "coordinates": [ring[i - 1], ring[i]]})
        for i in range(len(ring))
    )
    data_dir = write_tables(
        tmp_path,
        road_segments=[
            {"segment_id": i, "area_id": 1, "geojson": line, "longueur": 1.0}
            for i, line in enumerate(lines)
        ],
        delivery_points=[
            {
                "point_id": i,
                "route_id": 1,
                "area_id": 1,
                "x": x,
                "y": y,
                "stop_type": "c",
            }
            for i, (x, y) in enumerate(ring)
        ],
    )
    tour = (
        deliveries.delivery_road_tours(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    assert tour.point_id.iloc[0] == 0 and sorted(tour.point_id) == list(
        range(len(ring))
    )
    assert tour.leg.sum() == len(ring)


def test_geocoding_ignores_accents_case_and_whitespace_and_breaks_ties_by_lowest_id(
    spark, tmp_path
):
    # Synthetic addresses.
    street = {
        "street": "Rue de l'Église",
        "postcode": "01234",
        "town": "Großbourg",
        "lon": 1.0,
        "lat": 2.0,
    }
    gazetteer = [
        street | {"address_id": address_id, "house_no": house_no}
        for address_id, house_no in ((9, "12"), (4, "12"), (2, "14"))
    ]
    addresses = [
        " 12,  RUE de l e\u0301glise 01234 grossbourg",
        "13 rue de l'église 01234 Großbourg",
        "12 rue 99999",
        None,
    ]
    points = [
        {"point_id": i, "address": address} for i, address in enumerate(addresses)
    ]
    data_dir = write_tables(tmp_path, gazetteer=gazetteer, delivery_points=points)
    assert [
        row[:4]
        for row in collect_sorted_tuples(deliveries.geocode_addresses(spark, data_dir))
    ] == [
        *((0, 1, 4, 0), (0, 2, 9, 0), (0, 3, 2, 1)),
        *((1, 1, 2, 1), (1, 2, 4, 1), (1, 3, 9, 1)),
        *((2, 0, None, None), (3, 0, None, None)),
    ]


def test_map_four_colouring_is_valid_or_null_when_uncolourable(spark, plant):
    colourings_by_map = group_rows_by_key(
        provinces.map_four_colouring(spark, plant), "map_id"
    )
    outcomes = set()
    for province_map in read_rows(plant, "province_maps"):
        borders = {
            frozenset(border.values()) - {None} for border in province_map["borders"]
        }
        rows = {
            row.province: row
            for row in colourings_by_map.get(province_map["map_id"], [])
        }
        assert rows.keys() == frozenset().union(*borders)
        for province, row in rows.items():
            neighbour_colours = [
                rows[neighbour].colour
                for border in borders
                if province in border
                for neighbour in border - {province}
            ]
            assert row.n_neighbours == len(neighbour_colours)
            assert (
                row.colour in {1, 2, 3, 4} - set(neighbour_colours)
                if row.colourable
                else row.colour is None
            )
            outcomes.add(row.colourable)
    assert outcomes == {True, False}
