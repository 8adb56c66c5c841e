"""Test minimum spanning trees and tour lower bounds against Prim's algorithm on the full distance matrix."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from coilyard.functions.records import create_local_df
from coilyard.kernels.tours import shortest_tour, visit_bound
from coilyard.operators import certificates, spanning, spatial
from coilyard.plans import provinces
from tests.brute_force import shortest_tour_length
from tests.support import collect_sorted_tuples, write_tables


def pairwise_distances(points) -> np.ndarray:
    return np.linalg.norm(np.array(points)[:, None] - points, axis=2)


def tree_length(distances: np.ndarray) -> float:
    distance_to_tree, total = dict(enumerate(distances[0])), 0.0
    while distance_to_tree:
        total += distance_to_tree.pop(
            nearest := min(distance_to_tree, key=distance_to_tree.get)
        )
        distance_to_tree = {
            node: min(length, distances[nearest, node])
            for node, length in distance_to_tree.items()
        }
    return total


def one_tree(distances: np.ndarray) -> float:
    return (
        tree_length(distances[1:, 1:]) + np.resize(np.sort(distances[0, 1:]), 2).sum()
    )


def test_mst_lengths_match_prim_with_deep_index_and_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(spatial, "FAN_OUT", 6)
    rng = np.random.default_rng(4)
    angles = np.linspace(0, 2 * np.pi, 90, endpoint=False)
    layouts = {
        "circle": np.column_stack([np.cos(angles), np.sin(angles)]) * 500,
        "clusters": rng.normal(0, 9, (150, 2)) + rng.integers(0, 3, (150, 2)) * 1e4,
        "diagonal": np.repeat(rng.permutation(60) ** 2, 2).reshape(-1, 2) * 0.1,
        "lattice": np.indices((9, 8)).reshape(2, -1).T * 10.0,
        "three": rng.normal(0, 1, (3, 2)),
        "two": rng.normal(0, 1, (2, 2)),
    }
    rows = [
        (name, node, node == 0, *xy)
        for name, layout in layouts.items()
        for node, xy in enumerate(layout.tolist())
    ]
    points_df = create_local_df(
        spark, rows, "name string, node long, is_start boolean, x double, y double"
    )
    matrices = {name: pairwise_distances(layout) for name, layout in layouts.items()}
    expected = [
        (name, approx(tree_length(matrix)), approx(one_tree(matrix)))
        for name, matrix in matrices.items()
    ]
    assert (
        collect_sorted_tuples(
            spanning.compute_mst_lengths(points_df, "name", task_edges=60)
        )
        == expected
    )


def test_every_tour_is_stored_with_valid_lower_bound(spark, tmp_path):
    rng = np.random.default_rng(2)
    areas = [rng.uniform(0, 99, (size, 2)).tolist() for size in (1, 2, 8, 13, 70)]
    areas += [[[0.0, 0.0], [-0.0, 0.0]] * 9, areas[3] * 2, [*areas[4][:30], [1e6, 1e6]]]
    ids = iter(range(-20, 10**4, 3))
    points = [
        {"point_id": next(ids), "area_id": i, "x": x, "y": y}
        for i, area in enumerate(areas)
        for x, y in area
    ]
    capitals = '{"b": {"lat": "3", "long": 4}, "a": {"lat": 0, "long": 0}, "z": {"lat": 9, "long": 9}, "c": 5}'
    maps = [
        {"map_id": 1, "capitals": capitals, "left_out": ["z"]},
        {"map_id": 2, "capitals": "{", "left_out": []},
    ]
    invalid_point = {"point_id": -99, "area_id": 2, "x": math.nan, "y": 0.0}
    data_dir = write_tables(
        tmp_path, delivery_points=[*points, invalid_point], province_maps=maps
    )
    tours = (
        provinces.certified_tours(spark, data_dir, tmp_path / "out")
        .toPandas()
        .sort_values("position")
    )

    map_rows = tours.query("kind == 'map'").values.tolist()
    assert map_rows == [
        ["map", 1, code, position, 2, 10, 5, 10, 0, True]
        for position, code in enumerate("ab", 1)
    ]
    assert len(pd.read_parquet(tmp_path / "out" / "skipped")) == 3
    for area_id, stops in pd.DataFrame(points).set_index("point_id").groupby("area_id"):
        tour = tours.query(f"kind == 'area' and tour_id == {area_id}")
        distances = pairwise_distances(areas[area_id])
        order = stops.index.get_indexer(tour.stop.astype(int))
        metrics = tour.iloc[0]
        assert (
            order[0] == 0
            and sorted(order + 1) == list(tour.position)
            and metrics.n_stops == len(stops)
        )
        assert metrics.tour_length == approx(distances[order, np.roll(order, 1)].sum())
        assert metrics.tree_length == approx(
            tree_length(distances)
        ) and metrics.is_optimal == (metrics.gap <= 1e-9)
        assert (
            metrics.lower_bound * (1 + metrics.gap) == approx(metrics.tour_length)
            and 0 <= metrics.gap <= 0.1
        )
        if len(stops) > 12:
            assert metrics.lower_bound >= one_tree(distances) * (1 - 1e-12)
        else:
            assert metrics.is_optimal and metrics.lower_bound == approx(
                shortest_tour_length(distances)
            )


def test_tour_exceeding_task_limit_uses_one_tree_bound(spark, monkeypatch):
    monkeypatch.setattr(certificates.tours, "SECTION_PLACES", 60)
    stops_df = spark.range(100).selectExpr(
        "1 AS ring", "id", "cos(id * pi() * 0.74) AS x", "sin(id * pi() * 0.74) AS y"
    )
    visits = certificates.certify_tours(stops_df, "ring", "id").toPandas()
    side_length = 2 * math.sin(math.pi / 100)
    metrics = visits.iloc[0]
    assert sorted(visits.position) == list(range(1, 101)) and metrics.gap <= 0.1
    assert (metrics.tree_length, metrics.lower_bound) == approx(
        (99 * side_length, 100 * side_length)
    )


def test_sum_of_quadrant_bounds_never_exceeds_optimal_tour_length():
    rng, bound_ratios = np.random.default_rng(7), []
    for _ in range(60):
        points = rng.normal(0, 1, (rng.integers(4, 12), 2)) * rng.uniform(0.1, 3, 2)
        points[:2] = np.abs(points[:2]) * [[1], [-1]]
        distances, quadrants = pairwise_distances(points), (points > 0) @ [1, 2]
        cells = (points[quadrants == quadrant] for quadrant in np.unique(quadrants))
        bound = sum(
            visit_bound(pairwise_distances(cell), np.abs(cell).min(axis=1))
            for cell in cells
        )
        tour = shortest_tour(distances)
        bound_ratios.append(bound / distances[tour, np.roll(tour, 1)].sum())
    assert max(bound_ratios) <= 1 + 1e-12 and np.mean(bound_ratios) > 0.4


def test_cell_lower_bounds_are_valid_and_tighter_than_one_tree(spark, monkeypatch):
    monkeypatch.setattr(certificates.tours, "SECTION_PLACES", 300)
    layouts = {
        "lattice": np.indices((40, 34)).reshape(2, -1).T * 10.0,
        "line": np.arange(700)[:, None] * [0.0, 2.0],
        "scattered": np.random.default_rng(3).uniform(0, 1000, (1200, 2)),
        "short": np.eye(2),
    }
    rows = [
        (name, len(layout), *xy)
        for name, layout in layouts.items()
        for xy in layout.tolist()
    ]
    points_df = create_local_df(
        spark, rows, "name string, n_places long, x double, y double"
    )
    bounds = dict(certificates.compute_cell_lower_bounds(points_df, "name").collect())
    # The optimal lattice tour has one edge of length 10 per point; the optimal line tour traverses the line twice.
    assert set(bounds) == {"lattice", "line", "scattered"}
    assert (
        0.9 * 13_600 <= bounds["lattice"] <= 13_600 * (1 + 1e-12)
        and 0 <= bounds["line"] <= 2 * 1398
    )

    def split_at_median(points: np.ndarray, axis: int) -> list[tuple]:
        sorted_points = points[points[:, axis].argsort()]
        return [
            (half, np.median(points[:, axis])) for half in np.split(sorted_points, 2)
        ]

    cells = [
        (cell, (x, y))
        for strip, x in split_at_median(layouts["scattered"], 0)
        for cell, y in split_at_median(strip, 1)
    ]
    expected = sum(
        visit_bound(pairwise_distances(cell), np.abs(cell - corner).min(axis=1))
        for cell, corner in cells
    )
    assert bounds["scattered"] == approx(expected, rel=2e-3)
    assert bounds["scattered"] > 1.02 * one_tree(
        pairwise_distances(layouts["scattered"])
    )


def test_validate_visits_rejects_duplicate_stops(spark):
    stops_df = create_local_df(spark, [(1, "a"), (1, "b")], "tour int, stop string")
    visits_df = create_local_df(
        spark,
        [(1, "a", 1, 2), (1, "a", 2, 2)],
        "tour int, stop string, position int, n_stops int",
    )
    with pytest.raises(ArithmeticError):
        certificates.validate_visits(visits_df, stops_df, "tour", "stop")
