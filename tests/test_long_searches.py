"""Vectorized tile searches return the same labels as node-by-node searches, on synthetic road networks."""

import math

import numpy as np
import pyarrow as pa
import pytest

from coilyard.kernels import graphs
from coilyard.operators import paths
from coilyard.operators.graph import TiledGraph
from tests.support import collect_sorted_tuples


def lattice(side: int, lengths: list[float] | None = None) -> pa.Table:
    rng = np.random.default_rng(0)
    nodes = np.arange(side * side).reshape(side, side)
    a = np.append(nodes[:, :-1], nodes[:-1])
    b = np.append(nodes[:, 1:], nodes[1:])
    length = rng.choice(lengths, len(a)) if lengths else rng.uniform(60, 200, len(a))
    return pa.table({"a": a, "b": b, "length": length, "edge_id": np.arange(len(a))})


def make_search_table(
    targets: dict[int, list[int]], limit: dict | None = None
) -> pa.Table:
    cost_fields = {"hops": pa.int32(), "distance": pa.float64()}
    seed_type = pa.struct(
        cost_fields | {"path": pa.list_(pa.int64()), "node": pa.int64()}
    )
    rows = [
        {"source": source, "tile": 0, "targets": nodes, "n_targets": len(nodes)}
        for source, nodes in targets.items()
    ]
    table = pa.Table.from_pylist(rows).append_column(
        "limit", pa.array([limit] * len(rows), pa.struct(cost_fields))
    )
    return table.append_column(
        "seeds",
        pa.array([[(0, 0.0, [], source)] for source in targets], pa.list_(seed_type)),
    )


@pytest.mark.parametrize("hop_cost", [0, 1])
def test_distant_targets_use_vectorized_search(monkeypatch, hop_cost):
    tile = lattice(120)
    searches = make_search_table({0: [14399, 5], 7000: [119], 50: [50, 51]})
    expected = sorted(
        paths._compute_labels(
            searches, tile, paths._SearchConfig(hop_cost, True), math.inf
        )
    )
    settled, original_sweep = [], graphs.sweep
    monkeypatch.setattr(
        graphs,
        "sweep",
        lambda *args: (settled.append(item) or item for item in original_sweep(*args)),
    )
    assert (
        sorted(
            paths._compute_labels(
                searches,
                tile,
                paths._SearchConfig(hop_cost, True),
                paths.LONG_SEARCH_NODES,
            )
        )
        == expected
    )
    assert len(expected) == 5 and len(settled) < 120 * 120 / 2


@pytest.mark.parametrize("limit", [None, {"hops": 0, "distance": 3.0}])
def test_vectorized_search_respects_limit_and_returns_valid_paths_on_ties(limit):
    tile = lattice(15, [0.0, 1.0, 1.0, 2.0])
    searches = make_search_table(
        {source: list(range(225)) for source in (0, 100)}, limit
    )
    actual, expected = (
        sorted(
            paths._compute_labels(
                searches, tile, paths._SearchConfig(0, True), max_nodes
            )
        )
        for max_nodes in (0, math.inf)
    )
    assert [label[:4] for label in actual] == [label[:4] for label in expected]
    edges = tile.to_pylist()
    for current_node, target, _, distance, path, *_ in actual:
        for edge in map(edges.__getitem__, path):
            current_node = {edge["a"]: edge["b"], edge["b"]: edge["a"]}[current_node]
        assert (current_node, sum(edges[edge_id]["length"] for edge_id in path)) == (
            target,
            distance,
        )


def test_vectorized_search_propagates_paths_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(paths, "LONG_SEARCH_NODES", 5)
    tile = lattice(20)
    targets = {0: [399, 7], 390: [19], 200: [201]}
    graph = TiledGraph(spark.createDataFrame(tile).selectExpr("a DIV 140 AS tile", "*"))
    pairs_df = spark.createDataFrame(
        [(source, node) for source in targets for node in targets[source]],
        "source long, node long",
    )
    expected = sorted(
        label[:5]
        for label in paths._compute_labels(
            make_search_table(targets), tile, paths._SearchConfig(0, True), math.inf
        )
    )
    assert (
        collect_sorted_tuples(paths.shortest_paths(graph, pairs_df, with_edges=True))
        == expected
    )


def distance_labels(
    searches: pa.Table, tile: pa.Table, budget: float = math.inf
) -> list[tuple]:
    label_table = pa.table(
        paths._compute_distance_labels(searches, tile, budget), names=list("abcdefg")
    )
    return list(zip(*label_table.to_pydict().values()))


@pytest.mark.parametrize("lengths", [None, [0.0, 1.0, 1.0, 2.0], [0.0]])
@pytest.mark.parametrize(
    "limit", [None, {"hops": 0, "distance": 3.0}, {"hops": 0, "distance": 900.0}]
)
def test_batched_search_distances_match_individual_searches(
    monkeypatch, lengths, limit
):
    monkeypatch.setattr(paths, "WAVE_DISTANCES", 7 * 225)
    tile = lattice(15, lengths)
    searches = make_search_table(
        {source: [*{source, source // 2, source * 7 % 225}] for source in range(225)},
        limit,
    )
    expected = paths._compute_labels(
        searches, tile, paths._SearchConfig(0, False), math.inf
    )
    assert sorted(distance_labels(searches, tile)) == sorted(expected)


def test_paused_search_reports_all_boundary_nodes_up_to_pause_distance():
    tile = pa.concat_tables(
        [lattice(15), pa.table({"gate": range(0, 225, 2)})], promote_options="default"
    )
    searches = make_search_table({0: [2]}).set_column(3, "n_targets", pa.array([2]))
    *labels, pause_marker = distance_labels(searches, tile, budget=40)
    all_labels = sorted(
        paths._compute_labels(searches, tile, paths._SearchConfig(0, False), math.inf)
    )
    assert pause_marker[1] is None and 10 < len(labels) < len(all_labels)
    assert sorted(labels) == [
        label for label in all_labels if label[3] <= pause_marker[3]
    ]


def test_cross_tile_distances_never_use_node_by_node_search(spark, monkeypatch):
    tile = lattice(20)
    targets = {0: [399, 7], 390: [19], 200: [201]}
    expected = sorted(
        label[:5]
        for label in paths._compute_labels(
            make_search_table(targets), tile, paths._SearchConfig(0, False), math.inf
        )
    )
    monkeypatch.delattr(graphs, "sweep")
    monkeypatch.setattr(paths, "FIRST_BUDGET", 30)
    graph = TiledGraph(spark.createDataFrame(tile).selectExpr("a DIV 140 AS tile", "*"))
    pairs_df = spark.createDataFrame(
        [(source, node) for source in targets for node in targets[source]],
        "source long, node long",
    )
    assert collect_sorted_tuples(paths.shortest_paths(graph, pairs_df)) == expected
