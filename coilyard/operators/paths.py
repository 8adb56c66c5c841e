"""Shortest paths between many node pairs in a graph partitioned into tiles.

One search per source covers all its targets. In each superstep, tasks run the searches within each tile; Spark then
propagates improved costs at boundary nodes (``gates``) to neighbouring tiles. A search terminates when no frontier node
is closer than its farthest target, so the work scales with the area searched rather than the size of the graph.

Each tile is extended with a halo of its neighbours' edges. Without it, a path along a tile boundary would need an extra
superstep, and another search of the whole tile, every time it crosses the boundary.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coilyard.kernels import graphs
from coilyard.kernels.waves import search_distances
from coilyard.operators.graph import TiledGraph
from coilyard.operators.partitioning import (
    join_lookup,
    broadcast_if_small,
    assign_hash_blocks,
    spread,
)
from coilyard.workspace import (
    checkpoint,
    release,
    map_concurrently,
    materialize,
    staged,
)

MAX_STEPS = 10_000

# A tile's searches are hash-partitioned into buckets (lanes), and the tile is replicated to each one. These set a lane's
# capacity in searches and targets. Tiles with few lanes fill them to only 10% to increase parallelism.
SEARCHES_PER_LANE = 2500
TARGETS_PER_LANE = 500_000

# A search has no cost limit until it reaches all its targets. Unless they are all in the current tile, it pauses after
# visiting FIRST_BUDGET nodes so neighbouring tiles can find one. The budget grows by BUDGET_GROWTH times per superstep.
FIRST_BUDGET, BUDGET_GROWTH = 400, 8

# Searches that visit more than LONG_SEARCH_NODES nodes restart in vectorised batches of up to FLOOD_COSTS cost entries.
LONG_SEARCH_NODES, FLOOD_COSTS = 3500, 2**20

# Distance-only searches are always vectorised, in batches of up to this many distance entries.
WAVE_DISTANCES = 2**23

# Halo edges copied from a neighbour per shared boundary node. The whole halo is capped at the tile's own edge count.
MARGIN_EDGES = 48

# A node is a hub if it is the target of more than this many sources.
HUB_SOURCES = 16

# A group's nodes are split into blocks of about this size. Each join key matches one pair of blocks.
NODES_PER_LIST = 500

_PAIR = ["source", "node"]
_EDGE = ["a", "b", "length", "edge_id"]
_LABEL = ["hops", "distance", "path"]
_BELOW_LIMIT = "limit IS NULL OR struct(hops, distance) < limit"


@dataclass(frozen=True)
class _SearchConfig:
    hop_cost: int
    with_edges: bool
    budget: float = math.inf


def shortest_paths(
    graph: TiledGraph,
    pairs: DataFrame,
    fewest_edges: bool = False,
    with_edges: bool = False,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return the shortest ``distance`` from ``source`` to ``node`` for each distinct pair, omitting disconnected pairs.

    Edges must have a ``length`` and an ``edge_id``. With ``fewest_edges``, minimise ``hops`` and break ties by length.
    With ``with_edges``, ``path`` lists the edge IDs. Raises an error if costs do not converge within ``max_steps``.
    """
    # Filter out disconnected pairs first, since their searches would traverse an entire component.
    with_source_tile = (
        pairs.select(*_PAIR)
        .distinct()
        .join(graph.components.toDF("source", "component", "home"), "source")
    )
    connected_pairs = with_source_tile.join(graph.components, ["node", "component"])
    search_fn = _search_from_hubs if graph.has_gates else _search
    return search_fn(
        graph, connected_pairs, _SearchConfig(int(fewest_edges), with_edges), max_steps
    )


def _search_from_hubs(
    graph: TiledGraph, wanted: DataFrame, sweep: _SearchConfig, max_steps: int
) -> DataFrame:
    """Run ``_search``, reversing pairs that target a hub so one search covers all its sources at any distance."""
    wanted = checkpoint(wanted)
    hubs = (
        wanted.groupBy("node")
        .agg((F.count("*") > HUB_SOURCES).alias("is_hub"))
        .where("is_hub")
    )
    column_swaps = {"source": "node", "node": "source", "home": "tile", "tile": "home"}
    swap_exprs = (
        f"IF(is_hub, {other}, {name}) AS {name}" for name, other in column_swaps.items()
    )
    oriented_pairs = join_lookup(wanted, hubs, ["node"], "left").selectExpr(
        "struct(source, node) AS asked", "is_hub", *swap_exprs
    )
    labels = oriented_pairs.join(
        _search(graph, oriented_pairs, sweep, max_steps).hint("merge"), _PAIR
    )
    return labels.selectExpr(
        "asked.*", "hops", "distance", "IF(is_hub, reverse(path), path) AS path"
    )


def compute_group_distances(
    graph: TiledGraph, members: DataFrame, by: Sequence[str], max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return the ``distance`` for every connected pair of nodes in the same group, with ``source <= node``.

    Searches are initialised from per-group node lists, which avoids storing, joining or shuffling a table of pairs.
    A node that belongs to several groups is searched from only once, and the output has one row per pair.

    ``members`` may have a ``remoteness`` column, which must be consistent for each node within a group. Each pair is then
    searched from its more remote endpoint, so an outlier needs one long search instead of one from every other member.
    """
    has_remoteness = "remoteness" in members.columns
    sort_key = F.struct(
        (-F.col("remoteness") if has_remoteness else F.lit(0)).alias("rank"), "node"
    ).alias("turn")
    with_blocks = assign_hash_blocks(
        members.select(*by, "node", sort_key).dropna(subset="node"),
        by,
        ["node"],
        NODES_PER_LIST,
    )
    with_components = with_blocks.distinct().join(graph.components, "node")
    group_keys = [*by, "component"]
    explode_blocks_expr = "explode(sequence(0, n_blocks - 1))"
    join_keys = [*group_keys, "row", "col"]
    source_exprs = ["node AS source", "turn AS first", "tile AS home"]
    sources = with_components.selectExpr(
        *group_keys, *source_exprs, "block AS row", f"{explode_blocks_expr} AS col"
    )
    node_lists = with_components.groupBy(*group_keys, "tile", "block", "n_blocks").agg(
        F.collect_list("turn").alias("nodes")
    )
    node_lists = node_lists.selectExpr(
        *group_keys, "tile", "nodes", f"{explode_blocks_expr} AS row", "block AS col"
    )
    joined = spread(sources, *join_keys).join(
        spread(node_lists, *join_keys).hint("merge"), join_keys
    )
    pairs = (
        joined.withColumn("turn", F.explode("nodes"))
        .where("first <= turn")
        .withColumn("node", F.col("turn.node"))
    )
    distances = _search(
        graph, pairs, _SearchConfig(hop_cost=0, with_edges=False), max_steps
    ).select(*_PAIR, "distance")
    if not has_remoteness:
        return distances
    return (
        distances.groupBy(F.least(*_PAIR), F.greatest(*_PAIR))
        .min("distance")
        .toDF(*distances.columns)
    )


def _search(
    graph: TiledGraph, wanted: DataFrame, sweep: _SearchConfig, max_steps: int
) -> DataFrame:
    """Return the final label (hops, distance, path) for each connected ``source`` and ``node`` pair in ``wanted``.

    ``home`` is the source's tile and ``tile`` is the node's. Each source's targets are collected per tile to bound the
    array size. Only the latest superstep's labels are kept on disk.
    """
    targets = checkpoint(
        wanted.groupBy("source", "home", "tile").agg(
            F.collect_set("node").alias("targets")
        )
    )
    sources = targets.groupBy("source", "home").agg(
        F.sum(F.size("targets")).alias("n_targets")
    )
    frontier = sources.selectExpr(
        "source",
        "home AS tile",
        "n_targets",
        "CAST(NULL AS struct<hops: int, distance: double>) AS limit",
        "source AS node",
        "0 AS hops",
        "0D AS distance",
        "CAST(array() AS array<bigint>) AS path",
    )
    if not graph.has_gates:
        return _expand_frontier(graph, targets, frontier, sweep).select(*_PAIR, *_LABEL)

    # Searches that start in a tile without boundary nodes cannot leave it, so they skip the superstep loop.
    connected_tiles = broadcast_if_small(
        checkpoint(graph.gates.select("tile").distinct())
    )
    isolated_dfs = (
        df.join(connected_tiles, "tile", "left_anti")
        for df in (graph.edges, targets, frontier)
    )
    isolated_labels = _expand_frontier(
        TiledGraph(next(isolated_dfs), tiles_touch=False), *isolated_dfs, sweep
    ).select(*_PAIR, *_LABEL)
    edges, targets, frontier = map_concurrently(
        wanted.sparkSession,
        lambda df: checkpoint(
            df.join(connected_tiles, "tile", "left_semi").hint("rebalance")
        ),
        (graph.edges, targets, frontier),
    )
    edges = checkpoint(
        _with_halo_edges(edges.select("tile", *_EDGE), graph.gates).hint("rebalance")
    )

    best_labels = None
    results = [isolated_labels]
    stale_dfs = []
    for step in range(max_steps):
        step_config = replace(
            sweep, budget=FIRST_BUDGET * BUDGET_GROWTH ** min(step, 12)
        )
        with staged(
            _expand_frontier(graph, targets, frontier, step_config, edges).hint(
                "rebalance"
            )
        ) as new_labels:
            best_labels = materialize(
                _merge_min_cost_labels(best_labels, new_labels.dropna(subset="node"))
            )
            frontier = materialize(
                _next_frontier(graph, frontier, new_labels, best_labels)
            )
        for stale_df in stale_dfs:
            release(stale_df)
        target_labels = best_labels.where("is_target").select(*_PAIR, *_LABEL)
        stale_dfs = [best_labels, frontier]
        if frontier.isEmpty():
            release(frontier)
            return reduce(DataFrame.union, results, target_labels)
        results.append(materialize(target_labels.join(frontier, "source", "left_anti")))
        best_labels = best_labels.join(frontier, "source", "left_semi")
    raise RuntimeError(f"shortest paths were still improving after {max_steps} steps")


def _with_halo_edges(edges: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    """Extend each tile's edges with copies of its neighbours' edges near their shared boundary nodes."""
    borders = boundary_nodes.toDF(
        *(f"own_{name}" for name in boundary_nodes.columns)
    ).join(boundary_nodes, F.expr("own_node = node"))
    borders = (
        borders.where("own_tile != tile")
        .groupBy("own_tile", "tile")
        .agg(F.collect_list("node").alias("nodes"))
    )
    edges_per_node = F.col("count") / F.sum(F.size("nodes")).over(
        Window.partitionBy("tile")
    )
    max_edges = F.floor(
        F.size("nodes") * F.least(edges_per_node, F.lit(MARGIN_EDGES))
    ).alias("most")
    borders = borders.join(edges.groupBy("tile").count(), "tile").select(
        "own_tile", "tile", "nodes", max_edges
    )
    borders = checkpoint(borders.toDF("giver", "taker", "nodes", "most"))

    def select_halo_edges(borders: pa.Table, tile: pa.Table) -> pa.Table:
        tile, halo_tables = tile.sort_by("edge_id"), []
        endpoints = [tile[name].to_numpy().tolist() for name in "ab"]
        for border in borders.to_pylist():
            edge_indices = graphs.find_nearby_edges(
                *endpoints, sorted(border["nodes"]), border["most"]
            )
            dest_tile_ids = pa.array(
                [border["taker"]] * len(edge_indices), tile["tile"].type
            )
            halo_tables.append(
                tile.take(pa.array(edge_indices, pa.int64())).set_column(
                    0, tile.field(0), dest_tile_ids
                )
            )
        return pa.concat_tables([tile[:0], *halo_tables])

    cogrouped = (
        spread(borders, "giver")
        .groupBy("giver")
        .cogroup(spread(edges, "tile").groupBy("tile"))
    )
    return edges.union(cogrouped.applyInArrow(select_halo_edges, edges.schema))


def _merge_min_cost_labels(
    best_labels: DataFrame | None, new_labels: DataFrame
) -> DataFrame:
    """Keep the minimum-cost label per source and node, marking it ``fresh`` only if it is new or strictly better."""
    candidates = new_labels.withColumn("fresh", F.lit(True))
    if best_labels is not None:
        candidates = candidates.unionByName(
            best_labels.withColumn("fresh", F.lit(False))
        )
    min_label = F.min(F.struct("hops", "distance", "fresh", "tile", "path"))
    return (
        candidates.groupBy(*_PAIR)
        .agg(min_label.alias("best"), F.max("is_target").alias("is_target"))
        .select(*_PAIR, "best.*", "is_target")
    )


def _next_frontier(
    graph: TiledGraph,
    frontier: DataFrame,
    new_labels: DataFrame,
    best_labels: DataFrame,
) -> DataFrame:
    """Build the next frontier from improved labels at boundary nodes and the seeds of paused searches.

    Costs at or above the source's ``limit`` are pruned. The limit is the farthest target's cost, once all are reached.
    """
    max_cost = F.max(F.struct("hops", "distance")).alias("limit")
    target_stats = (
        best_labels.where("is_target")
        .groupBy("source")
        .agg(F.count("*").alias("n_targets"), max_cost)
    )
    limits = (
        frontier.select("source", "n_targets")
        .distinct()
        .join(target_stats, ["source", "n_targets"], "left")
    )
    improved = (
        best_labels.where("fresh")
        .withColumnRenamed("tile", "found_in")
        .join(limits, "source")
        .where(_BELOW_LIMIT)
    )
    propagated = improved.join(graph.gates, "node").where("tile != found_in")
    paused = (
        new_labels.where("node IS NULL")
        .join(limits, "source")
        .where(_BELOW_LIMIT)
        .select("source", "tile", "limit")
    )
    return (
        frontier.drop("limit")
        .join(paused, ["source", "tile"])
        .unionByName(propagated.select(*frontier.columns))
    )


def _expand_frontier(
    graph: TiledGraph,
    targets: DataFrame,
    frontier: DataFrame,
    sweep: _SearchConfig,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Run each source's search in the tiles on its frontier, using ``edges`` if given and ``graph.edges`` otherwise.

    Returns labels for targets and boundary nodes. A label with a null node records the cost at which a search paused.
    """
    seeds = frontier.groupBy("source", "tile", "n_targets", "limit").agg(
        F.collect_list(F.struct(*_LABEL, "node")).alias("seeds")
    )
    searches = seeds.join(
        targets.drop("home").hint("merge"), ["source", "tile"], "left"
    )
    min_lanes = F.greatest(
        F.count("*") / SEARCHES_PER_LANE,
        F.sum(F.array_size("targets")) / TARGETS_PER_LANE,
    )
    # Later supersteps have fewer but longer searches, so assign fewer to each lane.
    cost_factor = (
        1 if math.isinf(sweep.budget) else min(sweep.budget / FIRST_BUDGET, 25)
    )
    n_lanes = F.ceil(
        F.greatest(min_lanes, F.least(10 * cost_factor * min_lanes, F.lit(16)))
    )
    lane_counts = checkpoint(searches.groupBy("tile").agg(n_lanes.alias("n_lanes")))
    salted_searches = searches.join(lane_counts, "tile").withColumn(
        "lane", F.pmod(F.xxhash64("source"), "n_lanes")
    )
    tile_rows = (edges or graph.edges).select("tile", *_EDGE)
    if graph.has_gates:
        tile_rows = tile_rows.unionByName(
            graph.gates.withColumnRenamed("node", "gate"), allowMissingColumns=True
        )
    replicated_tiles = tile_rows.join(lane_counts, "tile").selectExpr(
        "tile AS copy_tile",
        "explode(sequence(0, n_lanes - 1)) AS copy_lane",
        *tile_rows.columns[1:],
    )

    schema = StructType.fromDDL(
        f"""source {graph.node_type}, node {graph.node_type}, hops int, distance double, path array<bigint>,
        is_target boolean, tile {graph.edges.schema["tile"].dataType.simpleString()}"""
    )
    arrow_schema = to_arrow_schema(schema)
    max_nodes = LONG_SEARCH_NODES

    def search_tile(searches: pa.Table, tile: pa.Table) -> pa.Table:
        if sweep.hop_cost or sweep.with_edges or not len(searches):
            columns = [
                list(column)
                for column in zip(*_compute_labels(searches, tile, sweep, max_nodes))
            ]
        else:
            columns = _compute_distance_labels(searches, tile, sweep.budget)
        return (
            pa.table(columns, schema=arrow_schema)
            if columns
            else arrow_schema.empty_table()
        )

    # Searches without a budget vary widely in cost, so use more task waves to reduce skew.
    task_waves = 3 if math.isinf(sweep.budget) else 1
    by_lane = spread(salted_searches, "tile", "lane", waves=task_waves).groupBy(
        "tile", "lane"
    )
    cogrouped = by_lane.cogroup(
        spread(replicated_tiles, "copy_tile", "copy_lane", waves=task_waves).groupBy(
            "copy_tile", "copy_lane"
        )
    )
    return cogrouped.applyInArrow(search_tile, schema)


def _compute_distance_labels(searches: pa.Table, tile: pa.Table, budget: float) -> list:
    """Run fully vectorised distance-only searches, returning the fields of ``_compute_labels`` as columns."""
    edges = tile.select(_EDGE).drop_null()
    encoded = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    nodes = encoded.dictionary
    tails = encoded.indices.to_numpy().astype(np.intp)
    order = tails.argsort()
    offsets = np.append(0, np.bincount(tails).cumsum())
    adjacency = (
        offsets,
        np.roll(tails, len(edges))[order],
        np.tile(edges["length"], 2)[order],
    )

    def get_node_indices(node_ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(node_ids, nodes).to_numpy().astype(np.intp)

    def get_parent_indices(name: str) -> np.ndarray:
        return np.repeat(
            np.arange(len(searches)), pc.list_value_length(searches[name]).fill_null(0)
        )

    flat_seeds = pc.list_flatten(searches["seeds"])
    seeds = (
        get_parent_indices("seeds"),
        get_node_indices(pc.struct_field(flat_seeds, "node")),
        pc.struct_field(flat_seeds, "distance").to_numpy(),
    )
    targets = get_parent_indices("targets"), get_node_indices(
        pc.list_flatten(searches["targets"])
    )
    boundary_nodes = (
        get_node_indices(tile["gate"].drop_null())
        if "gate" in tile.column_names
        else np.zeros(0, np.intp)
    )
    limits = (
        pc.struct_field(searches["limit"], "distance").fill_null(math.inf).to_numpy()
    )
    has_all_targets = (
        np.bincount(targets[0], minlength=len(searches))
        == searches["n_targets"].to_numpy()
    )
    budgets = np.where(has_all_targets | np.isfinite(limits), math.inf, budget)
    results = search_distances(
        adjacency,
        boundary_nodes,
        seeds,
        targets,
        has_all_targets,
        limits,
        budgets,
        max(WAVE_DISTANCES // len(nodes), 1),
    )
    search_indices, node_indices, distances, is_target = map(
        np.concatenate, zip(*results)
    )
    sources, tile_ids = searches.select(["source", "tile"]).take(search_indices).columns
    zeros = np.zeros(len(search_indices) + 1, np.int32)
    empty_paths = pa.ListArray.from_arrays(zeros, pa.array([], pa.int64()))
    return [
        sources,
        nodes.take(pa.array(node_indices, mask=node_indices < 0)),
        zeros[1:],
        distances,
        empty_paths,
        is_target,
        tile_ids,
    ]


def _compute_labels(
    searches: pa.Table, tile: pa.Table, sweep: _SearchConfig, max_nodes: int
) -> Iterator[tuple]:
    """Yield labels from node-by-node searches, restarting any that exceed ``max_nodes`` in vectorised batches."""
    boundary_nodes = (
        set(tile["gate"].drop_null().to_pylist())
        if "gate" in tile.column_names
        else set()
    )
    edges = tile.select(_EDGE).drop_null().sort_by("edge_id")
    adjacency = graphs.build_adjacency(
        *(column.to_numpy().tolist() for column in edges.columns)
    )
    long_searches = []
    for search in searches.to_pylist():
        sorted_seeds = sorted(tuple(seed.values()) for seed in search["seeds"])
        seeds = {
            node: ((hops, distance), path)
            for hops, distance, path, node in reversed(sorted_seeds)
        }
        limit = tuple(search["limit"].values()) if search["limit"] else graphs.UNREACHED
        targets = set(search["targets"] or [])
        n_remaining = search["n_targets"]
        predecessors = {}
        labels = []
        budget = (
            math.inf if search["limit"] or len(targets) == n_remaining else sweep.budget
        )
        costs = {node: cost for node, (cost, _) in seeds.items()}
        for n_visited, (node, cost) in enumerate(
            graphs.sweep(adjacency, costs, sweep.hop_cost, limit, predecessors)
        ):
            if n_visited >= budget:
                labels.append(
                    (search["source"], None, *cost, [], False, search["tile"])
                )
                break
            if n_visited >= max_nodes:
                labels.clear()
                long_searches.append(
                    search | {"seeds": seeds, "limit": limit, "targets": targets}
                )
                break
            if node in targets or node in boundary_nodes:
                seed, path_suffix = (
                    graphs.trace(predecessors, node)
                    if sweep.with_edges
                    else (sorted_seeds[0][-1], [])
                )
                labels.append(
                    (
                        search["source"],
                        node,
                        *cost,
                        seeds[seed][1] + path_suffix,
                        node in targets,
                        search["tile"],
                    )
                )
                n_remaining -= node in targets
                if not n_remaining:
                    break
        yield from labels
    if long_searches:
        yield from _compute_labels_vectorised(
            long_searches, edges, sorted(adjacency), boundary_nodes, sweep
        )


def _compute_labels_vectorised(
    searches: list[dict],
    edges: pa.Table,
    nodes: list,
    boundary_nodes: set,
    sweep: _SearchConfig,
) -> Iterator[tuple]:
    node_to_index = {node: idx for idx, node in enumerate(nodes)}
    endpoints = np.transpose(
        [
            pc.index_in(edges[name], pa.array(nodes, edges[name].type)).to_numpy()
            for name in "ab"
        ]
    )
    order = endpoints.argsort(axis=None, kind="stable")
    tails = endpoints.take(order)
    heads = endpoints.take(order ^ 1)
    edge_ids = edges["edge_id"].to_numpy()[order // 2]
    edge_costs = sweep.hop_cost + 1j * edges["length"].to_numpy()[order // 2]
    for batch in batched(searches, max(FLOOD_COSTS // len(nodes), 1)):
        costs = np.repeat(
            [[complex(*search["limit"])] for search in batch], len(nodes), axis=1
        )
        is_seed = np.zeros(costs.shape, bool)
        for row, search in enumerate(batch):
            for node, (cost, _) in search["seeds"].items():
                costs[row, node_to_index[node]], is_seed[row, node_to_index[node]] = (
                    complex(*cost),
                    True,
                )
        batch_predecessors = graphs.batch_shortest_paths(
            tails, heads, edge_costs, costs, np.flatnonzero(is_seed)
        )
        for search, cost, predecessors, is_reached in zip(
            batch, costs, batch_predecessors, is_seed | (batch_predecessors >= 0)
        ):
            targets = [node_to_index[node] for node in search["targets"]]
            if is_reached[targets].sum() == search["n_targets"]:
                is_reached = is_reached & (cost <= cost[targets].max())
            node_indices = np.array(
                [
                    idx
                    for idx in map(
                        node_to_index.get, search["targets"] | boundary_nodes
                    )
                    if is_reached[idx]
                ],
                int,
            )
            traced_paths = graphs.trace_batch_paths(tails, predecessors, node_indices)
            paths = (
                search["seeds"][nodes[seed]][1] + edge_ids[edge_indices].tolist()
                for seed, edge_indices in traced_paths
            )
            for idx, node_cost, path in zip(
                node_indices,
                cost[node_indices].tolist(),
                paths if sweep.with_edges else repeat([]),
            ):
                is_target = nodes[idx] in search["targets"]
                yield search["source"], nodes[idx], int(
                    node_cost.real
                ), node_cost.imag, path, is_target, search["tile"]
