"""Delivery routing on the road graph. All operators expect points that are already snapped to a ``node``."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.operators.graph import TiledGraph
from coilyard.operators.partitioning import (
    join_lookup,
    join_materialised_lookup,
    get_max_group_size,
    number_rows,
    generate_unordered_pairs,
)
from coilyard.operators.paths import compute_group_distances, shortest_paths
from coilyard.operators.tours import plan_tours
from coilyard.workspace import checkpoint, run_concurrently, materialize

ROUTE_KEY = "route_id"

# The stop type that marks where a route starts.
START_TYPE = "depart"


@dataclass(frozen=True)
class IndexedRoadGraph:
    """A ``graph`` with numeric node IDs to keep node pairs compact. ``numbers`` is the stored name-to-ID lookup."""

    graph: TiledGraph
    numbers: DataFrame


def index_road_graph(graph: TiledGraph) -> IndexedRoadGraph:
    """Index the graph for distance matrices. This depends only on the roads, so it can run while points are snapped."""
    node_names = graph.edges.select(F.explode(F.array("a", "b"))).distinct()
    node_ids = materialize(
        node_names.withColumn("_number", F.monotonically_increasing_id())
    )
    edges = materialize(reduce(partial(_map_to_node_ids, node_ids), "ab", graph.edges))
    return IndexedRoadGraph(replace(graph, edges=edges).with_components(), node_ids)


def _map_to_node_ids(numbers: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    joined = join_materialised_lookup(
        rows, numbers.toDF(column, "_number"), [column], "left"
    )
    return joined.withColumn(column, F.col("_number")).drop("_number")


def compute_distance_matrix(
    roads: IndexedRoadGraph, snapped_points: DataFrame
) -> DataFrame:
    """Compute the road distance between each pair of points on a route; null if no path exists."""
    stops = _map_to_node_ids(
        roads.numbers,
        snapped_points.selectExpr(
            ROUTE_KEY, "point_id", "node", "node_x x", "node_y y"
        ),
        "node",
    )
    return _compute_pairwise_distances(
        roads.graph, "point_id", stops, [ROUTE_KEY]
    ).toDF(ROUTE_KEY, "point_a", "point_b", "distance")


def _compute_pairwise_distances(
    graph: TiledGraph, name: str, members: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the ``distance`` for each member pair ``a`` < ``b`` per group. Pairs are joined in after the search."""
    pairs, distances = run_concurrently(
        members.sparkSession,
        lambda: generate_unordered_pairs(
            members.select(*keys, name, "node"), keys, name
        ),
        lambda: compute_group_distances(
            graph,
            _with_distance_to_centre(members, keys) if graph.has_gates else members,
            keys,
        ),
    )
    is_in_order = "a.node < b.node"
    endpoint_exprs = [
        f"IF({is_in_order}, a.node, b.node) AS source",
        f"IF({is_in_order}, b.node, a.node) AS node",
    ]
    pairs = pairs.selectExpr(*keys, f"a.{name} AS a", f"b.{name} AS b", *endpoint_exprs)
    return pairs.join(distances.hint("merge"), ["source", "node"], "left").select(
        *keys, "a", "b", "distance"
    )


def _with_distance_to_centre(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each member's distance to its group's centroid. Only needed when a search can span multiple tiles."""
    centroids = members.groupBy(*keys).agg(
        F.avg("x").alias("_x"), F.avg("y").alias("_y")
    )
    return join_lookup(members, centroids, keys).selectExpr(
        *keys, "node", "hypot(x - _x, y - _y) AS remoteness"
    )


def find_paths_from_start(
    graph: TiledGraph, snapped_points: DataFrame, fewest_edges: bool = False
) -> DataFrame:
    """Find shortest paths from each route's start to its other points. Routes without a start produce no rows."""
    starts = (
        snapped_points.filter(F.col("stop_type") == START_TYPE)
        .groupBy(ROUTE_KEY)
        .agg(
            F.min("point_id").alias("start_id"),
            F.min_by("node", "point_id").alias("source"),
        )
    )
    stops = join_lookup(
        snapped_points.select(ROUTE_KEY, "point_id", "node"), starts, [ROUTE_KEY]
    ).filter("point_id != start_id")
    paths = shortest_paths(graph, stops, fewest_edges, with_edges=not fewest_edges)
    return stops.join(paths.hint("merge"), ["source", "node"], "left")


def flag_stop_reachability(graph: TiledGraph, snapped_points: DataFrame) -> DataFrame:
    """Flag each point with ``is_start`` and the ``reason`` its route's tour cannot reach it (null if reachable)."""
    with_component = snapped_points.join(graph.components.drop("tile"), "node")
    start = F.min(F.struct(F.col("stop_type") != START_TYPE, "point_id", "component"))
    matched_stops = join_lookup(
        with_component,
        with_component.groupBy(ROUTE_KEY).agg(start.alias("start")),
        [ROUTE_KEY],
    ).selectExpr(
        ROUTE_KEY,
        "point_id",
        "node",
        "node_x AS x",
        "node_y AS y",
        "point_id = start.point_id AS is_start",
        "IF(component != start.component, 'no road from the start', NULL) AS reason",
    )
    unmatched_stops = snapped_points.filter("node IS NULL").selectExpr(
        ROUTE_KEY, "point_id", "'no position or no roads' AS reason"
    )
    return matched_stops.unionByName(unmatched_stops, allowMissingColumns=True)


def plan_road_tours(graph: TiledGraph, stops: DataFrame) -> DataFrame:
    """Order reachable stops along a shortest closed tour. Stops that share a node are treated as one location."""
    location_keys = [ROUTE_KEY, "node"]
    stops = stops.withColumn("precedence", ~F.col("is_start"))
    locations = stops.groupBy(*location_keys, "x", "y").agg(
        F.count("*").alias("n"), F.min("precedence").alias("precedence")
    )
    visits = plan_tours(
        checkpoint(locations),
        ROUTE_KEY,
        "node",
        partial(_compute_pairwise_distances, graph, "place_no"),
    ).select(*location_keys, "n", "n_stops", "position", "leg", "tour_length")
    ranked_stops = number_rows(
        stops,
        location_keys,
        ["precedence", "point_id"],
        get_max_group_size(stops, location_keys),
    )
    return ranked_stops.join(visits.hint("merge"), location_keys).selectExpr(
        ROUTE_KEY,
        "point_id",
        "n_stops",
        "int(position + row_no) AS position",
        "IF(row_no = n - 1, leg, 0D) AS leg",
        "tour_length",
    )
