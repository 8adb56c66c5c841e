"""Validation of the stop sequences that carriers report for their routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.operators.graph import TILE_EDGES, TiledGraph
from coilyard.operators.partitioning import (
    join_lookup,
    assign_hash_blocks,
    get_max_group_size,
)
from coilyard.workspace import checkpoint


def check_sequences(points: DataFrame, tile_edges: int = TILE_EDGES) -> DataFrame:
    """Check whether each route's ``next_stop`` links form one closed tour, and report its smallest connected component."""
    edges = checkpoint(_build_sequence_edges(points))
    if get_max_group_size(edges, ["route_id"]) <= tile_edges:
        graph = TiledGraph(
            edges.withColumn("tile", F.col("route_id")), tiles_touch=False
        )
    else:
        blocks = assign_hash_blocks(edges, ["route_id"], ["a"], tile_edges)
        graph = TiledGraph(
            blocks.withColumn("tile", F.concat_ws("/", "route_id", "block"))
        )

    all_edges_valid = F.bool_and("is_sound").alias("is_sound")
    smallest_component = F.min(F.struct("size", "component"))
    stops = (
        edges.groupBy("route_id", F.col("a").alias("node"))
        .agg(all_edges_valid)
        .join(graph.components, "node")
    )
    components = stops.groupBy("route_id", "component").agg(
        F.count("*").alias("size"), all_edges_valid
    )
    return components.groupBy("route_id").agg(
        F.sum("size").cast("int").alias("n_stops"),
        F.count("*").cast("int").alias("n_components"),
        smallest_component["size"].cast("int").alias("smallest_size"),
        smallest_component["component"].alias("smallest_point"),
        ((F.count("*") == 1) & F.bool_and("is_sound")).alias("is_tour"),
    )


def _build_sequence_edges(points: DataFrame) -> DataFrame:
    """Build two edges from each point ``a``: to the representative ``b`` of its own stop name and of its next stop's.

    A link connects to every point with the target name. Using the lowest point ID as their representative adds one
    edge per point instead of one per pair. An unmatched name produces a self-loop. ``is_sound`` is true if the edge's
    name belongs to exactly one point and is the next stop of exactly one point.
    """
    occurrences = points.selectExpr(
        "route_id", "stack(2, stop_type, point_id, next_stop, NULL) AS (name, bearer)"
    )
    name_stats = occurrences.groupBy("route_id", "name").agg(
        F.min("bearer").alias("first_bearer"),
        F.count("bearer").alias("n_bearers"),
        F.count_if(F.col("bearer").isNull()).alias("n_links"),
    )
    endpoints = points.selectExpr(
        "route_id", "point_id", "explode(array(stop_type, next_stop)) AS name"
    )
    return join_lookup(
        endpoints,
        name_stats.filter("n_bearers > 0 AND n_links > 0"),
        ["route_id", "name"],
        "left",
    ).selectExpr(
        "route_id",
        "point_id AS a",
        "coalesce(first_bearer, point_id) AS b",
        "coalesce(n_bearers = 1 AND n_links = 1, false) AS is_sound",
    )
