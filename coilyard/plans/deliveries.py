"""Delivery point jobs: geocoding, snapping to the road network, distance matrices and route planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import is_finite
from coilyard.operators import geocoding, roads, routing, sequences
from coilyard.operators.graph import TILE_EDGES, TiledGraph
from coilyard.operators.partitioning import (
    generate_unordered_pairs,
    ensure_min_partitions,
)
from coilyard.plans.roads import read_edges, read_layers
from coilyard.sources import geojson
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder, run_concurrently

__all__ = [
    "geocode_addresses",
    "geocode_free_text",
    "geocoder_first_feature",
    "snap_delivery_points",
    "label_road_nodes",
    "stop_pair_distances",
    "road_distance_matrix",
    "route_shortest_paths",
    "route_fewest_segments",
    "delivery_road_tours",
    "subtour_check",
]


def _read_snapped_points(
    spark: SparkSession, data_dir: str, nodes: DataFrame
) -> DataFrame:
    points = read_table(spark, data_dir, "delivery_points")
    return roads.snap_to_nodes(
        points.select("point_id", "route_id", "area_id", "stop_type", "x", "y"), nodes
    )


def _load_road_network(
    spark: SparkSession, data_dir: str, tile_edges: int
) -> tuple[TiledGraph, DataFrame]:
    """Return the road graph and the delivery points snapped to it."""
    edges = read_edges(spark, data_dir)
    graph, snapped_points = run_concurrently(
        spark,
        lambda: roads.build_road_graph(edges, tile_edges).with_components(),
        lambda: checkpoint(
            _read_snapped_points(
                spark, data_dir, checkpoint(roads.compute_node_degrees(edges))
            )
        ),
    )
    return graph, snapped_points


def geocode_addresses(
    spark: SparkSession, data_dir: str, matches: int = geocoding.MATCHES
) -> DataFrame:
    """Return the best gazetteer matches for each delivery address, with their coordinates."""
    points, gazetteer = (
        read_table(spark, data_dir, name) for name in ("delivery_points", "gazetteer")
    )
    return geocoding.geocode(points, gazetteer, "point_id", matches)


def geocode_free_text(
    spark: SparkSession,
    data_dir: str,
    matches: int = geocoding.MATCHES,
    max_distance: int = geocoding.MAX_DISTANCE,
) -> DataFrame:
    """Fuzzy-match each delivery address against the whole gazetteer, even if its postcode is missing or wrong."""
    points, gazetteer = (
        ensure_min_partitions(read_table(spark, data_dir, name))
        for name in ("delivery_points", "gazetteer")
    )
    return geocoding.geocode_ignoring_postcode(
        points, gazetteer, "point_id", matches, max_distance
    )


def geocoder_first_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first GeoJSON feature from each stored external geocoder response."""
    return geojson.extract_first_features(
        ensure_min_partitions(read_table(spark, data_dir, "delivery_points")),
        "geocoder_reply",
        ["point_id"],
    )


def snap_delivery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each delivery point to its nearest road node."""
    nodes = checkpoint(roads.compute_node_degrees(read_edges(spark, data_dir)))
    return _read_snapped_points(spark, data_dir, nodes).select(
        "point_id", "node_x", "node_y", "distance"
    )


def label_road_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each road node with the delivery stop snapped to it, or as an interior node if it has none."""
    nodes = checkpoint(roads.compute_node_degrees(read_edges(spark, data_dir)))
    return roads.label_nodes(nodes, _read_snapped_points(spark, data_dir, nodes))


def stop_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances between the stops of each route."""
    points = read_table(spark, data_dir, "delivery_points").select(
        "route_id", "point_id", "x", "y"
    )
    return generate_unordered_pairs(
        points.filter(is_finite("x") & is_finite("y")), ["route_id"], "point_id"
    ).selectExpr(
        "route_id",
        "a.point_id AS point_a",
        "b.point_id AS point_b",
        "hypot(a.x - b.x, a.y - b.y) AS distance",
    )


def road_distance_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_edges: int = TILE_EDGES,
) -> DataFrame:
    """Compute each route's road distance matrix, and write the graph, snapped points and rejected segments."""
    job_dir = resolve_job_folder(spark, output_dir)
    segments = checkpoint(read_layers(spark, data_dir))
    flagged_segments = segments.select(
        "segment_id",
        "area_id",
        roads.rejection_reason().alias("reason"),
        "geojson",
        "longueur",
    )
    edges = overwrite_table(roads.segments_to_edges(segments), f"{job_dir}/edges")

    def snap_points() -> DataFrame:
        nodes = overwrite_table(roads.compute_node_degrees(edges), f"{job_dir}/nodes")
        return overwrite_table(
            _read_snapped_points(spark, data_dir, nodes), f"{job_dir}/snapped_points"
        )

    network, snapped_points, _ = run_concurrently(
        spark,
        lambda: routing.index_road_graph(roads.build_road_graph(edges, tile_edges)),
        snap_points,
        lambda: overwrite_table(
            flagged_segments.dropna(subset="reason"), f"{job_dir}/quarantine"
        ),
    )
    return routing.compute_distance_matrix(network, snapped_points)


def route_shortest_paths(
    spark: SparkSession, data_dir: str, tile_edges: int = TILE_EDGES
) -> DataFrame:
    """Find the shortest road path from each route's start to each of its stops."""
    paths = routing.find_paths_from_start(
        *_load_road_network(spark, data_dir, tile_edges)
    )
    return paths.select(
        "route_id", "point_id", "distance", F.col("path").alias("segments")
    )


def route_fewest_segments(
    spark: SparkSession, data_dir: str, tile_edges: int = TILE_EDGES
) -> DataFrame:
    """Return the hop count and distance of the minimum-hop path from each route's start to each of its stops."""
    paths = routing.find_paths_from_start(
        *_load_road_network(spark, data_dir, tile_edges), fewest_edges=True
    )
    return paths.select("route_id", "point_id", "hops", "distance")


def delivery_road_tours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_edges: int = TILE_EDGES,
) -> DataFrame:
    """Compute a shortest closed road tour for each route, and write the tours and the unreachable points."""
    job_dir = resolve_job_folder(spark, output_dir)
    network, snapped_points = _load_road_network(spark, data_dir, tile_edges)
    stops = checkpoint(routing.flag_stop_reachability(network, snapped_points))
    overwrite_table(
        stops.dropna(subset="reason").select("route_id", "point_id", "reason"),
        f"{job_dir}/left_off",
    )
    return overwrite_table(
        routing.plan_road_tours(network, stops.filter("reason IS NULL")),
        f"{job_dir}/tours",
    )


def subtour_check(
    spark: SparkSession, data_dir: str, tile_edges: int = TILE_EDGES
) -> DataFrame:
    """Check whether each carrier's stop sequence is a single closed tour, and report its smallest subtour if not."""
    return sequences.check_sequences(
        read_table(spark, data_dir, "delivery_points"), tile_edges
    )
