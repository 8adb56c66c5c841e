"""Jobs that validate road layers, build graphs from them and analyse the graph structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.operators import graph, roads
from coilyard.operators.maps import MAP_COLOURS
from coilyard.operators.partitioning import ensure_min_partitions
from coilyard.sources import geojson
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder

__all__ = [
    "read_road_geometries",
    "road_graph_edges",
    "road_components",
    "junction_colouring",
]


def read_layers(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Read road segments, parse their geometries and deduplicate by segment ID."""
    segments = ensure_min_partitions(read_table(spark, data_dir, "road_segments"))
    return geojson.read_lines(segments, strict).dropDuplicates(["segment_id"])


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid segments as edges. Deduplication runs after parsing, so only the endpoints are shuffled."""
    lines = geojson.read_lines(
        ensure_min_partitions(read_table(spark, data_dir, "road_segments"))
    )
    return checkpoint(roads.segments_to_edges(lines).distinct())


def read_road_geometries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the vertices of every line. Other geometries are quarantined, or fail the job if ``strict`` is set."""
    lines = checkpoint(read_layers(spark, data_dir, strict))
    rejected = lines.filter(F.col("status") != geojson.OK).selectExpr(
        "segment_id", "area_id", "status AS reason", "geojson"
    )
    overwrite_table(rejected, f"{resolve_job_folder(spark, output_dir)}/quarantine")
    return geojson.explode_vertices(lines, ["segment_id", "area_id"])


def road_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the road multigraph as node and edge tables, and return the edges."""
    job_dir = resolve_job_folder(spark, output_dir)
    edges = read_edges(spark, data_dir)
    nodes = overwrite_table(roads.compute_node_degrees(edges), f"{job_dir}/nodes")
    return overwrite_table(roads.add_edge_stats(edges, nodes), f"{job_dir}/edges")


def road_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tile_edges: int = graph.TILE_EDGES,
) -> DataFrame:
    """Find each layer's connected components to detect disconnected roads, and save each node's component."""
    edges = read_edges(spark, data_dir)
    membership, component_sizes = roads.node_components(
        edges, roads.build_road_graph(edges, tile_edges).components
    )
    overwrite_table(
        membership, f"{resolve_job_folder(spark, output_dir)}/node_components"
    )
    return roads.flag_components(component_sizes)


def junction_colouring(
    spark: SparkSession, data_dir: str, tile_edges: int = graph.TILE_EDGES
) -> DataFrame:
    """Apply greedy graph colouring to the junctions, and flag those that exceed the four-colour limit."""
    edges = read_edges(spark, data_dir)
    nodes = roads.count_neighbours(edges).withColumn("node", roads.node_name("x", "y"))
    coloured_nodes = nodes.join(
        graph.colour_greedily(roads.build_road_graph(edges, tile_edges)).hint("merge"),
        "node",
    )
    return coloured_nodes.drop("node").withColumn(
        "over_limit", F.col("colour") > MAP_COLOURS
    )
