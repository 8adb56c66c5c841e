"""Build graphs from road layers, with segments as edges and their endpoints as nodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import is_amount
from coilyard.functions.records import make_struct, explode_records
from coilyard.operators.graph import TILE_EDGES, TiledGraph
from coilyard.operators.partitioning import join_lookup, get_max_group_size, number_rows
from coilyard.operators.spatial import find_nearest_nodes, z_order
from coilyard.sources.geojson import OK
from coilyard.workspace import checkpoint

POSITION_COLUMNS = ["area_id", "x", "y"]

# The type of a node that no delivery point snaps to.
INNER_NODE = "interieur"


def node_name(x: str, y: str) -> Column:
    """Build an exact node key from the area and coordinates, avoiding a join. Null if the position is missing."""
    return F.concat(
        F.col("area_id").cast("string"),
        F.lit(" "),
        F.col(x).cast("string"),
        F.lit(" "),
        F.col(y).cast("string"),
    )


def rejection_reason() -> Column:
    """Return the reason a parsed line cannot become an edge, or null if it is valid."""
    return F.when(F.col("status") != OK, F.col("status")).when(
        ~is_amount(F.col("longueur")), "bad_length"
    )


def segments_to_edges(lines: DataFrame) -> DataFrame:
    """Convert valid segments to edges, with endpoints ordered so that ``a`` <= ``b``."""
    # Adding zero normalises -0.0 to 0.0, so both produce the same node key.
    endpoints = [
        make_struct(x=xy[0] + 0.0, y=xy[1] + 0.0)
        for xy in (F.element_at(F.flatten("parts"), i) for i in (1, -1))
    ]
    valid_segments = lines.filter(rejection_reason().isNull()).withColumns(
        {"a": F.least(*endpoints), "b": F.greatest(*endpoints)}
    )
    return valid_segments.selectExpr(
        "segment_id",
        "area_id",
        "a.x AS x_a",
        "a.y AS y_a",
        "b.x AS x_b",
        "b.y AS y_b",
        "longueur",
    )


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(
        "*",
        explode_records(
            make_struct(x=F.col(f"x_{end}"), y=F.col(f"y_{end}")) for end in "ab"
        ),
    )


def compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree``. Self-loops count twice."""
    return (
        _ends(edges)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.count("*").cast("int").alias("degree"))
    )


def count_neighbours(edges: DataFrame) -> DataFrame:
    """Count each node's distinct neighbours, excluding itself."""
    distinct_edges = edges.select("area_id", "x_a", "y_a", "x_b", "y_b").distinct()
    return (
        _ends(distinct_edges)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.expr("int(count_if(x_a != x_b OR y_a != y_b))").alias("n_neighbours"))
    )


def add_edge_stats(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each edge's endpoint degrees and the number of edges between the same two nodes."""
    edge_keys = ["area_id", "x_a", "y_a", "x_b", "y_b"]
    enriched = edges.join(
        edges.groupBy(*edge_keys).agg(F.count("*").cast("int").alias("n_parallel")),
        edge_keys,
    )
    for end in "ab":
        join_keys = ["area_id", f"x_{end}", f"y_{end}"]
        enriched = enriched.join(nodes.toDF(*join_keys, f"degree_{end}"), join_keys)
    return enriched.select(*edges.columns, "degree_a", "degree_b", "n_parallel")


def build_road_graph(edges: DataFrame, max_tile_edges: int = TILE_EDGES) -> TiledGraph:
    """Build a graph from stored edges, with one tile per area. Areas over the limit are partitioned in Z-order."""
    max_area_edges = get_max_group_size(edges, ["area_id"])
    tile = F.col("area_id").cast("string")
    if max_area_edges > max_tile_edges:
        with_z_order = edges.withColumn("z", z_order("x_a", "y_a"))
        edges = number_rows(
            with_z_order, ["area_id"], ["z", "segment_id"], max_area_edges
        )
        tile = F.concat_ws("/", tile, F.floor(F.col("row_no") / max_tile_edges))
    tiled = edges.select(
        tile.alias("tile"),
        node_name("x_a", "y_a").alias("a"),
        node_name("x_b", "y_b").alias("b"),
        F.col("longueur").alias("length"),
        F.col("segment_id").alias("edge_id"),
    )
    return (
        TiledGraph(checkpoint(tiled))
        if max_area_edges > max_tile_edges
        else TiledGraph(tiled, tiles_touch=False)
    )


def snap_to_nodes(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """Snap each point to the nearest ``node`` in its area, adding that node's position, distance and name."""
    return find_nearest_nodes(points, nodes, "point_id", ["area_id"]).withColumn(
        "node", node_name("node_x", "node_y")
    )


def label_nodes(nodes: DataFrame, snapped_points: DataFrame) -> DataFrame:
    """Label each node with its snapped point count and the stop type of the point with the highest ID."""
    stops = snapped_points.groupBy(
        "area_id", F.col("node_x").alias("x"), F.col("node_y").alias("y")
    ).agg(
        F.max_by("stop_type", "point_id").alias("node_type"),
        F.max("point_id").alias("point_id"),
        F.count("*").alias("n_points"),
    )
    return (
        nodes.select(*POSITION_COLUMNS)
        .join(stops, POSITION_COLUMNS, "left")
        .fillna({"node_type": INNER_NODE, "n_points": 0})
    )


def node_components(edges: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``component_id`` (the lowest segment ID in its component) and each component's size."""
    is_endpoint_a = F.expr("struct(x, y) = struct(x_a, y_a)")
    # Both endpoints of a self-loop are the same node, so weight each by half to count the segment once.
    weight = (
        F.when(F.expr("x_a = x_b AND y_a = y_b"), 0.5)
        .when(is_endpoint_a, 1.0)
        .otherwise(0.0)
    )
    node_stats = (
        _ends(edges)
        .groupBy(*POSITION_COLUMNS)
        .agg(
            F.min("segment_id").alias("first_segment"),
            F.sum(weight).cast("long").alias("n_segments"),
            F.sum(weight * F.col("longueur")).alias("length"),
        )
    )
    labelled = checkpoint(
        node_stats.withColumn("node", node_name("x", "y")).join(labels, "node")
    )
    component_sizes = labelled.groupBy("area_id", "component").agg(
        F.min("first_segment").alias("component_id"),
        F.count("*").alias("n_nodes"),
        F.sum("n_segments").alias("n_segments"),
        F.sum("length").alias("total_length"),
    )
    members = join_lookup(
        labelled, component_sizes.select("component", "component_id"), ["component"]
    )
    return members.select(*POSITION_COLUMNS, "component_id"), component_sizes.drop(
        "component"
    )


def flag_components(component_sizes: DataFrame) -> DataFrame:
    """Flag whether each component is the smallest in its area, and whether it is the only one."""
    area_stats = component_sizes.groupBy("area_id").agg(
        F.min(F.struct("n_nodes", "component_id"))["component_id"].alias("smallest"),
        (F.count("*") == 1).alias("alone"),
    )
    return join_lookup(component_sizes, area_stats, ["area_id"]).selectExpr(
        *component_sizes.columns,
        "component_id = smallest AS is_smallest",
        "alone AS covers_area",
    )
