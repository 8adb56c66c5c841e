"""Connected components and greedy colouring for undirected graphs of any size, partitioned into bounded-size tiles.

Each task processes a whole tile at once, so Spark iterates only over the boundary nodes shared between tiles. No
iteration is needed when every connected component lies within a single tile.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_arrow_udf, make_struct, explode_records
from coilyard.kernels import graphs
from coilyard.operators.partitioning import spread
from coilyard.workspace import checkpoint, rematerialize, materialize

TILE_EDGES = 100_000


@dataclass(frozen=True)
class TiledGraph:
    """An edge list with endpoints ``a`` and ``b``, where each edge belongs to one ``tile``.

    The edges are read repeatedly, so materialize them first. ``tiles_touch`` may be false if no node can belong to
    two tiles.
    """

    edges: DataFrame
    tiles_touch: bool = True

    @property
    def node_type(self) -> str:
        return self.edges.schema["a"].dataType.simpleString()

    @property
    def members(self) -> DataFrame:
        """The distinct (``tile``, ``node``) pairs where the tile has an edge incident to the node."""
        return self.edges.select(
            "tile", F.explode(F.array("a", "b")).alias("node")
        ).distinct()

    @cached_property
    def gates(self) -> DataFrame:
        """The ``members`` rows for boundary nodes, which belong to more than one tile."""
        boundary_nodes = self.members.groupBy("node").count().filter(F.col("count") > 1)
        return materialize(self.members.join(boundary_nodes, "node", "left_semi"))

    @cached_property
    def has_gates(self) -> bool:
        return self.tiles_touch and not self.gates.isEmpty()

    @cached_property
    def components(self) -> DataFrame:
        """Each ``node`` with its lowest ``tile`` and its ``component``, labelled by the component's minimum node."""
        return checkpoint(_label_components(self))

    def with_components(self) -> "TiledGraph":
        """Compute ``components`` eagerly and return this graph."""
        _ = self.components
        return self

    def tiles(self) -> DataFrame:
        return (
            spread(self.edges, "tile")
            .groupBy("tile")
            .agg(F.collect_list(F.struct("a", "b")).alias("edges"))
        )


def _label_components(graph: TiledGraph) -> DataFrame:
    label_udf = make_arrow_udf(
        graphs.pieces,
        f"array<struct<node: {graph.node_type}, component: {graph.node_type}>>",
    )
    labelled_tiles = graph.tiles().select(
        "tile", label_udf("edges.a", "edges.b").alias("pieces")
    )
    local_components = labelled_tiles.select(F.inline("pieces"), "tile")
    if not graph.has_gates:
        return local_components
    local_components = checkpoint(local_components)
    min_labels = local_components.groupBy("node").agg(
        F.min("component").alias("piece"), F.min("tile").alias("tile")
    )
    component_edges = (
        local_components.join(min_labels, "node")
        .selectExpr("component AS high", "piece AS low")
        .filter("high != low")
    )
    component_roots = contract_to_stars(component_edges).withColumnRenamed(
        "high", "piece"
    )
    return min_labels.join(component_roots, "piece", "left").select(
        "node", F.coalesce("low", "piece").alias("component"), "tile"
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges (``high``, ``low``) until each points to the minimum node of its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The number of steps grows with the logarithm of
    the graph size, not with its diameter, and no step collects a node's neighbours in one place.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        large_star = edges.join(min_neighbours, "low", "left").select(
            "high", F.coalesce("lowest", "low").alias("low")
        )
        centres = large_star.groupBy("high").agg(F.min("low").alias("centre"))
        small_star = (
            large_star.join(centres, "high")
            .filter("low != centre")
            .select("low", "centre")
            .union(centres)
        )
        edges = rematerialize(edges, small_star.toDF("high", "low").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        explode_records(
            [
                make_struct(node=F.col("high"), upward=1),
                make_struct(node=F.col("low"), upward=0),
            ]
        )
    )
    return (
        endpoints.groupBy("node")
        .agg(F.max("upward").alias("up"), F.count("*").alias("n"))
        .filter("up = 1 AND n > 1")
        .isEmpty()
    )


def colour_greedily(graph: TiledGraph) -> DataFrame:
    """Deterministically assign each ``node`` the lowest ``colour``, from 1, unused by already coloured neighbours."""
    colour_udf = make_arrow_udf(
        graphs.greedy_colours, f"array<struct<node: {graph.node_type}, colour: int>>"
    )

    def colour_tiles(tiles: DataFrame) -> DataFrame:
        return tiles.select(
            colour_udf("edges.a", "edges.b", "fixed").alias("colours")
        ).select(F.inline("colours"))

    if not graph.has_gates:
        return colour_tiles(
            graph.tiles().withColumn("fixed", F.lit(None).cast("boolean"))
        )
    boundary_colours = _colour_boundary_nodes(graph)
    fixed_colours = (
        graph.gates.join(boundary_colours, "node")
        .groupBy("tile")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("node", "colour"))).alias(
                "fixed"
            )
        )
    )
    return colour_tiles(graph.tiles().join(fixed_colours, "tile", "left")).unionByName(
        boundary_colours
    )


def _colour_boundary_nodes(graph: TiledGraph) -> DataFrame:
    """Colour boundary nodes in rounds. A node is ready once all its higher-priority neighbours are coloured."""
    nodes = graph.gates.select("node").distinct()
    endpoints = F.array_sort(
        F.array(
            *(
                make_struct(priority=F.xxhash64(endpoint), node=F.col(endpoint))
                for endpoint in "ab"
            )
        )
    )["node"]
    dependencies = (
        graph.edges.filter("a != b")
        .select(endpoints[0].alias("ahead"), endpoints[1].alias("node"))
        .distinct()
    )
    dependencies = materialize(
        dependencies.join(nodes, "node", "left_semi").join(
            nodes.toDF("ahead"), "ahead", "left_semi"
        )
    )
    colours = materialize(
        nodes.join(dependencies, "node", "left_anti").withColumn("colour", F.lit(1))
    )
    while not dependencies.isEmpty():
        neighbour_colours = (
            dependencies.join(colours.toDF("ahead", "colour"), "ahead", "left")
            .groupBy("node")
            .agg(
                F.collect_set("colour").alias("taken"),
                F.bool_and(F.col("colour").isNotNull()).alias("ready"),
            )
        )
        newly_coloured = neighbour_colours.filter("ready").selectExpr(
            "node", "array_min(array_except(sequence(1, size(taken) + 1), taken))"
        )
        colours = rematerialize(
            colours, colours.union(newly_coloured).hint("rebalance")
        )
        dependencies = rematerialize(
            dependencies, dependencies.join(colours, "node", "left_anti")
        )
    return colours
