"""Per-group minimum spanning trees over edge lists or planar coordinates, for groups of any size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilyard.functions.records import make_arrow_udf, make_struct, explode_records
from coilyard.kernels import graphs
from coilyard.operators.graph import TILE_EDGES, contract_to_stars
from coilyard.operators.partitioning import (
    join_lookup,
    join_materialised_lookup,
    spread,
)
from coilyard.operators.spatial import find_octant_neighbours
from coilyard.workspace import materialize

_EDGE_COLUMNS = ["length", "a", "b"]


def minimum_spanning_forest(
    edges: DataFrame, group_col: str, task_edges: int = TILE_EDGES
) -> DataFrame:
    """Return the edges (``a``, ``b``, ``length``) of each group's minimum spanning forest.

    Groups with more than ``task_edges`` edges are reduced with Boruvka's algorithm: each round contracts every component
    along its shortest edge, at least halving the component count. Once a group is small enough, a single task finishes
    it with Kruskal's algorithm. Both break ties by lowest node IDs, so no round can create a cycle.
    """
    pending = materialize(
        edges.filter("a != b").selectExpr(
            group_col, *_EDGE_COLUMNS, "a AS high", "b AS low"
        )
    )
    boruvka_edges, small_groups = [], []
    while not (
        large_groups := materialize(
            pending.groupBy(group_col).count().filter(F.col("count") > task_edges)
        )
    ).isEmpty():
        with_counts = join_materialised_lookup(
            pending, large_groups, [group_col], "left"
        )
        small_groups.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        shortest_edges, pending = _contract_components(
            with_counts.filter(F.col("count").isNotNull()).drop("count"), group_col
        )
        boruvka_edges.append(shortest_edges)

    sorted_edges = F.sort_array(
        F.collect_list(F.struct(*_EDGE_COLUMNS, "high", "low"))
    ).alias("edges")
    edge_lists = (
        spread(reduce(DataFrame.unionByName, small_groups, pending), group_col)
        .groupBy(group_col)
        .agg(sorted_edges)
    )
    edge_indices = make_arrow_udf(graphs.joining_edges, "array<int>")(
        "edges.high", "edges.low"
    )
    kruskal_edges = edge_lists.withColumn("places", edge_indices).selectExpr(
        group_col, "inline(transform(places, at -> edges[at]))"
    )
    return reduce(
        DataFrame.union,
        (
            df.select(group_col, "a", "b", "length")
            for df in [kruskal_edges, *boruvka_edges]
        ),
    )


def _contract_components(
    edges: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Run one Boruvka round, returning each component's shortest edge and the shortest edge per pair of merged components."""
    min_edge = F.min(F.struct(*_EDGE_COLUMNS, "high", "low")).alias("edge")
    incident_edges = edges.withColumn("component", F.explode(F.array("high", "low")))
    shortest_edges = materialize(
        incident_edges.groupBy(group_col, "component")
        .agg(min_edge)
        .select(group_col, "edge.*")
        .distinct()
    )

    endpoints = [
        make_struct(group=F.col(group_col), node=F.col(endpoint))
        for endpoint in ("high", "low")
    ]
    stars = contract_to_stars(
        shortest_edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
    )
    for endpoint in ("high", "low"):
        root_lookup = stars.selectExpr("high.group", "high.node", "low.node").toDF(
            group_col, endpoint, "_merged"
        )
        edges = join_materialised_lookup(
            edges, root_lookup, [group_col, endpoint], "left"
        ).withColumn(endpoint, F.coalesce("_merged", endpoint))
        edges = edges.drop("_merged")
    pair_key = F.greatest("high", "low"), F.least("high", "low")
    return shortest_edges, materialize(
        edges.filter("high != low")
        .groupBy(group_col, *pair_key)
        .agg(min_edge)
        .select(group_col, "edge.*")
    )


def compute_mst_lengths(
    nodes: DataFrame, group_col: str, task_edges: int = TILE_EDGES
) -> DataFrame:
    """Compute ``tree_length`` and the ``one_tree`` tour lower bound for each group of two or more distinct positions.

    ``nodes`` must be materialised, with ``x``, ``y``, a ``node`` ID unique within its group, and exactly one ``is_start``
    row per group. The bound is the minimum spanning tree (MST) without the start, plus the start's two shortest edges
    (Held and Karp, 1970). Edges to each node's nearest neighbour per octant are sufficient to build an MST (Yao, 1982).
    """
    non_start_nodes = nodes.filter("NOT is_start").select(group_col, "node", "x", "y")
    start_nodes = nodes.filter("is_start").select(
        group_col, F.struct("node", "x", "y").alias("start")
    )
    start_edges = join_lookup(non_start_nodes, start_nodes, [group_col]).selectExpr(
        group_col,
        "floor(atan2(y - start.y, x - start.x) * 4 / pi()) AS octant",
        "struct(hypot(x - start.x, y - start.y) AS length, start.node AS a, node AS b) AS edge",
    )
    nearest_by_octant = materialize(
        start_edges.groupBy(group_col, "octant").agg(F.min("edge").alias("edge"))
    )
    shortest_edges = nearest_by_octant.groupBy(group_col).agg(
        F.min("edge").alias("first")
    )
    second_shortest = F.min(
        F.when(F.col("edge") != F.col("first"), F.col("edge.length"))
    )
    two_shortest_sum = (
        F.col("first.length") + F.coalesce(second_shortest, "first.length")
    ).alias("legs")
    start_lengths = (
        join_lookup(start_edges, shortest_edges, [group_col])
        .groupBy(group_col, "first")
        .agg(two_shortest_sum)
    )

    tree_keys = [
        make_struct(tree=make_struct(group=F.col(group_col), has_start=has_start))
        for has_start in (True, False)
    ]
    edges = find_octant_neighbours(non_start_nodes, [group_col]).select(
        explode_records(tree_keys), *_EDGE_COLUMNS
    )
    edges = edges.union(nearest_by_octant.select(tree_keys[0]["tree"], "edge.*"))
    totals = (
        minimum_spanning_forest(edges, "tree", task_edges)
        .groupBy(F.col("tree.group").alias(group_col))
        .agg(
            F.expr("sum(IF(tree.has_start, length, 0D))").alias("tree_length"),
            F.expr("sum(IF(tree.has_start, 0D, length))").alias("without_start"),
        )
    )
    return totals.join(start_lengths, group_col).selectExpr(
        group_col, "tree_length", "without_start + legs AS one_tree"
    )
