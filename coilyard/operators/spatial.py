"""Z-ordering and exact nearest-neighbour search for planar coordinates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import is_finite
from coilyard.functions.records import evaluate_once
from coilyard.operators.partitioning import (
    join_lookup,
    get_max_group_size,
    number_rows,
    spread,
)
from coilyard.workspace import checkpoint

# Entries per page of the spatial index.
FAN_OUT = 48

_COORDINATE_BITS = 30

# The octants from 0 to 180 degrees, each defined by two linear forms that are non-negative within it.
_FORMS = ("y", "x - y", "y - x", "x", "-x", "x + y", "-x - y", "y")


def z_order(x: str, y: str) -> Column:
    """Return the Z-order (Morton) code of a position at unit resolution. It is only used for data locality."""
    offset = 2 ** (_COORDINATE_BITS - 1)

    def dilate_bits(coordinate: str) -> str:
        return f"bigint(conv(bin(int(least(greatest({coordinate}, {-offset}), {offset - 1})) + {offset}), 4, 10))"

    return F.expr(f"2 * {dilate_bits(x)} + {dilate_bits(y)}")


def find_nearest_nodes(
    points: DataFrame, nodes: DataFrame, key: str, by: Sequence[str]
) -> DataFrame:
    """Add the ``node_x``, ``node_y`` and ``distance`` of each point's nearest node in its group, with no distance limit.

    Nodes are indexed in a packed R-tree, which is traversed with one join per level. Bounding boxes further away than
    the nearest sample node seen so far are pruned. Ties are broken by lowest x, then y. Points without finite
    coordinates, or whose group has no nodes, get nulls.
    """
    levels = _build_spatial_index(nodes, by)
    valid_points = points.filter(is_finite("x") & is_finite("y"))
    root_probes = valid_points.selectExpr(
        key, *by, "x", "y", "0L AS page", "double('Infinity') AS reach"
    )
    # All points in a group start at the same root page, so a large group would skew a plain join.
    frontier = join_lookup(spread(root_probes, key), levels.pop(), [*by, "page"])
    dx, dy = (
        f"greatest(it.{axis}0 - {axis}, {axis} - it.{axis}1, 0D)" for axis in "xy"
    )
    # Squared distance to the nearest sample, with a margin for rounding error.
    squared_radius = F.expr(
        "pow(array_min(transform(entries, it -> hypot(x - it.sample_x, y - it.sample_y))), 2) * (1 + 1e-12)"
    )

    def expand_and_prune(pages: DataFrame) -> DataFrame:
        entries = pages.select(
            key, *by, "x", "y", "reach", F.explode("entries").alias("it")
        )
        return entries.withColumn(
            "square", F.expr(f"{dx} * {dx} + {dy} * {dy}")
        ).filter("square <= reach")

    for depth, level in enumerate(reversed(levels)):
        boxes = expand_and_prune(
            frontier.withColumn(
                "reach", evaluate_once(F.least("reach", squared_radius))
            )
        )
        if depth:
            boxes = boxes.withColumn(
                "reach", F.min("reach").over(Window.partitionBy(key))
            ).filter("square <= reach")
        child_probes = boxes.selectExpr(key, *by, "x", "y", "reach", "it.slot AS page")
        frontier = child_probes.join(level.hint("merge"), [*by, "page"])
    nearest = (
        expand_and_prune(frontier)
        .groupBy(key)
        .agg(F.min(F.struct("square", "it.x0", "it.y0")).alias("_node"))
    )
    return points.join(nearest.hint("merge"), key, "left").selectExpr(
        *points.columns,
        "_node.x0 AS node_x",
        "_node.y0 AS node_y",
        "sqrt(_node.square) AS distance",
    )


def find_octant_neighbours(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return edges (``a``, ``b``, ``length``) from each ``node`` to its nearest neighbour in each of the four upper octants.

    Positions must be distinct within a group. An octant is the region where two linear forms are both at least their
    value at the node. The search uses the same index as ``find_nearest_nodes``, with each form's maximum stored per box.
    """
    levels = _build_spatial_index(
        nodes,
        by,
        {f"form_{i}": form for i, form in enumerate(_FORMS)} | {"node": "node"},
    )

    def build_octant_predicate(values: list[str]) -> str:
        conditions = [f"{value} >= {form}" for value, form in zip(values, _FORMS)]
        cases = (
            f"WHEN {octant} THEN {conditions[2 * octant]} AND {conditions[2 * octant + 1]}"
            for octant in range(4)
        )
        return f"CASE octant {' '.join(cases)} END"

    may_overlap_octant = build_octant_predicate(
        [f"it.form_{i}" for i in range(len(_FORMS))]
    )
    sample_in_octant = build_octant_predicate(
        [re.sub("[xy]", r"it.sample_\g<0>", form) for form in _FORMS]
    )
    sample_distance = f"IF({sample_in_octant}, nullif(hypot(x - it.sample_x, y - it.sample_y), 0D), NULL)"
    # Distance to the nearest sample in the octant, with a margin for rounding error.
    radius = F.expr(
        f"least(reach, array_min(transform(entries, it -> {sample_distance})) * (1 + 1e-12))"
    )
    box_distance = F.expr(
        "hypot(greatest(it.x0 - x, x - it.x1, 0D), greatest(it.y0 - y, y - it.y1, 0D))"
    )
    search_keys = [*by, "node", "x", "y", "octant"]

    def expand_and_prune(pages: DataFrame) -> DataFrame:
        entries = pages.withColumn("reach", evaluate_once(radius)).select(
            *search_keys, "reach", F.explode("entries").alias("it")
        )
        return (
            entries.filter(may_overlap_octant)
            .withColumn("length", box_distance)
            .filter("length <= reach")
        )

    root_probes = join_lookup(
        spread(nodes.withColumn("page", F.lit(0).cast("long")), *by, "node"),
        levels.pop(),
        [*by, "page"],
    )
    frontier = root_probes.selectExpr(
        "*", "double('Infinity') AS reach", "explode(sequence(0, 3)) AS octant"
    )
    for depth, level in enumerate(reversed(levels)):
        boxes = expand_and_prune(frontier)
        if depth:
            boxes = boxes.withColumn(
                "reach", F.min("reach").over(Window.partitionBy(search_keys))
            ).filter("length <= reach")
        frontier = boxes.selectExpr(*search_keys, "reach", "it.slot AS page").join(
            level.hint("merge"), [*by, "page"]
        )
    min_edge = F.min(F.struct("length", F.col("it.node").alias("b"))).alias("edge")
    nearest = (
        expand_and_prune(frontier)
        .filter("it.node != node")
        .groupBy(*by, "node", "octant")
        .agg(min_edge)
    )
    return nearest.select(*by, F.col("node").alias("a"), "edge.b", "edge.length")


def _build_spatial_index(
    nodes: DataFrame, by: Sequence[str], max_exprs: dict[str, str] | None = None
) -> list[DataFrame]:
    """Build R-tree levels from leaves to roots. Each entry holds a page or node ``slot``, a bounding box and a sample node.

    Each entry also stores the maximum, over its nodes, of every named expression in ``max_exprs``.
    """
    max_exprs = max_exprs or {}
    level_size = get_max_group_size(nodes, by)
    extra_cols = (F.expr(expr).alias(name) for name, expr in max_exprs.items())
    with_z = nodes.select(*by, "x", "y", z_order("x", "y").alias("z"), *extra_cols)
    leaf_exprs = [
        "x AS x0",
        "x AS x1",
        "y AS y0",
        "y AS y1",
        "x AS sample_x",
        "y AS sample_y",
    ]
    boxes = number_rows(with_z, by, ["z", "x", "y"], level_size).selectExpr(
        *by, "row_no AS slot", *leaf_exprs, *max_exprs
    )
    levels = []
    while not levels or level_size > 1:
        pages = boxes.groupBy(*by, F.floor(F.col("slot") / FAN_OUT).alias("page")).agg(
            F.sort_array(F.collect_list(F.struct(*boxes.columns[len(by) :]))).alias(
                "entries"
            )
        )
        level_size = -(-level_size // FAN_OUT)
        levels.append(checkpoint(pages) if level_size > 1 else pages)
        bounds = [
            f"array_{agg_name}(entries.{axis}{side}) AS {axis}{side}"
            for axis in "xy"
            for side, agg_name in enumerate(("min", "max"))
        ]
        sample = [
            f"entries[int(size(entries) / 2)].sample_{axis} AS sample_{axis}"
            for axis in "xy"
        ]
        maxima = (f"array_max(entries.{name}) AS {name}" for name in max_exprs)
        boxes = levels[-1].selectExpr(*by, "page AS slot", *bounds, *sample, *maxima)
    return levels
