"""Closed tours in the plane, each with a lower bound that certifies its optimality gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.kernels.tours import MAX_EXACT_NODES
from coilyard.operators import tours
from coilyard.operators.graph import TILE_EDGES
from coilyard.operators.partitioning import (
    join_lookup,
    join_materialised_lookup,
    get_max_group_size,
    number_rows,
)
from coilyard.operators.spanning import compute_mst_lengths
from coilyard.workspace import map_concurrently, materialize

# A tour counts as optimal if its gap is within floating-point rounding error.
OPTIMALITY_GAP_TOLERANCE = 1e-9


def certify_tours(
    stops: DataFrame, tour_col: str, order_col: str, edges_per_task: int = TILE_EDGES
) -> DataFrame:
    """Add each stop's ``position`` in a closed tour, along with that tour's metrics.

    ``stops`` must be materialized and have finite ``x`` and ``y``. ``order_col`` must be unique within a tour, and its
    minimum gets position 1. Stops with identical coordinates get consecutive positions.

    - ``n_stops``, ``tour_length``, and the ``tree_length`` of the stops' minimum spanning tree;
    - ``lower_bound`` on any tour: the tour length if solved exactly, otherwise the maximum of the 1-tree bound, twice
      the bounding box diagonal, and a bound with node penalties (over all locations if they fit in one task, otherwise
      from ``compute_cell_lower_bounds``);
    - ``gap``, the relative excess of the length over the bound, and the resulting ``is_optimal`` flag.
    """
    # Adding zero normalizes -0.0 to 0.0, so both map to the same location.
    stops = stops.withColumns({axis: F.col(axis) + 0.0 for axis in "xy"})
    location_keys = [tour_col, "x", "y"]
    locations = materialize(
        stops.groupBy(location_keys).agg(
            F.count("*").alias("n"), F.min(order_col).alias("node")
        )
    )
    box_bound = (2 * F.hypot(*(F.max(axis) - F.min(axis) for axis in "xy"))).alias(
        "box_bound"
    )
    tour_stats = materialize(
        locations.groupBy(tour_col).agg(
            F.min("node").alias("start"), F.count("*").alias("n_places"), box_bound
        )
    )
    locations = materialize(
        join_materialised_lookup(locations, tour_stats, [tour_col])
        .withColumn("is_start", F.expr("node = start"))
        .drop("start")
    )

    def plan_visits() -> DataFrame:
        planned = tours.plan_tours(
            locations.withColumn("precedence", ~F.col("is_start")), tour_col, "node"
        )
        return planned.select(
            *location_keys,
            "n_places",
            "box_bound",
            "position",
            "n_stops",
            "tour_length",
        )

    steps = [
        plan_visits,
        lambda: compute_mst_lengths(locations, tour_col, edges_per_task),
        lambda: compute_cell_lower_bounds(locations, tour_col),
    ]
    visits, mst_lengths, cell_bounds = map_concurrently(
        stops.sparkSession, lambda step: materialize(step()), steps
    )
    heuristic_visits = visits.filter(
        F.col("n_places").between(MAX_EXACT_NODES + 1, tours.SECTION_PLACES)
    )
    length = F.col("tour_length")
    bound = F.col("lower_bound")
    tightest_bound = F.when(
        F.col("n_places") > MAX_EXACT_NODES,
        F.greatest("one_tree", "toll_bound", "cell_bound", "box_bound"),
    )
    metrics = (
        visits.filter("position = 1")
        .join(mst_lengths, tour_col, "left")
        .join(cell_bounds, tour_col, "left")
        .join(
            tours.compute_route_lower_bounds(heuristic_visits, tour_col),
            tour_col,
            "left",
        )
        .withColumns(
            {
                "tree_length": F.coalesce("tree_length", F.lit(0.0)),
                "lower_bound": F.least(length, tightest_bound),
            }
        )
        .withColumn("gap", F.when(length > 0, length / bound - 1).otherwise(0.0))
        .select(
            tour_col,
            "tree_length",
            "lower_bound",
            "gap",
            (F.col("gap") <= OPTIMALITY_GAP_TOLERANCE).alias("is_optimal"),
        )
    )
    numbered_stops = join_materialised_lookup(
        number_rows(
            stops, location_keys, [order_col], get_max_group_size(stops, location_keys)
        ),
        visits,
        location_keys,
    )
    positioned_stops = numbered_stops.selectExpr(
        *stops.columns, "int(position + row_no) AS position", "n_stops", "tour_length"
    )
    return join_materialised_lookup(positioned_stops, materialize(metrics), [tour_col])


def compute_cell_lower_bounds(locations: DataFrame, tour_col: str) -> DataFrame:
    """Compute ``cell_bound``, a lower bound on the length of each tour whose ``n_places`` is too large for one task.

    The plane is partitioned into strips, then into cells of at most ``SECTION_PLACES`` distinct locations. An edge
    between two cells is at least as long as the sum of the distances from its endpoints to their own cell boundaries,
    so each cell can be bounded independently and the bounds summed.
    """
    large_tours = locations.filter(F.col("n_places") > tours.SECTION_PLACES)
    if large_tours.isEmpty():
        return large_tours.select(tour_col, F.lit(0.0).alias("cell_bound"))
    unpartitioned = large_tours.selectExpr(
        tour_col, "x", "y", "n_places AS size", "double(NULL) AS exit"
    )
    n_cells = F.col("size") / tours.SECTION_PLACES
    strips = _partition_along_axis(
        unpartitioned, [tour_col], "xy", "strip", F.ceil(F.sqrt(n_cells))
    ).drop("place_no")
    cells = _partition_along_axis(
        strips, [tour_col, "strip"], "yx", "cell", F.ceil(n_cells)
    )
    bounds = tours.compute_visit_lower_bounds(cells, [tour_col, "strip", "cell"])
    return bounds.groupBy(tour_col).agg(F.sum("visit_bound").alias("cell_bound"))


def _partition_along_axis(
    locations: DataFrame,
    group_cols: list[str],
    axes: str,
    partition_col: str,
    n_partitions: Column,
) -> DataFrame:
    """Split each group of ``size`` rows into equal partitions along the first axis.

    Boundaries lie midway between adjacent partitions. Each location gets its partition number in ``partition_col``,
    that partition's ``size``, and the distance to the nearest boundary so far in ``exit``.
    """
    axis = F.col(axes[0])
    window = Window.partitionBy(*group_cols).orderBy(partition_col)
    numbered = number_rows(locations, group_cols, list(axes)).withColumnRenamed(
        "row_no", "place_no"
    )
    partitioned = numbered.withColumn(
        partition_col, F.floor(F.col("place_no") * n_partitions / F.col("size"))
    ).drop("size")
    extents = partitioned.groupBy(*group_cols, partition_col).agg(
        F.count("*").alias("size"), F.min(axis).alias("low"), F.max(axis).alias("high")
    )
    start = (F.lag("high").over(window) + F.col("low")) / 2
    end = (F.col("high") + F.lead("low").over(window)) / 2
    with_boundaries = join_lookup(
        partitioned,
        extents.select(
            *group_cols, partition_col, "size", start.alias("start"), end.alias("end")
        ),
        [*group_cols, partition_col],
    )
    return with_boundaries.withColumn(
        "exit", F.least("exit", axis - F.col("start"), F.col("end") - axis)
    ).drop("start", "end")


def validate_visits(
    visits: DataFrame, stops: DataFrame, tour_col: str, order_col: str
) -> None:
    """Raise unless every stop is visited exactly once and each tour's positions are consecutive from 1."""
    n_positions = F.count_distinct(
        F.when(F.col("position").between(1, F.col("n_stops")), F.col("position"))
    )
    is_complete = (n_positions == F.count("*")) & (F.count("*") == F.max("n_stops"))
    signed_counts = stops.select(tour_col, order_col, F.lit(1).alias("n")).union(
        visits.select(tour_col, order_col, F.lit(-1))
    )
    count_checks = (
        signed_counts.groupBy(tour_col, order_col)
        .agg((F.sum("n") == 0).alias("holds"))
        .drop(order_col)
    )
    if (
        violations := count_checks.union(visits.groupBy(tour_col).agg(is_complete))
        .filter("NOT holds")
        .take(1)
    ):
        raise ArithmeticError(
            f"tour {violations[0][tour_col]} misses or repeats a stop"
        )
