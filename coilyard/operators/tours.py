"""Distributed travelling salesman (TSP) tour planning for the stops of many routes.

Most routes fit in a single task. Longer routes get an initial tour built bottom-up: nearby places are merged into
chains, and nearby chains into longer ones, until one task can order all remaining chain endpoints. Each section of
the initial tour is then improved independently.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import array_sum
from coilyard.functions.records import make_arrow_udf, make_struct, explode_records
from coilyard.kernels.tours import (
    improve_open_path,
    merge_chains,
    lower_bound,
    shortest_tour,
    visit_bound,
)
from coilyard.operators.partitioning import (
    join_lookup,
    get_max_group_size,
    number_rows,
    spread,
)
from coilyard.operators.spatial import z_order
from coilyard.workspace import checkpoint, materialize

# Number of places or chain endpoints that a single task orders from their distance matrix.
SECTION_PLACES = 1000

# Each merge level reduces the chain count by this factor, deferring the longest edges to higher levels.
CHAINS_PER_CHAIN = 6

# Takes places numbered by ``place_no`` and their grouping keys. Returns the ``distance`` of each pair ``a`` < ``b`` per group.
DistanceFunction = Callable[[DataFrame, list[str]], DataFrame]

_TOUR = "array<struct<place_no: int, leg: double>>"
_JOINED = "array<struct<entered: int, leader: int, before: long, joined_length: long>>"


@dataclass(frozen=True)
class Sections:
    """Route places numbered by ``place_no`` within each section, with a ``section`` column if any route is split.

    A single-section route is solved as a closed tour. In a split route, each section is solved as an open path from its
    first place to the first place of the next section, which it holds as a duplicate row flagged ``borrowed``.
    """

    places: DataFrame
    route: str
    any_cut: bool

    @property
    def keys(self) -> list[str]:
        return [self.route, "section"] if self.any_cut else [self.route]

    @property
    def is_passage(self) -> Column:
        """Whether a section's collected ``places`` form an open path to the next section rather than a closed tour."""
        return F.array_max("places.borrowed") if self.any_cut else F.lit(False)


def plan_tours(
    places: DataFrame,
    route_col: str,
    name: str,
    distance_fn: DistanceFunction | None = None,
) -> DataFrame:
    """Order each route's places to minimise closed tour length, using Euclidean distance unless ``distance_fn`` is given.

    Each place needs an ID in the ``name`` column that is unique within its route, coordinates ``x``, ``y`` and a stop
    count ``n``. Each tour starts at the place with the lowest ``precedence``.
    """
    sections = _split_into_sections(places, route_col, name, distance_fn)
    return _build_visits(
        sections,
        _solve_per_group(
            sections.places,
            sections.keys,
            distance_fn,
            _solve_tour_legs,
            _TOUR,
            sections.is_passage,
        ),
    )


def compute_route_lower_bounds(visits: DataFrame, route_col: str) -> DataFrame:
    """Compute ``toll_bound``, a lower bound on Euclidean tour length, for planned routes of 3 to ``SECTION_PLACES`` places."""
    places = visits.select(
        route_col, F.col("position").alias("place_no"), "x", "y", "tour_length"
    )
    tour_length = F.col("places")[0]["tour_length"]
    bounds = _solve_per_group(
        places, [route_col], None, partial(lower_bound, gap=0.0), "double", tour_length
    )
    return bounds.select(route_col, F.col("tour").alias("toll_bound"))


def compute_visit_lower_bounds(places: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Compute ``visit_bound``, a lower bound on tour cost per cell, from ``place_no``, coordinates and ``exit``."""

    def compute_bound(distances: np.ndarray, exits: list[float]) -> float:
        return visit_bound(distances, np.array(exits))

    cell_places = places.select(*cell_keys, "place_no", "x", "y", "exit")
    return _solve_per_group(
        cell_places, cell_keys, None, compute_bound, "double", F.col("places.exit")
    ).selectExpr(*cell_keys, "tour AS visit_bound")


def _split_into_sections(
    places: DataFrame, route_col: str, name: str, distance_fn: DistanceFunction | None
) -> Sections:
    max_route_size = get_max_group_size(places, [route_col])
    if max_route_size <= SECTION_PLACES:
        numbered = number_rows(
            spread(places, route_col), [route_col], ["precedence", name], max_route_size
        )
        return Sections(
            numbered.select(*places.columns, F.col("row_no").alias("place_no")),
            route_col,
            any_cut=False,
        )

    with_z = materialize(_with_z_order(places, route_col))
    is_long = F.col("size") > SECTION_PLACES
    short_routes = number_rows(
        with_z.filter(~is_long), [route_col], ["precedence", name], SECTION_PLACES
    )
    numbered = short_routes.union(
        _build_initial_tour(
            with_z.filter(is_long), route_col, name, distance_fn
        ).select(short_routes.columns)
    )
    row_no = F.col("row_no")
    prev_row_no = F.pmod(F.col("row_no") - 1, "size")
    primary = make_struct(
        section=F.floor(row_no / SECTION_PLACES),
        place_no=row_no % SECTION_PLACES,
        borrowed=False,
    )
    overlap = make_struct(
        section=F.floor(prev_row_no / SECTION_PLACES),
        place_no=prev_row_no % SECTION_PLACES + 1,
        borrowed=True,
    )
    assignments = F.when(
        is_long & (primary.place_no == 0), F.array(primary, overlap)
    ).otherwise(F.array(primary))
    return Sections(
        checkpoint(numbered.select(*places.columns, F.inline(assignments))),
        route_col,
        any_cut=True,
    )


def _with_z_order(places: DataFrame, route_col: str) -> DataFrame:
    """Add the route's ``size`` and the Z-order code ``z`` to each place."""
    extent = F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    route_stats = places.groupBy(route_col).agg(
        F.count("*").alias("size"),
        make_struct(x=F.min("x"), y=F.min("y")).alias("corner"),
        F.try_divide(F.lit(2**20 - 1), extent).alias("zoom"),
    )
    z = z_order("(x - corner.x) * zoom", "(y - corner.y) * zoom")
    return join_lookup(places, route_stats, [route_col]).select(
        *places.columns, "size", z.alias("z")
    )


def _build_initial_tour(
    places: DataFrame, route_col: str, name: str, distance_fn: DistanceFunction | None
) -> DataFrame:
    """Assign places from ``_with_z_order`` a ``row_no`` along a heuristic tour that begins at the route's start.

    During merging, each place has a zero-based ``rank`` in a ``chain`` of ``length`` places. Chains start as singletons.
    """
    pending = places.withColumns(
        {"chain": F.col(name), "rank": F.lit(0), "length": F.lit(1)}
    )
    completed = []
    while not pending.isEmpty():
        merged = join_lookup(
            pending,
            _merge_chain_level(pending, route_col, distance_fn),
            [route_col, "chain"],
        ).withColumns(
            {
                "chain": F.col("joined"),
                "rank": F.col("before") + F.abs(F.col("rank") - F.col("entered_at")),
                "length": F.col("joined_length"),
            }
        )
        merged = materialize(merged.select(pending.columns))
        pending = merged.filter("length < size")
        completed.append(merged.filter("length = size"))
    ranked = reduce(DataFrame.union, completed)
    start_ranks = ranked.groupBy(route_col).agg(
        F.min_by("rank", F.struct("precedence", name)).alias("start")
    )
    return join_lookup(ranked, start_ranks, [route_col]).withColumn(
        "row_no", F.pmod(F.col("rank") - F.col("start"), "size")
    )


def _merge_chain_level(
    places: DataFrame, route_col: str, distance_fn: DistanceFunction | None
) -> DataFrame:
    """Map each chain to its merged chain (``joined``), its offset there (``before``) and its entry rank (``entered_at``)."""
    chains_per_section = SECTION_PLACES // 2
    keys = [route_col, "section"]
    heads = places.filter("rank = 0").select(route_col, "chain", "z")
    chains = join_lookup(
        number_rows(heads, [route_col], ["z", "chain"]),
        heads.groupBy(route_col).count(),
        [route_col],
    ).select(
        route_col,
        "chain",
        F.floor(F.col("row_no") / chains_per_section).alias("section"),
        (F.col("count") <= chains_per_section).alias("is_last"),
    )
    endpoints = places.filter("rank IN (0, length - 1)").join(
        chains, [route_col, "chain"]
    )
    endpoints = number_rows(
        endpoints, keys, ["chain", "rank"], SECTION_PLACES
    ).withColumnRenamed("row_no", "place_no")
    solver_args = (
        F.col("places")[0]["is_last"],
        F.col("places.chain"),
        F.col("places.length"),
    )
    solutions = _solve_per_group(
        checkpoint(endpoints),
        keys,
        distance_fn,
        _merge_section_chains,
        _JOINED,
        *solver_args
    )
    return solutions.select(route_col, "places", F.inline("tour")).selectExpr(
        route_col,
        "places[entered].chain AS chain",
        "places[entered].rank AS entered_at",
        "places[leader].chain AS joined",
        "before",
        "joined_length",
    )


def _merge_section_chains(
    distances: np.ndarray, is_last: bool, chain_of: list, lengths: list[int]
) -> list[tuple]:
    chains = [
        list(endpoints)
        for _, endpoints in groupby(range(len(chain_of)), chain_of.__getitem__)
    ]
    rows = []
    for merged_chain in merge_chains(
        distances, chains, 1 if is_last else max(len(chains) // CHAINS_PER_CHAIN, 2)
    ):
        entry_points = [
            next(endpoints)
            for _, endpoints in groupby(merged_chain, chain_of.__getitem__)
        ]
        offsets = [0, *accumulate(lengths[endpoint] for endpoint in entry_points)]
        rows += [
            (endpoint, entry_points[0], offset, offsets[-1])
            for endpoint, offset in zip(entry_points, offsets)
        ]
    return rows


def _solve_per_group(
    places: DataFrame,
    keys: list[str],
    distance_fn: DistanceFunction | None,
    solver: Callable,
    return_type: str,
    *solver_args: Column
) -> DataFrame:
    """Run ``solver`` on each group's distance matrix, returning a row with the sorted ``places`` and the result as ``tour``."""
    grouped = _collect_sorted(places, keys, "place_no", "places")
    upper_triangle = F.lit(None).cast("array<double>")
    if distance_fn:
        pair_distances = _collect_sorted(
            distance_fn(places, keys).select(*keys, "a", "b", "distance"),
            keys,
            "a",
            "cells",
        )
        grouped = grouped.join(pair_distances.hint("merge"), keys, "left")
        upper_triangle = F.col("cells.distance")
    solver_udf = make_arrow_udf(
        lambda xs, ys, triangle, *args: solver(
            _build_distance_matrix(xs, ys, triangle), *args
        ),
        return_type,
    )
    return grouped.withColumn(
        "tour", solver_udf("places.x", "places.y", upper_triangle, *solver_args)
    ).drop("cells")


def _collect_sorted(
    rows: DataFrame, keys: list[str], first: str, alias: str
) -> DataFrame:
    record = F.struct(
        first, *(name for name in rows.columns if name not in (first, *keys))
    )
    return (
        spread(rows, *keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(record)).alias(alias))
    )


def _build_visits(sections: Sections, tours: DataFrame) -> DataFrame:
    """Return one row per place, with the ``position`` of its first stop and the ``leg`` distance to the next place.

    The query fails unless every place is visited exactly once.
    """
    last_primary_index = F.size("places") - 1 - sections.is_passage.cast("int")
    is_complete = F.sort_array("tour.place_no") == F.sequence(
        F.lit(0), last_primary_index
    )
    tour_length = F.when(is_complete, array_sum("tour.leg")).otherwise(
        F.raise_error("a tour misses or repeats a stop")
    )
    n_stops = F.expr(
        "aggregate(tour, 0L, (total, it) -> total + places[it.place_no].n)"
    )
    totals = {"before": F.lit(0), "n_stops": n_stops, "tour_length": tour_length}
    if sections.any_cut:
        tours = checkpoint(tours)
        route_window = Window.partitionBy(sections.route)
        route_totals = {
            name: F.sum(name).over(route_window) for name in ("n_stops", "tour_length")
        }
        route_totals["before"] = F.sum("n_stops").over(
            route_window.orderBy("section")
        ) - F.col("n_stops")
        section_totals = tours.withColumns(totals).select(*sections.keys, *totals)
        tours = tours.join(section_totals.withColumns(route_totals), sections.keys)
    else:
        tours = tours.select("*", explode_records([make_struct(**totals)]))
    visits = tours.select("*", F.posexplode("tour").alias("at", "visit")).select(
        *sections.keys,
        *totals,
        "at",
        "visit.leg",
        F.inline(F.array(F.col("places")[F.col("visit.place_no")]))
    )
    position = (
        F.col("before")
        + F.sum("n").over(Window.partitionBy(*sections.keys).orderBy("at"))
        - F.col("n")
        + 1
    )
    return visits.withColumns(
        {"position": position.cast("int"), "n_stops": F.col("n_stops").cast("int")}
    )


def _build_distance_matrix(
    xs: list[float], ys: list[float], upper_triangle: list[float] | None
) -> np.ndarray:
    if upper_triangle is None:
        return np.hypot(np.subtract.outer(xs, xs), np.subtract.outer(ys, ys))
    distances = np.zeros((len(xs), len(xs)))
    distances[np.triu_indices(len(xs), 1)] = upper_triangle
    return distances + distances.T


def _solve_tour_legs(distances: np.ndarray, is_passage: bool) -> list[tuple]:
    path = (
        improve_open_path(distances)
        if is_passage
        else np.append(shortest_tour(distances), 0)
    )
    return list(zip(path.tolist(), distances[path[:-1], path[1:]].tolist()))
