"""Travelling salesman tours of province capitals and delivery points, and graph colouring of province maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import holds, is_finite
from coilyard.operators import certificates, maps, tours
from coilyard.operators.graph import TILE_EDGES
from coilyard.sources.geojson import BAD_COORDINATES, parse_keyed_places
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder, materialize, staged

__all__ = ["capital_tours", "certified_tours", "map_four_colouring"]


def capital_tours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find a shortest closed tour of each map's capitals, writing invalid maps and entries to ``skipped``."""
    places = checkpoint(
        parse_keyed_places(
            read_table(spark, data_dir, "province_maps"),
            "map_id",
            "capitals",
            "left_out",
        )
    )
    skipped = places.dropna(subset="reason").select("map_id", "province", "reason")
    overwrite_table(skipped, f"{resolve_job_folder(spark, output_dir)}/skipped")
    stops = places.filter("reason IS NULL").selectExpr(
        "map_id",
        "province",
        "capital",
        "lat AS x",
        "long AS y",
        "1 AS n",
        "0 AS precedence",
    )
    visits = tours.plan_tours(stops, "map_id", "province")
    return visits.select(
        "map_id", "province", "capital", "n_stops", "position", "leg", "tour_length"
    )


def certified_tours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    task_edges: int = TILE_EDGES,
) -> DataFrame:
    """Write a closed tour of each map's capitals and each area's delivery points, with a certified optimality gap.

    Invalid maps, entries and points are written to ``skipped`` with a reason. Existing tours are overwritten only after
    validating that the new tours visit each stop exactly once.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    capitals = parse_keyed_places(
        read_table(spark, data_dir, "province_maps"), "map_id", "capitals", "left_out"
    ).selectExpr(
        "'map' AS kind",
        "map_id AS tour_id",
        "province AS stop",
        "province AS turn",
        "lat AS x",
        "long AS y",
        "reason",
    )
    # Flip the sign bit so the zero-padded hex strings sort in the same order as the signed IDs.
    sort_key = F.lpad(F.hex(F.col("point_id").bitwiseXOR(-(2**63))), 16, "0")
    skip_reason = F.when(~holds(is_finite("x") & is_finite("y")), BAD_COORDINATES)
    points = read_table(spark, data_dir, "delivery_points")
    points = points.select(
        F.lit("area"),
        "area_id",
        F.col("point_id").cast("string"),
        sort_key,
        "x",
        "y",
        skip_reason,
    )
    all_stops = materialize(
        capitals.union(points).withColumn("route", F.concat_ws(" ", "kind", "tour_id"))
    )
    overwrite_table(
        all_stops.dropna(subset="reason").select("kind", "tour_id", "stop", "reason"),
        f"{job_dir}/skipped",
    )

    valid_stops = all_stops.filter("reason IS NULL").drop("reason")
    result_cols = [
        "position",
        "n_stops",
        "tour_length",
        "tree_length",
        "lower_bound",
        "gap",
        "is_optimal",
    ]
    with staged(
        certificates.certify_tours(valid_stops, "route", "turn", task_edges)
    ) as visits:
        certificates.validate_visits(visits, valid_stops, "route", "turn")
        return overwrite_table(
            visits.select("kind", "tour_id", "stop", *result_cols), f"{job_dir}/tours"
        )


def map_four_colouring(
    spark: SparkSession, data_dir: str, colours: int = maps.MAP_COLOURS
) -> DataFrame:
    """Colour each map so that adjacent provinces differ, or report that it is infeasible with ``colours`` colours."""
    return maps.colour_maps(
        read_table(spark, data_dir, "province_maps"), "map_id", colours
    )
