"""Car rental fleet jobs: optimise weekly plans and repair capacity, and audit the managers' weekly plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.operators import rental_planning, rentals
from coilyard.operators.cases import Requirements, filter_valid_cases
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder

__all__ = [
    "rental_fleet_plan",
    "rental_repair_expansion",
    "rental_lane_margins",
    "rental_returns_balance",
    "rental_plan_economics",
]


def _read_valid_fleets(
    spark: SparkSession, data_dir: str, job_dir: str, requirements: Requirements
) -> DataFrame:
    return filter_valid_cases(
        read_table(spark, data_dir, "rental_fleets"),
        rentals.KEY,
        requirements,
        f"{job_dir}/skipped",
    )


def rental_fleet_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Optimise each fleet's size and morning stock per depot, and write the daily transfers."""
    job_dir = resolve_job_folder(spark, output_dir)
    fleets = _read_valid_fleets(
        spark, data_dir, job_dir, rental_planning.build_requirements()
    )
    weekly_plans = checkpoint(rental_planning.optimise_weekly_plans(fleets))
    overwrite_table(
        rental_planning.compute_daily_transfers(weekly_plans), f"{job_dir}/moves"
    )
    return rental_planning.depot_days(weekly_plans)


def rental_repair_expansion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the depots where each fleet should add repair capacity, and write the resulting weekly plan."""
    job_dir = resolve_job_folder(spark, output_dir)
    fleets = _read_valid_fleets(
        spark, data_dir, job_dir, rental_planning.build_requirements(expansions=True)
    )
    weekly_plans = checkpoint(
        rental_planning.optimise_weekly_plans_with_expansions(fleets)
    )
    overwrite_table(rental_planning.depot_days(weekly_plans), f"{job_dir}/depot_days")
    overwrite_table(
        rental_planning.compute_daily_transfers(weekly_plans), f"{job_dir}/moves"
    )
    depot_expansions = F.explode(F.map_from_arrays("depot_names", "bought")).alias(
        "depot", "n_bought"
    )
    return weekly_plans.select(
        rentals.KEY, depot_expansions, F.col("owned").alias("cars"), "profit"
    )


def rental_lane_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected demand and margin of one-way rentals by origin, destination, weekday and duration."""
    return rentals.compute_lane_margins(read_table(spark, data_dir, "rental_fleets"))


def rental_returns_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project rental returns under the managers' weekly plan, and report discrepancies in its morning stock levels."""
    job_dir = resolve_job_folder(spark, output_dir)
    return rentals.compute_returns_balance(
        _read_valid_fleets(
            spark, data_dir, job_dir, rentals.build_balance_requirements()
        )
    )


def rental_plan_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the fleet size and profit implied by the managers' weekly plan."""
    job_dir = resolve_job_folder(spark, output_dir)
    return rentals.compute_plan_economics(
        _read_valid_fleets(
            spark, data_dir, job_dir, rentals.build_economics_requirements()
        )
    )
