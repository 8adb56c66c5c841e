"""Power grid jobs: demand profiles, plant parameters, generation schedules and audits of metered output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.numeric import finite
from coilyard.operators import generation
from coilyard.operators.cases import filter_valid_cases
from coilyard.operators.partitioning import ensure_min_partitions
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder

__all__ = [
    "load_day_profile",
    "plant_hour_parameters",
    "merit_order_dispatch",
    "unit_commitment",
    "schedule_events",
    "schedule_cost_breakdown",
    "generation_mix_matrix",
]

PLANNING_DAY = date(2011, 7, 1)
PLANT_HOUR_KEYS = [generation.KEY, "plant", "hour_no"]


def _read_grid_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return generation.with_plant_parameters(read_table(spark, data_dir, "grid_days"))


def _read_valid_grid_days(
    spark: SparkSession, data_dir: str, job_dir: str, *tariff_fields: str
) -> DataFrame:
    return filter_valid_cases(
        _read_grid_days(spark, data_dir),
        generation.KEY,
        generation.build_requirements(*tariff_fields),
        f"{job_dir}/skipped",
    )


def load_day_profile(
    spark: SparkSession, data_dir: str, day: date = PLANNING_DAY
) -> DataFrame:
    """Return each grid's hourly demand on the planning day."""
    grid_days = read_table(spark, data_dir, "grid_days").filter(
        F.col("plan_date") == F.lit(day.isoformat()).cast("date")
    )
    return grid_days.select(generation.KEY, "grid", F.posexplode("loads")).select(
        generation.KEY,
        "grid",
        (F.col("pos") + 1).alias("hour_no"),
        finite("col").alias("load_mw"),
    )


def plant_hour_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's hourly costs and operating limits. Shutdown cost equals startup cost."""
    plant_hours = generation.explode_plant_hours(
        _read_grid_days(spark, data_dir)
    ).withColumn("shutdown_cost", F.col("startup_cost"))
    cost_columns = [
        "fuel_cost",
        "health_cost",
        "operating_cost",
        "startup_cost",
        "shutdown_cost",
    ]
    return plant_hours.select(*PLANT_HOUR_KEYS, *cost_columns, "min_mw", "ramp_mw")


def merit_order_dispatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Meet each hour's demand from must-run output and then the cheapest plants, ignoring ramps and fixed costs."""
    return generation.merit_order(
        _read_valid_grid_days(
            spark, data_dir, resolve_job_folder(spark, output_dir), "fuel_cost"
        )
    )


def unit_commitment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap: float = generation.COST_GAP,
) -> DataFrame:
    """Schedule plants at near-minimum cost within load and ramp limits, and write each day's costs and lower bound."""
    job_dir = resolve_job_folder(spark, output_dir)
    grid_days = _read_valid_grid_days(
        spark, data_dir, job_dir, *generation.TARIFF_FIELDS
    )
    plant_hours = generation.explode_scheduled_hours(
        checkpoint(generation.commit_units(grid_days, gap))
    )
    group_keys = [generation.KEY, "total_cost", "lower_bound"]
    daily_costs = generation.sum_costs(
        plant_hours.filter("feasible"), "output_mw", group_keys
    )
    overwrite_table(daily_costs, f"{job_dir}/day_costs")
    return plant_hours.select(
        *PLANT_HOUR_KEYS, "feasible", "is_on", "output_mw", "total_cost"
    )


def schedule_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hours in which each plant actually ran, started, stopped or violated its load or ramp limits."""
    flagged_hours = generation.add_schedule_flags(
        generation.explode_plant_hours(_read_grid_days(spark, data_dir))
    )
    return flagged_hours.select(
        *PLANT_HOUR_KEYS,
        "is_on",
        "started",
        "stopped",
        "load_violation",
        "ramp_violation",
    )


def schedule_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the metered schedules' costs by category, per plant, per grid and overall."""
    return generation.compute_cost_breakdown(_read_grid_days(spark, data_dir))


def generation_mix_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly metered output by plant type, in gigawatts."""
    return generation.compute_hourly_generation_mix(
        ensure_min_partitions(read_table(spark, data_dir, "grid_days"))
    )
