"""Hourly power generation: plant parameters, dispatch, unit commitment and audits of metered output."""

from dataclasses import fields
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, clamp, finite, finite_or_zero
from coilyard.functions.records import (
    find,
    evaluate_once,
    make_arrow_udf,
    positions,
    make_struct,
    explode_records,
)
from coilyard.kernels import commitment
from coilyard.operators.cases import Requirements, all_finite_non_negative
from coilyard.operators.partitioning import spread

KEY = "day_id"

# Minimum output while running and maximum hourly ramp, as fractions of capacity by plant type.
MUST_RUN_TYPE = "NUCLEAR"
FAST_PLANT_TYPES = ("BIOMASS", "GAS", "HYDRO", "OIL")
MUST_RUN_MINIMUM, OTHER_MINIMUM = 0.8, 0.01
MUST_RUN_RAMP = 0.2
FAST_RAMP = 1.0
OTHER_RAMP = 0.25

PLANT_TYPES = ("NUCLEAR", "COAL", "GAS", "HYDRO", "OIL", "BIOMASS")
TARIFF_FIELDS = ("fuel_cost", "operating_cost", "startup_cost")
COST_COMPONENTS = ("fuel", "health", "operating", "startup", "shutdown")
LIMIT_TOLERANCE = 1e-6

# Optimality gap: a commitment is accepted only once its cost is proven to be this close to the minimum.
COST_GAP = 0.02


def with_plant_parameters(days: DataFrame) -> DataFrame:
    """Add tariffs and operating limits to each day's ``plants``. Non-finite numbers become null."""

    def enrich_plant(plant: Column, tariff: Column) -> Column:
        must_run = plant.plant_type.eqNullSafe(MUST_RUN_TYPE)
        capacity = finite(plant.capacity)
        ramp = (
            F.when(must_run, MUST_RUN_RAMP)
            .when(plant.plant_type.isin(*FAST_PLANT_TYPES), FAST_RAMP)
            .otherwise(OTHER_RAMP)
        )
        return make_struct(
            **{
                name: plant[name]
                for name in ("plant", "plant_type", "health_costs", "metered")
            },
            **{name: finite(tariff[name]) for name in TARIFF_FIELDS},
            capacity=capacity,
            must_run=must_run,
            min_mw=F.when(must_run, MUST_RUN_MINIMUM).otherwise(OTHER_MINIMUM)
            * capacity,
            ramp_mw=ramp * capacity,
        )

    def find_tariff(plant: Column) -> Column:
        return find(
            "tariffs",
            lambda tariff: (tariff.cost_year == F.year("plan_date"))
            & (tariff.fuel_type == plant.fuel_type),
        )

    plants = F.zip_with("plants", F.transform("plants", find_tariff), enrich_plant)
    return days.select(KEY, "grid", "loads", evaluate_once(plants).alias("plants"))


def build_requirements(*tariff_fields: str) -> Requirements:
    """Require finite, non-negative loads, capacities and ``tariff_fields`` on days with plant parameters."""
    required_cols = [
        "loads",
        "plants.capacity",
        *(f"plants.{name}" for name in tariff_fields),
    ]
    return {f"unusable {name}": all_finite_non_negative(name) for name in required_cols}


def explode_plant_hours(days: DataFrame, keep_empty_days: bool = False) -> DataFrame:
    """Explode to one row per plant and ``hour_no``, with plant parameters, ``load_mw``, ``health_cost`` and reading."""
    explode = F.explode_outer if keep_empty_days else F.explode
    plants = (
        days.select("*", F.posexplode("plants").alias("plant_no", "it"))
        .select("*", "it.*")
        .drop("plants", "it")
    )
    hour_index = F.col("at")
    return plants.withColumn("at", explode(positions(F.size("loads")))).withColumns(
        {
            "hour_no": hour_index + 1,
            "load_mw": F.get("loads", hour_index),
            "health_cost": finite_or_zero(F.get("health_costs", hour_index)),
            "reading": finite(F.get("metered", hour_index)),
            "previous_reading": finite(F.get("metered", hour_index - 1)),
        }
    )


def merit_order(days: DataFrame) -> DataFrame:
    """Dispatch each hour in merit order: must-run minimum output first, then the cheapest spare capacity."""
    hour_window = Window.partitionBy(KEY, "hour_no")
    preceding_window = hour_window.orderBy("unit_cost", "plant_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    must_run_mw = F.when(F.col("must_run"), F.col("min_mw")).otherwise(0.0)
    offers = explode_plant_hours(days.repartition(KEY)).withColumns(
        {
            "unit_cost": F.col("fuel_cost") + F.col("health_cost"),
            "floor": must_run_mw,
            "spare": F.col("capacity") - must_run_mw,
        }
    )
    residual_load = F.col("load_mw") - F.sum("floor").over(hour_window)
    dispatched_mw = clamp(
        residual_load - F.coalesce(F.sum("spare").over(preceding_window), F.lit(0.0)),
        0.0,
        F.col("spare"),
    )
    return offers.select(
        KEY,
        "plant",
        "hour_no",
        "unit_cost",
        (F.col("floor") + dispatched_mw).alias("output_mw"),
        (
            residual_load - clamp(residual_load, 0.0, F.sum("spare").over(hour_window))
        ).alias("shortfall_mw"),
    )


def add_schedule_flags(plant_hours: DataFrame) -> DataFrame:
    """Add on, start and stop flags and load and ramp violation flags, based on the meter readings."""
    current = F.col("reading")
    previous = F.col("previous_reading")
    after_first_hour = F.col("hour_no") > 1
    below_minimum = (F.col("min_mw") - current > LIMIT_TOLERANCE) & (
        (current > 0) | F.col("must_run")
    )
    excess = current - F.col("capacity")
    return _add_commitment_flags(plant_hours, current > 0, previous > 0).withColumns(
        {
            "load_violation": F.when(
                excess.isNotNull(), (excess > LIMIT_TOLERANCE) | below_minimum
            ),
            "ramp_violation": after_first_hour
            & (F.abs(current - previous) - F.col("ramp_mw") > LIMIT_TOLERANCE),
        }
    )


def _add_commitment_flags(
    plant_hours: DataFrame, is_on: Column, was_on: Column
) -> DataFrame:
    after_first_hour = F.col("hour_no") > 1
    return plant_hours.withColumns(
        {
            "is_on": is_on,
            "started": after_first_hour & (is_on > was_on),
            "stopped": after_first_hour & (is_on < was_on),
        }
    )


def _hourly_costs(output_col: str) -> dict[str, Column]:
    charges = {
        "fuel": ("is_on", F.col(output_col) * F.col("fuel_cost")),
        "health": ("is_on", F.col(output_col) * F.col("health_cost")),
        "operating": ("is_on", F.col("operating_cost")),
        "startup": ("started", F.col("startup_cost")),
        "shutdown": ("stopped", F.col("startup_cost")),
    }
    return {
        name: F.when(F.col(flag), amount).otherwise(0.0)
        for name, (flag, amount) in charges.items()
    }


def sum_costs(
    flagged_hours: DataFrame, output_col: str, group_cols: list[str]
) -> DataFrame:
    """Sum the five cost components per group. Expects plant hours with on, start and stop flags and ``output_col``."""
    return flagged_hours.groupBy(*group_cols).agg(
        *(F.sum(cost).alias(name) for name, cost in _hourly_costs(output_col).items())
    )


def compute_cost_breakdown(days: DataFrame) -> DataFrame:
    """Aggregate metered schedule costs per plant, per grid and overall, excluding plant days without a tariff."""
    priced_hours = explode_plant_hours(days, keep_empty_days=True).dropna(
        subset=list(TARIFF_FIELDS)
    )
    plant_costs = sum_costs(
        add_schedule_flags(priced_hours), "reading", ["grid", "plant"]
    )
    overall_scope = make_struct(scope="all", grid="", plant="")
    scopes = [
        make_struct(scope="plant", grid=F.col("grid"), plant=F.col("plant")),
        make_struct(scope="grid", grid=F.col("grid"), plant=""),
    ]
    zero_costs = days.sparkSession.range(1, numPartitions=1).select(
        explode_records([overall_scope]), *(F.lit(0.0) for _ in COST_COMPONENTS)
    )
    scoped_costs = plant_costs.select(
        explode_records([*scopes, overall_scope]), *COST_COMPONENTS
    ).union(zero_costs)
    totals = scoped_costs.groupBy("scope", "grid", "plant").agg(
        *(F.sum(name).alias(name) for name in COST_COMPONENTS)
    )
    return totals.withColumn("total", sum_columns(map(F.col, COST_COMPONENTS)))


def compute_hourly_generation_mix(days: DataFrame) -> DataFrame:
    """Pivot metered gigawatts per day and hour by plant type, rounding half to even in decimal arithmetic."""
    pivot_values = [*(name.lower() for name in PLANT_TYPES), "other"]
    readings = (
        days.select(
            KEY,
            F.size("loads").alias("n_hours"),
            F.inline_outer(F.arrays_zip("plants.plant_type", "plants.metered")),
        )
        .withColumn(
            "kind",
            F.when(
                F.col("plant_type").isin(*PLANT_TYPES), F.lower("plant_type")
            ).otherwise("other"),
        )
        .withColumn("at", F.explode(positions(F.col("n_hours"))))
        .select(
            KEY,
            (F.col("at") + 1).alias("hour_no"),
            "kind",
            finite_or_zero(F.get("metered", "at")).alias("mw"),
        )
        .withColumn("exact", F.col("mw").try_cast("decimal(28, 12)"))
    )
    # Readings that overflow the decimal type are too large for rounding to 0.01 GW to matter.
    rounded = (F.bround(F.sum("exact"), -1) / 1000).cast("double")
    gigawatts = F.when(F.count("exact") == F.count("mw"), rounded).otherwise(
        F.sum("mw") / 1000
    )
    return (
        readings.groupBy(KEY, "hour_no")
        .pivot("kind", pivot_values)
        .agg(gigawatts)
        .fillna(0.0, pivot_values)
    )


def commit_units(days: DataFrame, gap: float = COST_GAP) -> DataFrame:
    """Solve unit commitment for each day and add the result as a ``schedule`` column.

    The schedule holds on flags and outputs by plant and hour, the cost and a proven lower bound, or is null if no
    schedule is found.
    """
    solve_udf = make_arrow_udf(
        partial(_schedule_day, gap),
        "struct<on: array<array<boolean>>, outputs: array<array<double>>, cost: double, lower_bound: double>",
    )
    parameter_cols = [f"plants.{field.name}" for field in fields(commitment.Day)[2:]]
    non_empty_days = spread(
        days.filter((F.size("plants") > 0) & (F.size("loads") > 0)), KEY
    )
    return non_empty_days.withColumn(
        "schedule",
        solve_udf("loads", "plants.fuel_cost", "plants.health_costs", *parameter_cols),
    )


def explode_scheduled_hours(scheduled_days: DataFrame) -> DataFrame:
    """Explode scheduled days into plant hours with the planned ``output_mw`` and on, start and stop flags."""
    schedule = F.col("schedule")
    plant_no = F.col("plant_no")
    hour_index = F.col("at")
    flagged_hours = _add_commitment_flags(
        explode_plant_hours(scheduled_days),
        F.get(schedule.on[plant_no], hour_index),
        F.get(schedule.on[plant_no], hour_index - 1),
    )
    return flagged_hours.withColumns(
        {
            "feasible": schedule.isNotNull(),
            "output_mw": schedule.outputs[plant_no][hour_index],
            "total_cost": schedule.cost,
            "lower_bound": schedule.lower_bound,
        }
    )


def _schedule_day(
    gap: float, loads: list, fuel_costs: list, health_costs: list, *figures: list
):
    health_matrix = np.zeros((len(fuel_costs), len(loads)))
    for row, plant_costs in zip(health_matrix, health_costs):
        row[: len(plant_costs or [])] = np.array(plant_costs or [], dtype=float)[
            : len(loads)
        ]
    unit_costs = np.c_[fuel_costs] + np.where(
        np.isfinite(health_matrix), health_matrix, 0.0
    )
    day = commitment.Day(
        np.array(loads), unit_costs, *(np.c_[parameter] for parameter in figures)
    )
    solution = commitment.schedule(day, gap)
    return solution and (solution[0].tolist(), solution[1].tolist(), *solution[2:])
