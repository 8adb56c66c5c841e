"""Blend ore from multiple mines to a target quality and schedule mine closures."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, array_sum, clamp
from coilyard.functions.records import evaluate_once, make_arrow_udf, make_struct
from coilyard.operators.cases import (
    Requirements,
    all_finite_non_negative,
    enumerate_site_combinations,
)
from coilyard.operators.partitioning import get_max_row_per_key, spread

KEY = "mine_case_id"

# Maximum number of active mines per year, revenue per ton of blend, and annual discount rate.
MAX_WORKING_MINES = 3
PRICE = 10.0
DISCOUNT_RATE = 0.1

# Ore quality within this tolerance is treated as equal to the target.
QUALITY_TOLERANCE = 1e-9


def build_requirements(*extra_numeric_cols: str) -> Requirements:
    return {
        f"unusable {name}": all_finite_non_negative(name)
        for name in ("mines.capacity", "mines.quality", "targets", *extra_numeric_cols)
    }


def enumerate_blends(
    cases_df: DataFrame, max_working_mines: int = MAX_WORKING_MINES
) -> DataFrame:
    """Return the maximum ``blend`` and per-site ``tons`` for each year and set of ``sites``, including the empty set.

    Ore above and below the target quality must cancel exactly, so the smaller total deviation is the budget for both.
    Each side allocates it greedily, closest to the target first. Sets with an idle mine duplicate a smaller set and
    are dropped.
    """

    def build_ore_struct(mine: Column, site: Column) -> Column:
        gap = mine.quality - F.col("target")
        return make_struct(
            site=site,
            gap=F.when(F.abs(gap) < QUALITY_TOLERANCE, 0.0).otherwise(gap),
            capacity=mine.capacity,
        )

    years_df = spread(cases_df, KEY).select(
        KEY, "mines", F.posexplode("targets").alias("at", "target")
    )
    ores_df = years_df.select(
        KEY,
        (F.col("at") + 1).alias("year_no"),
        F.transform("mines", build_ore_struct).alias("ores"),
    )

    # Flatten each combination into scalar columns, padding unused slots with zero capacity.
    slots = range(max_working_mines)
    slot_exprs = [
        f"coalesce(get(chosen, {i}).{field}, 0D) AS {field}_{i}"
        for i in slots
        for field in ("gap", "capacity")
    ]
    gaps, capacities = (
        [F.col(f"{field}_{i}") for i in slots] for field in ("gap", "capacity")
    )

    def sum_deviation(predicate: Callable[[int], Column]) -> Column:
        return sum_columns(
            F.when(predicate(i), F.abs(gaps[i]) * capacities[i]).otherwise(0.0)
            for i in slots
        )

    def allocate_tons(slot: int) -> Column:
        gap, capacity = gaps[slot], capacities[slot]

        def has_priority(i: int) -> Column:
            is_closer = (
                F.abs(gaps[i]) <= F.abs(gap)
                if i < slot
                else F.abs(gaps[i]) < F.abs(gap)
            )
            return (gaps[i] * gap > 0) & is_closer

        max_tons = (F.col("budget") - sum_deviation(has_priority)) / F.abs(gap)
        return F.when(gap == 0, capacity).otherwise(clamp(max_tons, 0.0, capacity))

    return (
        enumerate_site_combinations(ores_df, "ores", max_working_mines)
        .selectExpr(KEY, "year_no", "chosen.site AS sites", *slot_exprs)
        .withColumn(
            "budget",
            F.least(
                sum_deviation(lambda i: gaps[i] > 0),
                sum_deviation(lambda i: gaps[i] < 0),
            ),
        )
        .select(
            KEY,
            "year_no",
            "sites",
            evaluate_once(
                F.slice(F.array(*map(allocate_tons, slots)), 1, F.size("sites"))
            ).alias("tons"),
        )
        .filter(~F.array_contains("tons", 0.0))
        .withColumn("blend", array_sum("tons"))
    )


def find_largest_blends(
    cases_df: DataFrame, max_working_mines: int = MAX_WORKING_MINES
) -> DataFrame:
    """Return the tons extracted per mine for each year's largest feasible blend."""
    largest_df = get_max_row_per_key(
        enumerate_blends(cases_df, max_working_mines),
        [KEY, "year_no"],
        ["blend", "sites"],
    )
    return _explode_mines(
        largest_df.join(cases_df.select(KEY, "mines").hint("merge"), KEY)
    ).select(KEY, "year_no", "mine", "extracted", "blend")


def optimise_plans(
    cases_df: DataFrame,
    max_working_mines: int = MAX_WORKING_MINES,
    price: float = PRICE,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Return each mine's yearly open status and extraction under the plan that maximises discounted profit."""
    candidates_df = (
        enumerate_blends(cases_df, max_working_mines)
        .groupBy(KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("year_no", "sites", "tons", "blend"))
            ).alias("blends")
        )
    )
    optimise_udf = make_arrow_udf(
        _select_optimal_blends,
        "struct<profit: double, years: array<struct<blend_no: int, open: array<int>>>>",
    )
    plans_df = candidates_df.join(
        cases_df.select(KEY, "mines").hint("merge"), KEY
    ).withColumn(
        "plan",
        optimise_udf(
            "mines.royalty",
            "blends.year_no",
            "blends.sites",
            "blends.blend",
            F.lit(price),
            F.lit(discount_rate),
        ),
    )
    yearly_blends = F.transform(
        "plan.years",
        lambda year: F.col("blends")[year.blend_no].withField("open", year.open),
    )
    return _explode_mines(
        plans_df.select(KEY, "mines", "plan.profit", F.inline(yearly_blends))
    ).select(
        KEY,
        "year_no",
        "mine",
        F.array_contains("open", F.col("site")).alias("is_open"),
        "extracted",
        "blend",
        "profit",
    )


def _explode_mines(blends_df: DataFrame) -> DataFrame:
    extracted = F.expr("coalesce(get(tons, int(array_position(sites, site)) - 1), 0D)")
    return blends_df.select(
        "*", F.posexplode("mines.mine").alias("site", "mine")
    ).withColumn("extracted", extracted)


def _select_optimal_blends(
    royalties: list[float],
    years: list[int],
    sites: list[list[int]],
    tons: list[float],
    price: float,
    rate: float,
) -> tuple:
    """Select one blend per year by backward dynamic programming.

    The state is a bitmask of open mines: those that extract in the current year or any later one.
    """
    site_bits = np.array(
        [1 << site for site in range(len(royalties))],
        dtype=np.int64 if len(royalties) < 63 else object,
    )
    blend_masks = np.array(
        [sum(1 << site for site in active_sites) for active_sites in sites],
        dtype=site_bits.dtype,
    )
    years = np.array(years)
    revenues = price * np.array(tons)
    states = np.zeros(1, site_bits.dtype)
    profits = np.zeros(1)
    backpointers = []
    for year in range(years.max(), 0, -1):
        candidates = np.flatnonzero(years == year)
        discount = (1 + rate) ** (1 - year)
        gains = (profits[:, None] + discount * revenues[candidates]).ravel()
        sort_order = np.argsort(-gains, kind="stable")
        states, best_idx = np.unique(
            (states[:, None] | blend_masks[candidates]).ravel()[sort_order],
            return_index=True,
        )
        is_open = (states[:, None] & site_bits) != 0
        profits = gains[sort_order[best_idx]] - discount * (is_open @ royalties)
        next_state_idx, candidate_idx = np.divmod(sort_order[best_idx], len(candidates))
        backpointers.append((next_state_idx, candidates[candidate_idx], is_open))
    state_idx, plan = profits.argmax(), []
    for next_state_idx, blend_idx, is_open in reversed(backpointers):
        plan.append((blend_idx[state_idx], np.flatnonzero(is_open[state_idx]).tolist()))
        state_idx = next_state_idx[state_idx]
    return profits.max(), plan
