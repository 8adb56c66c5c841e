"""Optimise a rental fleet's weekly plan for profit, with or without repair capacity expansions.

The linear program has a flow balance constraint per depot, weekday and car state (undamaged or damaged). An activity
consumes cars from one morning's balance and supplies them to later ones. Every car is in exactly one activity at a
time, so ownership cost is charged in proportion to each activity's duration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import sum_columns, array_sum, array_sum_by
from coilyard.functions.records import find, evaluate_once, make_struct
from coilyard.operators import rentals
from coilyard.operators.cases import (
    Requirements,
    all_finite_non_negative,
    enumerate_site_combinations,
)
from coilyard.operators.partitioning import spread
from coilyard.operators.programs import (
    minimise,
    minimise_over_options,
    rule,
    term,
    variable,
)
from coilyard.operators.rentals import (
    KEY,
    OWNERSHIP_COST,
    RETURN_STATE_SHARES,
    DAYS_PER_WEEK,
    unit_margin,
)

# Repair capacity added per expansion (cars per day), and the maximum number of expansions per fleet.
EXPANSION_STEP = 5.0
MAX_EXPANSIONS = 3

SHARE_TOLERANCE = 1e-9

# The activities that consume each morning stock.
STOCK_OUTFLOWS = {
    "stock_ok": ("rented", "left_ok", "moved_ok"),
    "stock_damaged": ("repaired", "left_damaged", "moved_damaged"),
}


def build_requirements(expansions: bool = False) -> Requirements:
    def is_close_to_one(share: Column) -> Column:
        return F.abs(share - 1) <= SHARE_TOLERANCE

    def total_return_share(depot: Column) -> Column:
        return array_sum(
            F.filter("links", lambda link: link.src == depot)["return_share"]
        )

    checks = rentals.requirements(["demand"], with_moves=False, with_money=True)
    checks["unusable repair_capacity"] = all_finite_non_negative(
        "depots.repair_capacity"
    )
    if expansions:
        checks["unusable expansion_costs"] = all_finite_non_negative(
            F.flatten(F.array_compact("depots.expansion_costs"))
        )
    return checks | {
        "rent shares do not add up to 1": is_close_to_one(
            array_sum("durations.rent_share")
        ),
        "return shares do not add up to 1": F.forall(
            "depots.depot", lambda depot: is_close_to_one(total_return_share(depot))
        ),
    }


def optimise_weekly_plans(fleets: DataFrame) -> DataFrame:
    """Return each fleet's most profitable weekly plan: its ``activities``, ``profit`` and number of cars ``owned``."""
    return _extract_weekly_plans(
        minimise(_build_linear_programs(fleets, by_option=False), KEY)
    )


def optimise_weekly_plans_with_expansions(
    fleets: DataFrame, max_expansions: int = MAX_EXPANSIONS
) -> DataFrame:
    """Like ``optimise_weekly_plans``, but also choose the expansions ``bought`` at each depot in ``depot_names``."""
    solutions = minimise_over_options(
        _build_linear_programs(fleets, by_option=True),
        enumerate_expansion_options(fleets, max_expansions),
        KEY,
    )
    return _extract_weekly_plans(solutions, "option.depot_names", "option.bought")


def enumerate_expansion_options(
    fleets: DataFrame, max_expansions: int = MAX_EXPANSIONS
) -> DataFrame:
    """Enumerate all combinations of at most ``max_expansions`` expansions, buying each depot's in list order.

    An option's ``limits`` hold the depots' repair capacities, followed by their limits on inbound damaged cars.
    """

    def build_purchases(depot: Column, site: Column) -> Column:
        step_costs = F.slice(
            F.coalesce(depot.expansion_costs, F.array()), 1, max_expansions
        )
        return F.transform(
            step_costs,
            lambda _, i: make_struct(
                site=site, n=i + 1, cost=array_sum(F.slice(step_costs, 1, i + 1))
            ),
        )

    def count_expansions(_: Column, site: Column) -> Column:
        return F.coalesce(
            find("chosen", lambda purchase: purchase.site == site).n, F.lit(0)
        )

    sites = spread(fleets.select(KEY, "depots"), KEY).select(
        KEY,
        F.col("depots.depot").alias("depot_names"),
        F.col("depots.repair_capacity").alias("capacities"),
        # Safe upper bound: an optimal plan never transfers more damaged cars at once than a full week's rentals.
        array_sum(F.flatten("depots.demand")).alias("intake"),
        F.flatten(F.transform("depots", build_purchases)).alias("purchases"),
    )
    options = enumerate_site_combinations(sites, "purchases", max_expansions).filter(
        array_sum("chosen.n") <= max_expansions
    )
    capacities = F.zip_with(
        "capacities",
        "bought",
        lambda capacity, steps: capacity + EXPANSION_STEP * steps,
    )
    intake_limits = F.transform(
        capacities,
        lambda capacity: F.when(capacity > 0, F.col("intake")).otherwise(0.0),
    )
    return options.withColumn(
        "bought", F.transform("depot_names", count_expansions)
    ).select(
        KEY,
        "depot_names",
        "bought",
        array_sum("chosen.cost").alias("fixed_cost"),
        F.concat(capacities, intake_limits).alias("limits"),
    )


def depot_days(plans: DataFrame) -> DataFrame:
    """Aggregate weekly plans into morning stocks, rentals and repairs per depot and weekday."""
    entries = plans.select(KEY, "owned", "profit", F.inline("activities"))
    group_keys = [KEY, "depot", "weekday"]
    accounts = rentals.sum_accounts(
        entries, sum(STOCK_OUTFLOWS.values(), ()), [*group_keys, "owned", "profit"]
    )
    stocks = (
        sum_columns(map(F.col, outflows)).alias(stock)
        for stock, outflows in STOCK_OUTFLOWS.items()
    )
    return accounts.select(
        *group_keys,
        *stocks,
        "rented",
        "repaired",
        F.col("owned").alias("cars"),
        "profit",
    )


def compute_daily_transfers(plans: DataFrame) -> DataFrame:
    """Sum the planned transfers of undamaged and damaged cars per link and weekday."""
    entries = (
        plans.select(KEY, F.inline("activities"))
        .withColumnRenamed("depot", "src")
        .filter("src != dst")
    )
    return rentals.sum_accounts(
        entries, ["moved_ok", "moved_damaged"], [KEY, "src", "dst", "weekday"]
    )


def _build_linear_programs(fleets: DataFrame, by_option: bool) -> DataFrame:
    """Build one linear program per fleet, with a variable per activity and a conservation constraint per balance."""
    activities = rentals.explode_weekdays(_explode_links(fleets)).select(
        KEY, F.explode(_build_activities(by_option)).alias("it")
    )
    programs = activities.groupBy(KEY).agg(
        F.sort_array(F.collect_list("it")).alias("variables")
    )
    balances = F.array_distinct("variables.source")
    # Skip the first balance constraint, which is implied by the others.
    constraints = F.transform(
        F.slice(balances, 2, F.size(balances)), lambda balance: rule(balance, 0, 0)
    )
    return programs.withColumn("rules", constraints)


def _explode_links(fleets: DataFrame) -> DataFrame:
    """Return one row per link with its destination's attributes. Self-links also hold the rental ``outcomes``."""

    def build_outcomes(link: Column) -> Column:
        return F.transform(
            "durations",
            lambda duration: make_struct(
                depot=link.dst,
                days=duration.rent_days,
                share=link.return_share * duration.rent_share,
                margin=unit_margin(link, duration),
            ),
        )

    outgoing = F.filter("links", lambda link: link.src == F.col("src"))
    is_self_link = F.col("src") == F.col("dst")
    return (
        spread(fleets, KEY)
        .select("*", F.inline("links"))
        .withColumn(
            "site", F.array_position("depots.depot", F.col("dst")).cast("int") - 1
        )
        .withColumns(
            {"destination": F.get("depots", "site"), "n_sites": F.size("depots")}
        )
        .withColumn(
            "outcomes",
            evaluate_once(
                F.when(is_self_link, F.flatten(F.transform(outgoing, build_outcomes)))
            ),
        )
    )


def _build_activities(by_option: bool) -> Column:
    """Build the variables for a link and weekday: rentals, repairs and idle cars on self-links, otherwise transfers."""

    def balance_key(state: str, depot: Column, day_offset: Column | int) -> Column:
        return F.concat_ws(
            " ", F.lit(state), (F.col("weekday") + day_offset) % DAYS_PER_WEEK, depot
        )

    def next_day_terms(state: str) -> Column:
        return F.array(term(balance_key(state, F.col("dst"), 1)))

    def rental_return_terms(outcome: Column) -> Column:
        state_shares = RETURN_STATE_SHARES.items()
        return F.array(
            *(
                term(
                    balance_key(state, outcome.depot, outcome.days),
                    share * outcome.share,
                )
                for state, share in state_shares
            )
        )

    def build_activity(
        account: str,
        state: str,
        output_terms: Column,
        cost=0.0,
        days=1.0,
        upper=None,
        limit_no=None,
    ) -> Column:
        source = balance_key(state, F.col("src"), 0)
        return variable(
            cost + OWNERSHIP_COST / DAYS_PER_WEEK * days,
            F.array_append(output_terms, term(source, -1)),
            upper,
            limit_no if by_option else None,
            source=source,
            label=make_struct(
                account=account,
                depot=F.col("src"),
                dst=F.col("dst"),
                weekday=F.col("weekday"),
                days=days,
            ),
        )

    site = F.col("site")
    capacity = F.col("destination.repair_capacity")
    transfer_cost = F.col("transfer_cost")
    rental = build_activity(
        "rented",
        "ok",
        F.flatten(F.transform("outcomes", rental_return_terms)),
        cost=-array_sum_by("outcomes", lambda outcome: outcome.share * outcome.margin),
        days=array_sum_by("outcomes", lambda outcome: outcome.share * outcome.days),
        upper=F.get("destination.demand", "weekday"),
    )
    repair = build_activity(
        "repaired", "damaged", next_day_terms("ok"), upper=capacity, limit_no=site
    )
    carryovers = (
        build_activity(f"left_{state}", state, next_day_terms(state))
        for state in RETURN_STATE_SHARES
    )
    undamaged_transfer = build_activity(
        "moved_ok", "ok", next_day_terms("ok"), transfer_cost
    )
    damaged_transfer = build_activity(
        "moved_damaged",
        "damaged",
        next_day_terms("damaged"),
        transfer_cost,
        upper=F.when(capacity == 0, 0.0),
        limit_no=F.col("n_sites") + site,
    )
    depot_activities = F.array(rental, repair, *carryovers)
    transfers = F.array(undamaged_transfer, damaged_transfer)
    return F.when(F.col("src") == F.col("dst"), depot_activities).otherwise(transfers)


def _extract_weekly_plans(solutions: DataFrame, *extra_columns: str) -> DataFrame:
    activities = F.zip_with(
        "variables.label", "values", lambda label, cars: label.withField("cars", cars)
    )
    plans = solutions.select(
        KEY,
        *extra_columns,
        activities.alias("activities"),
        (0.0 - F.col("objective")).alias("profit"),
    )
    return plans.withColumn(
        "owned",
        array_sum_by("activities", lambda activity: activity.cars * activity.days)
        / DAYS_PER_WEEK,
    )
