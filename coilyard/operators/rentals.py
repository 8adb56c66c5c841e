"""Business rules for car rental fleets on a repeating six-day week, and validation of the managers' plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import array_sum, finite, array_sum_by
from coilyard.functions.records import find, positions, make_struct, explode_records
from coilyard.operators.cases import Requirements, all_finite_non_negative

KEY = "fleet_id"

# Working days per week, share of cars returned damaged, expected damage fee per rental, weekly ownership cost per
# car, and the weekday of the managers' morning fleet count.
DAYS_PER_WEEK = 6
DAMAGED_SHARE = 0.1
DAMAGE_FEE = 10.0
OWNERSHIP_COST = 15.0
FLEET_COUNT_WEEKDAY = 2

RETURN_STATE_SHARES = {"ok": 1 - DAMAGED_SHARE, "damaged": DAMAGED_SHARE}


def transfers() -> Column:
    """Return a fleet's links between different depots."""
    return F.filter("links", lambda link: link.src != link.dst)


def unit_margin(link: Column, duration: Column) -> Column:
    """Return the margin per rental for the given link and duration."""
    return (
        F.when(link.src == link.dst, duration.price_same).otherwise(
            duration.price_other
        )
        - duration.marginal_cost
        + DAMAGE_FEE
    )


def explode_weekdays(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday", F.explode(positions(F.lit(DAYS_PER_WEEK))))


def sum_accounts(
    entries: DataFrame, accounts: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Sum (account, cars) entries into one zero-filled column per account."""
    sums = (
        F.expr(f"sum(IF(account = '{account}', cars, 0D))").alias(account)
        for account in accounts
    )
    return entries.groupBy(*keys).agg(*sums)


def requirements(
    depot_fields: Sequence[str], with_moves: bool, with_money: bool
) -> Requirements:
    """Build input checks: links cover all depot pairs, required numbers are valid, and weekly arrays have six days."""
    numeric_arrays = {
        "return_share": F.col("links.return_share"),
        "rent_share": F.col("durations.rent_share"),
    }
    weekly_arrays = {name: F.col("depots")[name] for name in depot_fields}
    if with_moves:
        weekly_arrays |= {
            name: transfers()[name] for name in ("moved_ok", "moved_damaged")
        }
    if with_money:
        numeric_arrays |= {
            name: F.col("durations")[name]
            for name in ("marginal_cost", "price_same", "price_other")
        }
        numeric_arrays["transfer_cost"] = transfers()["transfer_cost"]
    numeric_arrays |= {
        name: F.flatten(arrays) for name, arrays in weekly_arrays.items()
    }

    unknown_depots = F.array_except(F.concat("links.src", "links.dst"), "depots.depot")
    checks = {
        "links are not all pairs of depots": (F.size("links") == F.size("depots") ** 2)
        & (F.size(unknown_depots) == 0)
    }
    for name, arrays in weekly_arrays.items():
        checks[f"{name} is not a whole week"] = F.forall(
            arrays, lambda week: F.size(week) == DAYS_PER_WEEK
        )
    return checks | {
        f"unusable {name}": all_finite_non_negative(values)
        for name, values in numeric_arrays.items()
    }


def build_balance_requirements() -> Requirements:
    return requirements(
        ["rented", "repaired", "stock_ok", "stock_damaged"],
        with_moves=True,
        with_money=False,
    )


def build_economics_requirements() -> Requirements:
    return requirements(
        ["rented", "stock_ok", "stock_damaged"], with_moves=True, with_money=True
    )


def compute_lane_margins(fleets: DataFrame) -> DataFrame:
    """Compute expected demand and margin of one-way rentals per origin, destination, weekday and duration."""
    link = find(
        "links", lambda link: (link.src == F.col("src")) & (link.dst == F.col("dst"))
    )
    lanes = (
        fleets.select("*", F.explode("depots").alias("origin"))
        .withColumn("src", F.col("origin.depot"))
        .withColumn("dst", F.explode(F.array_remove("depots.depot", F.col("src"))))
        .select(
            KEY,
            "src",
            "dst",
            "durations",
            "origin.demand",
            finite(link.return_share).alias("return_share"),
        )
    )
    demand = (
        finite(F.get("demand", "weekday"))
        * F.col("return_share")
        * finite("rent_share")
    )
    margin = finite("price_other") - finite("marginal_cost") + DAMAGE_FEE
    return (
        explode_weekdays(lanes)
        .select("*", F.inline("durations"))
        .withColumns(
            {
                "expected_demand": demand,
                "unit_margin": margin,
                "expected_margin": demand * margin,
            }
        )
        .select(
            KEY,
            "src",
            "dst",
            "weekday",
            "rent_days",
            "expected_demand",
            "unit_margin",
            "expected_margin",
        )
    )


def compute_plan_economics(fleets: DataFrame) -> DataFrame:
    """Compute the fleet size and weekly profit of the managers' plan."""

    def count_depot_cars(depot: Column) -> Column:
        def count_active_rentals(duration: Column) -> Column:
            start_days = F.transform(
                positions(duration.rent_days - 1),
                lambda lag: F.pmod(FLEET_COUNT_WEEKDAY - 1 - lag, F.lit(DAYS_PER_WEEK)),
            )
            return duration.rent_share * array_sum_by(
                start_days, lambda day: depot.rented[day]
            )

        return (
            depot.stock_ok[FLEET_COUNT_WEEKDAY]
            + depot.stock_damaged[FLEET_COUNT_WEEKDAY]
            + array_sum_by("durations", count_active_rentals)
        )

    def compute_rental_margin(link: Column) -> Column:
        rentals = (
            array_sum(find("depots", lambda depot: depot.depot == link.src).rented)
            * link.return_share
        )
        return rentals * array_sum_by(
            "durations",
            lambda duration: duration.rent_share * unit_margin(link, duration),
        )

    def compute_transfer_cost(link: Column) -> Column:
        return link.transfer_cost * array_sum(
            F.concat(link.moved_ok, link.moved_damaged)
        )

    totals = fleets.select(
        KEY,
        array_sum_by("depots", count_depot_cars).alias("cars"),
        array_sum_by("links", compute_rental_margin).alias("rental_margin"),
        array_sum_by(transfers(), compute_transfer_cost).alias("transfers"),
    )
    with_ownership = totals.withColumn("ownership", OWNERSHIP_COST * F.col("cars"))
    return with_ownership.withColumn(
        "profit", F.col("rental_margin") - F.col("transfers") - F.col("ownership")
    )


def compute_returns_balance(fleets: DataFrame) -> DataFrame:
    """Compute returns and leftover stock in the managers' plan, and the gap between stated and implied morning stock.

    Each planned quantity is posted as ledger entries to the depots and weekdays it affects.
    """

    def weekday_value(column: str) -> Column:
        return F.get(column, "weekday")

    def make_entry(
        depot: str, day_offset: Column | int, account: str, cars: Column
    ) -> Column:
        return make_struct(
            depot=F.col(depot),
            weekday=(F.col("weekday") + day_offset) % DAYS_PER_WEEK,
            account=account,
            cars=cars,
        )

    def make_carryover_entries(depot: str, state: str, cars: Column) -> list[Column]:
        return [
            make_entry(depot, 0, f"left_{state}", cars),
            make_entry(depot, 1, f"gap_{state}", -cars),
        ]

    depot_entries = [make_entry("depot", 1, "gap_ok", -weekday_value("repaired"))]
    transfer_entries = []
    return_entries = []
    for state, outflow in (("ok", "rented"), ("damaged", "repaired")):
        stock = weekday_value(f"stock_{state}")
        moved = weekday_value(f"moved_{state}")
        gap_account = f"gap_{state}"
        returned = (
            RETURN_STATE_SHARES[state]
            * weekday_value("rented")
            * F.col("return_share")
            * F.col("rent_share")
        )
        depot_entries += [
            make_entry("depot", 0, gap_account, stock),
            *make_carryover_entries("depot", state, stock - weekday_value(outflow)),
        ]
        transfer_entries += [
            make_entry("dst", 1, gap_account, -moved),
            *make_carryover_entries("src", state, -moved),
        ]
        return_entries.append(
            make_entry("dst", F.col("rent_days"), f"returns_{state}", returned)
        )
        return_entries.append(
            make_entry("dst", F.col("rent_days"), gap_account, -returned)
        )

    rented = F.map_from_arrays("depots.depot", "depots.rented")[F.col("src")].alias(
        "rented"
    )
    returns = fleets.select("*", F.inline("links")).select(
        KEY, "dst", "return_share", rented, F.inline("durations")
    )
    entries = (
        explode_weekdays(fleets.select(KEY, F.inline("depots")))
        .select(KEY, explode_records(depot_entries))
        .union(
            explode_weekdays(fleets.select(KEY, F.inline(transfers()))).select(
                KEY, explode_records(transfer_entries)
            )
        )
        .union(explode_weekdays(returns).select(KEY, explode_records(return_entries)))
    )
    accounts = [
        f"{kind}_{state}"
        for kind in ("returns", "left", "gap")
        for state in RETURN_STATE_SHARES
    ]
    return sum_accounts(entries, accounts, [KEY, "depot", "weekday"])
