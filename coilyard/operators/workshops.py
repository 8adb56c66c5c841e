"""Workshop planning: lot sizes over time, and the product mix under linear rules."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coilyard.functions.numeric import (
    array_sum,
    finite,
    finite_or_zero,
    is_amount,
    is_finite,
)
from coilyard.functions.records import find, make_struct
from coilyard.operators.cases import Requirements, all_finite_non_negative
from coilyard.operators.programs import minimise, rule, term, variable

KEY = "workshop_id"
SENSES = ("<=", ">=", "=")
RULE_TOLERANCE = 1e-6

# Costs that agree to this many decimals are equal, whatever binary rounding did to them.
COST_DECIMALS = 9


def lot_sizing_requirements() -> Requirements:
    return {
        "unusable holding_cost": is_amount(F.col("holding_cost")),
        "unusable periods.demand": all_finite_non_negative("periods.demand"),
        "unusable periods.unit_cost": all_finite_non_negative("periods.unit_cost"),
    }


def solve_lot_sizing(workshops: DataFrame) -> DataFrame:
    """The cheapest production and stock in every period, without capacity limits.

    Serving period t from period s costs ``c[s] + h * (t - s)``, so the best source is the running minimum of
    ``c[s] - h * s``. Only the compact workshop rows are shuffled; all windows then run in place.
    """
    periods = workshops.select(KEY, "holding_cost", "periods").repartition(KEY)
    rows = periods.select(
        KEY, "holding_cost", F.posexplode("periods").alias("at", "period")
    ).select("*", "period.*")
    at, holding = F.col("at"), F.col("holding_cost")
    in_time = (
        Window.partitionBy(KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    )
    offer = make_struct(
        cost=F.round(F.col("unit_cost") - holding * at, COST_DECIMALS), earliness=-at
    )
    sourced = rows.withColumn("source", -F.min(offer).over(in_time)["earliness"])
    lot = F.when(
        at == F.col("source"), F.sum("demand").over(Window.partitionBy(KEY, "source"))
    ).otherwise(0)
    return (
        sourced.withColumn("produced", lot)
        .withColumn("stock", F.sum(F.col("produced") - F.col("demand")).over(in_time))
        .withColumn(
            "period_cost",
            F.col("produced") * F.col("unit_cost") + F.col("stock") * holding,
        )
        .withColumn("total_cost", F.sum("period_cost").over(Window.partitionBy(KEY)))
        .select(
            KEY,
            (at + 1).alias("period_no"),
            "demand",
            "produced",
            "stock",
            "period_cost",
            "total_cost",
        )
    )


def product_mix_requirements() -> Requirements:
    return {
        "unusable products.margin": F.forall(
            "products.margin", lambda margin: is_finite(margin)
        ),
        "unusable rules.rhs": F.forall("rules.rhs", lambda rhs: is_finite(rhs)),
        "unusable rules.terms.coef": F.forall(
            F.flatten(F.array_compact("rules.terms")), lambda it: is_finite(it.coef)
        ),
        "unknown rules.sense": F.forall(
            "rules.sense", lambda sense: sense.isin(*SENSES)
        ),
    }


def optimize_product_mix(workshops: DataFrame) -> DataFrame:
    """Each product's quantity in a mix with the greatest margin, with the ``status`` of its workshop."""

    def quantity(product: Column) -> Column:
        def use_in(limit: Column) -> Column:
            use = find(limit.terms, lambda use: use.product == product.product)
            return term(limit.rule_name, F.coalesce(use.coef, F.lit(0.0)))

        return variable(-product.margin, F.transform("limits", use_in))

    def bounds(limit: Column) -> Column:
        return rule(
            limit.rule_name,
            F.when(limit.sense != "<=", limit.rhs),
            F.when(limit.sense != ">=", limit.rhs),
        )

    program = {
        "variables": F.transform("products", quantity),
        "rules": F.transform("limits", bounds),
    }
    solved = minimise(
        workshops.selectExpr(KEY, "products", "rules AS limits").withColumns(program),
        KEY,
    )
    return solved.select(
        "*", F.posexplode("products.product").alias("at", "product")
    ).select(
        KEY,
        "product",
        "status",
        F.get("values", "at").alias("quantity"),
        (0.0 - F.col("objective")).alias("total_margin"),
    )


def audit_constraints(workshops: DataFrame) -> DataFrame:
    """Each rule's activity, slack and violation under the planner's own quantities, with their total margin."""
    planned = F.transform("products", lambda product: finite_or_zero(product.planned))
    earned = F.zip_with(
        "products.margin",
        planned,
        lambda margin, quantity: finite_or_zero(margin) * quantity,
    )
    plans = workshops.select(
        KEY,
        "rules",
        F.map_from_arrays("products.product", planned).alias("plan"),
        array_sum(earned).alias("objective"),
    )
    uses = F.transform(
        "terms",
        lambda use: finite(use.coef)
        * F.coalesce(F.col("plan")[use.product], F.lit(0.0)),
    )
    activity = F.when(F.col("terms").isNull(), 0.0).otherwise(array_sum(uses))
    sense = F.col("sense")
    room = finite("rhs") - F.col("activity")
    slack = (
        F.when(sense == "<=", room)
        .when(sense == ">=", 0.0 - room)
        .when(sense == "=", 0.0 - F.abs(room))
    )
    return (
        plans.select("*", F.inline("rules"))
        .withColumn("activity", activity)
        .withColumn("slack", slack)
        .select(
            KEY,
            "rule_name",
            "activity",
            "slack",
            (F.col("slack") < -RULE_TOLERANCE).alias("violated"),
            "objective",
        )
    )
