"""Distribution networks of factories, depots and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilyard.functions.numeric import array_sum, finite, holds, is_finite
from coilyard.functions.records import make_struct, explode_records
from coilyard.kernels.simplex import OPTIMAL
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

KEY = "network_id"
DEPOT_NUMERIC_FIELDS = [
    "depots.throughput",
    "depots.open_cost",
    "depots.extra_throughput",
    "depots.extra_cost",
]

# Flows and breaches of a limit up to this size count as none.
FLOW_TOLERANCE = 1e-6
MAX_OPEN_DEPOTS = 4
MIN_UTILISATION = 0.75


def build_requirements(*depot_numbers: str) -> Requirements:
    """Nodes have one role each, and supplies, demands, lane costs and the named depot numbers are usable."""
    nodes = F.concat("factories.node", "depots.node", "customers.node")
    numbers = [
        "factories.supply",
        *depot_numbers,
        "customers.demand",
        "lanes.unit_cost",
    ]
    return {
        "a node is defined twice": F.size(F.array_distinct(nodes)) == F.size(nodes)
    } | {f"unusable {name}": all_finite_non_negative(name) for name in numbers}


def _filter_lanes(
    networks: DataFrame, origins: Column, destinations: Column
) -> DataFrame:
    """Networks with only the lanes that lead from one of the origins to one of the destinations."""
    usable = F.filter(
        "lanes",
        lambda it: F.array_contains("origins", it.src)
        & F.array_contains("destinations", it.dst),
    )
    with_ends = spread(networks, KEY).select(
        "*", explode_records([make_struct(origins=origins, destinations=destinations)])
    )
    return with_ends.withColumn("lanes", usable).select(*networks.columns)


def _filter_transshipment_lanes(networks: DataFrame) -> DataFrame:
    return _filter_lanes(
        networks,
        F.concat("factories.node", "depots.node"),
        F.concat("depots.node", "customers.node"),
    )


def _build_linear_programs(
    networks: DataFrame,
    minimum_use: float = 0.0,
    meet_demand: bool = True,
    by_option: bool = False,
) -> DataFrame:
    """The variables are a flow per lane, then a volume per depot, which it must both receive and send."""

    def sent(node: Column) -> Column:
        return F.concat(F.lit("from "), node)

    def received(node: Column) -> Column:
        return F.concat(F.lit("to "), node)

    def flow(lane: Column) -> Column:
        return variable(
            lane.unit_cost, F.array(term(sent(lane.src)), term(received(lane.dst)))
        )

    def volume(depot: Column, site: Column) -> Column:
        passing = F.array(term(sent(depot.node), -1), term(received(depot.node), -1))
        return variable(0, passing, depot.throughput, site if by_option else None)

    rules = F.concat(
        F.transform(
            "factories",
            lambda it: rule(sent(it.node), minimum_use * it.supply, it.supply),
        ),
        F.transform("depots", lambda it: rule(sent(it.node), 0, 0)),
        F.transform("depots", lambda it: rule(received(it.node), 0, 0)),
        F.transform(
            "customers",
            lambda it: rule(
                received(it.node), it.demand if meet_demand else 0, it.demand
            ),
        ),
    )
    variables = F.concat(F.transform("lanes", flow), F.transform("depots", volume))
    return networks.withColumns({"variables": variables, "rules": rules})


def solve_min_cost_flows(networks: DataFrame) -> DataFrame:
    """Networks solved for the cheapest way to meet all demand with every depot available."""
    return minimise(_build_linear_programs(_filter_transshipment_lanes(networks)), KEY)


def solve_min_cost_direct_flows(
    networks: DataFrame, minimum_use: float = MIN_UTILISATION
) -> DataFrame:
    """Networks solved on direct lanes, with every factory used to at least a share and demand as a ceiling."""
    direct = _filter_lanes(networks, F.col("factories.node"), F.col("customers.node"))
    without_depots = direct.withColumn("depots", F.slice("depots", 1, 0))
    return minimise(
        _build_linear_programs(without_depots, minimum_use, meet_demand=False), KEY
    )


def extract_lane_flows(solved: DataFrame) -> DataFrame:
    """One row per solved network and lane; flow and cost are null where no plan exists."""
    lanes = F.expr(
        "transform(lanes, (lane, at) -> struct(lane.src AS src, lane.dst AS dst, values[at] AS flow))"
    )
    feasible = (F.col("status") == OPTIMAL).alias("feasible")
    return solved.select(
        KEY, feasible, F.col("objective").alias("total_cost"), F.inline(lanes)
    ).select(KEY, "src", "dst", "feasible", "flow", "total_cost")


def shipping_plan(flows: DataFrame) -> DataFrame:
    return flows.filter(F.col("flow") > FLOW_TOLERANCE).select(
        KEY, "src", "dst", "flow"
    )


def enumerate_depot_options(
    networks: DataFrame, max_open: int = MAX_OPEN_DEPOTS
) -> DataFrame:
    """Every allowed ``choice`` of a letter per depot: C closed, O open, E open and expanded.

    ``limits`` has each depot's throughput under the choice, and ``fixed_cost`` counts from today's open depots.
    """
    alternatives = """flatten(transform(depots, (depot, site) -> slice(array(
        named_struct('site', site, 'letter', 'O', 'capacity', depot.throughput, 'cost', depot.open_cost),
        named_struct('site', site, 'letter', 'E', 'capacity', depot.throughput + depot.extra_throughput,
                     'cost', depot.open_cost + depot.extra_cost)), 1, IF(depot.extra_throughput > 0, 2, 1))))"""
    sites = spread(networks.select(KEY, "depots"), KEY).selectExpr(
        KEY,
        f"{alternatives} AS alternatives",
        "transform(depots, (depot, site) -> site) AS sites",
        "array_compact(transform(depots, (depot, site) -> IF(depot.must_open, site, NULL))) AS required",
        "aggregate(depots, 0D, (total, depot) -> total + IF(depot.open_now, depot.open_cost, 0)) AS cost_now",
    )
    allowed = enumerate_site_combinations(sites, "alternatives", max_open).filter(
        "size(array_except(required, chosen.site)) = 0"
    )
    per_site = F.expr(
        "transform(sites, site -> get(chosen, int(array_position(chosen.site, site)) - 1))"
    )
    return allowed.withColumn("picks", per_site).select(
        KEY,
        F.array_join("picks.letter", "", "C").alias("choice"),
        F.size("chosen").alias("n_open"),
        array_sum("chosen.capacity").alias("throughput"),
        (array_sum("chosen.cost") - F.col("cost_now")).alias("fixed_cost"),
        F.expr("transform(picks, pick -> coalesce(pick.capacity, 0D))").alias("limits"),
    )


def optimise_depots(networks: DataFrame, max_open: int = MAX_OPEN_DEPOTS) -> DataFrame:
    """Networks solved for the ``option`` with the least fixed plus shipping cost."""
    options = enumerate_depot_options(networks, max_open).select(
        KEY, "choice", "fixed_cost", "limits"
    )
    solved = minimise_over_options(
        _build_linear_programs(_filter_transshipment_lanes(networks), by_option=True),
        options,
        KEY,
    )
    return solved.select(
        KEY, "depots", "lanes", "option.choice", "status", "objective", "values"
    )


def extract_depot_decisions(solved: DataFrame) -> DataFrame:
    """One row per network solved by ``cheapest_depots`` and depot."""
    letter = F.substring("choice", F.col("at") + 1, F.lit(1))
    return solved.select("*", F.posexplode("depots.node").alias("at", "depot")).select(
        KEY,
        "depot",
        (F.col("status") == OPTIMAL).alias("feasible"),
        (letter != "C").alias("is_open"),
        (letter == "E").alias("expanded"),
        F.get("values", F.size("lanes") + F.col("at")).alias("volume"),
        F.col("objective").alias("total_cost"),
    )


def extract_actual_shipments(networks: DataFrame) -> DataFrame:
    lanes = networks.select(KEY, F.inline("lanes")).withColumnRenamed("shipped", "flow")
    return shipping_plan(lanes.filter(is_finite("flow")))


def compute_flow_balances(networks: DataFrame, shipments: DataFrame) -> DataFrame:
    """Each node's inflow, outflow and slack under some shipments. Names that no list defines are ``unknown``."""

    def roles(nodes: str, kind: str, limit: str) -> Column:
        return F.transform(
            nodes,
            lambda it: make_struct(
                node=it.node, role=make_struct(kind=kind, bound=it[limit])
            ),
        )

    defined = F.concat(
        roles("factories", "factory", "supply"),
        roles("depots", "depot", "throughput"),
        roles("customers", "customer", "demand"),
    )
    ends = shipments.selectExpr(
        KEY, "stack(2, dst, flow, 0D, src, 0D, flow) AS (node, inflow, outflow)"
    )
    entries = (
        networks.select(KEY, F.inline(defined))
        .unionByName(ends, allowMissingColumns=True)
        .fillna(0.0)
    )
    totals = entries.groupBy(KEY, "node").agg(
        F.sum("inflow").alias("inflow"),
        F.sum("outflow").alias("outflow"),
        F.collect_list("role").alias("roles"),
    )
    kind = F.col("role.kind")
    inflow = F.col("inflow")
    outflow = F.col("outflow")
    slack = finite("role.bound") - F.when(kind == "factory", outflow).otherwise(inflow)
    imbalance = (
        F.when(kind == "depot", inflow - outflow)
        .when(kind == "customer", slack)
        .otherwise(0.0)
    )
    return totals.withColumn("role", F.explode_outer("roles")).select(
        KEY,
        F.coalesce(kind, F.lit("unknown")).alias("kind"),
        "node",
        inflow,
        outflow,
        slack.alias("slack"),
        holds((slack >= -FLOW_TOLERANCE) & (F.abs(imbalance) <= FLOW_TOLERANCE)).alias(
            "is_ok"
        ),
    )
