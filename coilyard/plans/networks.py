"""Supply network jobs: minimum-cost flows, depot selection and audits of actual shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.operators import supply
from coilyard.operators.cases import all_finite_non_negative, filter_valid_cases
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder

__all__ = [
    "supply_network_flows",
    "transport_minimum_use",
    "depot_option_sets",
    "depot_selection",
    "flow_balance_audit",
]


def _read_valid_networks(
    spark: SparkSession, data_dir: str, job_dir: str, *depot_fields: str
) -> DataFrame:
    networks = read_table(spark, data_dir, "supply_networks")
    return filter_valid_cases(
        networks,
        supply.KEY,
        supply.build_requirements(*depot_fields),
        f"{job_dir}/skipped",
    )


def supply_network_flows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute minimum-cost lane flows from factories through depots to customers, and write the shipping plan."""
    job_dir = resolve_job_folder(spark, output_dir)
    networks = _read_valid_networks(spark, data_dir, job_dir, "depots.throughput")
    flows = checkpoint(supply.extract_lane_flows(supply.solve_min_cost_flows(networks)))
    overwrite_table(supply.shipping_plan(flows), f"{job_dir}/shipping_plan")
    return flows


def transport_minimum_use(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minimum_use: float = supply.MIN_UTILISATION,
) -> DataFrame:
    """Compute minimum-cost direct shipments that meet each factory's minimum utilisation without exceeding demand."""
    networks = _read_valid_networks(
        spark, data_dir, resolve_job_folder(spark, output_dir)
    )
    return supply.extract_lane_flows(
        supply.solve_min_cost_direct_flows(networks, minimum_use)
    )


def depot_option_sets(
    spark: SparkSession, data_dir: str, max_open: int = supply.MAX_OPEN_DEPOTS
) -> DataFrame:
    """Enumerate each network's allowed combinations of open and expanded depots, with throughput and fixed cost."""
    networks = read_table(spark, data_dir, "supply_networks")
    valid_networks = networks.filter(
        (F.size("depots") > 0) & all_finite_non_negative(*supply.DEPOT_NUMERIC_FIELDS)
    )
    return supply.enumerate_depot_options(valid_networks, max_open).drop("limits")


def depot_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_open: int = supply.MAX_OPEN_DEPOTS,
) -> DataFrame:
    """Select depots to open, close or expand to minimise fixed plus shipping cost, and write the shipping plan."""
    job_dir = resolve_job_folder(spark, output_dir)
    networks = _read_valid_networks(
        spark, data_dir, job_dir, *supply.DEPOT_NUMERIC_FIELDS
    )
    solutions = checkpoint(supply.optimise_depots(networks, max_open))
    overwrite_table(
        supply.shipping_plan(supply.extract_lane_flows(solutions)),
        f"{job_dir}/shipping_plan",
    )
    return supply.extract_depot_decisions(solutions)


def flow_balance_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit actual shipments against supply, demand, flow conservation and throughput, and write the audited lanes."""
    networks = read_table(spark, data_dir, "supply_networks")
    shipments = overwrite_table(
        supply.extract_actual_shipments(networks),
        f"{resolve_job_folder(spark, output_dir)}/shipments",
    )
    return supply.compute_flow_balances(networks, shipments)
