"""Production planning jobs for workshops and groups of mines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.operators import mining, workshops
from coilyard.operators.cases import filter_valid_cases
from coilyard.sources.tables import read_table, overwrite_table
from coilyard.workspace import checkpoint, resolve_job_folder

__all__ = [
    "production_lot_sizing",
    "product_mix",
    "linear_plan_audit",
    "ore_blends",
    "mine_plan",
]


def production_lot_sizing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute production and inventory per workshop and period to meet demand at minimum cost."""
    cases = read_table(spark, data_dir, "workshops")
    skipped_path = f"{resolve_job_folder(spark, output_dir)}/skipped"
    return workshops.solve_lot_sizing(
        filter_valid_cases(
            cases, workshops.KEY, workshops.lot_sizing_requirements(), skipped_path
        )
    )


def product_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the quantities that maximise margin under each workshop's constraints, or report why no optimum exists."""
    cases = read_table(spark, data_dir, "workshops")
    skipped_path = f"{resolve_job_folder(spark, output_dir)}/skipped"
    return workshops.optimize_product_mix(
        filter_valid_cases(
            cases, workshops.KEY, workshops.product_mix_requirements(), skipped_path
        )
    )


def linear_plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each workshop's planned quantities against its constraints."""
    return workshops.audit_constraints(read_table(spark, data_dir, "workshops"))


def ore_blends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each year's maximum-tonnage blend of the required quality, using at most three mines."""
    cases = read_table(spark, data_dir, "mine_cases")
    skipped_path = f"{resolve_job_folder(spark, output_dir)}/skipped"
    return mining.find_largest_blends(
        filter_valid_cases(cases, mining.KEY, mining.build_requirements(), skipped_path)
    )


def mine_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Optimise extraction and closures for discounted profit; write extraction and sales plans in millions of tons."""
    job_dir = resolve_job_folder(spark, output_dir)
    cases = read_table(spark, data_dir, "mine_cases")
    valid_cases = filter_valid_cases(
        cases,
        mining.KEY,
        mining.build_requirements("mines.royalty"),
        f"{job_dir}/skipped",
    )
    plan = checkpoint(mining.optimise_plans(valid_cases))
    year_keys = [mining.KEY, "year_no"]
    extraction, sales = (
        F.bround(F.col(tons_col) / 1e6, 2).alias("million_tons")
        for tons_col in ("extracted", "blend")
    )
    overwrite_table(
        plan.select(*year_keys, "mine", extraction), f"{job_dir}/extraction_plan"
    )
    overwrite_table(plan.select(*year_keys, sales).distinct(), f"{job_dir}/sales_plan")
    return plan
