"""Data profiling jobs that compute the statistics for a model report's tables and charts.

Jobs that accept a ``spec`` can profile any target and factors; their docstrings describe the default spec.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.clock import BUCKET_SECONDS
from coilyard.functions.numeric import finite, finite_or_zero
from coilyard.mill import DAY_START, FIRST_STAND, ROLLING_MEASURES, TOTAL_POWER_SPEC
from coilyard.operators import profiles, rollups
from coilyard.operators.attribution import split_by_domain
from coilyard.operators.cleaning import clean, in_period, is_allowed
from coilyard.operators.domain import flag_domain
from coilyard.sources.tables import read_coils
from coilyard.spec import ModelSpec

__all__ = [
    "numeric_profile",
    "level_profile",
    "measure_histograms",
    "measure_percentiles",
    "correlation_matrix",
    "target_correlations",
    "model_domain",
    "target_factor_density",
    "frequency_ladder_totals",
    "domain_split_shifts",
]

PERCENTILES = (1, 25, 50, 75, 99)
CATEGORIES = ["metal", "crew"]
AMOUNTS = ["tonnage", "energy"]


def _read_clean_coils(
    spark: SparkSession, data_dir: str, spec: ModelSpec, *extra_cols: str
) -> DataFrame:
    return clean(read_coils(spark, data_dir, [*spec.columns, *extra_cols]), spec)


def numeric_profile(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TOTAL_POWER_SPEC
) -> DataFrame:
    """Compute count, min, max, mean and stddev of total power and its numeric factors over each mill's clean coils."""
    return profiles.numeric_profile(
        _read_clean_coils(spark, data_dir, spec), spec.measures, ["mill"]
    )


def level_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grade and crew frequencies per mill over the training period."""
    coils = read_coils(spark, data_dir, CATEGORIES).filter(in_period(TOTAL_POWER_SPEC))
    return profiles.level_profile(coils, CATEGORIES, ["mill"])


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TOTAL_POWER_SPEC,
    bins: int = profiles.BINS,
) -> DataFrame:
    """Compute histograms of total power and its numeric factors over all clean coils."""
    return profiles.compute_histograms(
        _read_clean_coils(spark, data_dir, spec), spec.measures, bins=bins
    )


def measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of every raw measure per mill, including sensor codes, to help set outlier bounds."""
    measures = [*ROLLING_MEASURES, *AMOUNTS]
    return profiles.compute_percentiles(
        read_coils(spark, data_dir, measures), measures, PERCENTILES, ["mill"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among width, thicknesses and powers per mill, treating invalid values as null."""
    valid_or_null = {name: finite(name) for name in ROLLING_MEASURES} | {
        factor.name: F.when(is_allowed(factor), F.col(factor.name))
        for factor in TOTAL_POWER_SPEC.factors
        if factor.name in ROLLING_MEASURES
    }
    coils = (
        read_coils(spark, data_dir, ROLLING_MEASURES)
        .filter(in_period(TOTAL_POWER_SPEC))
        .withColumns(valid_or_null)
    )
    return profiles.correlations(
        coils, profiles.lower_triangle(ROLLING_MEASURES), ["mill"]
    )


def target_correlations(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TOTAL_POWER_SPEC
) -> DataFrame:
    """Correlate each factor with total power per mill, using the maximum across levels for categorical factors."""
    coils = _read_clean_coils(spark, data_dir, spec, *CATEGORIES)
    numeric_corrs = profiles.correlations(
        coils, [(name, spec.target.name) for name in spec.numerics], ["mill"]
    )
    categorical_corrs = profiles.compute_category_correlations(
        coils, spec.target.name, CATEGORIES, ["mill"]
    )
    return numeric_corrs.select(
        "mill", F.col("column_a").alias("factor"), "r"
    ).unionByName(categorical_corrs)


def model_domain(
    spark: SparkSession, data_dir: str, spec: ModelSpec = TOTAL_POWER_SPEC
) -> DataFrame:
    """Compute the total power model's validity domain per mill: the factor ranges and grades of its clean coils."""
    return profiles.domain(
        _read_clean_coils(spark, data_dir, spec),
        spec.numerics,
        spec.categories,
        ["mill"],
    )


def target_factor_density(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = TOTAL_POWER_SPEC,
    bins: int = profiles.BINS,
) -> DataFrame:
    """Compute 2D histograms of total power against each numeric factor, so plots scale to any number of coils."""
    return profiles.compute_density_grid(
        _read_clean_coils(spark, data_dir, spec),
        spec.target.name,
        spec.numerics,
        bins=bins,
    )


def frequency_ladder_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coil count, production and consumption per mill at every frequency from second to month."""
    amounts = {"n_coils": F.lit(1)} | {name: finite_or_zero(name) for name in AMOUNTS}
    coils = read_coils(spark, data_dir, AMOUNTS)
    return rollups.rollup_by_frequency(
        coils, ["mill"], amounts, [*BUCKET_SECONDS, "Month"], DAY_START
    )


def domain_split_shifts(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Sum in-domain and out-of-domain production and consumption per mill and shift, including idle shifts."""
    coils = read_coils(spark, data_dir, [*spec.columns, *AMOUNTS])
    flagged_coils = flag_domain(
        coils, clean(coils, spec), spec.numerics, spec.categories, ["mill"]
    )
    amounts = {"n_coils": F.lit(1)} | split_by_domain(F.col("in_domain"), AMOUNTS)
    shift_totals = rollups.sum_by_bucket(
        flagged_coils, ["mill"], amounts, "ShiftWork", DAY_START
    )
    return rollups.fill_missing_buckets(
        shift_totals, ["mill"], "ShiftWork"
    ).withColumnRenamed("bucket_start", "shift_start")
