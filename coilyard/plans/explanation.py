"""Attribute power and energy deviations from baseline to linear model factors, per coil and per period."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from coilyard.functions.clock import FREQUENCIES
from coilyard.functions.numeric import is_finite
from coilyard.functions.records import union_all, make_struct, explode_records
from coilyard.mill import DAY_START, FIRST_STAND, SPECIFIC_ENERGY_SPEC
from coilyard.operators import attribution, series
from coilyard.operators.cleaning import (
    VALIDATION,
    clean,
    is_clean,
    is_usable,
    split_label,
)
from coilyard.operators.linear import Design, LinearModel, fit_linear_models
from coilyard.operators.partitioning import task_count
from coilyard.operators.rollups import rollup_by_frequency
from coilyard.operators.training import model_path, save_model
from coilyard.plans.regression import fit_spec
from coilyard.sources.exchange import write_listing
from coilyard.sources.specs import load_specs, store_reasons
from coilyard.sources.tables import (
    COIL_KEYS,
    to_safe_path_segment,
    read_coils,
    read_table,
    overwrite_table,
)
from coilyard.spec import LINEAR, ModelSpec, get_spec_columns
from coilyard.workspace import (
    checkpoint,
    resolve_job_folder,
    map_concurrently,
    materialize,
)

__all__ = [
    "explain_power_by_period",
    "explain_specific_energy",
    "explain_consumption_by_spec",
    "coil_contributions",
    "term_importance",
    "reconcile_contributions",
    "contribution_formula_file",
]

POWER_FREQUENCIES = ("ShiftWork", "Day", "Month")
ENERGY_FREQUENCIES = ("Minute", "Hour", "ShiftWork", "Day", "Week", "Month")
ENERGY_COLUMNS = [
    "tonnage",
    "energy",
    *SPECIFIC_ENERGY_SPEC.numerics,
    *SPECIFIC_ENERGY_SPEC.categories,
]

# Approximate row limit per write task, to avoid spilling when the task sorts its rows by the partition columns.
SERIES_TASK_ROWS = 5_000_000

_SPEC_SERIES_SCHEMA = "spec_name string, mill string, freq string, bucket_start timestamp_ntz, component string, value double"


def explain_power_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    offset: timedelta = DAY_START,
) -> DataFrame:
    """Decompose each mill's mean power by shift, day and month into baseline, factor contributions and residual."""
    job_dir = resolve_job_folder(spark, output_dir)
    coils = read_coils(spark, data_dir, spec.columns).filter(is_usable(spec))
    model = save_model(spark, fit_spec(coils, spec, ["mill"]), f"{job_dir}/models")
    contributions = attribution.explain_rows(coils, model, ["mill", "ts"])
    means = attribution.mean_components(
        contributions, ["mill"], model.design.factors, POWER_FREQUENCIES, offset
    )
    return overwrite_table(means, f"{job_dir}/series", ["freq"])


def metered(
    coils: DataFrame, production_col: str = "tonnage", consumption_col: str = "energy"
) -> DataFrame:
    """Filter to coils with finite consumption and finite, non-negative production."""
    return coils.filter(
        is_finite(consumption_col)
        & is_finite(production_col)
        & (F.col(production_col) >= 0)
    )


def fit_specific_energy_model(coils: DataFrame) -> LinearModel:
    """Regress energy per ton on width, final thickness and grade, pooled across all mills."""
    with_target = metered(coils).withColumn(
        SPECIFIC_ENERGY_SPEC.target.name, F.try_divide("energy", "tonnage")
    )
    return fit_spec(with_target, SPECIFIC_ENERGY_SPEC)


def explain_specific_energy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    offset: timedelta = DAY_START,
) -> DataFrame:
    """Decompose each mill's energy per ton, minute to month, into baseline, factors, out-of-domain and residual."""
    job_dir = resolve_job_folder(spark, output_dir)
    coils = metered(read_coils(spark, data_dir, ENERGY_COLUMNS))
    model = save_model(spark, fit_specific_energy_model(coils), f"{job_dir}/model")
    explanation = attribution.SpecificConsumptionExplanation(model, "tonnage", "energy")
    coil_amounts = overwrite_table(
        explanation.rows(coils, COIL_KEYS), f"{job_dir}/coil_amounts"
    )
    amount_exprs = {name: F.col(name) for name in explanation.amounts}
    totals = rollup_by_frequency(
        coil_amounts, ["mill"], amount_exprs, ENERGY_FREQUENCIES, offset
    )
    return overwrite_table(
        totals.select("mill", "freq", "bucket_start", *explanation.figures()),
        f"{job_dir}/series",
        ["freq"],
    )


def explain_consumption_by_spec(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    specs_dir: str | None = None,
    offset: timedelta = DAY_START,
) -> DataFrame:
    """Decompose consumption per unit produced using each linear spec's attribution settings, at each coarser frequency.

    ``specs_dir`` overrides the directory of the spec table. Specs that request these series but fail validation are
    skipped and recorded with a reason.
    """
    job_dir = resolve_job_folder(spark, output_dir)
    schema = read_table(spark, data_dir, "coils").schema
    consumption_specs = read_table(spark, specs_dir or data_dir, "model_specs").filter(
        "attribution.is_conso_spec"
    )
    specs = load_specs(consumption_specs, schema)
    meter_name_exprs = (
        F.substring_index(f"attribution.{name}", ".", -1)
        for name in ("prod_series", "conso_series")
    )
    settings_rows = consumption_specs.select(
        "spec_name", F.get("series", 0).frequency, *meter_name_exprs
    ).collect()
    settings_by_spec = {name: settings for name, *settings in settings_rows}
    numeric_columns = {
        field.name for field in schema if isinstance(field.dataType, NumericType)
    }

    def get_skip_reason(spec: ModelSpec) -> str | None:
        frequency, *columns = settings_by_spec[spec.name]
        if spec.model_type != LINEAR:
            return "the model is not linear"
        if not numeric_columns.issuperset(columns):
            return "production and consumption must be numeric columns of the coils"
        return (
            None
            if frequency in FREQUENCIES[:-1]
            else f"no known frequency is coarser than {frequency}"
        )

    supported_specs = [spec for spec in specs.valid if not get_skip_reason(spec)]
    skip_reasons = {
        spec.name: get_skip_reason(spec)
        for spec in specs.valid
        if spec not in supported_specs
    }
    store_reasons(spark, specs.rejected | skip_reasons, f"{job_dir}/skipped")
    meter_columns = [
        name for spec in supported_specs for name in settings_by_spec[spec.name][1:]
    ]
    coils = materialize(
        read_coils(spark, data_dir, get_spec_columns(supported_specs) + meter_columns)
    )

    def explain_spec(spec: ModelSpec) -> DataFrame:
        frequency, *columns = settings_by_spec[spec.name]
        amount_exprs = {
            name: F.col(column).cast("double")
            for name, column in zip(("production", "consumption"), columns)
        }
        model = save_model(spark, fit_spec(coils, spec), model_path(job_dir, spec.name))
        explanation = attribution.SpecificConsumptionExplanation(
            model, *amount_exprs, needs_production=False
        )
        coil_amounts = explanation.rows(
            metered(coils.withColumns(amount_exprs), *amount_exprs), COIL_KEYS
        )
        coil_amounts = overwrite_table(
            coil_amounts, f"{job_dir}/coil_amounts/{to_safe_path_segment(spec.name)}"
        )
        coarser_frequencies = [
            freq
            for freq in FREQUENCIES[FREQUENCIES.index(frequency) + 1 :]
            if freq in ENERGY_FREQUENCIES
        ]
        component_names = [
            "baseline",
            *model.design.factors,
            "out_of_domain",
            "remainder",
        ]
        n_tasks = max(
            task_count(spark),
            coil_amounts.count()
            * len(coarser_frequencies)
            * len(component_names)
            // SERIES_TASK_ROWS,
        )
        totals = rollup_by_frequency(
            coil_amounts,
            ["mill"],
            {name: F.col(name) for name in explanation.amounts},
            coarser_frequencies,
            offset,
            n_tasks,
        )
        components = (
            make_struct(component=name, value=value)
            for name, value in zip(component_names, explanation.figures()[1:])
        )
        return totals.select(
            F.lit(spec.name),
            "mill",
            "freq",
            "bucket_start",
            explode_records(components),
        )

    all_series = union_all(
        spark,
        map_concurrently(spark, explain_spec, supported_specs),
        _SPEC_SERIES_SCHEMA,
    )
    return overwrite_table(all_series, f"{job_dir}/series", ["spec_name", "freq"])


def coil_contributions(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Decompose each coil's power into its mill's baseline, one contribution per factor and a residual."""
    coils = read_coils(spark, data_dir, spec.columns)
    return attribution.explain_rows(
        coils, fit_spec(coils, spec, ["mill"]), ["coil_id", "mill"]
    )


def term_importance(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Rank each mill's terms by their share of the total absolute contribution, and flag those above the threshold."""
    coils = clean(read_coils(spark, data_dir, spec.columns), spec)
    model = fit_spec(coils, spec, ["mill"]).frozen()
    return attribution.compute_feature_importance(
        attribution.mean_absolute_contributions(coils, model), ["mill"]
    )


def reconcile_contributions(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Adjust the linear model's contributions so that they fully explain the quadratic model's prediction."""
    coils = clean(read_coils(spark, data_dir, spec.columns), spec)
    predictions = (
        fit_spec(coils, spec, degree=2).predict(coils).dropna(subset="prediction")
    )
    linear_model = fit_spec(coils, spec)
    contribution_columns = attribution.contribution_names(linear_model.design.factors)
    reconciled = attribution.reconcile(
        attribution.explain_rows(predictions, linear_model, ["coil_id", "prediction"]),
        contribution_columns,
    )
    return reconciled.select(
        "coil_id", "prediction", "baseline", "gap", *contribution_columns
    )


def contribution_formula_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    offset: timedelta = DAY_START,
) -> DataFrame:
    """Fit each linear spec that has attribution settings, and export its formulas for the series evaluator."""
    attribution_specs = read_table(spark, data_dir, "model_specs").filter(
        F.col("attribution").isNotNull()
    )
    valid_specs = load_specs(
        attribution_specs, read_table(spark, data_dir, "coils").schema
    ).valid
    linear_specs = [spec for spec in valid_specs if spec.model_type == LINEAR]
    fit_configs = {
        spec.name: (
            Design.of(spec),
            is_clean(spec)
            & (split_label("coil_id", holdout=spec.holdout) != VALIDATION),
        )
        for spec in linear_specs
    }
    fitted_models = fit_linear_models(
        read_coils(spark, data_dir, get_spec_columns(linear_specs)), fit_configs
    ).filter("is_fitted")
    models = checkpoint(fitted_models.withColumnRenamed("fit_name", "spec_name"))
    formulas = checkpoint(
        series.evaluator_formulas(attribution_specs.join(models, "spec_name"), offset)
    )
    formulas_dir = f"{resolve_job_folder(spark, output_dir)}/formulas"
    write_listing(
        formulas,
        formulas_dir,
        ["spec_name", "line_no"],
        series.IMPORT_TITLES,
        ["spec_name"],
    )
    return formulas
