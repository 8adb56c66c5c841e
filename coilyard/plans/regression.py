"""Jobs that fit, save, score and evaluate closed-form power and energy models.

Jobs that take a ``spec`` model the first stand's power by default.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coilyard.functions.clock import bucket_start, timestamp_literal
from coilyard.functions.numeric import finite
from coilyard.mill import (
    DAY_START,
    FIRST_STAND,
    FIRST_STAND_WITH_CREW_SPEC,
    POWER_SPECS,
)
from coilyard.operators import effects, power_law, profiles, report, ridge
from coilyard.operators.cleaning import clean, in_period, is_clean, is_usable
from coilyard.operators.formulas import display_number, build_sql_formula
from coilyard.operators.linear import (
    Design,
    LinearModel,
    coefficients,
    fit_linear,
    fit_linear_models,
    upsert_models,
    with_model_name,
)
from coilyard.operators.partitioning import join_lookup, spread
from coilyard.operators.significance import compute_significance
from coilyard.operators.training import save_model
from coilyard.plans.preparation import SCALED_NAMES, scaled_first_stand
from coilyard.sources.tables import (
    read_coils,
    read_table,
    build_overwrite_writer,
    overwrite_table,
)
from coilyard.sources.versions import Versions
from coilyard.spec import ModelSpec, get_spec_columns
from coilyard.workspace import checkpoint, resolve_job_folder, materialize

__all__ = [
    "fit_linear_per_mill",
    "fit_stand_models_linear",
    "coefficient_significance",
    "fit_polynomial",
    "ridge_cross_validation",
    "fit_power_law",
    "fit_power_law_offset",
    "predict_from_stored_models",
    "regression_metrics",
    "model_vs_measure_density",
    "model_formula",
    "factor_sensitivity",
    "model_report",
    "fit_daily_mill_drift",
    "retrain_model_versions",
]

# Ridge penalties tried by cross-validation.
ALPHAS = tuple(0.1 + 0.5 * step for step in range(20))

# The spec whose series header describes the first stand's factors.
DESCRIBING_SPEC = "stand1_linear"

_SCALED_QUADRATIC = Design("pf1", list(SCALED_NAMES), ["metal"], degree=2)


def fit_spec(
    coils: DataFrame, spec: ModelSpec, group_cols: Sequence[str] = (), degree: int = 1
) -> LinearModel:
    """Fit a least-squares regression of the spec's target on its factors, using its clean coils."""
    return fit_linear(clean(coils, spec), Design.of(spec, degree), group_cols)


def fit_spec_models(coils: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """Return a table with one linear model per spec, fitted on that spec's clean coils across all mills."""
    return fit_linear_models(
        coils, {spec.name: (Design.of(spec), is_clean(spec)) for spec in specs}
    ).drop("fit_name")


def fit_linear_per_mill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND_WITH_CREW_SPEC,
) -> DataFrame:
    """Fit and save one linear model per mill (by default with grade and crew effects), and record unfitted mills."""
    job_dir = resolve_job_folder(spark, output_dir)
    coils = read_coils(spark, data_dir, spec.columns)
    model = save_model(spark, fit_spec(coils, spec, ["mill"]), f"{job_dir}/models")
    overwrite_table(model.unfitted, f"{job_dir}/mills_without_model")
    return model.coefficients().select(
        "mill", "term", "coefficient", "standardized", "n_rows"
    )


def fit_stand_models_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert linear models of the seven stands and total power into one table, each fitted on its own clean coils."""
    coils = read_coils(spark, data_dir, get_spec_columns(POWER_SPECS)).filter(
        in_period(FIRST_STAND)
    )
    saved_models = upsert_models(
        fit_spec_models(coils, POWER_SPECS),
        f"{resolve_job_folder(spark, output_dir)}/models",
    )
    return coefficients(saved_models).select(
        "target", "term", "coefficient", "n_rows", "r2"
    )


def coefficient_significance(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = FIRST_STAND,
    header_of: str = DESCRIBING_SPEC,
) -> DataFrame:
    """Return each mill's coefficients with standard errors and p-values, labelled from the series header."""
    significance = compute_significance(
        fit_spec(read_coils(spark, data_dir, spec.columns), spec, ["mill"])
    )
    header = read_table(spark, data_dir, "model_specs").filter(
        F.col("spec_name") == header_of
    )
    labels = header.select(F.inline("series")).select(
        F.col("tagname").alias("term"), "description", "unit"
    )
    return join_lookup(significance, labels, ["term"], "left").select(
        "mill",
        "term",
        F.coalesce("description", "term").alias("description"),
        F.coalesce("unit", F.lit("")).alias("unit"),
        *significance.columns[2:],
    )


def fit_polynomial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the first stand's quadratic model on min-max scaled factors, and publish model and scales as one version."""
    coils, scales = scaled_first_stand(spark, data_dir)

    def write_version(version_dir: str) -> LinearModel:
        overwrite_table(scales, f"{version_dir}/scales")
        return fit_linear(clean(coils, FIRST_STAND), _SCALED_QUADRATIC).save(
            f"{version_dir}/model"
        )

    _, model = Versions(
        spark, f"{resolve_job_folder(spark, output_dir)}/polynomial"
    ).publish(write_version)
    term = F.regexp_replace("term", r"^([abc])\*([abc])$", "$1$2").alias("term")
    return model.coefficients().select(term, "coefficient", "n_rows", "r2")


def ridge_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate ridge penalties for the quadratic model on chronological folds, and flag the best."""
    coils, _ = scaled_first_stand(spark, data_dir)
    training_df = clean(coils, FIRST_STAND).select(
        "ts", "coil_id", "pf1", *_SCALED_QUADRATIC.factors
    )
    return ridge.cross_validate(
        training_df, _SCALED_QUADRATIC, ["ts", "coil_id"], ALPHAS, folds
    )


def _read_specific_energy_coils(spark: SparkSession, data_dir: str) -> DataFrame:
    coils = read_coils(spark, data_dir, ["tonnage", "energy"])
    valid_df = coils.filter(
        in_period(FIRST_STAND)
        & power_law.is_positive("tonnage")
        & power_law.is_positive("energy")
    )
    return valid_df.withColumn("specific_energy", F.try_divide("energy", "tonnage"))


def fit_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each mill's energy per ton as a power law of coil weight."""
    coils = _read_specific_energy_coils(spark, data_dir)
    return (
        power_law.fit_power_law(coils, "tonnage", "specific_energy", ["mill"])
        .summary(coils)
        .drop("c", "sse")
    )


def fit_power_law_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each mill's energy per ton as a power law of coil weight plus a constant offset."""
    coils = _read_specific_energy_coils(spark, data_dir)
    return power_law.fit_power_law_offset(
        coils, "tonnage", "specific_energy", ["mill"]
    ).summary(coils)


def predict_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
) -> DataFrame:
    """Fit, save and reload each mill's model, then compute a prediction and residual for every coil."""
    coils = read_coils(spark, data_dir, spec.columns)
    saved_model = fit_spec(coils, spec, ["mill"]).save_each(
        f"{resolve_job_folder(spark, output_dir)}/models"
    )
    residual = finite(spec.target.name) - finite("prediction")
    return saved_model.predict(coils).select(
        "coil_id", "mill", "prediction", residual.alias("residual")
    )


def _score_train_test_splits(
    spark: SparkSession, data_dir: str, spec: ModelSpec
) -> DataFrame:
    """Score usable coils with a model pooled across mills; coils after the training period form the test split."""
    coils = read_coils(spark, data_dir, spec.columns)
    usable_coils = coils.filter(
        is_usable(spec) & (F.col("ts") >= timestamp_literal(spec.start))
    )
    split = F.when(in_period(spec), "train").otherwise("test")
    return fit_spec(coils, spec).predict(usable_coils).withColumn("split", split)


def regression_metrics(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Compute the pooled model's regression metrics per mill, for the train and test splits."""
    return profiles.regression_metrics(
        _score_train_test_splits(spark, data_dir, spec),
        spec.target.name,
        ["mill", "split"],
    )


def model_vs_measure_density(
    spark: SparkSession,
    data_dir: str,
    spec: ModelSpec = FIRST_STAND,
    bins: int = profiles.BINS,
) -> DataFrame:
    """Compute a 2D histogram of predicted versus measured power, for the train and test splits."""
    cells = profiles.compute_density_grid(
        _score_train_test_splits(spark, data_dir, spec),
        spec.target.name,
        ["prediction"],
        ["split"],
        bins,
    )
    return cells.select(
        "split",
        F.col("target_bin").alias("measured_bin"),
        F.col("factor_bin").alias("predicted_bin"),
        "n_rows",
    )


def model_formula(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Return each mill's quadratic model as a SQL expression, both in full precision and rounded for display."""
    model = fit_spec(
        read_coils(spark, data_dir, spec.columns), spec, ["mill"], degree=2
    )
    exact = build_sql_formula(model.design)
    rounded = build_sql_formula(model.design, display_number)
    return model.fitted.select(
        "mill", "n_rows", exact.alias("formula"), rounded.alias("display")
    )


def factor_sensitivity(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Rank the factors and grades in each mill's quadratic model by sensitivity."""
    model = fit_spec(
        read_coils(spark, data_dir, spec.columns), spec, ["mill"], degree=2
    )
    rank = F.row_number().over(
        Window.partitionBy("mill").orderBy(F.desc("sensitivity"), "term")
    )
    return model.sensitivity().withColumn("term_rank", rank)


def model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
) -> DataFrame:
    """Save each mill's linear model along with a JSON report, and return the report metrics."""
    job_dir = resolve_job_folder(spark, output_dir)
    coils = checkpoint(
        read_coils(spark, data_dir, spec.columns)
        .filter(in_period(spec))
        .drop("coil_id")
    )
    model = save_model(spark, fit_spec(coils, spec, ["mill"]), f"{job_dir}/models")
    reports = checkpoint(
        report.build_model_reports(coils, spec, model, datetime.now(UTC))
    )
    named_reports = spread(with_model_name(reports, ["mill"]), "model_name")
    path = f"{job_dir}/reports"
    build_overwrite_writer(named_reports, path, ["model_name"]).json(
        path, ignoreNullFields=False
    )
    return report.extract_report_metrics(reports, ["mill"])


def fit_daily_mill_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    offset: timedelta = DAY_START,
    tolerance: float = effects.TOLERANCE,
) -> DataFrame:
    """Estimate daily mill drift, controlling for product mix, using a linear model with mill-day fixed effects.

    The model is trained on usable coils from all dates and saved with its effects as tables, which are then used to
    decompose those coils' predictions. Fails without saving if the fit does not converge within ``tolerance``.
    """
    day_start = bucket_start(F.col("ts"), "Day", offset)
    target = spec.target.name
    coils = materialize(
        read_coils(spark, data_dir, spec.columns)
        .filter(is_usable(spec))
        .withColumn("day_start", day_start)
    )
    factors = {"day": ["mill", "day_start"]} | {
        name: [name] for name in spec.categories
    }
    output_cols = [
        *(f"{name}_effect" for name in factors),
        "numeric_part",
        "prediction",
    ]
    if model := effects.fit_effects(coils, target, spec.numerics, factors, tolerance):
        explained = save_model(
            spark, model, f"{resolve_job_folder(spark, output_dir)}/model"
        ).explain(coils)
    else:
        explained = coils.withColumns(dict.fromkeys(output_cols, F.lit(0.0)))
    residual = F.col(target) - F.col("prediction")
    return explained.select(
        "coil_id", "mill", "day_start", *output_cols, residual.alias("residual")
    )


def retrain_model_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
) -> DataFrame:
    """Retrain each mill's model on all coils since the spec's start, publish it, and compare it with the prior version.

    An empty store is first seeded with models fitted on the spec's training period. An interrupted run leaves the prior
    version current, and the next run completes the new one. Both versions are reloaded to score every coil.
    """
    coils = materialize(read_coils(spark, data_dir, spec.columns))
    versions = Versions(spark, f"{resolve_job_folder(spark, output_dir)}/models")

    def load_current_model() -> LinearModel:
        return LinearModel(
            spark.read.parquet(versions.folder()), Design.of(spec), ["mill"]
        ).checked()

    if not versions.numbers():
        versions.publish(fit_spec(coils, spec, ["mill"]).save)
    previous_model = load_current_model()
    versions.publish(fit_spec(coils, replace(spec, end=datetime.max), ["mill"]).save)
    models_by_col = {
        "prediction_previous": previous_model,
        "prediction_current": load_current_model(),
    }
    for col_name, model in models_by_col.items():
        coils = model.predict(coils).withColumnRenamed("prediction", col_name)
    return coils.selectExpr(
        "coil_id",
        "mill",
        *models_by_col,
        "prediction_current - prediction_previous AS change",
    )
