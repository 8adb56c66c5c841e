"""Scoring, sensitivity and input optimisation jobs for supplier-provided ONNX models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.clock import format_compact_time, format_slashed_time
from coilyard.functions.numeric import clamp
from coilyard.functions.records import create_local_df
from coilyard.mill import SECOND_STAND
from coilyard.operators import search
from coilyard.operators.cleaning import clean, factors_allowed
from coilyard.operators.domain import compute_sensitivity_from_data
from coilyard.operators.external import (
    ExternalModel,
    load_external_models,
    score_with_models,
)
from coilyard.plans.ingestion import unpack_exports
from coilyard.sources import exchange, exports
from coilyard.sources.specs import read_named_files
from coilyard.sources.tables import read_coils, read_table, overwrite_table
from coilyard.spec import CsvFormat
from coilyard.workspace import resolve_job_folder

__all__ = [
    "score_exports_to_files",
    "external_model_sensitivity",
    "search_model_inputs",
]

# Model spec for the sensitivity and search jobs, and limits on the sum and norm of its two thickness inputs.
PROBED_SPEC = "stand2_boosted"
MAX_SUM = 32.0
MAX_NORM = 24.0
LIMIT_TOLERANCE = 1e-9


def load_supplied_models(
    spark: SparkSession, data_dir: str, models_path: str | None = None
) -> dict[str, ExternalModel]:
    """Load models from ``model_specs``, or from the ``.onnx`` files at ``models_path``, keyed by file name."""
    if models_path is None:
        return load_external_models(read_table(spark, data_dir, "model_specs"))
    return load_external_models(
        read_named_files(spark, models_path, "onnx").withColumnRenamed(
            "content", "onnx_model"
        )
    )


def _load_probed_model(spark: SparkSession, data_dir: str) -> ExternalModel | None:
    specs = read_table(spark, data_dir, "model_specs").filter(
        F.col("spec_name") == PROBED_SPEC
    )
    return load_external_models(specs).get(PROBED_SPEC)


def score_exports_to_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    models_path: str | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Score the raw CSV files with every supplied model and write the predictions as TSV and CSV exchange files."""
    job_dir = resolve_job_folder(spark, output_dir)
    models = load_supplied_models(spark, data_dir, models_path)
    numeric_cols = sorted(
        {name for model in models.values() for name in model.numerics}
    )
    categorical_cols = sorted(
        {name for model in models.values() for name in model.categories}
    )
    lines = exports.read_lines(
        spark.read, landing_dir or unpack_exports(spark, data_dir)
    )
    records = exports.records(
        exports.parse_lines(
            lines, numeric_cols, categorical_cols, csv_format, exports.landing_labels()
        )
    )
    scores = overwrite_table(
        score_with_models(records, models, ["file_id", "line_no", "mill", "ts"]),
        f"{job_dir}/scores",
    )
    exchange.write_tsv(scores, f"{job_dir}/tsv", ["spec_name"])
    exchange.write_csv(scores, f"{job_dir}/csv", ["spec_name"])
    date_cols = format_compact_time(F.col("ts")).alias("tsv_date"), format_slashed_time(
        F.col("ts")
    ).alias("csv_date")
    return scores.select(
        "spec_name", "file_id", "line_no", "mill", *date_cols, "prediction"
    )


def external_model_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplied second-stand model's factor and grade sensitivities over each mill's operating range."""
    model = _load_probed_model(spark, data_dir)
    if model is None:
        return create_local_df(
            spark,
            [],
            "mill string, term string, low double, high double, sensitivity double",
        )
    coils = clean(read_coils(spark, data_dir, SECOND_STAND.columns), SECOND_STAND)
    return compute_sensitivity_from_data(
        coils, model.predict, SECOND_STAND.numerics, SECOND_STAND.categories, ["mill"]
    )


def search_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rounds: int = 30,
    max_sum: float = MAX_SUM,
    max_norm: float = MAX_NORM,
) -> DataFrame:
    """Search for the two thicknesses that minimise the prediction per mill and grade, and write the search traces."""
    model = _load_probed_model(spark, data_dir)
    keys = ["mill", "metal"]
    control_cols = ["esort_1", "esort_2"]
    coils = read_coils(spark, data_dir, [*SECOND_STAND.numerics, "metal"]).filter(
        factors_allowed(SECOND_STAND)
    )
    # Start the search at the lower bounds: if that point violates a constraint, every other point does too.
    groups = (
        coils.filter(F.lit(model is not None))
        .groupBy(*keys)
        .agg(
            F.avg("larg").alias("larg"),
            *(F.min(name).alias(name) for name in control_cols),
            F.array(*map(F.min, control_cols)).alias("lows"),
            F.array(*map(F.max, control_cols)).alias("highs"),
        )
    )
    prediction = model.prediction() if model else F.lit(0.0)
    excess = F.greatest(
        F.col(control_cols[0]) + F.col(control_cols[1]) - max_sum,
        F.hypot(*control_cols) - max_norm,
    )
    score_exprs = {
        "objective": prediction,
        "violation": F.greatest(excess - LIMIT_TOLERANCE, F.lit(0.0)),
    }
    bounds = {
        name: (F.col("lows")[i], F.col("highs")[i])
        for i, name in enumerate(control_cols)
    }

    def clamp_to_constraints(candidates: DataFrame) -> DataFrame:
        for name, other in zip(
            control_cols, (F.col("lows")[1], F.col(control_cols[0]))
        ):
            max_allowed = F.least(
                max_sum - other,
                F.sqrt(F.greatest(max_norm**2 - other * other, F.lit(0.0))),
            )
            candidates = candidates.withColumn(
                name, clamp(max_allowed, bounds[name][0], F.col(name))
            )
        return candidates

    budget = search.Effort(
        rounds, candidates=80, rounds_per_pass=10, wide_share=0.7, final_radius=0.02
    )
    results = search.minimise(
        groups,
        keys,
        bounds,
        lambda df: df.withColumns(score_exprs),
        budget,
        clamp_to_constraints,
    )
    overwrite_table(
        search.feasible_trace(results, keys),
        f"{resolve_job_folder(spark, output_dir)}/trace",
    )
    is_feasible = F.col("best.violation") == 0
    best = F.when(is_feasible, F.col("best"))
    return results.select(
        *keys,
        F.col("larg").alias("mean_larg"),
        is_feasible.alias("feasible"),
        *(best[name].alias(f"best_{name}") for name in control_cols),
        best.objective.alias("best_prediction"),
    )
