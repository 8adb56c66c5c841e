"""Hyperparameter tuning and trial planning jobs for tree models.

Boosting trials that differ only in tree count share a fit. ``n_fits`` is the minimum number of fits; setting it to
the number of trials gives every trial its own hyperparameters, at a much higher cost.

With ``trials_by_size``, a job derives its trial count (overriding ``n_trials``) and minimum tree count from the
number of clean coils, as reported by ``trial_budget``.
"""

from dataclasses import replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.draws import (
    choice,
    log_normal,
    log_uniform,
    conditional_distribution,
    discrete_uniform,
    uniform,
)
from coilyard.functions.records import make_struct, create_local_df, explode_records
from coilyard.kernels.trees import EnsembleSettings
from coilyard.mill import FIRST_STAND, SECOND_STAND
from coilyard.operators import training, tuning
from coilyard.operators.cleaning import VALIDATION, clean
from coilyard.sources.tables import read_coils, read_table, overwrite_table
from coilyard.spec import EARLY_STOP_BOOSTING, ModelSpec
from coilyard.workspace import resolve_job_folder, materialize

__all__ = [
    "tune_random_forest",
    "tune_gradient_boosting",
    "tune_early_stop_boosting",
    "tune_wide_boosting",
    "search_boosting_settings",
    "sample_trials",
    "trial_budget",
]

CANDIDATE_SPACE = {
    "learning_rate": tuning.EARLY_STOP_BOOSTING.space["learning_rate"],
    "n_trees": discrete_uniform(20, 500, 10),
    "penalty": log_uniform(0.001, 10.0),
    "branch": choice(1, 2),
    "c1": conditional_distribution("branch", 1, log_normal(shift=1.0)),
    "c2": conditional_distribution("branch", 2, uniform(-10.0, 10.0)),
}

# Initial values and bounds for the iterative search over boosting hyperparameters.
SEARCH_START = EnsembleSettings(column_share=0.5, learning_rate=0.04, n_trees=100)
SEARCH_LIMITS = {
    "column_share": (0.49, 0.71),
    "learning_rate": (0.02, 0.12),
    "n_trees": (50, 500),
}

_SEARCH_TRACE_SCHEMA = """trial int, n_rows long, column_share double, learning_rate double, n_trees int,
    rmse_train double, rmse_test double, score double, best_so_far double"""


def tune_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    n_trials: int = tuning.FOREST.n_trials,
    trials_by_size: bool = False,
) -> DataFrame:
    """Tune a random forest (by default for the first stand's power) and save the best model."""
    return _run_tuning_study(
        spark,
        data_dir,
        output_dir,
        spec,
        replace(tuning.FOREST, n_trials=n_trials),
        trials_by_size,
    )


def tune_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    n_trials: int = tuning.BOOSTING.n_trials,
    n_fits: int = tuning.BOOSTING.n_fits,
    trials_by_size: bool = False,
) -> DataFrame:
    """Tune standard gradient boosting (by default for the first stand's power) and save the best model."""
    study = replace(tuning.BOOSTING, n_trials=n_trials, n_fits=n_fits)
    return _run_tuning_study(spark, data_dir, output_dir, spec, study, trials_by_size)


def tune_early_stop_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    n_trials: int = tuning.EARLY_STOP_BOOSTING.n_trials,
    n_fits: int = tuning.EARLY_STOP_BOOSTING.n_fits,
    trials_by_size: bool = False,
) -> DataFrame:
    """Tune boosting with row and column subsampling and early stopping; save the best model at its full tree count."""
    study = replace(tuning.EARLY_STOP_BOOSTING, n_trials=n_trials, n_fits=n_fits)
    return _run_tuning_study(spark, data_dir, output_dir, spec, study, trials_by_size)


def tune_wide_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = FIRST_STAND,
    n_trials: int = tuning.WIDE_BOOSTING.n_trials,
    n_fits: int = tuning.WIDE_BOOSTING.n_fits,
    trials_by_size: bool = False,
) -> DataFrame:
    """Tune boosting over wide ranges of depth, learning rate and subsampling, and save the best model."""
    study = replace(tuning.WIDE_BOOSTING, n_trials=n_trials, n_fits=n_fits)
    return _run_tuning_study(spark, data_dir, output_dir, spec, study, trials_by_size)


def _read_modelling_rows(
    spark: SparkSession, data_dir: str, spec: ModelSpec, holdout: bool
) -> DataFrame:
    """Read and prepare the input rows for a tree model, regardless of the spec's model type."""
    tree_spec = replace(spec, model_type=EARLY_STOP_BOOSTING, holdout=holdout)
    return materialize(
        training.prepare_modelling_rows(
            read_coils(spark, data_dir, spec.columns), tree_spec, "coil_id"
        )
    )


def _run_tuning_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: ModelSpec,
    study: tuning.Study,
    trials_by_size: bool,
) -> DataFrame:
    """Run a study and save its best model and its trials, including that model's validation R-squared."""
    job_dir = resolve_job_folder(spark, output_dir)
    df = _read_modelling_rows(spark, data_dir, spec, holdout=True)
    study = (
        tuning.within_budget(study, tuning.budget_of(df)) if trials_by_size else study
    )
    if binned := training.bin_modelling_rows(df, spec):
        trials, model = tuning.tune(binned, study)
        saved_model = training.save_model(spark, model, f"{job_dir}/model")
        _, r2 = training.r_squared_scores(
            saved_model, df.filter(F.col("split") == VALIDATION), spec
        )
    else:
        trials = tuning.trial_table(spark, study)
        r2 = None
    param_cols = (
        ["n_trees", "trees_used", *study.space]
        if study.patience
        else ["n_trees", *study.space]
    )
    n_rows = F.lit(df.count()).cast("long").alias("n_rows")
    r2_validation = (
        F.when(F.col("trial_rank") == 1, r2).cast("double").alias("r2_validation")
    )
    results = trials.select(
        "trial",
        n_rows,
        *param_cols,
        "rmse_train",
        "rmse_test",
        "score",
        "trial_rank",
        r2_validation,
    )
    return overwrite_table(results, f"{job_dir}/trials")


def search_boosting_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ModelSpec = SECOND_STAND,
    steps: int = 2,
) -> DataFrame:
    """Iteratively tune three boosting hyperparameters (by default for the second stand) and save the best values."""
    df = _read_modelling_rows(spark, data_dir, spec, holdout=False)
    binned = training.bin_modelling_rows(df, spec)
    n_rows = df.count()
    results = (
        tuning.improve_settings(binned, SEARCH_START, SEARCH_LIMITS, steps)
        if binned
        else {}
    )
    running_best_scores = accumulate((result.score for result in results.values()), min)
    trials = [
        (
            trial,
            n_rows,
            *(getattr(settings, name) for name in SEARCH_LIMITS),
            *result[1:],
            best_score,
        )
        for trial, ((settings, result), best_score) in enumerate(
            zip(results.items(), running_best_scores), 1
        )
    ]
    trace = create_local_df(spark, trials, _SEARCH_TRACE_SCHEMA)
    overwrite_table(
        trace.orderBy("score", "trial").limit(1),
        f"{resolve_job_folder(spark, output_dir)}/best_settings",
    )
    return trace


def sample_trials(spark: SparkSession, data_dir: str, n_trials: int = 100) -> DataFrame:
    """Sample a reproducible set of hyperparameter candidates for each mill."""
    return tuning.draw_trials(
        read_table(spark, data_dir, "coils").select("mill").distinct(),
        CANDIDATE_SPACE,
        n_trials,
    )


def trial_budget(
    spark: SparkSession, data_dir: str, spec: ModelSpec = FIRST_STAND
) -> DataFrame:
    """Compute the tuning budget from the number of clean coils, per mill and overall."""
    mill_counts = (
        clean(read_coils(spark, data_dir, spec.columns), spec).groupBy("mill").count()
    )
    scoped_counts = mill_counts.select(
        explode_records(
            [
                make_struct(scope="mill", mill=F.col("mill")),
                make_struct(scope="all", mill=""),
            ]
        ),
        "count",
    )
    with_default_total = scoped_counts.union(
        create_local_df(spark, [("all", "", 0)], scoped_counts.schema)
    )
    counts = with_default_total.groupBy("scope", "mill").agg(
        F.sum("count").alias("n_rows")
    )
    return counts.withColumns(tuning.trial_budget(F.col("n_rows")))
