"""Train, save and load the model type named by a spec, whether built in or registered by the caller."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard import spec as model_types
from coilyard.functions.draws import Distribution
from coilyard.functions.numeric import holds, r_squared
from coilyard.operators import effects, estimators, power_law, tuning
from coilyard.operators.binning import BinnedDataset, bin_rows, fit_grid
from coilyard.operators.cleaning import VALIDATION, clean, conform_to_spec, split_label
from coilyard.operators.effects import EffectsModel
from coilyard.operators.estimators import EstimatorModel
from coilyard.operators.linear import Design, LinearModel, fit_linear
from coilyard.operators.power_law import PowerLaw
from coilyard.operators.tree_model import TreeModel
from coilyard.sources.tables import to_safe_path_segment, list_folder
from coilyard.sources.versions import VersionError, Versions
from coilyard.spec import NUMERIC, ModelSpec

Model = LinearModel | PowerLaw | TreeModel | EstimatorModel | EffectsModel

POWER_LAWS = (model_types.POWER_LAW, model_types.POWER_LAW_OFFSET)


@dataclass(frozen=True)
class Effort:
    """Hyperparameter tuning budget.

    The trial count is ``n_trials`` if set. Otherwise it is derived from the row count when ``by_size`` is true, and
    falls back to the model type's default.

    Boosting uses a few iterations at a high learning rate, or hundreds at a low rate with ``long_boosting``. Long
    boosting and random forest trials use at least ``min_trees`` trees; ``by_size`` raises this with the row count.
    """

    n_trials: int | None = None
    by_size: bool = False
    long_boosting: bool = False
    min_trees: int = 0


# Takes the training rows and returns None if no model can be fitted to them.
Trainer = Callable[[DataFrame, ModelSpec, Effort], Model | None]


class ModelError(ValueError):
    """Raised when a saved model is missing, unreadable, or produces unexpected predictions."""


def prepare_modelling_rows(df: DataFrame, spec: ModelSpec, key_col: str) -> DataFrame:
    """Clean the rows for a spec and add a ``split`` column. Power laws require positive values and use no holdout."""
    rows = conform_to_spec(clean(df, spec), spec, [key_col])
    if spec.model_type in POWER_LAWS:
        has_numeric_x = bool(spec.factors) and spec.factors[0].kind == NUMERIC
        rows = rows.filter(
            power_law.is_positive(spec.target.name)
            & (power_law.is_positive(spec.numerics[0]) if has_numeric_x else False)
        )
    return rows.withColumn(
        "split",
        split_label(
            key_col, holdout=spec.holdout and spec.model_type not in POWER_LAWS
        ),
    )


def exclude_validation_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") != VALIDATION)


def bin_modelling_rows(rows: DataFrame, spec: ModelSpec) -> BinnedDataset | None:
    """Fit a grid to the non-validation rows and bin them. Return None if there are no such rows."""
    grid = fit_grid(exclude_validation_rows(rows), spec.numerics, spec.categories)
    return grid and bin_rows(exclude_validation_rows(rows), spec.target.name, grid)


def _train_least_squares(
    degree: int, rows: DataFrame, spec: ModelSpec, _: Effort
) -> LinearModel | EffectsModel | None:
    design = Design.of(spec, degree)
    if effects.has_many_levels(rows, spec.categories):
        return effects.fit_design(rows, design)
    model = fit_linear(rows, design, least_norm=True).frozen()
    return None if model.fitted.isEmpty() else model


def _train_power_law(
    fit: Callable[..., PowerLaw], rows: DataFrame, spec: ModelSpec, _: Effort
) -> PowerLaw:
    return fit(rows, spec.numerics[0], spec.target.name)


def _train_trees(
    study: tuning.Study, rows: DataFrame, spec: ModelSpec, effort: Effort
) -> TreeModel | None:
    binned = bin_modelling_rows(rows, spec)
    study = tuning.within_budget(
        study, tuning.Budget(effort.n_trials or study.n_trials, effort.min_trees)
    )
    return (
        binned
        and tuning.tune(
            binned, study if effort.long_boosting else tuning.shortened(study)
        )[1]
    )


TRAINERS: dict[str, Trainer] = {
    model_types.LINEAR: partial(_train_least_squares, 1),
    model_types.QUADRATIC: partial(_train_least_squares, 2),
    model_types.POWER_LAW: partial(_train_power_law, power_law.fit_power_law),
    model_types.POWER_LAW_OFFSET: partial(
        _train_power_law, power_law.fit_power_law_offset
    ),
    **{
        name: partial(_train_trees, study)
        for name, study in tuning.LONG_STUDIES.items()
    },
}
BUILT_IN_TYPES = frozenset(TRAINERS)


def register_model_type(
    name: str, estimator: Estimator, space: dict[str, Distribution] | None = None
) -> None:
    """Register a ``pyspark.ml`` regressor as a model type. ``space`` maps hyperparameters to search distributions.

    Registering a name again replaces the previous entry. Built-in types cannot be overridden.
    """
    if name in BUILT_IN_TYPES:
        raise ValueError(f"{name} is a built-in model type")
    space = dict(space or {})
    if unknown_params := [param for param in space if not estimator.hasParam(param)]:
        raise ValueError(
            f"{type(estimator).__name__} has no parameter {unknown_params[0]!r}"
        )
    TRAINERS[name] = lambda rows, spec, effort: estimators.tune_estimator(
        estimator, space, rows, spec, effort.n_trials
    )


def train(rows: DataFrame, spec: ModelSpec, effort: Effort = Effort()) -> Model | None:
    """Tune and fit the spec's model type on the modelling rows, excluding the validation split."""
    if spec.model_type not in TRAINERS:
        raise ValueError(f"unknown model type {spec.model_type!r}")
    if effort.by_size:
        n_trials, min_trees = tuning.budget_of(rows)
        effort = replace(
            effort,
            n_trials=effort.n_trials or n_trials,
            min_trees=max(effort.min_trees, min_trees),
        )
    return TRAINERS[spec.model_type](exclude_validation_rows(rows), spec, effort)


def r_squared_scores(
    model: Model, rows: DataFrame, spec: ModelSpec
) -> tuple[float | None, float | None]:
    """Return the in-sample and validation R-squared. Either is None if it has no rows."""
    grouped = model.predict(rows).groupBy(F.col("split") == VALIDATION)
    scores = dict(
        grouped.agg(r_squared(F.col(spec.target.name), F.col("prediction"))).collect()
    )
    return scores.get(False), scores.get(True)


def model_path(output_dir: str, spec_name: str) -> str:
    """Return the path of a spec's model under a training job's ``output_dir``."""
    return f"{output_dir}/models/{to_safe_path_segment(spec_name)}"


def save_model(spark: SparkSession, model: Model, path: str) -> Model:
    """Save a model of any type as the next version at ``path`` and return the reloaded copy.

    The new version becomes current only once it is fully written. The previous one can still be loaded by number.
    """
    return Versions(spark, path).publish(model.save)[1]


def resolve_model_version_path(
    spark: SparkSession, path: str, version: int | None = None
) -> str:
    """Return the path of a model version, by default the current one. An unversioned model resolves to ``path``."""
    try:
        return Versions(spark, path).resolve(version)
    except VersionError as error:
        raise ModelError(str(error)) from error


def load_model(spark: SparkSession, path: str, version: int | None = None) -> Model:
    """Load a saved model of any type, using the current version unless ``version`` is given."""
    version_dir = resolve_model_version_path(spark, path, version)
    class_by_marker = {
        estimators.DESCRIPTION: EstimatorModel,
        effects.METADATA_FILE: EffectsModel,
    }
    marker = next(
        (
            name
            for name in list_folder(spark, version_dir)
            if name in (*class_by_marker, "_SUCCESS")
        ),
        None,
    )
    if not marker:
        raise ModelError(f"no complete model is stored at {path}")
    try:
        if marker in class_by_marker:
            return class_by_marker[marker].load(spark, version_dir)
        columns = spark.read.parquet(version_dir).columns
        model_class = (
            TreeModel
            if "header" in columns
            else LinearModel if "terms" in columns else PowerLaw
        )
        return model_class.load(spark, version_dir)
    except (
        PySparkException,
        Py4JJavaError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        raise ModelError(
            f"the model at {path} is unreadable: {str(error).partition('\n')[0]}"
        ) from error


def check_predictions(
    scored_df: DataFrame, model: Model, tolerance: float = 0.0
) -> None:
    """Raise ``ModelError`` unless each ``prediction`` matches the model's within ``tolerance`` or both are null."""
    actual = F.col("_given")
    expected = F.col("prediction")
    rescored_df = model.predict(scored_df.withColumnRenamed("prediction", "_given"))
    if n_mismatches := rescored_df.filter(
        ~(actual.eqNullSafe(expected) | holds(F.abs(actual - expected) <= tolerance))
    ).count():
        raise ModelError(f"{n_mismatches} rows do not have the model's prediction")
