"""Use any ``pyspark.ml`` regressor as a model type: tune its hyperparameters and save it with its preprocessing."""

import json
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilyard.functions.draws import Distribution
from coilyard.functions.numeric import all_of, finite_or_zero, is_finite
from coilyard.functions.records import create_local_df
from coilyard.operators.cleaning import TRAIN, TUNING
from coilyard.operators.profiles import level_counts
from coilyard.operators.tuning import independent_trials, trial_score
from coilyard.sources.tables import read_text_file, overwrite_table, write_text_file
from coilyard.spec import ModelSpec
from coilyard.workspace import persisted, map_concurrently

DEFAULT_TRIALS = 30

# Each level becomes a one-hot feature, and MLlib's normal equation solver supports at most 4,096 features.
MAX_LEVELS = 4000

# Metadata file that lists a saved pipeline's input columns. It is written last.
DESCRIPTION = "estimator.json"

_FEATURES, _OUTPUT = "_features", "_output"


@dataclass(frozen=True)
class EstimatorModel:
    """A fitted ``pipeline`` that predicts the target from raw factors, with its tuned ``settings`` and all ``trials``."""

    pipeline: PipelineModel
    trials: DataFrame
    target: str
    numerics: list[str]
    categories: list[str]
    settings: dict

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, null where a factor is missing. Unseen levels are treated as the most frequent level."""
        is_complete = all_of(
            [*map(is_finite, self.numerics), *map(F.isnotnull, self.categories)]
        )
        scored = self.pipeline.transform(_impute_numerics(df, self.numerics)).select(
            *df.columns, _OUTPUT
        )
        return scored.withColumn(
            "prediction", F.when(is_complete, F.col(_OUTPUT))
        ).drop(_OUTPUT)

    def save(self, path: str) -> "EstimatorModel":
        """Save the pipeline and trials to a new directory and return the reloaded copy."""
        spark = self.trials.sparkSession
        self.pipeline.save(f"{path}/pipeline")
        overwrite_table(self.trials.coalesce(1), f"{path}/trials")
        metadata = {
            name: getattr(self, name)
            for name in ("target", "numerics", "categories", "settings")
        }
        write_text_file(spark, f"{path}/{DESCRIPTION}", json.dumps(metadata))
        return self.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EstimatorModel":
        """Load a saved model. Its type does not need to be registered in this run."""
        metadata = json.loads(read_text_file(spark, f"{path}/{DESCRIPTION}"))
        return cls(
            PipelineModel.load(f"{path}/pipeline"),
            spark.read.parquet(f"{path}/trials"),
            **metadata,
        )


def tune_estimator(
    estimator: Estimator,
    search_space: dict[str, Distribution],
    df: DataFrame,
    spec: ModelSpec,
    n_trials: int | None = None,
) -> EstimatorModel | None:
    """Fit trials sampled from ``search_space`` on the training split, then refit the best including the tuning split.

    The rows are encoded once and persisted for all fits, which run concurrently. All trials are scored in one pass,
    with ties going to the earliest trial. Trial RMSEs are null if the training split is empty. Returns None if there
    are no rows or no factors.
    """
    if df.isEmpty() or not spec.factors:
        return None
    sampled_trials = independent_trials(
        df.sparkSession,
        search_space,
        (n_trials or DEFAULT_TRIALS) if search_space else 1,
    )
    settings = [row.asDict() for row in sampled_trials.drop("trial").collect()]
    column_params = {
        "featuresCol": _FEATURES,
        "labelCol": spec.target.name,
        "predictionCol": _OUTPUT,
    }
    param_maps = [
        {
            estimator.getParam(name): value
            for name, value in (column_params | trial_params).items()
        }
        for trial_params in settings
    ]
    imputed_df = _impute_numerics(df, spec.numerics)
    encoder = _fit_encoding(imputed_df, spec)

    with persisted(
        encoder.transform(imputed_df).select(_FEATURES, spec.target.name, "split")
    ) as encoded_df:
        trial_rmse = _compute_trial_rmse(
            _fit_all(estimator, encoded_df.filter(F.col("split") == TRAIN), param_maps),
            encoded_df,
            spec,
        )
        rmse_pairs = [
            (trial_rmse.get((i, TRAIN)), trial_rmse.get((i, TUNING)))
            for i in range(len(settings))
        ]
        scores = [trial_score(*pair) for pair in rmse_pairs]
        ranking = sorted(range(len(settings)), key=scores.__getitem__)
        best_model = estimator.fit(encoded_df, param_maps[ranking[0]])

    trial_rows = [
        (i + 1, *settings[i].values(), *rmse_pairs[i], scores[i], rank)
        for rank, i in enumerate(ranking, 1)
    ]
    schema = f"{sampled_trials.schema.toNullable().toDDL()}, rmse_train double, rmse_test double, score double, trial_rank int"
    pipeline = PipelineModel([*encoder.stages, best_model])
    trials = create_local_df(df.sparkSession, trial_rows, schema)
    return EstimatorModel(
        pipeline,
        trials,
        spec.target.name,
        spec.numerics,
        spec.categories,
        settings[ranking[0]],
    )


def _impute_numerics(df: DataFrame, numerics: list[str]) -> DataFrame:
    """Impute missing numerics with 0 because MLlib rejects them. Predictions for those rows are set to null later."""
    return df.withColumns(
        {f"_number_{i}": finite_or_zero(name) for i, name in enumerate(numerics)}
    )


def _fit_encoding(imputed_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit a pipeline that assembles the numerics followed by the one-hot encoded categories.

    Each factor's most frequent level is dropped as the reference level, which the intercept represents.
    """
    counts = (
        level_counts(imputed_df, spec.categories)
        .orderBy(F.desc("n_rows"), "level")
        .take(MAX_LEVELS + 1)
    )
    if len(counts) > MAX_LEVELS:
        raise ValueError(f"an estimator takes at most {MAX_LEVELS} levels")
    stages = []
    feature_cols = [f"_number_{i}" for i in range(len(spec.numerics))]
    for i, name in enumerate(spec.categories):
        if levels := sorted([row.level for row in counts if row.factor == name][1:]):
            stages.append(
                StringIndexerModel.from_labels(
                    levels, name, f"_level_{i}", handleInvalid="keep"
                )
            )
            stages.append(
                OneHotEncoder(inputCol=f"_level_{i}", outputCol=f"_indicators_{i}")
            )
            feature_cols.append(f"_indicators_{i}")
    return Pipeline(
        stages=[*stages, VectorAssembler(inputCols=feature_cols, outputCol=_FEATURES)]
    ).fit(imputed_df)


def _fit_all(
    estimator: Estimator, training_df: DataFrame, param_maps: list[dict]
) -> list[Transformer]:
    if training_df.isEmpty():
        return []
    model_iter = estimator.fitMultiple(training_df, param_maps)
    models = dict(
        map_concurrently(
            training_df.sparkSession, lambda _: next(model_iter), param_maps
        )
    )
    return [models[i] for i in range(len(param_maps))]


def _compute_trial_rmse(
    models: list[Transformer], df: DataFrame, spec: ModelSpec
) -> dict[tuple[int, str], float]:
    """Return the RMSE of each model on each split, keyed by ``(model index, split)``."""
    if not models:
        return {}
    output_cols = [f"{_OUTPUT}_{i}" for i in range(len(models))]
    for model, output_col in zip(models, output_cols):
        df = model.transform(df, {model.getParam("predictionCol"): output_col})
    scored = df.select(
        "split",
        spec.target.name,
        F.posexplode(F.array(output_cols)).alias("_at", _OUTPUT),
    )
    rmse = F.sqrt(F.avg((F.col(_OUTPUT) - F.col(spec.target.name)) ** 2))
    return {
        (i, split): error
        for i, split, error in scored.groupBy("_at", "split").agg(rmse).collect()
    }
