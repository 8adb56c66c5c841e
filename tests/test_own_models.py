"""Tests for custom model types, model versioning and SQL export of tree models."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pytest import approx

from coilyard.functions.draws import choice
from coilyard.functions.records import create_local_df
from coilyard.kernels.trees import EnsembleSettings
from coilyard.mill import FIRST_STAND, SECOND_STAND
from coilyard.operators import training
from coilyard.operators.linear import Design, LinearModel, fit_linear
from coilyard.operators.training import ModelError, load_model
from coilyard.operators.tree_formulas import evaluated, build_ensemble_formula
from coilyard.operators.tree_training import fit_trees
from coilyard.plans import regression, regression_sql, trials
from coilyard.sources import versions
from coilyard.sources.tables import read_coils, read_text_file, write_text_file
from coilyard.spec import EARLY_STOP_BOOSTING, FOREST, LINEAR
from tests.odd_tables import EDGE_CASE_GRADE
from tests.support import (
    assert_same_rows,
    fail_once,
    collect_sorted_tuples,
    run_sql,
    get_shared_data_dir,
)

DATA_DIR = get_shared_data_dir("sf0.001")


def tweedie_means(coils: pd.DataFrame, is_train: pd.Series, power: float) -> np.ndarray:
    """Predict means by iteratively reweighted least squares with a log link; NaN for grades unseen in training."""
    grade_dummies = pd.get_dummies(coils.metal)[coils.metal[is_train].unique()]
    design = np.column_stack(
        [coils[FIRST_STAND.numerics] / [1000, 10, 10], grade_dummies]
    ).astype(float)
    train_x = design[is_train]
    train_y = coils.pf1[is_train].to_numpy()
    mean = np.full(len(train_y), train_y.mean())
    for _ in range(60):
        sqrt_weights = mean ** (1 - power / 2)
        coefficients = np.linalg.lstsq(
            train_x * sqrt_weights[:, None],
            sqrt_weights * (np.log(mean) + train_y / mean - 1),
        )[0]
        mean = np.exp(train_x @ coefficients)
    return np.where(grade_dummies.any(axis=1), np.exp(design @ coefficients), np.nan)


def test_register_model_type_rejects_built_in_types_and_unknown_parameters(spark):
    with pytest.raises(ValueError, match="built-in"):
        training.register_model_type(LINEAR, LinearRegression())
    with pytest.raises(ValueError, match="no parameter 'depth'"):
        training.register_model_type("Mine", LinearRegression(), {"depth": choice(1)})


def test_interrupted_save_keeps_previous_version_and_rerun_succeeds(
    spark, tmp_path, monkeypatch
):
    path = f"{tmp_path}/models"
    coils_df = read_coils(spark, DATA_DIR, FIRST_STAND.columns)
    fail_once(monkeypatch, versions, "publish_document", on_call=2)
    with pytest.raises(OSError, match="lost"):
        regression.retrain_model_versions(spark, DATA_DIR, tmp_path)
    predictions_after_failure = collect_sorted_tuples(
        load_model(spark, path).predict(coils_df).select("coil_id", "prediction")
    )
    file_snapshot = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }

    comparison_df = regression.retrain_model_versions(
        spark, DATA_DIR, tmp_path
    ).checkpoint()
    assert_same_rows(
        comparison_df, run_sql(DATA_DIR, regression_sql.RETRAIN_MODEL_VERSIONS)
    )
    assert (
        collect_sorted_tuples(comparison_df.select("coil_id", "prediction_previous"))
        == predictions_after_failure
    )
    assert (
        collect_sorted_tuples(
            load_model(spark, path, version=1)
            .predict(coils_df)
            .select("coil_id", "prediction")
        )
        == predictions_after_failure
    )
    assert all(file.read_bytes() == content for file, content in file_snapshot.items())
    with pytest.raises(ModelError, match="no version 3"):
        load_model(spark, path, version=3)
    with pytest.raises(ValueError, match="expected models of"):
        regression.retrain_model_versions(spark, DATA_DIR, tmp_path, SECOND_STAND)
    assert versions.Versions(spark, path).numbers() == [1, 2]


def test_save_each_upserts_groups_atomically(spark, tmp_path, monkeypatch):
    def fit_grouped_model(
        slope: int, groups: str, group_col: str = "line"
    ) -> LinearModel:
        df = spark.range(9).selectExpr(
            f"explode(array({groups})) AS {group_col}",
            "double(id) AS x",
            f"{slope}D * id AS y",
        )
        return fit_linear(df, Design("y", ["x"]), [group_col]).frozen()

    def load_slopes(version: int | None = None) -> dict:
        return dict(
            load_model(spark, str(tmp_path), version)
            .terms()
            .select("line", "coefficient")
            .collect()
        )

    fit_grouped_model(2, "'a', 'b', NULL").save_each(str(tmp_path))
    updated_model = fit_grouped_model(5, "'b', 'c', NULL")
    fail_once(monkeypatch, versions, "publish_document", on_call=1)
    with pytest.raises(OSError, match="lost"):
        updated_model.save_each(str(tmp_path))
    assert load_slopes() == approx({"a": 2, "b": 2, None: 2})
    assert updated_model.save_each(str(tmp_path)).table.count() == 4
    assert load_slopes() == approx({"a": 2, "b": 5, "c": 5, None: 5}) and load_slopes(
        1
    ) == approx({"a": 2, "b": 2, None: 2})
    with pytest.raises(ValueError, match="not grouped by"):
        fit_grouped_model(1, "'a'", group_col="site").save_each(str(tmp_path))


def test_revise_retries_on_latest_version_after_write_conflict(spark, tmp_path):
    store = versions.Versions(spark, str(tmp_path))

    def revise_with_conflict(current_folder: str | None, folder: str) -> None:
        if not current_folder:
            store.publish(
                lambda other_folder: write_text_file(
                    spark, f"{other_folder}/note", "theirs"
                )
            )
        write_text_file(
            spark,
            f"{folder}/note",
            f"{current_folder and read_text_file(spark, f'{current_folder}/note')}, ours",
        )

    assert (
        store.revise(revise_with_conflict)[0] == 2
        and read_text_file(spark, f"{store.folder()}/note") == "theirs, ours"
    )


def test_publish_skips_version_taken_by_concurrent_writer(spark, tmp_path, monkeypatch):
    store = versions.Versions(spark, str(tmp_path))
    store.publish(lambda folder: write_text_file(spark, f"{folder}/note", "theirs"))
    with monkeypatch.context() as stale_listing_patch:
        stale_listing_patch.setattr(versions.Versions, "numbers", lambda _: [])
        assert (
            store.publish(
                lambda folder: write_text_file(spark, f"{folder}/note", "ours")
            )[0]
            == 2
        )
    assert [
        read_text_file(spark, f"{store.folder(version)}/note") for version in (1, None)
    ] == ["theirs", "ours"]


def test_ensemble_formula_escapes_levels_and_uses_no_python_udf(spark):
    grades = [EDGE_CASE_GRADE, "", "a\nb\0", "plain", "-- é"]
    train_data = [
        (float(x - 9), grade, 10.0 * i + (x > 4))
        for x in range(9)
        for i, grade in enumerate(grades)
    ]
    train_data = create_local_df(spark, train_data, "x double, metal string, y double")
    model = fit_trees(train_data, "y", ["x"], ["metal"], EnsembleSettings(3, 5, None))
    test_df = train_data.union(
        create_local_df(
            spark, [(-4.0, "unseen", 0.0), (1e300, "plain", 0.0)], train_data.schema
        )
    )
    for to_column in (F.expr, evaluated):
        scored_df = test_df.withColumn(
            "prediction", to_column(build_ensemble_formula(model))
        )
        assert "Python" not in scored_df._jdf.queryExecution().analyzed().toString()
        training.check_predictions(scored_df, model, 1e-9)
    with pytest.raises(ModelError, match="47 rows"):
        training.check_predictions(
            scored_df, replace(model, base=model.base + 1e-6), 1e-9
        )
