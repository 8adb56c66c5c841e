"""Tests for model tuning, persistence and evaluation on held-out data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from coilyard.functions.draws import choice
from coilyard.kernels.trees import EnsembleSettings
from coilyard.mill import FIRST_STAND
from coilyard.operators import binning, tree_training
from coilyard.operators.training import (
    Effort,
    bin_modelling_rows,
    prepare_modelling_rows,
    train,
)
from coilyard.plans import trials as trial_jobs
from coilyard.sources.tables import read_coils
from coilyard.spec import EARLY_STOP_BOOSTING, FOREST
from tests.support import collect_sorted_tuples, get_shared_data_dir

HOLDOUT_SPEC = replace(FIRST_STAND, holdout=True)


@pytest.fixture(scope="module")
def rows(spark, plant):
    return prepare_modelling_rows(
        read_coils(spark, plant, HOLDOUT_SPEC.columns), HOLDOUT_SPEC, "coil_id"
    ).checkpoint()


def assert_trial_scores_match(trials: pd.DataFrame) -> None:
    assert list(trials.trial) == list(range(1, len(trials) + 1))
    np.testing.assert_allclose(
        trials.score,
        0.4 * trials.rmse_train + 0.6 * (trials.rmse_train - trials.rmse_test).abs(),
    )


def test_subsampling_applies_per_row_within_a_cell(spark):
    df = spark.range(4000).selectExpr(
        "id", "double(id % 2) AS x", "double(id % 2 + id % 7) AS y"
    )
    model = tree_training.fit_trees(
        df, "y", ["x"], [], EnsembleSettings(1, row_share=0.3)
    )
    assert list(model.nodes["n_rows"]) == approx([1200, 600, 600], rel=0.15)


def test_boosting_on_aggregated_cells_matches_row_level_training(spark, monkeypatch):
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    factors = [
        "id",
        "double(id % 7) AS x",
        "double(int(sqrt(id)) % 5) AS z",
        "IF(id < 30, 'rare', id % 2 || '') AS c",
    ]
    target_expr = "x * z + IF(c = 'rare', 50, 0) + hash(id) / 1e9 AS y"
    df = spark.range(6000).selectExpr(
        *factors, target_expr, "IF(id % 11 < 2, 'tuning', 'train') AS split"
    )
    binned = binning.bin_rows(df, "y", binning.fit_grid(df, ["x", "z"], ["c"]))
    settings = EnsembleSettings(4, 3, 0.5, min_leaf=40)
    input_counts = []
    original_fit = tree_training.GBTRegressor.fit
    monkeypatch.setattr(
        tree_training.GBTRegressor,
        "fit",
        lambda *args: input_counts.append(args[1].count()) or original_fit(*args),
    )
    nodes = tree_training.fit_ensemble(binned, settings).nodes
    curve = tree_training.compute_learning_curve(binned, settings)
    assert max(input_counts) == df.select("x", "z", "c").distinct().count() < 100

    monkeypatch.setattr(binning, "CELL_SHARE", 0)
    np.testing.assert_allclose(
        curve, tree_training.compute_learning_curve(binned, settings), rtol=1e-9
    )
    for name, column in tree_training.fit_ensemble(binned, settings).nodes.items():
        np.testing.assert_allclose(nodes[name], column, atol=1e-9)
    assert input_counts[-1] == 6000


@pytest.mark.parametrize("law", ["10 * x0 * x4", "10 * x8"])
def test_boosting_considers_all_factors_regardless_of_order(spark, law):
    factor_cols = [f"x{i}" for i in range(9)]
    df = spark.range(2000).select(
        *(F.rand(seed * 99).alias(name) for seed, name in enumerate(factor_cols))
    )
    df = df.withColumn("y", F.expr(law)).checkpoint()
    column_orders = [
        factor_cols,
        ["x8", "x4", "x0", "x1", "x2", "x3", "x5", "x6", "x7"],
    ]
    models = [
        tree_training.fit_trees(
            df, "y", cols, [], EnsembleSettings(4, 4, 0.8, min_leaf=10)
        )
        for cols in column_orders
    ]
    rmse = F.expr("sqrt(avg(pow(prediction - y, 2)))")
    original_rmse, reordered_rmse = (
        model.predict(df).agg(rmse).first()[0] for model in models
    )
    assert original_rmse == approx(reordered_rmse) and original_rmse < 0.35


def test_learning_rate_scales_trees_after_the_first(spark):
    df = spark.range(400).selectExpr(
        "double(id % 2) AS a", "double(id % 4 > 1) AS b", "100 * a + 8 * b AS y"
    )
    model = tree_training.fit_trees(
        df, "y", ["a", "b"], [], EnsembleSettings(3, 1, 0.25)
    )
    errors_df = model.predict(df).selectExpr("round(abs(prediction - y), 4)").distinct()
    assert collect_sorted_tuples(errors_df) == [(4 * 0.75**2,)]


def test_predict_scores_unseen_categories_but_not_missing_values(spark, rows):
    model = tree_training.fit_trees(
        rows.drop("split"), "pf1", ["larg"], ["metal"], EnsembleSettings(5)
    )
    input_rows = [
        (1, 1e9, "new"),
        (2, math.nan, "KD12"),
        (3, None, "KD12"),
        (4, 1000.0, None),
    ]
    scored_df = model.predict(
        spark.createDataFrame(input_rows, "id int, larg double, metal string")
    )
    assert collect_sorted_tuples(
        scored_df.where("prediction IS NOT NULL").select("id")
    ) == [(1,)]


def test_sampled_hyperparameters_match_expected_distributions(spark, plant):
    sampled_df = trial_jobs.sample_trials(spark, plant)
    trials = sampled_df.toPandas()
    expected_cdfs = {
        "learning_rate": lambda value: np.searchsorted(
            [0.02, 0.04, 0.08, 0.12], value, "right"
        )
        / 4,
        "n_trees": lambda value: (value - 10) / 490,
        "penalty": lambda value: (math.log10(value) + 3) / 4,
        "branch": lambda value: value / 2,
        "c1": lambda value: math.erfc(-math.log(value - 1) / math.sqrt(2)) / 2,
        "c2": lambda value: (value + 10) / 20,
    }
    for name, cdf in expected_cdfs.items():
        values = trials[name].dropna()
        assert (
            values.rank(method="max", pct=True) - values.map(cdf)
        ).abs().max() < 2.5 / math.sqrt(len(values))
    assert (trials.c1.notna() == (trials.branch == 1)).all() and (
        trials.c2.notna() == (trials.branch == 2)
    ).all()
    assert (
        np.nanmax(np.abs(np.triu(trials[list(expected_cdfs)].corr("spearman"), 1)))
        < 0.1
    )
    assert set(
        collect_sorted_tuples(
            trial_jobs.sample_trials(spark, get_shared_data_dir("sf0.001"))
        )
    ) < set(collect_sorted_tuples(sampled_df))
