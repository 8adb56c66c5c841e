"""Test on synthetic data that trees built by level-wise aggregation match MLlib's, given the same random samples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pytest import approx

from coilyard.kernels.trees import EnsembleSettings
from coilyard.operators import binning, level_sums, tree_training
from tests.test_tree_scaling import (
    compute_row_level_errors,
    make_synthetic_rows,
    fit_and_bin_rows,
    spy_on,
)


@pytest.fixture
def small_is_large(monkeypatch):
    monkeypatch.setattr(tree_training, "FIT_COST_ROWS", 0)
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 500)
    monkeypatch.setattr(level_sums, "TREES_PER_UPDATE", 2)


def assert_same_trees(actual, expected, df) -> None:
    assert sorted(actual.nodes["n_rows"]) == sorted(expected.nodes["n_rows"])
    predictions = (
        df.select(actual.prediction(), expected.prediction()).distinct().collect()
    )
    np.testing.assert_allclose(*np.transpose(predictions), atol=1e-6)


def test_boosting_on_large_input_runs_one_aggregation_per_two_levels(
    spark, monkeypatch
):
    df = make_synthetic_rows(spark, 320_000)
    settings = EnsembleSettings(3, 4, 0.5, row_share=0.4)
    binned = fit_and_bin_rows(df)
    fit_calls = spy_on(monkeypatch, tree_training.GBTRegressor, "fit", id)
    reduce_calls = spy_on(monkeypatch, RDD, "treeReduce", id)
    curve = tree_training.compute_learning_curve(binned, settings)
    assert (len(fit_calls), len(reduce_calls)) == (0, 6)
    model = tree_training.fit_ensemble(binned, settings, ["train"])
    assert (
        curve[-1] == approx(compute_row_level_errors(model, df))
        and curve[-1] < curve[0]
    )
    assert model.nodes["n_rows"][model.nodes["node"] == 0] == approx(
        0.4 * binned.count(["train"]), rel=0.01
    )


@pytest.mark.parametrize("numerics, categories", [(["x", "z"], ["c"]), ([], ["c"])])
def test_level_wise_boosting_matches_mllib(
    spark, monkeypatch, small_is_large, numerics, categories
):
    df = make_synthetic_rows(spark, 6000)
    settings = EnsembleSettings(4, 5, 0.5, min_split=300, row_share=0.6, seed=-3)
    binned = binning.bin_rows(df, "y", binning.fit_grid(df, numerics, categories))
    expected = tree_training.fit_ensemble(binned, settings)
    monkeypatch.setattr(tree_training, "SUMMED_ROWS", 0)
    monkeypatch.delattr(tree_training, "RandomForestRegressor")
    assert_same_trees(tree_training.fit_ensemble(binned, settings), expected, df)


def test_feature_subsampling_is_independent_of_partitioning(
    spark, monkeypatch, small_is_large
):
    monkeypatch.setattr(tree_training, "SUMMED_ROWS", 0)
    df = make_synthetic_rows(spark, 6000)
    settings = EnsembleSettings(8, 1, 0.01, row_share=0.9, column_share=0.2)
    binned = fit_and_bin_rows(df)
    subsampled_nodes, baseline_nodes = (
        tree_training.fit_ensemble(binned, params).nodes
        for params in (settings, replace(settings, column_share=1))
    )
    split_features = [
        set(nodes["slot"][(nodes["tree"] > 0) & (nodes["slot"] >= 0)] // 32)
        for nodes in (subsampled_nodes, baseline_nodes)
    ]
    assert len(split_features[0]) > len(split_features[1]) == 1
    monkeypatch.setattr(binning, "task_count", lambda _: 9)
    monkeypatch.setattr(level_sums, "TASK_ROWS", 500)
    monkeypatch.setattr(level_sums, "MERGED_TASKS", 3)
    repartitioned_nodes = tree_training.fit_ensemble(
        fit_and_bin_rows(df.repartition(3)), settings
    ).nodes
    assert all(
        np.array_equal(repartitioned_nodes[name], column)
        for name, column in subsampled_nodes.items()
    )


def test_random_forest_shares_aggregations_and_matches_mllib(
    spark, monkeypatch, small_is_large
):
    monkeypatch.setattr(tree_training, "TREES_PER_PASS", 6)
    df = make_synthetic_rows(spark, 6000)
    settings = EnsembleSettings(7, 3, None, min_leaf=200)
    binned = fit_and_bin_rows(df)
    expected = tree_training.fit_ensemble(binned, settings, ["train"])
    monkeypatch.setattr(tree_training, "SUMMED_FOREST_ROWS", 0)
    monkeypatch.delattr(tree_training, "RandomForestRegressor")
    reduce_calls = spy_on(monkeypatch, RDD, "treeReduce", id)
    assert_same_trees(
        tree_training.fit_ensemble(binned, settings, ["train"]), expected, df
    )
    assert len(reduce_calls) == 4
