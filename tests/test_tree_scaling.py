"""Tests that tree model optimizations for large tables reduce work without changing results."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pytest import approx

from coilyard.kernels import leaves
from coilyard.kernels.trees import EnsembleSettings
from coilyard.mill import FIRST_STAND
from coilyard.operators import binning, partitioning, tree_training
from coilyard.plans import trials as trial_jobs
from tests.support import write_tables


def make_synthetic_rows(spark, num_rows: int) -> DataFrame:
    """Build a DataFrame with a noisy target and 70 distinct factor combinations (cells)."""
    factors = ["id", "double(id % 7) AS x", "double(id % 5) AS z", "id % 2 || '' AS c"]
    split_expr = "IF(id % 11 < 2, 'tuning', 'train') AS split"
    return spark.range(num_rows).selectExpr(
        *factors, "x * z + 3 * (id % 2) + hash(id) / 1e9 AS y", split_expr
    )


def fit_and_bin_rows(df: DataFrame) -> binning.BinnedDataset:
    return binning.bin_rows(df, "y", binning.fit_grid(df, ["x", "z"], ["c"]))


def spy_on(monkeypatch, target, method_name: str, extract) -> list:
    """Patch a method and return a list that records ``extract`` applied to each call's first argument after self."""
    calls, original = [], getattr(target, method_name)
    monkeypatch.setattr(
        target,
        method_name,
        lambda *args: calls.append(extract(args[1])) or original(*args),
    )
    return calls


def test_boosting_uses_all_rows_in_few_partitions_despite_higher_parallelism(
    spark, monkeypatch
):
    monkeypatch.setattr(binning, "task_count", lambda _: 16)
    fit_calls = spy_on(
        monkeypatch,
        tree_training.GBTRegressor,
        "fit",
        lambda df: (df.count(), df.rdd.getNumPartitions()),
    )
    tree_training.fit_ensemble(
        fit_and_bin_rows(make_synthetic_rows(spark, 160_000)),
        EnsembleSettings(1, 1, row_share=0.5),
    )
    assert fit_calls == [(160_000, 4)]
    assert [
        binning.estimate_tree_tasks(size) for size in (0, 65_000, 650_000, 40_000_000)
    ] == [1, 3, 4, 100]


def test_forest_is_refit_only_when_min_leaf_changes_the_model(spark, monkeypatch):
    binned = fit_and_bin_rows(make_synthetic_rows(spark, 6000))
    trials = [EnsembleSettings(3, 3, None, min_leaf=size) for size in (1, 2, 4, 900)]
    fit_calls = spy_on(monkeypatch, tree_training.RandomForestRegressor, "fit", id)
    batch_errors = tree_training.evaluate_forest_trials(binned, trials)
    assert len(fit_calls) == 2 and batch_errors[0] != batch_errors[3]
    assert batch_errors[2:] == [
        tree_training.evaluate_forest_trials(binned, [trial])[0] for trial in trials[2:]
    ]


def test_large_training_sets_are_clustered_by_cell(spark, monkeypatch):
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    binned = fit_and_bin_rows(make_synthetic_rows(spark, 6000))
    slots = binned.rows.toPandas()[binned.slots]
    assert len(slots) == 6000 and (slots != slots.shift()).any(axis=1).sum() == 70


def test_subsampled_boosting_aggregates_errors_by_cell(spark, monkeypatch):
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    binned = fit_and_bin_rows(make_synthetic_rows(spark, 6000))
    settings = EnsembleSettings(3, 2, 0.5, row_share=0.7)
    input_counts = spy_on(
        monkeypatch,
        tree_training.GBTRegressionModel,
        "evaluateEachIteration",
        lambda df: df.count(),
    )
    cell_curve = tree_training.compute_learning_curve(binned, settings)
    monkeypatch.setattr(binning, "CELL_SHARE", 0)
    np.testing.assert_allclose(
        cell_curve, tree_training.compute_learning_curve(binned, settings), rtol=1e-9
    )
    assert input_counts[:2] == [70, 70] and sum(input_counts[2:]) == 6000


def test_bootstrap_samples_duplicate_rows_independently(spark):
    binned = fit_and_bin_rows(
        spark.range(4000).selectExpr(
            "id % 20D AS x", "0D AS z", "'' AS c", "double(id < 2000) AS y"
        )
    )
    keyed_df = binned.tickets(binning.PARTS)
    cells = binned.bootstraps(
        keyed_df, EnsembleSettings(learning_rate=None, row_share=0.5), range(30)
    ).toPandas()
    counts = cells.filter(regex="^n_").to_numpy()
    sums = binned.unit * cells.filter(regex="^sum_").to_numpy()
    # For a sum of independent Poisson samples, the variance equals the mean.
    assert (counts.mean(), sums.mean()) == approx((100, 50), rel=0.02)
    assert (
        counts.var(axis=0, ddof=1).mean(),
        sums.var(axis=1, ddof=1).mean(),
    ) == approx((100, 50), rel=0.2)


def test_forest_on_aggregated_cells_matches_trees_fit_on_bootstrap_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tree_training, "FIT_COST_ROWS", 0)
    monkeypatch.setattr(tree_training, "TREES_PER_PASS", 2)
    binned = fit_and_bin_rows(make_synthetic_rows(spark, 6000))
    settings = EnsembleSettings(3, 4, None, min_leaf=200)
    input_counts = spy_on(
        monkeypatch, tree_training.RandomForestRegressor, "fit", lambda df: df.count()
    )
    forest = tree_training.fit_ensemble(binned, settings, ["train"])
    assert (
        input_counts == [70] * 3
        and len(set(forest.nodes["n_rows"][forest.nodes["node"] == 0])) == 3
    )

    # Using the sampling key ("ticket") as a slot puts each row in its own cell, giving per-row bootstrap counts.
    keyed_df = binned.tickets(["train"])
    counts_df = binned.bootstraps(
        keyed_df.withColumn("slot_0", keyed_df.ticket), settings, [2]
    )
    sampled_df = counts_df.selectExpr(
        "slot_0 AS ticket", "explode(array_repeat(0, int(n_2)))"
    ).join(keyed_df, "ticket")
    train_df = sampled_df.select(
        tree_training._features(binned),
        (sampled_df.label - binned.mean(["train"])).alias("label"),
    )
    reference = tree_training.RandomForestRegressor(
        numTrees=1, bootstrap=False, maxDepth=4, minInstancesPerNode=200
    )
    expected_tree = tree_training._extract_nodes(binned, reference.fit(train_df))
    last_tree = {
        name: column[forest.nodes["tree"] == 2] for name, column in forest.nodes.items()
    }
    # Ignore node order: either category's indicator gives the same split with the children swapped.
    assert sorted(last_tree["n_rows"]) == sorted(expected_tree["n_rows"])
    slots = binned.cells.toPandas()[binned.slots].to_numpy().T
    actual, expected = (
        leaves.outputs(leaves.leaf_masks(binned.grid.layout, tree), slots)
        for tree in (last_tree, expected_tree)
    )
    np.testing.assert_allclose(3 * actual, binned.unit * expected, atol=1e-6)


def test_contributions_are_broadcast_when_full_shapley_values_exceed_the_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 70 * 72)
    df = make_synthetic_rows(spark, 700)
    model = tree_training.fit_trees(df, "y", ["x", "z"], ["c"], EnsembleSettings(2, 4))
    derived_cols = {
        f"of_{name}": value for name, value in model.factor_contributions().items()
    }
    narrow_df = model.explain(df, derived_cols)
    wide_df = model.explain(df).withColumns(derived_cols).drop("shapley")
    plans = [
        result_df._jdf.queryExecution().executedPlan().toString()
        for result_df in (narrow_df, wide_df)
    ]
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]
    assert (
        sorted(narrow_df.collect()) == sorted(wide_df.collect())
        and narrow_df.count() == 700
    )


def test_cells_do_not_collide_when_factors_span_multiple_keys(spark):
    factor_cols = [f"x{i}" for i in range(9)]
    df = spark.range(512).selectExpr(
        "double(id) AS y",
        *(f"double(getbit(id, {name[1]})) AS {name}" for name in factor_cols),
    )
    model = tree_training.fit_trees(df, "y", factor_cols, [], EnsembleSettings(1, 4))
    explained, scored = (
        method(df).select("y", "prediction").collect()
        for method in (model.explain, model.predict)
    )
    assert sorted(explained) == sorted(scored)


def test_forest_trials_on_aggregated_cells_are_scored_without_repartitioning_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tree_training, "FIT_COST_ROWS", 0)
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    monkeypatch.delattr(binning.BinnedDataset, "rows")
    input_df = make_synthetic_rows(spark, 6000)
    settings = EnsembleSettings(2, 3, None)
    stored_value_counts = spy_on(
        monkeypatch,
        tree_training.RandomForestRegressor,
        "fit",
        lambda df: len(df.first().features.values),
    )
    binned = fit_and_bin_rows(input_df)
    (errors,) = tree_training.evaluate_forest_trials(binned, [settings])
    assert errors == approx(
        compute_row_level_errors(
            tree_training.fit_ensemble(binned, settings, ["train"]), input_df
        ),
        rel=1e-7,
    )
    assert set(stored_value_counts) == {3}


def compute_row_level_errors(model, df: DataFrame) -> tuple:
    rmse_by_split = dict(
        model.predict(df)
        .groupBy("split")
        .agg(F.expr("sqrt(avg(pow(prediction - y, 2)))"))
        .collect()
    )
    return rmse_by_split["train"], rmse_by_split["tuning"]


def test_bootstrap_is_determined_by_hash_of_sampling_key_seed_and_tree(spark):
    binned = fit_and_bin_rows(make_synthetic_rows(spark, 3000))
    keyed_df = binned.tickets(binning.PARTS)
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(k) for k in range(12)]
    ).tolist()
    sample_count = sum(
        (F.expr("xxhash64(ticket, 5, 3)") / 2.0**64 + 0.5 > prob).cast("long")
        for prob in poisson_cdf
    )
    expected_df = keyed_df.groupBy(binned.slots).agg(
        F.sum(sample_count), F.sum(sample_count * F.col("label"))
    )
    actual_df = binned.bootstraps(
        keyed_df.repartition(3), EnsembleSettings(learning_rate=None, seed=5), [3]
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_boosting_on_aggregated_cells_fits_residuals_of_sampled_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(tree_training, "FIT_COST_ROWS", 0)
    monkeypatch.setattr(tree_training, "TREES_PER_PASS", 2)
    monkeypatch.setattr(binning, "TREE_TASK_ROWS", 1000)
    monkeypatch.delattr(binning.BinnedDataset, "rows")
    df = make_synthetic_rows(spark, 6000)
    settings = EnsembleSettings(3, 3, 0.5, min_split=400, row_share=0.6)
    binned = fit_and_bin_rows(df)
    model = tree_training.fit_ensemble(binned, settings, ["train"])
    curve = tree_training.compute_learning_curve(binned, settings)
    np.testing.assert_allclose(
        curve,
        [compute_row_level_errors(model.first_trees(count), df) for count in (1, 2, 3)],
    )
    root_counts = model.nodes["n_rows"][model.nodes["node"] == 0]
    assert len(set(root_counts)) == 3 and root_counts == approx(
        0.6 * binned.count(["train"]), rel=0.05
    )

    sampled_df = binned.tickets(["train"]).where(
        "xxhash64(ticket, 0, 2) / pow(2, 64) + 0.5 > 0.4"
    )
    previous_prediction = (
        tree_training._output(binned, [model.first_trees(2).nodes]) / binned.unit
    )
    residuals = (sampled_df.label - binned.mean(["train"]) - previous_prediction).alias(
        "label"
    )
    reference = tree_training.RandomForestRegressor(
        numTrees=1, bootstrap=False, maxDepth=3, minInstancesPerNode=200
    )
    expected_tree = tree_training._extract_nodes(
        binned,
        reference.fit(sampled_df.select(tree_training._features(binned), residuals)),
    )
    last_tree = {
        name: column[model.nodes["tree"] == 2] for name, column in model.nodes.items()
    }
    assert sorted(last_tree["n_rows"]) == sorted(expected_tree["n_rows"])
    np.testing.assert_allclose(
        sorted(last_tree["value"]),
        sorted(0.5 * binned.unit * expected_tree["value"]),
        atol=1e-6,
    )


def test_read_modelling_rows_supports_column_pruning(spark, tmp_path):
    coil = {
        "mill": "m",
        "ts": datetime(2024, 3, 9),
        "larg": 900.0,
        "epentr_1": 30.0,
        "esort_1": 20.0,
        "metal": "a",
    }
    data_dir = write_tables(
        tmp_path, coils=[coil | {"coil_id": i % 5, "pf1": 5.0} for i in range(9)]
    )
    targets_df = trial_jobs._read_modelling_rows(
        spark, data_dir, FIRST_STAND, holdout=True
    ).select("pf1")
    assert (
        targets_df.count() == 5
        and "struct<pf1:double>"
        in targets_df._jdf.queryExecution().executedPlan().toString()
    )
