"""Train random forests and gradient-boosted trees on binned rows with MLlib, and represent them as node tables.

Every tree may split on every factor. MLlib scans the rows once per tree level. A forest's trees share those scans,
but boosted trees are trained sequentially, so their cost is the number of trees times their depth.

A split's gain depends only on the counts and sums on each side. Boosting without row subsampling therefore trains
on one weighted example per grid cell, and its scan cost stops growing once all cells are populated. Subsampled trees
do the same when there are very many rows per cell: each tree samples its own rows, which are then aggregated by cell.
MLlib needs a separate fit per tree for such weights, so large datasets use ``level_sums`` if its histograms are small.
"""

from collections.abc import Iterator, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coilyard.kernels import leaves
from coilyard.kernels.trees import NODE_COLUMNS, EnsembleSettings, joined
from coilyard.operators import level_sums
from coilyard.operators.binning import (
    PARTS,
    BinnedDataset,
    bin_rows,
    fit_grid,
    estimate_tree_tasks,
)
from coilyard.operators.cleaning import TRAIN
from coilyard.operators.partitioning import share
from coilyard.operators.tree_model import BINS, TreeModel, to_node_arrays
from coilyard.workspace import persisted, map_concurrently, scratch_folder, staged

Errors = tuple[float | None, float | None]
Ensemble = GBTRegressionModel | RandomForestRegressionModel

# Fixed and per-cell cost of fitting a tree separately, in equivalent rows for one tree of a whole-forest fit.
FIT_COST_ROWS, CELL_COST_ROWS = 1_000_000, 8

# Row counts, for boosting and forests, from which aggregating by cell is faster than MLlib's scan per tree level.
SUMMED_ROWS = 250_000
SUMMED_FOREST_ROWS = 1_000_000

# Minimum expected sample size at which a sample can be assumed to be non-empty.
FEWEST_DRAWN = 100

# Trees bootstrapped per pass over the rows, and the number of passes whose samples executors hold concurrently.
TREES_PER_PASS, PASSES_AT_ONCE = 32, 3

_SAVED_NODES = """treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, leftChild: int,
    rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def fit_trees(
    rows: DataFrame,
    target: str,
    numerics: Sequence[str],
    categories: Sequence[str],
    settings: EnsembleSettings = EnsembleSettings(),
) -> TreeModel | None:
    """Fit a model with fixed hyperparameters to rows without missing values. Return None if there are no rows."""
    grid = fit_grid(rows, numerics, categories)
    return grid and fit_ensemble(bin_rows(rows, target, grid), settings)


def fit_ensemble(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str] = PARTS
) -> TreeModel:
    """Fit an ensemble on the given data splits. The first boosted tree has weight 1."""
    if settings.is_forest:
        return binned.model(
            settings,
            binned.mean(splits),
            _scale_by_tree_count(_fit_forest_nodes(binned, settings, splits), settings),
        )
    if _should_boost_on_samples(binned, settings, splits):
        return binned.model(
            settings,
            binned.mean(splits),
            joined(_fit_trees_on_samples(binned, settings, splits)),
        )
    nodes = _extract_nodes(binned, _fit_ensemble(binned, settings, splits))
    weights = np.where(nodes["tree"] == 0, 1.0, _mllib_step_size(settings))
    return binned.model(
        settings, binned.mean(splits), nodes | {"value": weights * nodes["value"]}
    )


def compute_learning_curve(
    binned: BinnedDataset, settings: EnsembleSettings
) -> list[Errors]:
    """Boost on the training split and return both splits' RMSE after each iteration, with None for an empty split."""
    if not binned.count([TRAIN]):
        return [(None, None)] * settings.n_trees
    if _should_boost_on_samples(binned, settings, [TRAIN]):
        return _evaluate_ensembles(
            binned, _fit_trees_on_samples(binned, settings, [TRAIN]), added_up=True
        )
    model, base = _fit_ensemble(binned, settings, [TRAIN]), binned.mean([TRAIN])
    if binned.has_crowded_cells:
        model = model.copy({model.weightCol: "weight"})

    def evaluate_split(split: str) -> list[float | None]:
        if not binned.count([split]):
            return [None] * settings.n_trees
        if binned.has_crowded_cells:
            eval_df = _build_cell_examples(binned, [split], base)
            mse_floor = binned.variance_within_cells(split)
        else:
            eval_df = _build_row_examples(binned, [split], base)
            mse_floor = 0.0
        return (
            binned.unit
            * np.sqrt(
                mse_floor + np.array(model.evaluateEachIteration(eval_df, "squared"))
            )
        ).tolist()

    return list(zip(*map(evaluate_split, PARTS)))


def evaluate_forest_trials(
    binned: BinnedDataset, trials: Sequence[EnsembleSettings]
) -> list[Errors]:
    """Fit each trial on the training split and return its RMSE on both splits, scoring all trials in a single pass.

    A forest's trees are independent, and a node's split does not depend on its descendants. One large forest can
    therefore be pruned to cover all trials that differ only in ``n_trees``, ``max_depth`` or ``min_split``. It also
    covers a larger ``min_leaf`` if every pruned leaf already meets it, since no best split would be ruled out.
    """
    if not binned.count([TRAIN]):
        return [(None, None)] * len(trials)
    max_params = {
        name: max(getattr(trial, name) for trial in trials)
        for name in ("n_trees", "max_depth")
    }
    min_leaf = min(trial.min_leaf for trial in trials)
    forest_cache = {}

    def fit_and_prune(min_leaves: list[int]) -> list[dict[str, np.ndarray]]:
        parents = [
            replace(trial, min_split=2, min_leaf=size, **max_params)
            for trial, size in zip(trials, min_leaves)
        ]
        uncached = [
            parent for parent in dict.fromkeys(parents) if parent not in forest_cache
        ]
        nodes = map_concurrently(
            binned.spark,
            lambda parent: _fit_forest_nodes(binned, parent, [TRAIN]),
            uncached,
        )
        forest_cache.update(zip(uncached, nodes))
        return [
            _scale_by_tree_count(forest_cache[parent], trial)
            for parent, trial in zip(parents, trials)
        ]

    min_sizes = [
        nodes["n_rows"].min() for nodes in fit_and_prune([min_leaf] * len(trials))
    ]
    forests = fit_and_prune(
        [
            min_leaf if size >= trial.min_leaf else trial.min_leaf
            for trial, size in zip(trials, min_sizes)
        ]
    )
    return _evaluate_ensembles(binned, forests)


def _evaluate_ensembles(
    binned: BinnedDataset,
    ensembles: Sequence[dict[str, np.ndarray]],
    added_up: bool = False,
) -> list[Errors]:
    """Return both splits' RMSE for ensembles fitted on the training split. Dense cells are scored once each.

    If ``added_up`` is true, outputs are cumulative: each ensemble is evaluated together with all preceding ones.
    """
    broadcast_masks = share(
        binned.spark,
        [leaves.leaf_masks(binned.grid.layout, nodes) for nodes in ensembles],
    )
    slot_cols = binned.slots
    base = binned.mean([TRAIN])
    by_cell = binned.has_crowded_cells

    def compute_partial_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.array([batch[name] for name in slot_cols])
            outputs = (leaves.outputs(masks, slots) for masks in broadcast_masks.value)
            outputs = accumulate(outputs) if added_up else outputs
            if by_cell:
                counts, sums = (
                    np.array([batch[f"{stat}_{split}"] for split in PARTS])
                    for stat in ("n", "sum")
                )
                residuals = sums - counts * base
                gains = np.array(
                    [
                        (output * (2 * residuals - counts * output)).sum(axis=1)
                        for output in outputs
                    ]
                )
            else:
                in_split, residuals = (
                    np.array(batch["split"]) == np.c_[list(PARTS)],
                    batch["label"].to_numpy() - base,
                )
                gains = np.array(
                    [
                        in_split @ (output * (2 * residuals - output))
                        for output in outputs
                    ]
                )
            yield pa.record_batch([np.arange(len(gains)), *gains.T], ["trial", *PARTS])

    eval_df = binned.cells if by_cell else binned.rows
    gains_df = eval_df.mapInArrow(
        compute_partial_gains, f"trial long, {' double, '.join(PARTS)} double"
    )
    total_gains = sorted(gains_df.groupBy("trial").sum(*PARTS).collect())
    return [
        tuple(binned.rmse(split, base, gain) for split, gain in zip(PARTS, row[1:]))
        for row in total_gains
    ]


def _scale_by_tree_count(
    nodes: dict[str, np.ndarray], settings: EnsembleSettings
) -> dict[str, np.ndarray]:
    pruned = leaves.prune_forest(nodes, settings)
    return pruned | {"value": pruned["value"] / settings.n_trees}


def _mllib_step_size(settings: EnsembleSettings) -> float:
    """Halve the learning rate, because MLlib fits its trees to twice the residuals."""
    return settings.learning_rate / 2


def _features(binned: BinnedDataset) -> Column:
    """Build the MLlib feature vector: slot indices for numeric factors and one-hot indicators for categorical ones."""
    layout = binned.grid.layout
    levels = list(enumerate(layout.factors))[layout.binned :]
    terms = [
        *binned.slots[: layout.n_numerics],
        *(f"{binned.slots[factor]} = {slot}" for slot, factor in levels),
    ]
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({term})' for term in terms)})")
    ).alias("features")


def _sparse_features(binned: BinnedDataset) -> Column:
    """Build ``_features`` as a sparse vector, which is slower to construct but much faster for MLlib to validate."""
    layout = binned.grid.layout
    numerics = binned.slots[: layout.n_numerics]
    levels = binned.slots[layout.n_numerics :]
    indices = [
        *map(str, range(len(numerics))),
        *(f"{slot} - {layout.binned - len(numerics)}" for slot in levels),
    ]
    values = [*(f"double({slot})" for slot in numerics), *["1D"] * len(levels)]
    vector_sql = f"""struct(0 AS type, {len(numerics) + sum(layout.level_counts)} AS size,
        array({", ".join(indices)}) AS indices, array({", ".join(values)}) AS values)"""
    vector_json = F.expr(f"to_json(struct({vector_sql} AS features))")
    return F.from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]


def _build_row_examples(
    binned: BinnedDataset, splits: Sequence[str], base: int
) -> DataFrame:
    rows = binned.rows.filter(F.col("split").isin(*splits))
    return rows.select(_features(binned), (F.col("label") - base).alias("label"))


def _build_cell_examples(
    binned: BinnedDataset, splits: Sequence[str], base: int
) -> DataFrame:
    """Build one example per cell, labelled with its mean label minus ``base`` and weighted by its row count."""
    count, total = (
        sum(F.col(f"{stat}_{split}") for split in splits) for stat in ("n", "sum")
    )
    label = ((total - count * base) / count).alias("label")
    weight = count.cast("double").alias("weight")
    return binned.cells.filter(count > 0).select(_features(binned), label, weight)


def _min_instances_per_node(settings: EnsembleSettings) -> int:
    """Return the minimum leaf size. MLlib only limits leaves, so enforce ``min_split`` by requiring half per child."""
    return max(settings.min_leaf, -(-settings.min_split // 2))


def _should_train_on_cells(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> bool:
    uses_all_rows = not settings.is_forest and settings.row_share >= 1
    return (
        uses_all_rows
        and binned.has_crowded_cells
        and binned.count(splits) >= 2 * _min_instances_per_node(settings)
    )


def _fit_forest_nodes(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> dict[str, np.ndarray]:
    """Fit a forest and return its nodes, using one fit on the rows or, if cheaper, per-tree cell aggregates."""
    sample_size = settings.row_share * binned.count(splits)
    min_rows = (
        FEWEST_DRAWN
        if _should_use_level_sums(binned, settings, splits)
        else FIT_COST_ROWS + CELL_COST_ROWS * binned.n_cells
    )
    if sample_size < max(min_rows, 4 * settings.min_leaf):
        return _extract_nodes(binned, _fit_ensemble(binned, settings, splits))
    return joined(_fit_trees_on_samples(binned, settings, splits))


def _should_boost_on_samples(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> bool:
    """Return whether boosting on per-tree cell aggregates is cheaper. MLlib scans all rows at any subsampling rate."""
    n_rows = binned.count(splits)
    has_enough_samples = settings.row_share * n_rows >= max(
        4 * _min_instances_per_node(settings), FEWEST_DRAWN
    )
    is_cheaper = (
        _should_use_level_sums(binned, settings, splits)
        or n_rows >= FIT_COST_ROWS + CELL_COST_ROWS * binned.n_cells
    )
    return settings.row_share < 1 and has_enough_samples and is_cheaper


def _should_use_level_sums(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> bool:
    is_large = binned.count(splits) >= (
        SUMMED_FOREST_ROWS if settings.is_forest else SUMMED_ROWS
    )
    return (
        is_large
        and binned.has_crowded_cells
        and level_sums.fits_histogram_limit(binned.grid.layout, settings)
    )


def _fit_trees_on_samples(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> list[dict[str, np.ndarray]]:
    """Fit each tree to the cell aggregates of its own row sample. Boosted trees are returned already weighted."""
    if not _should_use_level_sums(binned, settings, splits):
        return _fit_single_trees(binned, settings, splits)
    if not settings.is_forest:
        return level_sums.fit_boosted_trees(
            binned,
            replace(settings, min_leaf=_min_instances_per_node(settings)),
            splits,
        )
    fit_batch = partial(level_sums.forest_trees, binned, settings, splits)
    return sum(
        map_concurrently(
            binned.spark,
            fit_batch,
            batched(range(settings.n_trees), TREES_PER_PASS),
            PASSES_AT_ONCE,
        ),
        [],
    )


def _fit_single_trees(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> list[dict[str, np.ndarray]]:
    fitted_trees = []
    features = _sparse_features(binned)
    with staged(binned.tickets(splits)) as sampling_df:
        for tree_ids in batched(range(settings.n_trees), TREES_PER_PASS):
            with staged(
                binned.bootstraps(sampling_df, settings, tree_ids).withColumn(
                    "features", features
                )
            ) as cells:
                sample_sizes = dict(
                    zip(
                        tree_ids,
                        cells.agg(*(F.sum(f"n_{tree}") for tree in tree_ids)).first(),
                    )
                )
                fit_tree = partial(
                    _fit_residual_tree,
                    binned,
                    settings,
                    binned.mean(splits),
                    cells,
                    sample_sizes,
                )
                if settings.is_forest:
                    fitted_trees += map_concurrently(
                        binned.spark, partial(fit_tree, []), tree_ids
                    )
                else:
                    for tree in tree_ids:
                        nodes, weight = fit_tree(fitted_trees, tree), (
                            settings.learning_rate if tree else 1.0
                        )
                        fitted_trees.append(nodes | {"value": weight * nodes["value"]})
    return fitted_trees


def _output(binned: BinnedDataset, trees: Sequence[dict[str, np.ndarray]]) -> Column:
    """Return a column with the summed output of ``trees`` for each cell."""
    masks = share(binned.spark, leaves.leaf_masks(binned.grid.layout, joined(trees)))

    def sum_tree_outputs(*slots: pa.Array) -> pa.Array:
        return pa.array(leaves.outputs(masks.value, np.array(slots)))

    return F.arrow_udf(sum_tree_outputs, "double")(*binned.slots)


def _fit_residual_tree(
    binned: BinnedDataset,
    settings: EnsembleSettings,
    base: int,
    cells: DataFrame,
    sizes: dict[int, int],
    earlier: list,
    tree: int,
) -> dict[str, np.ndarray]:
    """Fit one tree to the residuals of the ``earlier`` trees.

    ``cells`` comes from ``BinnedDataset.bootstraps``, and ``sizes`` maps each tree to its sample size.
    """
    count = F.col(f"n_{tree}")
    total = F.col(f"sum_{tree}")
    residual = total / count - base - (_output(binned, earlier) if earlier else 0)
    label = F.rint(residual).alias("label")
    weight = count.cast("double").alias("weight")
    train_df = (
        cells.filter(count > 0)
        .select("features", label, weight)
        .coalesce(estimate_tree_tasks(binned.n_cells))
    )
    overrides = {
        "maxBins": BINS + 1,
        "subsamplingRate": 1.0,
        "seed": hash((settings.seed, tree)),
    }
    min_leaf = (
        settings.min_leaf if settings.is_forest else _min_instances_per_node(settings)
    )
    weight_params = {
        "weightCol": "weight",
        "minWeightFractionPerNode": (min_leaf - 0.5) / sizes[tree],
    }
    estimator = RandomForestRegressor(
        numTrees=1,
        bootstrap=False,
        **(_tree_params(settings) | overrides | weight_params),
    )
    # Persist the computed residuals because MLlib reads its input three times.
    with persisted(train_df) if earlier else nullcontext():
        nodes = _extract_nodes(binned, estimator.fit(train_df))
    return nodes | {"tree": nodes["tree"] + tree}


def get_boosting_family_key(
    binned: BinnedDataset, settings: EnsembleSettings
) -> tuple[EnsembleSettings, int]:
    """Return a key shared by boosted fits whose leading trees are identical.

    The key uses the feature count per node, because MLlib rounds the feature fraction up to a whole count.
    """
    return replace(settings, n_trees=0, column_share=0.0), settings.terms_per_node(
        len(binned.grid.terms)
    )


def _tree_params(settings: EnsembleSettings) -> dict:
    return {
        "maxDepth": settings.max_depth,
        "maxBins": BINS,
        "subsamplingRate": settings.row_share,
        "featureSubsetStrategy": (
            "all" if settings.column_share >= 1 else f"{settings.column_share:.6f}"
        ),
        "seed": settings.seed,
    }


def _fit_ensemble(
    binned: BinnedDataset, settings: EnsembleSettings, splits: Sequence[str]
) -> Ensemble:
    base = binned.mean(splits)
    params = _tree_params(settings)
    if settings.is_forest:
        forest = RandomForestRegressor(
            numTrees=settings.n_trees, minInstancesPerNode=settings.min_leaf, **params
        )
        return forest.fit(_build_row_examples(binned, splits, base))
    gbt = GBTRegressor(
        maxIter=settings.n_trees, stepSize=_mllib_step_size(settings), **params
    )
    if _should_train_on_cells(binned, settings, splits):
        # Subtract half a row to allow for rounding. The extra bin holds the zero MLlib adds to a low-weight sample.
        min_weight_fraction = (_min_instances_per_node(settings) - 0.5) / binned.count(
            splits
        )
        gbt.setParams(
            weightCol="weight",
            minWeightFractionPerNode=min_weight_fraction,
            maxBins=BINS + 1,
        )
        return gbt.fit(_build_cell_examples(binned, splits, base))
    gbt.setMinInstancesPerNode(_min_instances_per_node(settings))
    return gbt.fit(
        _build_row_examples(binned, splits, base).coalesce(binned.fewest_tasks)
    )


def _extract_nodes(binned: BinnedDataset, model: Ensemble) -> dict[str, np.ndarray]:
    """Extract a model's nodes by saving it and reading them back, since MLlib exposes them only in its saved form."""
    layout = binned.grid.layout
    feature_idx = F.col("split.featureIndex")
    slot = (
        F.when(F.col("leftChild") < 0, -1)
        .when(
            feature_idx < layout.n_numerics,
            F.floor(F.col("split.leftCategoriesOrThreshold")[0]),
        )
        .otherwise(feature_idx - layout.n_numerics + layout.binned)
    )
    id_cols = (
        column.cast("long")
        for column in (*map(F.col, ("treeID", "id", "leftChild", "rightChild")), slot)
    )
    with scratch_folder(binned.spark) as path:
        model.save(path)
        saved_df = (
            binned.spark.read.schema(_SAVED_NODES)
            .parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
        )
        nodes_df = saved_df.select(
            *id_cols, "prediction", F.col("impurityStats")[0]
        ).toDF(*NODE_COLUMNS)
        return to_node_arrays(nodes_df.toArrow())
