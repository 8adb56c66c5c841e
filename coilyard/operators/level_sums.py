"""Histogram-based tree training for large samples, using one Spark aggregation per level or pair of levels.

Rows are not shuffled. Tasks sample each tree's rows, aggregate them by cell, then aggregate the cells by node and slot.
Tasks return only these histograms, whose size depends on the grid and the tree depth. The sums are integers, so the
trees do not depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, Broadcast

from coilyard.kernels.leaves import leaf_masks, outputs
from coilyard.kernels.splits import (
    accumulate_histograms,
    find_best_splits,
    child_histograms,
    node_table,
    turns,
)
from coilyard.kernels.trees import SlotLayout, EnsembleSettings, joined
from coilyard.operators.binning import BinnedDataset, Block, draw_sample_counts
from coilyard.operators.partitioning import share
from coilyard.workspace import persisted

# Maximum histogram entries per tree in a task. Pairwise slot histograms split two levels at once if they fit this limit.
MAX_SUMS = 2**16

# Task startup takes longer than aggregating this many rows for one tree.
TASK_ROWS = 1_000_000

# Above this many tasks, partial histograms are merged on the executors first.
MERGED_TASKS = 32

# Cached cell predictions are refreshed after this many boosted trees. Tasks evaluate newer trees on the fly.
TREES_PER_UPDATE = 16

Nodes = dict[str, np.ndarray]


def fits_histogram_limit(layout: SlotLayout, settings: EnsembleSettings) -> bool:
    return (
        settings.max_depth > 0
        and len(layout.factors) << settings.max_depth - 1 <= MAX_SUMS
    )


def forest_trees(
    binned: BinnedDataset,
    settings: EnsembleSettings,
    parts: Sequence[str],
    trees: Sequence[int],
) -> list[Nodes]:
    """Fit a batch of consecutive forest trees, drawing bootstrap samples once and sharing each level's aggregation."""
    base = binned.mean(parts)
    samples = _load_blocks(binned, settings, parts).flatMap(
        lambda block: (_sample_block(settings, tree, block, base) for tree in trees)
    )
    with persisted(samples):
        return _grow_trees(samples, binned.grid.layout, settings, trees)


def fit_boosted_trees(
    binned: BinnedDataset, settings: EnsembleSettings, parts: Sequence[str]
) -> list[Nodes]:
    """Fit each tree to the earlier trees' residuals on its sampled rows. The first is not scaled by the learning rate."""
    layout = binned.grid.layout
    base = binned.mean(parts)
    blocks = _load_blocks(binned, settings, parts)
    fitted_trees = []
    for trees in batched(range(settings.n_trees), TREES_PER_UPDATE):
        broadcast_masks = share(binned.spark, _build_leaf_masks(layout, fitted_trees))
        with persisted(
            blocks.map(partial(_predict_block, base, broadcast_masks))
        ) as predicted:
            for tree in trees:
                samples = predicted.map(
                    partial(
                        _sample_residuals,
                        settings,
                        tree,
                        _build_leaf_masks(layout, fitted_trees[trees[0] :]),
                    )
                )
                (nodes,) = _grow_trees(samples, layout, settings, [tree])
                fitted_trees.append(
                    nodes
                    | {
                        "value": (settings.learning_rate if tree else 1.0)
                        * nodes["value"]
                    }
                )
        broadcast_masks.destroy()
    return fitted_trees


def _load_blocks(
    binned: BinnedDataset, settings: EnsembleSettings, parts: Sequence[str]
) -> RDD:
    return binned.blocks(parts, settings.seed).coalesce(
        1 + math.ceil(binned.count(parts) / TASK_ROWS)
    )


def _build_leaf_masks(layout: SlotLayout, trees: list[Nodes]) -> tuple | None:
    return leaf_masks(layout, joined(trees)) if trees else None


def _output(masks: tuple | None, block: Block) -> np.ndarray | float:
    return outputs(masks, block[0]) if masks else 0.0


def _predict_block(base: int, masks: Broadcast, block: Block) -> tuple:
    return block, base + _output(masks.value, block)


def _sample_residuals(
    settings: EnsembleSettings, tree: int, masks: tuple | None, predicted: tuple
) -> tuple:
    block, prediction = predicted
    return _sample_block(
        settings, tree, block, np.rint(prediction + _output(masks, block))
    )


def _sample_block(
    settings: EnsembleSettings, tree: int, block: Block, prediction: np.ndarray | float
) -> tuple:
    """Return the tree index, the slots of the sampled cells, and each cell's sampled row count and residual sum."""
    slots, cell_offsets, labels, hashes = block
    sample_counts = draw_sample_counts(hashes, settings, tree)
    counts = np.add.reduceat(sample_counts, cell_offsets)
    label_sums = np.add.reduceat(sample_counts * labels, cell_offsets)
    sampled_cells = np.flatnonzero(counts > 0)
    return (
        tree,
        slots.take(sampled_cells, axis=1),
        counts[sampled_cells] + 1j * (label_sums - counts * prediction)[sampled_cells],
    )


def _grow_trees(
    samples: RDD, layout: SlotLayout, settings: EnsembleSettings, trees: Sequence[int]
) -> list[Nodes]:
    """Grow consecutive trees from their samples. As in MLlib, each node samples its own subset of the terms."""
    tests = [[] for _ in trees]
    totals = [[] for _ in trees]
    terms = layout.terms
    reduce_depth = math.ceil(math.log(max(samples.getNumPartitions(), 2), MERGED_TASKS))

    def split_level(tree_offset: int, histograms: np.ndarray) -> np.ndarray:
        totals[tree_offset] = totals[tree_offset] or [
            histograms[:, layout.factors == 0].sum(axis=1)
        ]
        rng = np.random.default_rng(
            [settings.seed % 2**64, trees[tree_offset], len(tests[tree_offset])]
        )
        term_mask = rng.random((len(histograms), terms[-1] + 1)).argsort(
            axis=1
        ) < settings.terms_per_node(terms[-1] + 1)
        best_splits, child_totals = find_best_splits(
            layout,
            histograms,
            totals[tree_offset][-1],
            term_mask[:, terms],
            settings.min_leaf,
        )
        tests[tree_offset].append(best_splits)
        totals[tree_offset].append(child_totals)
        return best_splits

    while (level := len(tests[0])) < settings.max_depth:
        shape = len(trees), 2**level, len(terms)
        use_pairwise = (
            level + 2 <= settings.max_depth
            and math.prod(shape) * len(terms) <= MAX_SUMS
        )
        aggregate_partition = partial(
            _compute_partial_histograms,
            layout,
            trees[0],
            tests,
            (*shape, len(terms)) if use_pairwise else shape,
        )
        for tree_offset, histograms in enumerate(
            samples.mapPartitions(aggregate_partition).treeReduce(np.add, reduce_depth)
        ):
            if use_pairwise:
                histograms = child_histograms(
                    layout,
                    histograms,
                    split_level(tree_offset, histograms.diagonal(axis1=1, axis2=2)),
                )
            split_level(tree_offset, histograms)
    return list(map(node_table, trees, tests, totals))


def _compute_partial_histograms(
    layout: SlotLayout, first: int, tests: list, shape: tuple, samples: Iterable
) -> Iterator[np.ndarray]:
    histograms = np.zeros(shape, complex)
    routing_tables = [
        [turns(layout, level_tests) for level_tests in tree_tests]
        for tree_tests in tests
    ]
    for tree, slots, weights in samples:
        accumulate_histograms(
            histograms[tree - first], routing_tables[tree - first], slots, weights
        )
    yield histograms
