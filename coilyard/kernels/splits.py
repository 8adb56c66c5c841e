"""Partial histograms by tree node and slot, and split finding on the merged histograms.

A count and its label sum are packed into one complex number. Node ``n`` of a level has children ``2n`` and
``2n + 1`` in the next. ``tests`` holds each node's split slot, or -1 for a leaf, whose children are treated as empty.
"""

from itertools import combinations_with_replacement

import numpy as np

from coilyard.kernels.trees import NODE_COLUMNS, SlotLayout, goes_right, take_unchecked


def turns(layout: SlotLayout, tests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor that each node of a level splits on, and a mask of the slots it routes to the right child."""
    factors = layout.factors
    split_slots = tests[:, None]
    is_split_factor = (split_slots >= 0) & (factors == factors[split_slots])
    return factors[tests], is_split_factor & goes_right(
        layout, split_slots, np.arange(len(factors))
    )


def accumulate_histograms(
    histograms: np.ndarray, levels: list[tuple], slots: np.ndarray, weights: np.ndarray
) -> None:
    """Route cells using each level's ``turns``, then add them to ``histograms`` by node and slot (or slot pair)."""
    node = np.zeros(len(weights), np.intp)
    cell = np.arange(len(weights))
    n_slots = histograms.shape[1]
    for factors, right_mask in levels:
        node = 2 * node + take_unchecked(
            right_mask,
            node * n_slots
            + take_unchecked(slots, take_unchecked(factors * len(cell), node) + cell),
        )
    for factors in combinations_with_replacement(slots, histograms.ndim - 1):
        flat_index = node
        for slot in factors:
            flat_index = flat_index * n_slots + slot
        np.add.at(histograms.reshape(-1), flat_index, weights)


def child_histograms(
    layout: SlotLayout, pair_histograms: np.ndarray, tests: np.ndarray
) -> np.ndarray:
    """Derive the next level's per-slot histograms from a level's splits and slot-pair histograms."""
    symmetric = pair_histograms + np.triu(pair_histograms, 1).swapaxes(1, 2)
    right = symmetric.sum(axis=1, where=turns(layout, tests)[1][:, :, None])
    return np.hstack(
        [pair_histograms.diagonal(axis1=1, axis2=2) - right, right]
    ).reshape(2 * len(pair_histograms), -1)


def find_best_splits(
    layout: SlotLayout,
    histograms: np.ndarray,
    totals: np.ndarray,
    allowed: np.ndarray,
    min_leaf: int,
) -> tuple:
    """Return each node's ``allowed`` split with the largest squared error reduction, and the next level's totals."""
    cumulative = (
        histograms[:, : layout.binned]
        .reshape(len(histograms), layout.n_numerics, layout.bins)
        .cumsum(axis=2)
    )
    left = np.hstack(
        [
            cumulative.reshape(len(histograms), layout.binned),
            totals[:, None] - histograms[:, layout.binned :],
        ]
    )
    right = totals[:, None] - left
    valid = allowed & (np.minimum(left.real, right.real) >= max(min_leaf, 1))
    gains = (
        valid
        * (left.imag * right.real - right.imag * left.real) ** 2
        / np.maximum(left.real * right.real, 1)
    )
    best = np.arange(len(histograms)), gains.argmax(axis=1)
    is_split = gains[best] > 0
    return (
        np.where(is_split, best[1], -1),
        (is_split * np.array([left[best], right[best]])).T.ravel(),
    )


def node_table(
    tree: int, tests: list[np.ndarray], totals: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Build a tree's node table from the totals of every level and the splits of every level but the last."""
    tests, totals = np.concatenate(
        [*tests, np.full(len(totals[-1]), -1)]
    ), np.concatenate(totals)
    nonempty = np.flatnonzero(totals.real)
    tests, totals = tests[nonempty], totals[nonempty]
    children = (
        np.where(tests < 0, -1, np.searchsorted(nonempty, 2 * nonempty + side))
        for side in (1, 2)
    )
    columns = (
        np.full(len(nonempty), tree),
        np.arange(len(nonempty)),
        *children,
        tests,
        totals.imag / totals.real,
        totals.real,
    )
    return dict(zip(NODE_COLUMNS, columns))
