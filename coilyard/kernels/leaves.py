"""Vectorised leaf-wise prediction and SHAP values for tree ensembles."""

import numpy as np

from coilyard.kernels.trees import (
    SlotLayout,
    EnsembleSettings,
    goes_right,
    take_unchecked,
)

_CHUNK_WORDS = 2**15


def _parent_indices(nodes: dict[str, np.ndarray]) -> np.ndarray:
    """Return each node's parent index, with roots mapped to themselves. ``nodes`` must be sorted by tree and node."""
    keys = nodes["tree"].astype(np.int64) << 32 | nodes["node"]
    internal = np.flatnonzero(nodes["slot"] >= 0)
    parent = np.arange(len(keys))
    for side in ("left", "right"):
        parent[
            np.searchsorted(keys, keys[internal] >> 32 << 32 | nodes[side][internal])
        ] = internal
    return parent


def prune_forest(
    nodes: dict[str, np.ndarray], settings: EnsembleSettings
) -> dict[str, np.ndarray]:
    """Return the first ``n_trees`` trees, pruned as if trained with the given ``max_depth`` and ``min_split``."""
    parent = _parent_indices(nodes)
    indices = np.arange(len(nodes["tree"]))
    keep_mask = in_level = (parent == indices) & (nodes["tree"] < settings.n_trees)
    is_split = np.zeros(len(indices), bool)
    for _ in range(settings.max_depth):
        level_splits = (
            in_level & (nodes["slot"] >= 0) & (nodes["n_rows"] >= settings.min_split)
        )
        in_level = level_splits[parent] & (parent != indices)
        keep_mask, is_split = keep_mask | in_level, is_split | level_splits
    pruned_columns = {
        name: np.where(is_split, nodes[name], -1) for name in ("left", "right", "slot")
    }
    return {
        name: column[keep_mask] for name, column in (nodes | pruned_columns).items()
    }


def leaf_paths(nodes: dict[str, np.ndarray]) -> tuple[np.ndarray, list[tuple]]:
    """Return the leaf indices and their leaf-to-root steps as (split slot, went right, fraction of the parent's rows).

    Paths that have already reached the root are padded with split slot -1.
    """
    parent = _parent_indices(nodes)
    leaves = current = np.flatnonzero(nodes["slot"] < 0)
    steps = []
    while ((ancestor := parent[current]) != current).any():
        fraction = nodes["n_rows"][current] / np.maximum(nodes["n_rows"][ancestor], 1)
        steps.append(
            (
                np.where(ancestor != current, nodes["slot"][ancestor], -1),
                nodes["right"][ancestor] == nodes["node"][current],
                fraction,
            )
        )
        current = ancestor
    return leaves, steps


def _allowed_slots(
    layout: SlotLayout, split_slots: np.ndarray, went_right: np.ndarray
) -> np.ndarray:
    """Return a mask of the slots that are compatible with the branch taken at each path step."""
    factors = layout.factors
    split_slots = split_slots[:, None]
    return (
        (split_slots < 0)
        | (factors != factors[split_slots])
        | (
            goes_right(layout, split_slots, np.arange(len(factors)))
            == went_right[:, None]
        )
    )


def leaf_masks(
    layout: SlotLayout, nodes: dict[str, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bitmask of the reachable leaves for each slot, and the leaf value for each bit.

    The bitwise AND of a row's masks has exactly one bit set per tree (QuickScorer; Lucchese et al., 2015).
    """
    leaves, steps = leaf_paths(nodes)
    reachable = np.ones((len(leaves), len(layout.factors)), dtype=bool)
    for split_slots, went_right, _ in steps:
        reachable &= _allowed_slots(layout, split_slots, went_right)
    _, first_leaves, leaf_counts = np.unique(
        nodes["tree"][leaves], return_index=True, return_counts=True
    )
    word_bits = next((width for width in (16, 32) if leaf_counts.max() <= width), 64)
    ends = np.cumsum(-(-leaf_counts // word_bits))
    starts = np.append(0, ends[:-1])
    word, bit = np.divmod(
        np.arange(len(leaves))
        + np.repeat(starts * word_bits - first_leaves, leaf_counts),
        word_bits,
    )
    flags = np.zeros((reachable.shape[1], ends[-1], word_bits), dtype=bool)
    values = np.zeros((ends[-1], word_bits + 1))
    flags[:, word, bit], values[word, bit] = reachable.T, nodes["value"][leaves]
    return (
        np.packbits(flags, axis=2, bitorder="little").view(f"<u{word_bits // 8}")[
            :, :, 0
        ],
        values,
    )


def outputs(
    leaf_tables: tuple[np.ndarray, np.ndarray], slots: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values using the tables from ``leaf_masks``, in chunks that fit the CPU cache."""
    (masks, values), sums = leaf_tables, np.empty(slots.shape[1])
    offsets = np.arange(len(values)) * values.shape[1]
    chunk_size = max(_CHUNK_WORDS // len(values), 1)
    for start in range(0, len(sums), chunk_size):
        first_column, *other_columns = slots[:, start : start + chunk_size]
        hits = masks.take(first_column, axis=0)
        for column in other_columns:
            hits &= masks.take(column, axis=0)
        sums[start : start + chunk_size] = take_unchecked(
            values, np.bitwise_count(hits - masks.dtype.type(1)) + offsets
        ).sum(axis=1)
    return sums


def shapley_tables(
    layout: SlotLayout, nodes: dict[str, np.ndarray]
) -> tuple[float, list[tuple]]:
    """Return the expected output and, per leaf, its terms, their matching slots and their Shapley values by pattern.

    A leaf contributes its value times one multiplier per term on its path: an indicator that the row satisfies the
    term if it is in the coalition, or the term's cover (fraction of training rows) if it is not. The Shapley values
    of this product are polynomial integrals, which Gauss-Legendre quadrature evaluates exactly. Leaves with the same
    number of terms are stacked in one table.
    """
    leaves, steps = leaf_paths(nodes)
    values = nodes["value"][leaves]
    factors = layout.factors
    tables = []
    if not steps:
        return values.sum(), tables
    split_slots, went_right, fractions = (np.transpose(part) for part in zip(*steps))
    fractions = np.where(split_slots >= 0, fractions, 1.0)
    step_terms = np.where(split_slots >= 0, layout.terms[split_slots], -1)
    is_new_term = (split_slots >= 0) & ~np.tril(
        step_terms[:, :, None] == step_terms[:, None], -1
    ).any(axis=2)
    term_counts = is_new_term.sum(axis=1)
    for n_terms in np.unique(term_counts[term_counts > 0]).tolist():
        group = np.flatnonzero(term_counts == n_terms)
        chunk_size = max(_CHUNK_WORDS // max(1 << n_terms, len(factors)), 1)
        bits = (1 << np.arange(n_terms)[:, None]).astype(
            np.min_scalar_type((1 << n_terms) - 1)
        )
        for chunk in np.split(group, range(chunk_size, len(group), chunk_size)):
            first_splits = split_slots[chunk][is_new_term[chunk]].reshape(-1, n_terms)
            terms = layout.terms[first_splits]
            uses_term = terms[:, :, None] == step_terms[chunk, None]
            excluded = ~_allowed_slots(
                layout, split_slots[chunk].ravel(), went_right[chunk].ravel()
            )
            matching = ~(
                uses_term[..., None] & excluded.reshape(len(chunk), 1, len(steps), -1)
            ).any(axis=2)
            cover = np.where(uses_term, fractions[chunk, None], 1.0).prod(axis=2)
            tables.append(
                (
                    terms,
                    factors[first_splits],
                    matching * bits,
                    values[chunk, None, None] * _unit_shapley_values(cover),
                )
            )
    return values @ fractions.prod(axis=1), tables


def _unit_shapley_values(cover: np.ndarray) -> np.ndarray:
    """Return each term's Shapley value by bit pattern, for leaves of value 1 with the given per-term cover."""
    n_terms, cover = cover.shape[1], cover[:, :, None]
    points, weights = np.polynomial.legendre.leggauss(n_terms // 2 + 1)
    deltas = (np.arange(1 << n_terms) >> np.arange(n_terms)[:, None] & 1) - cover
    interpolated = cover + (points[:, None, None, None] + 1) / 2 * deltas
    return deltas * np.tensordot(
        weights / 2, interpolated.prod(axis=2, keepdims=True) / interpolated, axes=1
    )


def shapley_values(n_terms: int, tables: list[tuple], slots: np.ndarray) -> np.ndarray:
    """Return exact Shapley values per row and term, marginalising absent terms over branches by training row count."""
    values = np.zeros((n_terms, slots.shape[1]))
    for terms, factors, pattern_bits, by_pattern in (
        leaf for stacked in tables for leaf in zip(*stacked)
    ):
        pattern = sum(
            take_unchecked(bits, slots[factor])
            for bits, factor in zip(pattern_bits, factors)
        ).astype(np.intp)
        for term, table in zip(terms, by_pattern):
            values[term] += take_unchecked(table, pattern)
    return values.T
