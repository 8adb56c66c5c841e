"""Shared tree ensemble definitions: training hyperparameters and the slot encoding of split conditions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Schema of an ensemble's node table. Leaves have -1 for their children and slot.
NODE_COLUMNS = ("tree", "node", "left", "right", "slot", "value", "n_rows")


@dataclass(frozen=True)
class EnsembleSettings:
    """Hyperparameters for gradient-boosted trees, or for a random forest if ``learning_rate`` is None."""

    n_trees: int = 100
    max_depth: int = 5
    learning_rate: float | None = 0.1
    min_split: int = 2
    min_leaf: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    seed: int = 0

    @property
    def is_forest(self) -> bool:
        return self.learning_rate is None

    def terms_per_node(self, n_terms: int) -> int:
        """Return the number of candidate terms per node: the ``column_share`` fraction, rounded up as in MLlib."""
        return math.ceil(float(f"{min(self.column_share, 1):.6f}") * n_terms)


@dataclass(frozen=True)
class SlotLayout:
    """Assigns consecutive slot indices to the bins of numeric features, then the levels of categorical features.

    A slot also identifies a split, which routes higher numeric bins or the matching categorical level to the right.
    """

    n_numerics: int
    bins: int
    level_counts: tuple[int, ...]

    @property
    def binned(self) -> int:
        return self.n_numerics * self.bins

    @property
    def factors(self) -> np.ndarray:
        slot_counts = np.array(
            [self.bins] * self.n_numerics + list(self.level_counts), dtype=int
        )
        return np.repeat(np.arange(len(slot_counts)), slot_counts)

    @property
    def terms(self) -> np.ndarray:
        """The term index of each slot, with one term per numeric feature and one per categorical level."""
        return np.append(
            self.factors[: self.binned],
            self.n_numerics + np.arange(sum(self.level_counts)),
        )


def joined(trees: Sequence[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([nodes[name] for nodes in trees]) for name in NODE_COLUMNS
    }


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values.ravel()[indices]`` without bounds checking, which costs more than the lookup itself."""
    return values.take(indices, mode="wrap")


def goes_right(
    layout: SlotLayout, split_slot: np.ndarray, slot: np.ndarray
) -> np.ndarray:
    """Return whether a split routes a slot of the same factor to the right child."""
    return np.where(split_slot < layout.binned, slot > split_slot, slot == split_slot)
