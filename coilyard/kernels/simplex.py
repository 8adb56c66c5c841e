"""Bounded dual simplex solver for the small linear programs built in Spark, one per case."""

import numpy as np

OPTIMAL = "optimal"
INFEASIBLE = "infeasible"
UNBOUNDED = "unbounded"

TOLERANCE = 1e-9
PIVOTS_PER_LINE = 200


class LinearProgram:
    """Minimises ``cost @ x``. Bounds list the variables first, then the rows of ``matrix @ x``.

    The basis is kept between calls as a warm start, so re-solving with different bounds takes only a few pivots.
    ``basic`` and ``resting`` hold the indices of the basic and nonbasic variables.
    """

    def __init__(self, cost: np.ndarray, matrix: np.ndarray):
        self.tableau = np.vstack([matrix, cost])
        self.resting, self.basic = np.split(
            np.arange(len(cost) + len(matrix)), [len(cost)]
        )

    def solve(
        self, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[str, np.ndarray | None]:
        if self._slides(lower, upper):
            # Phase 1: find a dual feasible basis by solving an auxiliary problem over the unbounded directions.
            self._settle(
                np.where(np.isinf(lower), -1.0, 0.0),
                np.where(np.isinf(upper), 1.0, 0.0),
            )
            if self._slides(lower, upper):
                self.tableau[-1] = 0.0
                return (
                    INFEASIBLE if self._settle(lower, upper) is None else UNBOUNDED
                ), None
        values = self._settle(lower, upper)
        return (INFEASIBLE if values is None else OPTIMAL), values

    def reduced_costs(self) -> np.ndarray:
        """Return the change in the objective per unit that each variable moves off its bound."""
        costs = np.zeros(len(self.resting) + len(self.basic))
        costs[self.resting] = self.tableau[-1]
        return costs[: len(self.resting)]

    def _slides(self, lower: np.ndarray, upper: np.ndarray) -> bool:
        costs = self.tableau[-1]
        preferred_bound = np.where(costs < 0, upper[self.resting], lower[self.resting])
        return bool((np.isinf(preferred_bound) & (np.abs(costs) > TOLERANCE)).any())

    def _settle(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray | None:
        tableau = self.tableau
        nonbasic = self.resting
        basic = self.basic
        at_upper = np.isinf(lower[nonbasic]) | (tableau[-1] < 0) & np.isfinite(
            upper[nonbasic]
        )
        ranges = upper - lower
        rng = np.random.default_rng(0)
        for iteration in range(PIVOTS_PER_LINE * (len(lower) + 1)):
            nonbasic_values = np.where(at_upper, upper[nonbasic], lower[nonbasic])
            basic_values = tableau[:-1] @ nonbasic_values
            violation = np.maximum(
                lower[basic] - basic_values, basic_values - upper[basic]
            )
            tol = TOLERANCE + 1e-13 * np.abs(nonbasic_values).max(initial=0.0)
            infeasible_rows = np.flatnonzero(violation > tol)
            if not infeasible_rows.size:
                values = np.empty(len(lower))
                values[nonbasic], values[basic] = nonbasic_values, basic_values
                return values.clip(lower, upper)[: len(nonbasic)] + 0.0
            steepness = violation[infeasible_rows] ** 2 / (
                1 + np.square(tableau[infeasible_rows]).sum(axis=1)
            )
            # After many pivots, pick the leaving row at random to break possible cycling.
            row = (
                infeasible_rows[steepness.argmax()]
                if iteration < 5 * len(lower)
                else rng.choice(infeasible_rows)
            )
            above_upper = basic_values[row] > upper[basic[row]]

            # Bound-flipping ratio test: flip candidates in ratio order until one can absorb the remaining violation.
            coeffs = np.where(at_upper == above_upper, tableau[row], -tableau[row])
            candidates = np.flatnonzero((coeffs > TOLERANCE) & (ranges[nonbasic] > 0))
            ratios = (np.abs(tableau[-1, candidates]) / coeffs[candidates]).round(11)
            candidates = candidates[np.lexsort((-coeffs[candidates], ratios))]
            n_flips = np.searchsorted(
                np.cumsum(coeffs[candidates] * ranges[nonbasic[candidates]]),
                violation[row] - tol,
            )
            if n_flips == len(candidates):
                return None
            at_upper[candidates[:n_flips]] ^= True
            at_upper[candidates[n_flips]] = above_upper
            self._exchange(row, candidates[n_flips])
        raise ArithmeticError("the simplex method did not settle")

    def _exchange(self, row: int, column: int) -> None:
        tableau = self.tableau
        pivot_row = -tableau[row] / tableau[row, column]
        pivot_row[column] = 1 / tableau[row, column]
        nonzero_rows = np.flatnonzero(tableau[:, column])
        multipliers = tableau[nonzero_rows, column]
        tableau[:, column] = 0.0
        tableau[nonzero_rows] += multipliers[:, None] * pivot_row
        tableau[row] = pivot_row
        self.basic[row], self.resting[column] = self.resting[column], self.basic[row]
