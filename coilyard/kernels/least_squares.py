"""Least squares solvers that use moments aggregated by Spark for each cell (combination of factor levels)."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

# The fit is rank deficient if the terms' correlation matrix has an eigenvalue below this threshold.
RANK_TOLERANCE = 1e-12

# Relative tolerances below which a sum of squares is treated as floating-point error.
CONSTANT_TOLERANCE = 1e-26
PERFECT_FIT_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Moments:
    """Row count, means and centred scatter matrix of the numeric terms, the level indicators and the target."""

    n: int
    means: np.ndarray
    scatter: np.ndarray


def get_factor_levels(cells: list[dict]) -> list[list[str]]:
    return [sorted(set(column)) for column in zip(*(cell["levels"] for cell in cells))]


def pool_moments(cells: list[dict], levels: list[list[str]]) -> Moments:
    """Pool moments across cells. Indicators are constant within a cell, so they only add to between-cell scatter."""
    counts = np.array([cell["n"] for cell in cells], dtype=float)
    means = np.array([cell["means"] for cell in cells])
    indicators = [
        np.equal.outer(
            [bisect_left(factor_levels, cell["levels"][i]) for cell in cells],
            np.arange(len(factor_levels)),
        )
        for i, factor_levels in enumerate(levels)
    ]
    cell_means = np.hstack([means[:, :-1], *indicators, means[:, -1:]])
    grand_mean = counts @ cell_means / counts.sum()
    scatter = (cell_means - grand_mean).T * counts @ (cell_means - grand_mean)

    n_numeric = means.shape[1]
    within_scatter = np.zeros((n_numeric, n_numeric))
    row_indices = np.arange(n_numeric)[:, None]
    col_indices = (row_indices + np.arange(n_numeric // 2 + 1)) % n_numeric
    packed_scatter = np.tensordot(
        counts, [cell["covariances"] for cell in cells], axes=1
    )
    within_scatter[row_indices, col_indices] = within_scatter[
        col_indices, row_indices
    ] = packed_scatter
    numeric_indices = [*range(n_numeric - 1), -1]
    scatter[np.ix_(numeric_indices, numeric_indices)] += within_scatter

    has_variance = np.diag(scatter) > CONSTANT_TOLERANCE * counts.sum() * grand_mean**2
    return Moments(
        sum(cell["n"] for cell in cells),
        grand_mean,
        scatter * np.outer(has_variance, has_variance),
    )


def solve(
    moments: Moments, level_counts: list[int], least_norm: bool = False
) -> tuple | None:
    """Fit ordinary least squares and return the coefficients, standard errors, SSE and residual degrees of freedom.

    Each factor's effects sum to zero. Returns None if the fit is not unique, unless ``least_norm`` is set.
    Standard errors are 0 when there are no residual degrees of freedom.
    """
    if not np.isfinite(moments.scatter).all():
        return None
    basis = _zero_sum_basis(len(moments.means) - 1, level_counts)
    gram = basis.T @ moments.scatter[:-1, :-1] @ basis
    cross_products = basis.T @ moments.scatter[:-1, -1]
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(scale, scale))
    is_estimable = eigenvalues > RANK_TOLERANCE
    dof = moments.n - 1 - int(is_estimable.sum())
    if not least_norm and (dof < 0 or not is_estimable.all()):
        return None
    whitening = (
        eigenvectors[:, is_estimable]
        / np.sqrt(eigenvalues[is_estimable])
        / scale[:, None]
    )
    projection = whitening.T @ cross_products
    sst = moments.scatter[-1, -1]
    sse = sst - projection @ projection
    if dof == 0 or sse < PERFECT_FIT_TOLERANCE * sst:
        sse = 0.0
    std_errors = np.linalg.norm(basis @ whitening, axis=1) * np.sqrt(sse / max(dof, 1))
    return basis @ (whitening @ projection), std_errors, float(sse), dof


def _zero_sum_basis(n_terms: int, level_counts: list[int]) -> np.ndarray:
    """Build the sum-to-zero contrast matrix that maps free parameters to coefficients.

    Each factor's last effect is the negative sum of its other effects.
    """
    basis = np.eye(n_terms)
    start = n_terms - sum(level_counts)
    last_levels = []
    for n_levels in level_counts:
        last_levels.append(start + n_levels - 1)
        basis[last_levels[-1], start : start + n_levels] = -1.0
        start += n_levels
    return np.delete(basis, last_levels, axis=1)


def ridge_score(train: Moments, test: Moments, alpha: float) -> float | None:
    """Fit ridge regression on ``train`` and return R-squared on ``test``, or None if the test target is constant."""
    gram = train.scatter[:-1, :-1]
    residual_coefs = np.append(
        -np.linalg.solve(gram + alpha * np.eye(len(gram)), train.scatter[:-1, -1]), 1.0
    )
    sse = (
        residual_coefs @ test.scatter @ residual_coefs
        + test.n * (residual_coefs @ (test.means - train.means)) ** 2
    )
    return float(1 - sse / test.scatter[-1, -1]) if test.scatter[-1, -1] > 0 else None
