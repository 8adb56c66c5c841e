"""Naive reference implementations that share no code with the library."""

import math
from fractions import Fraction
from itertools import permutations

import numpy as np


def solve_linear_program(
    cost: dict, constraints: list[tuple[dict, str, float]], exact: bool = False
) -> tuple[str, float | None]:
    """Minimise the cost over non-negative named variables using the two-phase primal simplex method."""
    to_number, tol = (lambda value: Fraction(str(value)), 0) if exact else (float, 1e-8)
    n, m = len(cost), len(constraints)
    tableau = np.full(
        (m + 2, n + 2 * m + 1), to_number(0), dtype=object if exact else float
    )
    for i, (terms, sense, rhs) in enumerate(constraints):
        tableau[i, :n], tableau[i, -1] = [
            to_number(terms.get(name, 0)) for name in cost
        ], to_number(rhs)
        tableau[i, n + i] = to_number({"<=": 1, ">=": -1, "=": 0}[sense])
        tableau[i] *= -1 if rhs < 0 else 1
        tableau[-1] -= tableau[i]
        tableau[i, n + m + i] = to_number(1)
    tableau[m, :n] = [to_number(value) for value in cost.values()]
    basis = list(range(n + m, n + 2 * m))

    def pivot(row: int, column: int) -> None:
        pivot_row = tableau[row] / tableau[row, column]
        nonzero_rows = np.flatnonzero(tableau[:, column])
        tableau[nonzero_rows] -= np.outer(tableau[nonzero_rows, column], pivot_row)
        tableau[row], basis[row] = pivot_row, column

    def run_simplex(objective_row: int) -> bool:
        while (
            candidates := np.flatnonzero(tableau[objective_row, : n + m] < -tol)
        ).size:
            column = (
                candidates[0]
                if exact
                else candidates[tableau[objective_row, candidates].argmin()]
            )
            rows = np.flatnonzero(tableau[:m, column] > tol)
            if not rows.size:
                return False
            ratios = np.maximum(tableau[rows, -1], tol) / tableau[rows, column]
            pivot(min(rows[ratios == ratios.min()], key=basis.__getitem__), column)
        return True

    run_simplex(m + 1)
    if tableau[-1, -1] < -100 * tol:
        return "infeasible", None
    for row in range(m):
        if basis[row] >= n + m and abs(tableau[row, : n + m]).max() > tol:
            pivot(row, abs(tableau[row, : n + m]).argmax())
    return (
        ("optimal", round(float(-tableau[m, -1]), 9))
        if run_simplex(m)
        else ("unbounded", None)
    )


def all_pairs_distances(edges: list[tuple]) -> dict:
    """Run Floyd-Warshall on undirected (a, b, length) edges, omitting unreachable pairs."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    matrix = np.where(np.eye(len(nodes)), 0.0, math.inf)
    for a, b, length in edges:
        matrix[node_index[a], node_index[b]] = matrix[node_index[b], node_index[a]] = (
            min(length, matrix[node_index[a], node_index[b]])
        )
    for via in range(len(nodes)):
        matrix = np.minimum(matrix, matrix[:, [via]] + matrix[via])
    return {
        (nodes[a], nodes[b]): matrix[a, b]
        for a, b in zip(*np.nonzero(np.isfinite(matrix)))
    }


def shortest_tour_length(distances: np.ndarray) -> float:
    tours = np.array([(0, *rest) for rest in permutations(range(1, len(distances)))])
    return distances[tours, np.roll(tours, -1, axis=1)].sum(axis=1).min()


def tour_lower_bound(distances: np.ndarray, upper_bound: float) -> float:
    """Compute the Held-Karp lower bound from minimum 1-trees with node penalties."""
    n_nodes = len(distances)
    penalties = np.zeros(len(distances))
    best_bound = 0.0
    for step in range(150):
        weights = distances + penalties + penalties[:, None]
        root_neighbours = 1 + np.argsort(weights[0, 1:])[:2]
        edges, unvisited, nearest = (
            [(0, root_neighbours[0]), (0, root_neighbours[1])],
            list(range(2, n_nodes)),
            np.ones(n_nodes, dtype=int),
        )
        while unvisited:
            node = unvisited.pop(weights[unvisited, nearest[unvisited]].argmin())
            edges.append((node, nearest[node]))
            nearest = np.where(
                weights[node] < weights[np.arange(n_nodes), nearest], node, nearest
            )
        bound = sum(weights[edge] for edge in edges) - 2 * penalties.sum()
        best_bound = max(best_bound, bound)
        subgradient = np.bincount(np.ravel(edges), minlength=n_nodes) - 2
        if not subgradient.any() or upper_bound <= 1.03 * best_bound:
            break
        penalties += (
            0.97**step
            * (upper_bound - bound)
            / (subgradient @ subgradient)
            * subgradient
        )
    return best_bound


def least_squares(
    pdf, target: str, terms: list[tuple[str, ...]], categorical_cols: list[str]
):
    """Return coefficients and standard errors by term from the full design matrix, or None if it is rank-deficient."""
    blocks = [
        np.ones(len(pdf)),
        *(pdf[list(term)].prod(axis=1).to_numpy() for term in terms),
    ]
    names = ["intercept", *map("*".join, terms)]
    contrasts = np.eye(len(blocks))
    for name in categorical_cols:
        levels = sorted(pdf[name].unique())
        contrast = np.vstack([np.eye(len(levels) - 1), -np.ones(len(levels) - 1)])
        blocks.append(
            np.equal.outer(pdf[name].to_numpy(), np.array(levels, dtype=object))
            @ contrast
        )
        names += [f"{name}={level}" for level in levels]
        contrasts = np.block(
            [
                [contrasts, np.zeros((len(contrasts), len(levels) - 1))],
                [np.zeros((len(levels), contrasts.shape[1])), contrast],
            ]
        )
    design = np.column_stack(blocks)
    scale = np.maximum(np.linalg.norm(design, axis=0), 1e-300)
    if np.linalg.matrix_rank(design / scale, rtol=1e-10) < design.shape[1]:
        return None
    pseudoinverse = np.linalg.pinv(design / scale) / scale[:, None]
    free_params = pseudoinverse @ pdf[target].to_numpy()
    variance = np.square(design @ free_params - pdf[target]).sum() / max(
        len(pdf) - len(free_params), 1
    )
    std_errors = np.linalg.norm(contrasts @ pseudoinverse, axis=1) * math.sqrt(variance)
    return dict(zip(names, contrasts @ free_params)), dict(zip(names, std_errors))


def evaluate(coefficients: dict[str, float], pdf) -> np.ndarray:
    predictions = np.full(len(pdf), coefficients["intercept"])
    for term, coefficient in list(coefficients.items())[1:]:
        name, is_categorical, level = term.partition("=")
        predictions += coefficient * np.asarray(
            pdf[name] == level if is_categorical else pdf[term.split("*")].prod(axis=1)
        )
    return predictions


def r_squared(actual, predicted) -> float:
    return 1 - np.mean(np.square(np.asarray(actual) - predicted)) / np.var(
        np.asarray(actual)
    )
