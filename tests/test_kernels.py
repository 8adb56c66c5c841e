"""Test the executor-side kernels against brute-force references. None of these tests needs Spark."""

import math
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coilyard.kernels import commitment, graphs, leaves, trees
from coilyard.kernels.colouring import find_exact_colouring
from coilyard.kernels.simplex import LinearProgram
from coilyard.kernels.tours import _spanning_tree_parents, shortest_tour
from coilyard.operators.significance import two_sided_p
from tests import brute_force

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
small_ints = st.integers(-4, 4)
edge_lists = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=25)


@thorough_settings
@given(
    st.integers(0, 4).flatmap(
        lambda n: st.tuples(
            st.lists(small_ints, min_size=n, max_size=n),
            st.lists(
                st.tuples(
                    st.lists(small_ints, min_size=n, max_size=n),
                    st.sampled_from(["<=", "<=", ">=", "="]),
                    small_ints,
                ),
                max_size=5,
            ),
        )
    )
)
def test_simplex_agrees_with_exact_arithmetic(program):
    cost, constraints = program
    matrix = np.array([coefs for coefs, _, _ in constraints], dtype=float).reshape(
        len(constraints), len(cost)
    )
    lower = np.array(
        [0.0] * len(cost)
        + [-math.inf if sense == "<=" else rhs for _, sense, rhs in constraints]
    )
    upper = np.array(
        [math.inf] * len(cost)
        + [math.inf if sense == ">=" else rhs for _, sense, rhs in constraints]
    )
    status, values = LinearProgram(np.array(cost, dtype=float), matrix).solve(
        lower, upper
    )

    indexed_constraints = [
        (dict(enumerate(coefs)), sense, rhs) for coefs, sense, rhs in constraints
    ]
    expected_status, optimum = brute_force.solve_linear_program(
        dict(enumerate(cost)), indexed_constraints, exact=True
    )
    assert status == expected_status
    if status == "optimal":
        activities = np.append(values, matrix @ values)
        assert values @ cost == pytest.approx(optimum, abs=1e-8)
        assert (activities >= lower - 1e-8).all() and (activities <= upper + 1e-8).all()


def _make_distance_matrix(seed: int, size: int) -> np.ndarray:
    """Return distances between clustered points. The coarse grid produces duplicate points and many ties."""
    rng = np.random.default_rng(seed)
    points = rng.integers(0, 4, (size, 2)) * (seed % 3) * 10 + rng.integers(
        0, 12, (size, 2)
    )
    return np.linalg.norm(points[:, None] - points, axis=2)


def _tour_length(distances: np.ndarray) -> float:
    tour = shortest_tour(distances)
    assert tour[0] == 0 and sorted(tour) == list(range(len(distances)))
    return distances[tour, np.roll(tour, -1)].sum()


@pytest.mark.parametrize("size", range(1, 10))
def test_short_tours_are_optimal(size):
    for distances in (_make_distance_matrix(seed, size) for seed in range(6)):
        assert _tour_length(distances) == pytest.approx(
            brute_force.shortest_tour_length(distances)
        )


@pytest.mark.parametrize("size", [12, 13, 20, 48, 160, 320])
def test_long_tours_are_within_ten_percent_of_lower_bound(size):
    for distances in (_make_distance_matrix(seed, size) for seed in range(6)):
        length = _tour_length(distances)
        assert length <= 1.1 * brute_force.tour_lower_bound(distances, length)


@pytest.mark.parametrize("seed", range(60))
def test_colouring_is_found_if_and_only_if_one_exists(seed):
    rng = np.random.default_rng(seed)
    edges = [pair for pair in combinations(range(8), 2) if rng.random() < 0.72]
    neighbours = {
        str(node): {str(sum(pair) - node) for pair in edges if node in pair}
        for node in range(8)
    }
    assignments = np.indices([4] * 8).reshape(8, -1)
    is_colourable = np.all(
        [assignments[a] != assignments[b] for a, b in edges], axis=0
    ).any()

    colours = find_exact_colouring(neighbours, 4)
    assert (colours is not None) == is_colourable
    if is_colourable:
        assert set(colours.values()) <= {1, 2, 3, 4} and all(
            colours[str(a)] != colours[str(b)] for a, b in edges
        )


def test_large_graph_with_five_clique_is_not_four_colourable():
    offsets = [(1, 0), (0, 1), (1, 1), (-1, 0), (0, -1), (-1, -1)]
    lattice = {
        (x, y): {((x + dx) % 12, (y + dy) % 12) for dx, dy in offsets}
        for x, y in product(range(12), repeat=2)
    }
    assert find_exact_colouring(lattice, 4)
    clique = {(0, 0), (3, 7), (6, 2), (9, 9), (11, 5)}
    for node in clique:
        lattice[node] |= clique - {node}
    assert find_exact_colouring(lattice, 4) is None


@thorough_settings
@given(edge_lists)
def test_connected_components_are_labelled_by_min_node_id(edges):
    reachable = brute_force.all_pairs_distances([(a, b, 1) for a, b in edges])
    expected = {
        node: min(b for a, b in reachable if a == node) for node, _ in reachable
    }
    assert dict(graphs.pieces([a for a, _ in edges], [b for _, b in edges])) == expected


@pytest.mark.parametrize("seed", range(25))
def test_unit_commitment_is_within_gap_of_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    n_plants, n_hours = 3, 3
    capacity = rng.integers(20, 100, (n_plants, 1)).astype(float)
    day = commitment.Day(
        loads=rng.uniform(0.0, 0.6, n_hours) * capacity.sum(),
        unit_costs=rng.uniform(1, 9, (n_plants, n_hours)),
        capacity=capacity,
        min_mw=capacity * rng.choice([0.01, 0.3], (n_plants, 1)),
        ramp_mw=capacity * rng.choice([0.25, 1.0], (n_plants, 1)),
        operating_cost=rng.uniform(0, 150, (n_plants, 1)),
        startup_cost=rng.uniform(0, 300, (n_plants, 1)),
        must_run=np.c_[[seed % 3 == 0, False, False]],
    )

    def compute_fixed_cost(on: np.ndarray) -> float:
        return (on * day.operating_cost).sum() + (
            np.abs(np.diff(on)) * day.startup_cost
        ).sum()

    def compute_total_cost(on: np.ndarray) -> float:
        plant_hours = list(product(range(n_plants), range(n_hours)))
        constraints = [
            ({(p, h): 1 for p in range(n_plants)}, "=", load)
            for h, load in enumerate(day.loads)
        ]
        for p, h in plant_hours:
            constraints += [
                ({(p, h): 1}, ">=", on[p, h] * day.min_mw[p, 0]),
                ({(p, h): 1}, "<=", on[p, h] * capacity[p, 0]),
            ]
            constraints += [
                ({(p, h): sign, (p, h - 1): -sign}, "<=", day.ramp_mw[p, 0])
                for sign in (1, -1)
                if h
            ]
        _, cost = brute_force.solve_linear_program(
            {key: day.unit_costs[key] for key in plant_hours}, constraints
        )
        return math.inf if cost is None else cost + compute_fixed_cost(on)

    schedules = [
        np.reshape(flags, (n_plants, n_hours))
        for flags in product((0, 1), repeat=n_plants * n_hours)
    ]
    min_cost = min(
        [
            math.inf,
            *(
                compute_total_cost(on)
                for on in schedules
                if (on >= day.must_run).all() and (capacity.T @ on >= day.loads).all()
            ),
        ]
    )
    solution = commitment.schedule(day, gap=0.02)
    assert (solution is None) == math.isinf(min_cost)
    if solution:
        on, outputs, cost, bound = solution
        assert cost == pytest.approx(
            (outputs * day.unit_costs).sum() + compute_fixed_cost(on.astype(int))
        )
        assert bound - 1e-6 <= min_cost <= cost + 1e-6 and cost <= 1.02 * min_cost


def _make_gas_day(
    capacity, fuel_cost, operating_cost, startup_cost, loads
) -> commitment.Day:
    capacity, fuel_cost, operating_cost, startup_cost = np.array(
        [capacity, fuel_cost, operating_cost, startup_cost], float
    )[:, :, None]
    unit_costs = fuel_cost.repeat(len(loads), axis=1)
    must_run = np.zeros(capacity.shape, bool)
    return commitment.Day(
        loads,
        unit_costs,
        capacity,
        capacity / 100,
        capacity,
        operating_cost,
        startup_cost,
        must_run,
    )


def _make_gas_days() -> list[commitment.Day]:
    load_profile = 0.35 + 0.2 * np.sin(2 * np.pi * np.arange(24) / 24)
    days = [
        _make_gas_day(
            [900, 500, 400, 1100, 300, 500, 800],
            [35, 32, 37, 20, 27, 31, 28],
            [2000, 2000, 500, 500, 2500, 2500, 4500],
            [15000, 40000, 15000, 10000, 10000, 20000, 10000],
            np.round(4500 * load_profile),
        )
    ]
    for seed, n_plants in enumerate([5, 7, 10, 13, 13, 14]):
        capacity, fuel_cost, operating_cost, startup_cost = np.random.default_rng(
            seed
        ).integers(1, 12, (4, n_plants))
        loads = 100 * capacity.sum() * load_profile
        days.append(
            _make_gas_day(
                100 * capacity,
                18 + 2 * fuel_cost,
                900 * operating_cost,
                6000 * startup_cost,
                loads,
            )
        )
    return days


@pytest.mark.parametrize("day", _make_gas_days())
def test_full_day_schedule_with_high_startup_costs_is_within_optimality_gap(day):
    states = np.arange(2 ** len(day.capacity))
    on = states >> np.arange(len(day.capacity))[:, None] & 1
    min_costs = np.zeros(len(states))
    for load in day.loads:
        cost = (on * (day.operating_cost + day.min_mw * day.unit_costs[:, :1])).sum(
            axis=0
        )
        unmet_load = load - day.min_mw.T @ on
        for plant in np.argsort(day.unit_costs[:, 0]):
            extra_mw = np.clip(
                unmet_load, 0, on[plant] * (day.capacity - day.min_mw)[plant]
            )
            cost = cost + extra_mw * day.unit_costs[plant, 0]
            unmet_load = unmet_load - extra_mw
            min_costs = np.minimum(
                min_costs, min_costs[states ^ 1 << plant] + day.startup_cost[plant]
            )
        min_costs = min_costs + np.where(np.abs(unmet_load) < 1e-6, cost, math.inf)[0]
    *_, cost, bound = commitment.schedule(day, gap=0.02)
    assert (
        bound - 1e-6 <= min_costs.min() <= cost + 1e-6 and cost <= 1.02 * bound + 1e-6
    )


@pytest.mark.parametrize(
    "freedom, t_value, expected",
    [
        (1, 1.0, 0.5),
        (2, 2.0, 1 - 2 / math.sqrt(6)),
        (10, 2.228138852, 0.05),
        (5, 0.0, 1.0),
    ],
)
def test_student_t_p_value_matches_known_values(freedom, t_value, expected):
    assert two_sided_p(-t_value, freedom) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("t_value", [0.01, 1.0, 1.7, 1.8, 3.0, 6.0])
def test_student_t_p_value_converges_to_normal(t_value):
    assert two_sided_p(t_value, 10**12) == pytest.approx(
        math.erfc(t_value / math.sqrt(2)), rel=1e-6
    )


LAYOUT = trees.SlotLayout(n_numerics=2, bins=8, level_counts=(3,))
SLOTS = np.indices((8, 8, 3)).reshape(3, -1) + np.c_[[0, 8, 16]]


def _make_random_trees(params: trees.EnsembleSettings) -> tuple[dict, np.ndarray]:
    """Build trees with random node values and splits. Return their nodes and the summed output per cell."""
    counts = np.random.default_rng(1).integers(1, 4, SLOTS.shape[1])
    rows = []
    total = np.zeros(SLOTS.shape[1])

    def grow_subtree(tree: int, node: int, cell_mask: np.ndarray) -> None:
        rng = np.random.default_rng([tree, node])
        n_rows = float(counts[cell_mask].sum())
        value = rng.normal()
        right_masks = [
            trees.goes_right(LAYOUT, slot, SLOTS[LAYOUT.factors[slot]])
            for slot in range(19)
        ]
        splits = [
            split
            for split, right in enumerate(right_masks)
            if 0 < (cell_mask & right).sum() < cell_mask.sum()
        ]
        if node >= 2**params.max_depth or n_rows < params.min_split or not splits:
            rows.append((tree, node, -1, -1, -1, value, n_rows))
            total[cell_mask] += value
            return
        rows.append(
            (
                tree,
                node,
                2 * node,
                2 * node + 1,
                split := rng.choice(splits),
                value,
                n_rows,
            )
        )
        grow_subtree(tree, 2 * node, cell_mask & ~right_masks[split])
        grow_subtree(tree, 2 * node + 1, cell_mask & right_masks[split])

    for tree in range(params.n_trees):
        grow_subtree(tree, 1, np.ones(len(total), bool))
    return dict(zip(trees.NODE_COLUMNS, map(np.array, zip(*sorted(rows))))), total


@pytest.mark.parametrize(
    "fit",
    [
        trees.EnsembleSettings(20, 3, min_split=40),
        trees.EnsembleSettings(5, 10),
        trees.EnsembleSettings(5, 5, min_split=1000),
    ],
)
def test_leaf_mask_outputs_match_tree_traversal(fit):
    nodes, expected = _make_random_trees(fit)
    np.testing.assert_allclose(
        leaves.outputs(leaves.leaf_masks(LAYOUT, nodes), SLOTS), expected, atol=1e-12
    )
    assert len(leaves.leaf_paths(nodes)[1]) <= fit.max_depth


def test_pruned_tree_matches_tree_grown_with_stricter_limits():
    strict_params = trees.EnsembleSettings(1, 4, min_split=50)
    pruned = leaves.prune_forest(
        _make_random_trees(trees.EnsembleSettings(3, 7))[0], strict_params
    )
    expected = _make_random_trees(strict_params)[0]
    assert all(
        np.array_equal(pruned[name], expected[name]) for name in trees.NODE_COLUMNS
    )


def test_shapley_values_match_definition():
    slots, (nodes, _) = SLOTS, _make_random_trees(trees.EnsembleSettings(3, 6))
    row_by_node = {
        key: row for row, key in enumerate(zip(nodes["tree"], nodes["node"]))
    }

    def evaluate_coalition(
        cell: np.ndarray, coalition: set, tree: int, node: int = 1
    ) -> float:
        row = row_by_node[tree, node]
        split = nodes["slot"][row]
        children = [nodes["left"][row], nodes["right"][row]]
        if split < 0:
            return nodes["value"][row]
        if LAYOUT.terms[split] in coalition:
            return evaluate_coalition(
                cell,
                coalition,
                tree,
                children[
                    int(trees.goes_right(LAYOUT, split, cell[LAYOUT.factors[split]]))
                ],
            )
        return (
            sum(
                nodes["n_rows"][row_by_node[tree, child]]
                * evaluate_coalition(cell, coalition, tree, child)
                for child in children
            )
            / nodes["n_rows"][row]
        )

    base_value, tables = leaves.shapley_tables(LAYOUT, nodes)
    coalitions = [
        frozenset(terms) for size in range(6) for terms in combinations(range(5), size)
    ]
    for cell, actual in zip(
        slots.T[::23], leaves.shapley_values(5, tables, slots[:, ::23])
    ):
        payoffs = {
            coalition: sum(
                evaluate_coalition(cell, coalition, tree) for tree in range(3)
            )
            for coalition in coalitions
        }
        expected = [
            sum(
                (payoffs[c | {term}] - payoffs[c]) / (5 * math.comb(4, len(c)))
                for c in coalitions
                if term not in c
            )
            for term in range(5)
        ]
        np.testing.assert_allclose(actual, expected, atol=1e-12)
        assert base_value == pytest.approx(payoffs[frozenset()])


@pytest.mark.parametrize("size", [2, 3, 30])
def test_spanning_tree_reads_each_row_once_and_breaks_ties_by_earliest_node(size):
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, key):
            reads.extend([key] if self.dtype == float else [])
            return np.asarray(self)[key]

    reads, parents = [], {0: 0}
    weights = np.random.default_rng(size).integers(-2, 4, (size, size)).astype(float)
    weights += weights.T
    while len(parents) < size:
        candidates = (
            (weights[a, b], b, i, a)
            for i, a in enumerate(parents)
            for b in range(size)
            if b not in parents
        )
        _, node, _, parents[node] = min(candidates)
    assert _spanning_tree_parents(weights.view(ReadTrackingArray)).tolist() == [
        parents[node] for node in range(1, size)
    ]
    assert len(reads) < size
