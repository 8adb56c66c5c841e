"""Travelling salesman (TSP) solvers and lower bounds for a single route with a symmetric distance matrix."""

import numpy as np

MAX_EXACT_NODES = 12

# Larger instances use multi-start local search, stopping once a lower bound proves the tour is within this gap.
OPTIMALITY_GAP = 0.08
MAX_STARTS = 20
BOUND_STEPS = 60
CANDIDATE_NEIGHBOURS = 8

# When no tour length is known, the subgradient step targets this multiple of the best bound so far.
BOUND_TARGET_FACTOR = 1.1


def shortest_tour(distances: np.ndarray) -> np.ndarray:
    """Return the visiting order from node 0: optimal up to ``MAX_EXACT_NODES`` nodes, otherwise a local optimum.

    The lower bound may be too loose to prove ``OPTIMALITY_GAP``, in which case the best of all starts is returned.
    """
    n_nodes = len(distances)
    if n_nodes <= 3:
        return np.arange(n_nodes)
    if n_nodes <= MAX_EXACT_NODES:
        return _held_karp(distances)
    best_tour = np.arange(n_nodes)
    best_length = np.inf
    bound = None
    for start in np.random.default_rng(0).permutation(n_nodes)[:MAX_STARTS]:
        tour = _local_search(distances, _nearest_neighbour_tour(distances, start))
        if (length := distances[tour, np.roll(tour, -1)].sum()) < best_length:
            best_tour, best_length = tour, length
        bound = lower_bound(distances, best_length) if bound is None else bound
        if best_length <= (1 + OPTIMALITY_GAP) * bound:
            break
    return np.roll(best_tour, -best_tour.argmin())


def lower_bound(
    distances: np.ndarray, length: float, gap: float = OPTIMALITY_GAP
) -> float:
    """Compute the 1-tree lower bound on the tour length, valid for any node penalties (Held and Karp, 1970).

    Subgradient ascent penalises nodes of degree above 2, stopping once a tour of ``length`` is proven within ``gap``.
    """
    n_nodes, best_bound = len(distances), 0.0
    penalties = np.zeros(n_nodes)
    for step in range(BOUND_STEPS):
        weights = distances + penalties + penalties[:, None]
        edges = np.array(
            [
                [0, 0, *range(2, n_nodes)],
                [
                    *np.argsort(weights[0, 1:])[:2] + 1,
                    *_spanning_tree_parents(weights[1:, 1:]) + 1,
                ],
            ]
        )
        bound = weights[*edges].sum() - 2 * penalties.sum()
        subgradient = np.bincount(edges.ravel()) - 2
        best_bound = max(best_bound, bound)
        if length <= (1 + gap) * best_bound or not subgradient.any():
            break
        penalties += (
            0.96**step * (length - bound) * subgradient / (subgradient @ subgradient)
        )
    return best_bound


def visit_bound(distances: np.ndarray, border_distances: np.ndarray) -> float:
    """Like ``lower_bound``, for the part of a tour inside a cell, given each node's distance to the cell border.

    The exterior is modelled as a dummy node that has no penalty and may be visited any number of times.
    """
    augmented = np.block(
        [
            [np.zeros((1, 1)), border_distances[None]],
            [border_distances[:, None], distances],
        ]
    )
    penalties = np.zeros(len(augmented))
    best_bound = 0.0
    for step in range(BOUND_STEPS):
        weights = augmented + penalties + penalties[:, None]
        edges = np.array(
            [
                range(len(augmented)),
                [weights[0, 1:].argmin() + 1, *_spanning_tree_parents(weights)],
            ]
        )
        bound = weights[*edges].sum() - 2 * penalties.sum()
        subgradient = np.bincount(edges.ravel()) - 2
        best_bound = max(best_bound, bound)
        # Keep edges to the dummy node non-negative, or extra visits to it could make a tour cheaper than the tree.
        subgradient[0] = subgradient[
            (penalties <= -augmented[0]) & (subgradient < 0)
        ] = 0
        if not subgradient.any():
            break
        penalties = np.maximum(
            penalties
            + 0.96**step
            * (BOUND_TARGET_FACTOR * best_bound - bound)
            * subgradient
            / (subgradient @ subgradient),
            -augmented[0],
        )
    return best_bound


def _spanning_tree_parents(weights: np.ndarray) -> np.ndarray:
    """Return the parent of each non-root node in a minimum spanning tree rooted at node 0 (Prim's algorithm)."""
    min_weights = np.full(len(weights), np.inf)
    visited_mask = np.zeros(len(weights))
    parent_weights = np.zeros(len(weights))
    order = [0]
    for _ in range(len(weights) - 1):
        visited_mask[order[-1]] = np.inf
        np.minimum(min_weights, weights[order[-1]], out=min_weights)
        min_weights += visited_mask
        order.append(nearest := min_weights.argmin())
        parent_weights[nearest] = min_weights[nearest]
    # Recover all parents in one pass: each is the earliest visited node whose edge matches the recorded weight.
    return np.take(order, (weights == parent_weights)[order].argmax(axis=0)[1:])


def improve_open_path(distances: np.ndarray) -> np.ndarray:
    """Return a path through all nodes, from the first to the last, that is no longer than the input order."""
    tour = _improve_with_fixed_edges(
        distances, np.arange(len(distances)), [[0, len(distances) - 1]]
    )
    tour = np.roll(tour, -tour.argmin())
    return tour if tour[-1] == len(tour) - 1 else np.roll(tour[::-1], 1)


def merge_chains(
    distances: np.ndarray, chains: list[list[int]], target_count: int
) -> list[list[int]]:
    """Greedily merge chains, each given by its one or two endpoints, closest first until ``target_count`` remain.

    When merging into a single chain, also reorder the input chains to shorten the closed tour.
    """
    by_endpoint = {endpoint: chain for chain in chains for endpoint in chain}
    n_chains = len(chains)
    pairs = np.array(np.triu_indices(len(distances), 1))
    for a, b in zip(*pairs[:, np.argsort(distances[*pairs], kind="stable")].tolist()):
        if n_chains <= target_count:
            break
        if (
            a in by_endpoint
            and b in by_endpoint
            and by_endpoint[a] is not by_endpoint[b]
        ):
            first = by_endpoint.pop(a)
            second = by_endpoint.pop(b)
            merged = (first if first[-1] == a else first[::-1]) + (
                second if second[0] == b else second[::-1]
            )
            by_endpoint[merged[0]] = by_endpoint[merged[-1]] = merged
            n_chains -= 1
    remaining = [
        chain for endpoint, chain in by_endpoint.items() if endpoint == chain[0]
    ]
    if target_count > 1:
        return remaining
    tour = _improve_with_fixed_edges(distances, np.array(remaining[0]), chains)
    return [np.roll(tour, int(sorted(tour[[0, -1]]) in chains)).tolist()]


def _improve_with_fixed_edges(
    distances: np.ndarray, tour: np.ndarray, fixed_edges: list[list[int]]
) -> np.ndarray:
    """Improve a tour by local search, giving ``fixed_edges`` a large negative weight so that no move removes them."""
    weights, (src, dst) = (
        distances.copy(),
        np.array([(edge[0], edge[-1]) for edge in fixed_edges]).T,
    )
    weights[src, dst] = weights[dst, src] = (src != dst) * (-1.0 - 3 * distances.max())
    return _local_search(weights, tour) if len(tour) > 3 else tour


def _held_karp(distances: np.ndarray) -> np.ndarray:
    """Solve the TSP exactly by dynamic programming.

    ``lengths[subset, last]`` is the length of the shortest path from node 0 through ``subset`` that ends at ``last``.
    """
    n_others = len(distances) - 1
    bits = 1 << np.arange(n_others)
    subsets = np.arange(1 << n_others)
    inner_distances = distances[1:, 1:]
    lengths = np.full((len(subsets), n_others), np.inf)
    lengths[bits, np.arange(n_others)] = distances[0, 1:]
    for size in range(2, n_others + 1):
        layer = subsets[np.bitwise_count(subsets) == size]
        # Toggling a node that is not in the subset gives a larger subset, whose lengths are still infinite.
        lengths[layer] = (lengths[layer[:, None] ^ bits] + inner_distances).min(axis=2)
    tour, remaining = [0], subsets[-1]
    while remaining:
        members = np.flatnonzero(remaining & bits)
        last = members[
            (lengths[remaining, members] + distances[tour[-1], members + 1]).argmin()
        ]
        tour.append(last + 1)
        remaining ^= bits[last]
    return np.array(tour)


def _nearest_neighbour_tour(distances: np.ndarray, start: int) -> np.ndarray:
    tour = np.roll(np.arange(len(distances)), -start)
    for i in range(1, len(tour) - 1):
        nearest = i + distances[tour[i - 1], tour[i:]].argmin()
        tour[[i, nearest]] = tour[[nearest, i]]
    return tour


def _local_search(distances: np.ndarray, tour: np.ndarray) -> np.ndarray:
    """Apply improving moves until none remain. Large tours try nearest-neighbour candidates before a full scan."""
    n_nodes = len(tour)
    tol = 1e-12 * np.abs(distances).max()
    neighbours = np.argsort(distances, axis=1)[:, : CANDIDATE_NEIGHBOURS + 1]
    while True:
        improved = None
        if n_nodes > 10 * CANDIDATE_NEIGHBOURS:
            neighbour_pos = np.argsort(tour)[neighbours[tour]]
            improved = _apply_best_move(
                distances,
                tour,
                np.hstack(
                    [neighbour_pos, (np.roll(neighbour_pos, -1, axis=0) - 1) % n_nodes]
                ),
                tol,
            )
        if (
            improved is None
            and (
                improved := _apply_best_move(
                    distances, tour, np.arange(n_nodes)[None], tol
                )
            )
            is None
        ):
            return tour
        tour = improved


def _apply_best_move(
    distances: np.ndarray, tour: np.ndarray, candidates: np.ndarray, tol: float
) -> np.ndarray | None:
    """Apply the best segment reversal (2-opt) or, failing that, relocation of up to three nodes (Or-opt).

    A move removes the edge after a position and the edge after one of that position's ``candidates``.
    Return the new tour, or None if no move gains more than ``tol``.
    """
    wrapped_tour = np.concatenate([tour, tour[:4]])
    pos = np.arange(len(tour))[:, None]
    offsets = (candidates - pos) % len(tour)

    def edge_length(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return distances.take(wrapped_tour[src] * len(tour) + wrapped_tour[dst])

    removed_cost = edge_length(pos, pos + 1) + edge_length(candidates, candidates + 1)
    for n_moved in (0, 1, 2, 3):
        backward = edge_length(pos + n_moved, candidates) + edge_length(
            pos + 1, candidates + 1
        )
        forward = (
            edge_length(pos + 1, candidates)
            + edge_length(pos + n_moved, candidates + 1)
            if n_moved > 1
            else backward
        )
        reconnect_gain = edge_length(pos + n_moved, pos + n_moved + 1) - edge_length(
            pos, pos + n_moved + 1
        )
        gains = np.where(
            offsets > n_moved,
            removed_cost + reconnect_gain - np.minimum(forward, backward),
            0.0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best] > tol:
            segment, middle, rest = np.split(
                np.roll(tour, -best[0] - 1), [n_moved, offsets[best]]
            )
            segment = segment if forward[best] <= backward[best] else segment[::-1]
            return np.concatenate([middle if n_moved else middle[::-1], segment, rest])
    return None
