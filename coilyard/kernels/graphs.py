"""Graph algorithms for a single tile: connected components, greedy colouring and shortest paths."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np

UNREACHED = (math.inf, math.inf)

_TRACED_NODES = 256


def _find_root(parent: dict, node):
    while parent[node] != node:
        parent[node] = node = parent[parent[node]]
    return node


def _union(parent: dict, first, second) -> bool:
    """Merge two nodes' components under the smaller root, and return whether they were disjoint."""
    min_root, max_root = sorted((_find_root(parent, first), _find_root(parent, second)))
    parent[max_root] = min_root
    return min_root != max_root


def pieces(firsts: list, seconds: list) -> list[tuple]:
    """Label each node in the edge list with the smallest node in its connected component."""
    parent = {node: node for node in firsts + seconds}
    for edge in zip(firsts, seconds):
        _union(parent, *edge)
    return [(node, _find_root(parent, node)) for node in parent]


def joining_edges(firsts: list, seconds: list) -> list[int]:
    """Return spanning forest edge indices, chosen in input order (Kruskal's algorithm if sorted by length)."""
    parent = {node: node for node in firsts + seconds}
    return [
        index
        for index, edge in enumerate(zip(firsts, seconds))
        if _union(parent, *edge)
    ]


def greedy_colours(
    firsts: list, seconds: list, fixed: list[tuple] | None
) -> list[tuple]:
    """Assign each node not in ``fixed`` the lowest colour unused by its neighbours, in descending degree order."""
    adjacency = defaultdict(set)
    colours = dict(fixed or [])
    for src, dst in zip(firsts, seconds):
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    uncoloured = sorted(
        adjacency.keys() - colours.keys(),
        key=lambda node: (-len(adjacency[node]), node),
    )
    for node in uncoloured:
        neighbour_colours = {colours.get(neighbour) for neighbour in adjacency[node]}
        colours[node] = next(
            colour for colour in count(1) if colour not in neighbour_colours
        )
    return [(node, colours[node]) for node in uncoloured]


def find_nearby_edges(
    firsts: list, seconds: list, start_nodes: list, max_edges: int
) -> list[int]:
    """Return the indices of the first ``max_edges`` edges found by breadth-first search from ``start_nodes``."""
    adjacency = build_adjacency(
        firsts, seconds, [0.0] * len(firsts), range(len(firsts))
    )
    queue = list(start_nodes)
    visited_nodes = set(start_nodes)
    visited_edges = {}
    for node in queue:
        if len(visited_edges) >= max_edges:
            break
        for neighbour, _, edge_index in adjacency[node]:
            visited_edges[edge_index] = None
            if neighbour not in visited_nodes:
                visited_nodes.add(neighbour)
                queue.append(neighbour)
    return list(visited_edges)[:max_edges]


def build_adjacency(
    firsts: list, seconds: list, lengths: list[float], edge_ids: list[int]
) -> dict:
    """Build an undirected adjacency list mapping each node to ``(neighbour, length, edge_id)`` tuples."""
    adjacency = defaultdict(list)
    for src, dst, length, edge_id in zip(firsts, seconds, lengths, edge_ids):
        adjacency[src].append((dst, length, edge_id))
        adjacency[dst].append((src, length, edge_id))
    return adjacency


def sweep(
    ways: dict, seeds: dict, hop_cost: int, limit: tuple, arrivals: dict
) -> Iterator[tuple]:
    """Run multi-source Dijkstra, yielding each node and its (hops, length) cost in ascending cost order.

    The adjacency list ``ways`` is searched lazily and not beyond ``limit``. ``arrivals`` is updated in place with
    each node's predecessor and incoming edge.
    """
    best_costs = dict(seeds)
    queue = sorted((*cost, node) for node, cost in seeds.items())
    while queue:
        hops, distance, node = heapq.heappop(queue)
        if (hops, distance) == best_costs[node]:
            yield node, best_costs[node]
            hops += hop_cost
            for neighbour, length, edge_id in ways[node]:
                if (new_cost := (hops, distance + length)) < best_costs.get(
                    neighbour, limit
                ):
                    best_costs[neighbour], arrivals[neighbour] = new_cost, (
                        node,
                        edge_id,
                    )
                    heapq.heappush(queue, (hops, new_cost[1], neighbour))


def trace(arrivals: dict, node) -> tuple:
    """Reconstruct the path to a settled node, returning its seed node and its edges in traversal order."""
    edges = []
    while node in arrivals:
        node, edge_id = arrivals[node]
        edges.append(edge_id)
    return node, edges[::-1]


def batch_shortest_paths(
    tails: np.ndarray,
    heads: np.ndarray,
    weights: np.ndarray,
    costs: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Run a batch of shortest-path searches to completion, like a vectorised ``sweep``. Edges must be sorted by tail.

    ``costs`` has one row per search and is updated in place; ``seeds`` are flat indices into it. Costs encode
    (hops, length) as complex numbers, which NumPy orders lexicographically. Returns each node's incoming edge index,
    or -1 if it has none.
    """
    best_costs = costs.reshape(-1)
    n_nodes = costs.shape[1]
    offsets = np.searchsorted(tails, np.arange(n_nodes + 1))
    arrivals = np.full(best_costs.size, -1, np.int32)
    frontier = seeds
    in_frontier = np.zeros(best_costs.size, bool)
    primary_cost = np.real if weights.real.any() else np.imag
    min_costs = primary_cost(costs).min(axis=1)
    bucket_width = 2 * np.median(primary_cost(weights))
    while len(frontier):
        # Expand only the nearest frontier nodes, since the costs of the others may still decrease.
        priorities = primary_cost(best_costs[frontier]) - min_costs[frontier // n_nodes]
        is_near = priorities <= max(
            priorities.min() + bucket_width,
            np.partition(priorities, len(priorities) // 8)[len(priorities) // 8],
        )
        active = frontier[is_near]
        frontier = frontier[~is_near]
        in_frontier[active], nodes = False, active % n_nodes
        degrees = offsets[nodes + 1] - offsets[nodes]
        edges = np.arange(degrees.sum()) + np.repeat(
            offsets[nodes + 1] - degrees.cumsum(), degrees
        )
        targets = np.repeat(active - nodes, degrees) + heads[edges]
        new_costs = np.repeat(best_costs[active], degrees) + weights[edges]
        while len(improving := np.flatnonzero(new_costs < best_costs[targets])):
            targets = targets[improving]
            new_costs = new_costs[improving]
            edges = edges[improving]
            arrivals[targets] = edges
            updated = targets[is_applied := arrivals[targets] == edges]
            frontier = np.append(frontier, updated[~in_frontier[updated]])
            best_costs[updated], in_frontier[updated] = new_costs[is_applied], True
    return arrivals.reshape(costs.shape)


def trace_batch_paths(
    tails: np.ndarray, arrivals: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the seed and path edges for each of ``nodes``, like ``trace`` for one ``batch_shortest_paths`` search."""
    for start in range(0, len(nodes), _TRACED_NODES):
        current_nodes = nodes[start : start + _TRACED_NODES]
        edges_by_step = []
        while ((edges := arrivals[current_nodes]) >= 0).any():
            edges_by_step.append(edges)
            current_nodes = np.where(edges >= 0, tails[edges], current_nodes)
        paths = (
            np.array(edges_by_step[::-1], np.int32)
            .reshape(len(edges_by_step), len(current_nodes))
            .T
        )
        yield from zip(current_nodes.tolist(), (path[path >= 0] for path in paths))
