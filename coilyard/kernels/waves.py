"""Batched, vectorised shortest-path searches within one tile, with early termination per search."""

from collections.abc import Iterator

import numpy as np

# Each iteration expands the frontier nodes within this many median edge lengths of their search's minimum distance.
STRIDE_EDGES = 1.5


def search_distances(
    graph: tuple,
    boundary_nodes: np.ndarray,
    seeds: tuple,
    targets: tuple,
    has_all_targets: np.ndarray,
    limits: np.ndarray,
    budgets: np.ndarray,
    batch_size: int,
) -> Iterator[tuple]:
    """Yield (search, node, distance, is_target) arrays for the targets and boundary nodes reached.

    ``graph`` is a CSR adjacency list (offsets, edge heads, edge lengths). ``seeds`` holds (search, node, distance)
    arrays and ``targets`` holds (search, node) arrays, both sorted by search. A search stays below its distance limit
    and stops at its farthest target if all of its targets are in this tile. A search that exhausts its node budget
    is paused, and reports the distance it reached with the sentinel node -1.
    """
    n_nodes = len(graph[0]) - 1
    stride = STRIDE_EDGES * np.median(graph[2])
    distances = np.full(min(batch_size, len(limits)) * n_nodes, np.inf)
    for start in range(0, len(limits), batch_size):
        batch = slice(start, start + batch_size)
        (target_indices,), bounds = (
            _places(targets, batch, n_nodes),
            limits[batch].copy(),
        )
        stop_targets = target_indices[has_all_targets[batch][target_indices // n_nodes]]
        updated, paused = _settle(
            graph,
            stride,
            distances,
            *_places(seeds, batch, n_nodes),
            stop_targets,
            bounds,
            budgets[batch],
        )
        for indices, is_target in (target_indices, True), (
            (np.arange(len(bounds))[:, None] * n_nodes + boundary_nodes).ravel(),
            False,
        ):
            reached = indices[
                (distances[indices] < limits[batch][indices // n_nodes])
                & (distances[indices] <= bounds[indices // n_nodes])
            ]
            yield start + reached // n_nodes, reached % n_nodes, distances[
                reached
            ], np.full(len(reached), is_target)
            distances[reached] = np.inf
        yield start + paused, np.full(len(paused), -1), bounds[paused], np.zeros(
            len(paused), bool
        )
        # Reset only the updated entries so that short searches stay cheap in a large tile.
        for indices in updated:
            distances[indices] = np.inf


def _places(entries: tuple, batch: slice, n_nodes: int) -> tuple:
    """Select the entries for a batch of searches, flattening (search, node) into an index into the distance table."""
    searches, nodes, *rest = (
        column[slice(*np.searchsorted(entries[0], [batch.start, batch.stop]))]
        for column in entries
    )
    return (searches - batch.start) * n_nodes + nodes, *rest


def _settle(
    graph: tuple,
    stride: float,
    distances: np.ndarray,
    frontier: np.ndarray,
    costs: np.ndarray,
    stop_targets: np.ndarray,
    bounds: np.ndarray,
    budgets: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Relax ``distances`` and tighten ``bounds`` in place until all distances within the bounds are final.

    Return the updated indices and the paused searches.
    """
    (indptr, heads, lengths), n_nodes = graph, len(graph[0]) - 1
    stoppable, target_offsets = np.unique(stop_targets // n_nodes, return_index=True)
    frontier, costs = _relax_distances(distances, frontier, costs)
    updated = [frontier]
    n_expanded = np.zeros(len(bounds))
    is_paused = np.zeros(len(bounds), bool)
    while len(frontier):
        searches = frontier // n_nodes
        min_costs = np.full(len(bounds), np.inf)
        is_current = costs == distances[frontier]
        np.minimum.at(min_costs, searches, np.where(is_current, costs, np.inf))
        bounds[stoppable] = np.minimum(
            bounds[stoppable],
            np.maximum.reduceat(distances[stop_targets], target_offsets),
        )
        should_pause = (n_expanded >= budgets) & (min_costs < bounds)
        bounds[should_pause], is_paused[should_pause] = min_costs[should_pause], True
        is_open = is_current & (costs < bounds[searches])
        is_near = costs <= (min_costs + stride)[searches]
        active = np.flatnonzero(is_open & is_near)
        deferred = np.flatnonzero(is_open & ~is_near)
        n_expanded += np.bincount(searches[active], minlength=len(bounds))
        offsets = searches[active] * n_nodes
        nodes = frontier[active] - offsets
        degrees = indptr[nodes + 1] - indptr[nodes]
        tails = np.repeat(np.arange(len(active)), degrees)
        edges = np.arange(len(tails)) + (indptr[nodes + 1] - degrees.cumsum())[tails]
        improved, new_costs = _relax_distances(
            distances,
            offsets[tails] + heads[edges],
            costs[active][tails] + lengths[edges],
        )
        frontier = np.concatenate([frontier[deferred], improved])
        costs = np.concatenate([costs[deferred], new_costs])
        updated.append(improved)
    return updated, np.flatnonzero(is_paused)


def _relax_distances(
    distances: np.ndarray, indices: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the candidates that improve ``distances``, and return their deduplicated indices and new distances."""
    shorter = np.flatnonzero(candidates < distances[indices])
    np.minimum.at(distances, improved := indices[shorter], candidates[shorter])
    improved.sort()
    improved = np.concatenate(
        [improved[:1], improved[1:][improved[1:] != improved[:-1]]]
    )
    return improved, distances[improved]
