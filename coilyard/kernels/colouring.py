"""Exact k-colouring of a single graph."""

from collections import Counter
from itertools import count

_BUDGET_EXCEEDED = object()


def find_exact_colouring(
    adjacency: dict[str, set[str]], n_colours: int
) -> dict[str, int] | None:
    """Assign colours 1 to ``n_colours`` so that adjacent nodes differ, or return None if that is infeasible.

    Nodes with degree below ``n_colours`` can always be coloured last, so they are pruned first. The remaining k-core
    is solved by backtracking search, with restarts that prioritise the nodes involved in earlier conflicts.
    """
    core = {node: set(neighbours) for node, neighbours in sorted(adjacency.items())}
    pruned = []
    while low_degree_nodes := [
        node for node, neighbours in core.items() if len(neighbours) < n_colours
    ]:
        pruned += low_degree_nodes
        for node in low_degree_nodes:
            for neighbour in core.pop(node):
                core[neighbour].discard(node)
    conflict_weights = Counter(
        {node: len(neighbours) for node, neighbours in core.items()}
    )
    for attempt in count():
        colours = _search(core, n_colours, conflict_weights, budget=20 * 1.5**attempt)
        if colours is not _BUDGET_EXCEEDED:
            break
    for node in reversed(pruned if colours is not None else []):
        colours[node] = min(
            set(range(1, n_colours + 1))
            - {colours.get(neighbour) for neighbour in adjacency[node]}
        )
    return colours


def _search(
    core: dict[str, set[str]], n_colours: int, conflict_weights: Counter, budget: float
):
    colours = {}
    neighbour_colours = {node: Counter() for node in core}
    stack = []
    while len(colours) < len(core):
        uncoloured = (node for node in core if node not in colours)
        node = min(
            uncoloured,
            key=lambda node: (n_colours - len(neighbour_colours[node]))
            / conflict_weights[node],
        )
        # Symmetry breaking: unused colours are interchangeable, so only try the first one.
        max_colour = min(max(colours.values(), default=0) + 1, n_colours)
        candidates = [
            colour
            for colour in range(max_colour, 0, -1)
            if colour not in neighbour_colours[node]
        ]
        if not candidates:
            conflict_weights.update([node, node, *(core[node] & colours.keys())])
            budget -= 1
        while not candidates:
            if not stack:
                return None
            node, candidates = stack.pop()
            removed_colour = Counter([colours.pop(node)])
            for neighbour in core[node]:
                neighbour_colours[neighbour] -= removed_colour
        if budget < 0:
            return _BUDGET_EXCEEDED
        colours[node] = candidates.pop()
        stack.append((node, candidates))
        for neighbour in core[node]:
            neighbour_colours[neighbour][colours[node]] += 1
    return colours
