"""Find shortest paths through a layered lattice using the auction algorithm (Bertsekas, 1991).

Each node has a price that never exceeds the cost of an outgoing arc plus the price at its head. An arc is tight when
the two are equal. The algorithm maintains a single path. If its last node has a tight arc, the path is *extended* along
it; otherwise the node's price is raised and the path is *contracted*. A path of tight arcs that reaches the end is a
shortest path, and the prices along it are the remaining costs.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Prices are computed backwards, this many layers at a time, because each price increase retraces its path.
LAYERS_PER_AUCTION = 12


class Arc(NamedTuple):
    """A directed edge to node ``head`` in the next layer, with a non-negative cost."""

    label: str
    cost: int
    head: int


# The outgoing arcs of each node in a layer, sorted by label. All layers have the same number of nodes.
Layer = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def compute_prices(
    layers: Sequence[Layer], final_costs: Sequence[float], origins: Iterable[int]
) -> Prices:
    """Compute prices by layer and node. An origin's price is its shortest path cost, or infinity if it has no path.

    ``final_costs`` holds the terminal cost of each node after the last layer, which may be infinite.
    """
    nodes = range(len(final_costs))
    prices = [[] for _ in layers] + [list(final_costs)]
    for end in range(len(layers), 0, -LAYERS_PER_AUCTION):
        start = max(end - LAYERS_PER_AUCTION, 0)
        for layer_idx in reversed(range(start, end)):
            min_cost = min(
                (arc.cost for arcs in layers[layer_idx] for arc in arcs),
                default=math.inf,
            )
            prices[layer_idx] = [min_cost + min(prices[layer_idx + 1]) for _ in nodes]
        for origin in nodes if start else origins:
            _run_auction(layers, prices, start, origin, end)
    return prices


def trace_shortest_path(
    layers: Sequence[Layer], prices: Prices, origin: int
) -> list[Arc]:
    """Return the shortest path from an origin with a finite price, breaking ties by label order.

    The auction also extends along the first tight arc, and prices only increase, so that arc never leads to a dead end.
    """
    path, node = [], origin
    for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
        path.append(
            next(
                arc
                for arc in layer[node]
                if layer_prices[node] == arc.cost + next_prices[arc.head]
            )
        )
        node = path[-1].head
    return path


def _run_auction(
    layers: Sequence[Layer], prices: Prices, start: int, origin: int, end: int
) -> None:
    path = [origin]
    while (layer_idx := start + len(path) - 1) < end and prices[start][
        origin
    ] < math.inf:
        node = path[-1]
        next_prices = prices[layer_idx + 1]
        best_cost = math.inf
        best_head = None
        for _, cost, head in layers[layer_idx][node]:
            if cost + next_prices[head] < best_cost:
                best_cost = cost + next_prices[head]
                best_head = head
        if prices[layer_idx][node] == best_cost:
            path.append(best_head)
        else:
            prices[layer_idx][node] = best_cost
            if layer_idx > start:
                path.pop()
