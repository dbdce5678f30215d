"""Optimal binary labelling of a sparse graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes its total ``gains`` minus the capacity of the cut ``edges``.

    A positive gain is the capacity of an edge from the source; a negative gain is that of an edge to the sink. Flow is
    pushed along shortest augmenting paths until none remain, and the nodes still reachable from the source are
    selected. If several sets are optimal, this gives the smallest.
    """
    supply = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    while True:
        predecessors = {node: node for node, amount in enumerate(supply) if amount > 0}
        queue, sinks = list(predecessors), []
        for node in queue:
            if supply[node] < 0:
                sinks.append(node)
                continue
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in predecessors:
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        if not sinks:
            return [node in predecessors for node in range(len(gains))]

        for sink in sinks:
            path, source = [], sink
            while predecessors[source] != source:
                path.append((predecessors[source], source))
                source = predecessors[source]
            flow = min(
                supply[source], -supply[sink], *(residual[u][v] for u, v in path)
            )
            supply[source] -= flow
            supply[sink] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
