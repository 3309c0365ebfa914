"""Brute-force reference implementations of the graph operators, over lists of (src, dst, weight)."""

from collections import Counter, defaultdict
from itertools import combinations


def neighbours(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    return adjacency


def min_edge_costs(edges, directed=True, weighted=True) -> dict:
    """Return the minimum edge cost from each vertex to each neighbour, ignoring self-loops and null or negative costs."""
    edge_costs = defaultdict(dict)
    for src, dst, weight in edges:
        cost = weight if weighted else 1
        if cost is not None and cost >= 0 and src != dst:
            for start, end in [(src, dst)] if directed else [(src, dst), (dst, src)]:
                edge_costs[start][end] = min(cost, edge_costs[start].get(end, cost))
    return edge_costs


def distances(edge_costs, origin) -> dict:
    """Return the minimum (cost, hops) to every reachable vertex, using Dijkstra's algorithm."""
    settled, frontier = {}, {origin: (0, 0)}
    while frontier:
        vertex = min(frontier, key=frontier.get)
        total, hops = settled[vertex] = frontier.pop(vertex)
        for neighbour, cost in edge_costs[vertex].items():
            if neighbour not in settled:
                candidate = (total + cost, hops + 1)
                frontier[neighbour] = min(candidate, frontier.get(neighbour, candidate))
    return settled


def shortest_paths(edge_costs, origin, destination, min_distances=None) -> list[tuple]:
    """Return (distance, path) for every minimum-cost simple path."""
    min_distances = min_distances or distances(edge_costs, origin)

    def extend(path, total):
        if path[-1] == destination:
            yield total, path
            return
        for neighbour, cost in edge_costs[path[-1]].items():
            if neighbour not in path and total + cost == min_distances[neighbour][0]:
                yield from extend([*path, neighbour], total + cost)

    return list(extend([origin], 0))


def betweenness(edge_costs) -> dict:
    scores = dict.fromkeys(edge_costs, 0.0)
    min_distances = {vertex: distances(edge_costs, vertex) for vertex in scores}
    for origin, destination in combinations(scores, 2):
        paths = shortest_paths(edge_costs, origin, destination, min_distances[origin])
        for _, path in paths:
            for vertex in path[1:-1]:
                scores[vertex] += 1 / len(paths)
    return scores


def components(ids, edges, directed=False) -> dict:
    edge_costs = min_edge_costs(edges, directed, weighted=False)
    reachable = {vertex: distances(edge_costs, vertex) for vertex in ids}
    return {
        vertex: min(other for other in reachable[vertex] if vertex in reachable[other])
        for vertex in ids
    }


def spanning_forest(edges) -> list[tuple]:
    edge_costs = min_edge_costs(edges, directed=False)
    trees = {vertex: {vertex} for vertex in edge_costs}
    forest = []
    for cost, low, high in sorted(
        (cost, a, b) for a in edge_costs for b, cost in edge_costs[a].items() if a < b
    ):
        if high not in trees[low]:
            forest.append((low, high, cost))
            merged = trees[low] | trees[high]
            trees.update(dict.fromkeys(merged, merged))
    return forest


def core_numbers(ids, edges) -> dict:
    adjacency, cores, remaining, k = neighbours(edges), {}, set(ids), 0
    while remaining:
        low_degree = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree, k))
        remaining -= low_degree
        k += not low_degree
    return cores


def distribute_values(values, edges, damping=0.85) -> Counter:
    """Split each vertex's damped value evenly over its outgoing edges and return the total each vertex receives."""
    out_degrees = Counter(src for src, *_ in edges)
    received = Counter()
    for src, dst, _ in edges:
        if src in values:
            received[dst] += damping * values[src] / out_degrees[src]
    return received


def modularity(edges, community) -> float:
    internal_edge_count = sum(
        community[src] == community[dst] for src, dst, *_ in edges
    )
    degree_sums = Counter(
        community[endpoint] for src, dst, *_ in edges for endpoint in (src, dst)
    )
    return internal_edge_count / len(edges) - sum(
        (count / (2 * len(edges))) ** 2 for count in degree_sums.values()
    )
