"""Per-task partial aggregates of shortest-path metrics for a small connected component."""

import numpy as np

# Sources are processed in blocks sized so that each array has roughly this many entries.
ENTRIES_PER_BLOCK = 500_000


def compute_path_sums(
    src: np.ndarray,
    dst: np.ndarray,
    cost: np.ndarray,
    sources: np.ndarray,
    with_betweenness: bool,
    multiplicity: np.ndarray | int = 1,
    offset: np.ndarray | int = 0,
) -> dict[str, np.ndarray]:
    """Compute the contribution of ``sources`` to each vertex's shortest-path metrics.

    Vertex ids are zero-based and edges are undirected. As a path endpoint, a vertex is counted
    ``multiplicity`` times, and its ``offset`` is added to the distance when computing ``farthest``.
    """
    search = _MultiSourceSearch(src, dst, cost)
    multiplicity = np.broadcast_to(multiplicity, search.size)
    offset = np.broadcast_to(offset, search.size)
    reached = np.full(search.size, multiplicity[sources].sum())
    reached[sources] -= multiplicity[sources]
    total_distance, max_distance = np.zeros((2, search.size), cost.dtype)
    betweenness = np.zeros(search.size)

    block_size = max(1, ENTRIES_PER_BLOCK // len(cost))
    for block_start in range(0, len(sources), block_size):
        block = sources[block_start : block_start + block_size]
        source_cells = np.arange(len(block)) * search.size + block
        distance = search.distances(source_cells)
        dist_matrix = distance.reshape(-1, search.size)
        total_distance += multiplicity[block] @ dist_matrix
        max_distance = np.maximum(
            max_distance,
            np.where(dist_matrix > 0, dist_matrix + offset[block, None], 0).max(axis=0),
        )
        if with_betweenness:
            dependency = search.dependencies(
                source_cells, distance, np.tile(multiplicity, len(block))
            )
            betweenness += (
                multiplicity[block, None] * dependency.reshape(-1, search.size)
            ).sum(axis=0) / 2
    return {
        "reached": reached,
        "total_distance": total_distance,
        "farthest": max_distance,
        "betweenness": betweenness,
    }


class _MultiSourceSearch:
    """Vectorized shortest-path search from multiple sources.

    A cell is a flat index into the source-by-vertex matrix: row * size + vertex.
    """

    def __init__(self, src: np.ndarray, dst: np.ndarray, cost: np.ndarray):
        arc_src = np.concatenate([src, dst])
        order = np.argsort(arc_src)
        self._shift = (np.concatenate([dst, src]) - arc_src)[order]
        self._cost = np.tile(cost, 2)[order]
        self._degree = np.bincount(arc_src)
        self._last_arc = np.cumsum(self._degree)
        self.size = len(self._degree)

    def distances(self, source_cells: np.ndarray) -> np.ndarray:
        distance = np.full(len(source_cells) * self.size, self._cost.sum())
        distance[source_cells] = 0
        frontier = source_cells
        while len(frontier):
            origin_idx, target, cost = self._follow_arcs(frontier)
            candidate = distance[frontier][origin_idx] + cost
            is_shorter = candidate < distance[target]
            np.minimum.at(distance, target[is_shorter], candidate[is_shorter])
            frontier, _ = _sum_by_cell(target[is_shorter], candidate[is_shorter])
        return distance

    def dependencies(
        self, source_cells: np.ndarray, distance: np.ndarray, multiplicity: np.ndarray
    ) -> np.ndarray:
        """Return each cell's Brandes dependency: the weighted share of its source's shortest paths through its vertex."""
        num_paths = self._sum_walks(
            source_cells, np.ones(len(source_cells)), distance, outwards=True
        )
        num_paths[source_cells] = 1
        dependency = num_paths * self._sum_walks(
            np.arange(len(num_paths)),
            multiplicity / num_paths,
            distance,
            outwards=False,
        )
        dependency[source_cells] = 0
        return dependency

    def _sum_walks(
        self,
        cells: np.ndarray,
        values: np.ndarray,
        distance: np.ndarray,
        outwards: bool,
    ) -> np.ndarray:
        totals = np.zeros(len(distance))
        while len(cells):
            origin_idx, target, cost = self._follow_arcs(cells)
            predecessor, successor = (
                (cells[origin_idx], target) if outwards else (target, cells[origin_idx])
            )
            on_shortest_path = distance[predecessor] + cost == distance[successor]
            cells, values = _sum_by_cell(
                target[on_shortest_path], values[origin_idx[on_shortest_path]]
            )
            totals[cells] += values
        return totals

    def _follow_arcs(
        self, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the origin's index in ``cells``, the target cell and the cost for each outgoing arc of ``cells``."""
        vertices = cells % self.size
        degree = self._degree[vertices]
        origin_idx = np.repeat(np.arange(len(cells)), degree)
        arc_idx = (
            np.arange(len(origin_idx))
            + (self._last_arc[vertices] - np.cumsum(degree))[origin_idx]
        )
        return origin_idx, cells[origin_idx] + self._shift[arc_idx], self._cost[arc_idx]


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, values)
