"""Shortest routes between two vertices.

A bidirectional search propagates distances from both endpoints until the two frontiers establish the
shortest distance. Only then are paths enumerated, outwards from the meeting vertices and along
shortest-path edges only; see :mod:`route_listing`. Multiple travel modes share the same Spark jobs.

Ties are detected by equality. This is exact for integer and decimal weights; floating-point weights
tie only if their sums are bit-for-bit identical.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, VertexId
from edgeloom.operators.route_listing import (
    all_halves,
    deduplicate_routes,
    preferred_halves,
)
from edgeloom.operators.weights import add_cost, edge_cost, report_unusable
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped

# Maximum total number of vertex ids across the paths of one summary row.
MAX_SUMMARY_IDS = 10_000_000
# Relative tolerance for floating-point sums along one route, which vary with the vertex at which it is split.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TravelMode:
    """Edge traversal settings: the ``weight`` column (unit cost if None) and whether edges are ``directed``."""

    weight: str | None = None
    directed: bool = True


def shortest_routes(
    graph: Graph,
    origin: VertexId,
    destination: VertexId,
    weight: str | None = None,
    *,
    directed: bool = True,
    weighted: bool = True,
    all_ties: bool = True,
) -> DataFrame:
    """Return the shortest routes for one travel mode, as ``distance`` and ``path``; see :func:`routes_by_mode`.

    Every edge costs 1 if no ``weight`` column is given or ``weighted`` is false.
    """
    mode = TravelMode(weight if weighted else None, directed)
    return routes_by_mode(
        graph, origin, destination, {"only": mode}, all_ties=all_ties
    ).drop("travel_mode")


@scoped
def routes_by_mode(
    graph: Graph,
    origin: VertexId,
    destination: VertexId,
    modes: Mapping[str, TravelMode],
    *,
    all_ties: bool = True,
) -> DataFrame:
    """Return the shortest routes for each named mode: ``travel_mode``, ``distance`` and ``path``, an array of ids.

    With ``all_ties``, there is one row for every simple path of minimum distance. Otherwise there
    is one row per mode, with ties broken by fewest edges and then by smallest ids, compared
    backwards from the destination. If the origin equals the destination, the result is one path
    of distance 0. A mode has no rows if an endpoint is unknown or unreachable. Edges with a null
    or negative weight are excluded and reported for the modes that use that weight.
    """
    if not modes:
        raise ValueError("Give at least one travel mode")
    for weight in sorted({mode.weight for mode in modes.values()} - {None}):
        report_unusable(graph, weight)

    with Adjacency(_build_bidirectional_arcs(graph, list(modes.values()))) as adjacency:
        labels, frontiers = _bidirectional_search(
            adjacency, graph, origin, destination, len(modes)
        )
        steps = materialize(
            _shortest_path_steps(adjacency, labels, frontiers),
            F.count_if("is_free").alias("free"),
        )
    meeting_vertices = _filter_border_crossings(
        _find_meeting_vertices(labels, frontiers), steps.frame, origin
    )
    endpoint = F.when(F.col("to_origin"), F.lit(origin)).otherwise(F.lit(destination))
    half_paths = (all_halves if all_ties else preferred_halves)(
        meeting_vertices, steps, endpoint
    )

    routes = balanced_join(
        half_paths.frame.where("to_origin").select(
            "mode", "middle", "distance", F.col("path").alias("first")
        ),
        half_paths.frame.where("NOT to_origin").select(
            "mode", "middle", F.col("path").alias("second")
        ),
        ["mode", "middle"],
        at_most=(half_paths.rows / 2) ** 2,
    ).select(
        "mode",
        "distance",
        F.concat("first", F.slice("second", 2, F.size("second"))).alias("path"),
    )
    if not all_ties:
        routes = deduplicate_routes(routes)
    mode_name = F.lit(list(modes))[F.col("mode")]
    return routes.select(mode_name.alias("travel_mode"), "distance", "path")


def summarize_routes(graph: Graph, routes: DataFrame) -> DataFrame:
    """Aggregate ``routes`` to one row per mode: the destination's attributes, ``distance`` and sorted ``paths``.

    All tied paths are collected into one row. Raises ValueError if they are too large; keep one row per path instead.
    """
    if (routes.agg(F.sum(F.size("path"))).first()[0] or 0) > MAX_SUMMARY_IDS:
        raise ValueError(
            f"The tied routes hold more than {MAX_SUMMARY_IDS} ids, too many for one row"
        )
    group_cols = [name for name in routes.columns if name != "path"]
    grouped = routes.groupBy(F.element_at("path", -1).alias("id"), *group_cols)
    return graph.vertices.join(
        grouped.agg(F.sort_array(F.collect_list("path")).alias("paths")), "id"
    )


def _build_bidirectional_arcs(graph: Graph, modes: list[TravelMode]) -> DataFrame:
    """Return the minimum ``cost_<n>`` (src to dst) and ``back_<n>`` (dst to src) per adjacent pair and mode index."""
    forward_cols, reverse_cols, names = (
        [F.col("src"), F.col("dst")],
        [F.col("dst"), F.col("src")],
        ["src", "dst"],
    )
    for mode_index, mode in enumerate(modes):
        cost = (
            F.lit(1).cast("long")
            if mode.weight is None
            else edge_cost(graph, mode.weight)
        )
        reverse_cost = F.lit(None) if mode.directed else cost
        forward_cols += [cost, reverse_cost]
        reverse_cols += [reverse_cost, cost]
        names += [f"cost_{mode_index}", f"back_{mode_index}"]
    both_directions = F.array(
        *(
            F.struct(*(value.alias(name) for value, name in zip(cols, names)))
            for cols in (forward_cols, reverse_cols)
        )
    )
    arcs = (
        graph.filter_edges("src != dst").valid_edges().select(F.inline(both_directions))
    )
    return arcs.groupBy("src", "dst").agg(
        *(F.min(name).alias(name) for name in names[2:])
    )


@dataclass(frozen=True)
class _Fronts:
    """Search state for one mode: the best ``distance`` so far and each side's smallest unpropagated label.

    Each vertex has the labels ``ahead_<mode>``, its cost from the origin, and ``behind_<mode>``, its
    cost to the destination. Labels below the smallest unpropagated one are final.
    """

    mode: int
    distance: float
    ahead: float
    behind: float

    @staticmethod
    def metrics(mode: int) -> list[Column]:
        total_cost = F.try_add(f"best_ahead_{mode}", f"best_behind_{mode}")
        min_pending_labels = [
            F.min(f"{side}_{mode}").alias(f"{side}_{mode}")
            for side in ("ahead", "behind")
        ]
        return [F.min(total_cost).alias(f"distance_{mode}"), *min_pending_labels]

    @classmethod
    def of(cls, state: Snapshot, mode: int) -> "_Fronts":
        values = (
            state.metrics[f"{name}_{mode}"] for name in ("distance", "ahead", "behind")
        )
        return cls(mode, *(math.inf if value is None else value for value in values))

    @property
    def is_settled(self) -> bool:
        """Whether no route exists or every vertex on every shortest route has a final label."""
        if self.distance == math.inf:
            return math.inf in (self.ahead, self.behind)
        return self._is_final_around(self.border)

    @property
    def border(self) -> float:
        """The distance from the origin at which routes are split: halfway, if the frontiers allow.

        A route's meeting vertex is its first vertex at or beyond this distance.
        """
        midpoint = self.distance // 2
        return (
            midpoint
            if self._is_final_around(midpoint)
            else min(self.ahead, self.distance)
        )

    @property
    def limit(self) -> float:
        """The maximum total cost that still counts as shortest, allowing for floating-point rounding."""
        return (
            self.distance * (1 + ROUNDING_TOLERANCE)
            if isinstance(self.distance, float)
            else self.distance
        )

    def _is_final_around(self, border: float) -> bool:
        return border <= self.ahead and self.distance - border < self.behind


def _bidirectional_search(
    adjacency: Adjacency,
    graph: Graph,
    origin: VertexId,
    destination: VertexId,
    modes: int,
) -> tuple[DataFrame, list[_Fronts]]:
    """Return the distance labels of all vertices reached by either side, and the settled frontiers of each mode."""
    message_exprs, initial_labels = {}, {}
    for mode in range(modes):
        for side, cost_prefix, endpoint in (
            ("ahead", "cost", origin),
            ("behind", "back", destination),
        ):
            label_col = f"{side}_{mode}"
            cost_col = f"{cost_prefix}_{mode}"
            message_exprs[label_col] = add_cost(
                F.col(label_col), adjacency.edges, cost_col
            )
            initial_labels[label_col] = F.when(F.col("id") == endpoint, 0).cast(
                adjacency.edges.schema[cost_col].dataType
            )
    relaxation = Relaxation(adjacency, message_exprs)
    state = relaxation.settle(
        graph.vertices.where(F.col("id").isin(origin, destination)).withColumns(
            initial_labels
        ),
        *(metric for mode in range(modes) for metric in _Fronts.metrics(mode)),
        until=lambda state: all(
            _Fronts.of(state, mode).is_settled for mode in range(modes)
        ),
    )
    return relaxation.labels(state), [_Fronts.of(state, mode) for mode in range(modes)]


def _find_meeting_vertices(labels: DataFrame, frontiers: list[_Fronts]) -> DataFrame:
    """Return, per ``mode``, the vertices on a shortest route at or beyond the border."""
    candidates = []
    for frontier in frontiers:
        forward_cost = F.col(f"ahead_{frontier.mode}")
        backward_cost = F.col(f"behind_{frontier.mode}")
        distance = F.lit(frontier.distance).try_cast(
            labels.schema[f"ahead_{frontier.mode}"].dataType
        )
        is_meeting_vertex = (forward_cost >= frontier.border) & (
            F.try_add(forward_cost, backward_cost) <= frontier.limit
        )
        candidates.append(F.when(is_meeting_vertex, distance))
    per_mode = F.posexplode(F.array(*candidates)).alias("mode", "distance")
    return labels.select(per_mode, F.col("id").alias("middle")).dropna()


def _filter_border_crossings(
    meeting_vertices: DataFrame, steps: DataFrame, origin: VertexId
) -> DataFrame:
    """Keep the meeting vertices entered from before the border, and the origin. No others have a half path to it."""
    crossings = steps.where("to_origin").selectExpr("mode", "head AS middle")
    return meeting_vertices.join(
        crossings, ["mode", "middle"], "left_semi"
    ).unionByName(meeting_vertices.where(F.col("middle") == origin))


def _shortest_path_steps(
    adjacency: Adjacency, labels: DataFrame, frontiers: list[_Fronts]
) -> DataFrame:
    """Return the steps from ``head`` to ``next`` on a shortest path to an endpoint; ``is_free`` marks zero cost."""
    step_exprs = []
    for frontier in frontiers:
        forward_col = f"ahead_{frontier.mode}"
        backward_col = f"behind_{frontier.mode}"
        within_border = {
            forward_col: F.col(forward_col) < frontier.border,
            backward_col: F.col(backward_col) <= frontier.limit - frontier.border,
        }
        for label_col, cost_prefix in ((forward_col, "cost"), (backward_col, "back")):
            is_tight = (
                add_cost(
                    F.col(label_col), adjacency.edges, f"{cost_prefix}_{frontier.mode}"
                )
                == F.col("head")[label_col]
            )
            step_exprs.append(
                F.when(
                    is_tight & within_border[label_col],
                    F.col(label_col) == F.col("head")[label_col],
                )
            )
    arcs = skew_safe_join(
        adjacency.send(labels),
        labels.select(F.col("id").alias("dst"), F.struct("*").alias("head")),
        "dst",
    )
    tight_arcs = arcs.select(
        "src", "dst", F.posexplode(F.array(*step_exprs)).alias("kind", "is_free")
    ).dropna()
    side_exprs = "int(kind div 2) AS mode", "kind % 2 = 0 AS to_origin"
    return tight_arcs.selectExpr(*side_exprs, "dst AS head", "src AS next", "is_free")
