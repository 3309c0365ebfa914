"""Shortest-path distances between a small set of vertices and all others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgeloom.graph import Condition, Graph, VertexId, require_columns
from edgeloom.operators.weights import add_cost, weighted
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.snapshots import scoped

LANDMARKS_PER_ROW = 8


@scoped
def landmark_distances(graph: Graph, landmarks: Sequence[VertexId]) -> DataFrame:
    """Return the vertices with ``distances``, a map from each reachable landmark to its minimum hop count.

    A landmark is at distance 0 from itself, and the map is empty if no landmark is reachable. Several
    landmarks are packed into each state row, and therefore into each message.
    """
    landmarks = list(dict.fromkeys(landmarks))
    slots_per_row = max(1, min(len(landmarks), LANDMARKS_PER_ROW))
    hop_cols = [f"hops_{slot}" for slot in range(slots_per_row)]
    landmark_array = F.lit(landmarks).cast(
        ArrayType(graph.vertices.schema["id"].dataType)
    )
    position = F.array_position(landmark_array, F.col("id")) - 1
    seeds = graph.vertices.where(F.col("id").isin(landmarks)).select(
        "id",
        (position - position % slots_per_row).alias("offset"),
        *(
            F.when(position % slots_per_row == slot, 0).cast("long").alias(name)
            for slot, name in enumerate(hop_cols)
        ),
    )
    keys = ["offset"] if len(landmarks) > slots_per_row else []
    with Adjacency(
        graph.reverse().arcs(), load=len(landmarks) / slots_per_row
    ) as adjacency:
        reached = Relaxation(
            adjacency, {name: F.col(name) + 1 for name in hop_cols}, keys
        ).run(seeds)

    offset = F.col("offset").cast("int") if keys else F.lit(0)
    pairs = [
        F.struct(F.get(landmark_array, offset + slot), F.col(name).alias("hops"))
        for slot, name in enumerate(hop_cols)
    ]
    entries = reached.select(
        "id",
        F.filter(F.array(*pairs), lambda pair: pair["hops"].isNotNull()).alias(
            "entries"
        ),
    )
    if keys:
        entries = entries.groupBy("id").agg(
            F.flatten(F.collect_list("entries")).alias("entries")
        )
    distance_maps = entries.select(
        "id", F.map_from_entries(F.sort_array("entries")).alias("distances")
    )
    return graph.annotate(distance_maps).withColumn(
        "distances", F.coalesce("distances", F.create_map())
    )


@scoped
def shortest_path_tree(graph: Graph, origin: VertexId, weight: str) -> DataFrame:
    """Return the shortest ``distance``, ``hops`` and ``previous_id`` for each ``id`` reachable from ``origin``.

    Ties are broken by fewest hops, then by smallest predecessor. Hop counts strictly decrease along
    predecessors, so following them always leads back to the origin, even through zero-cost edges.
    """
    with Adjacency(_min_cost_arcs(graph, weight)) as adjacency:
        initial_route = F.struct(
            _zero_cost(adjacency).alias("distance"),
            F.lit(0).cast("long").alias("hops"),
            F.lit(None)
            .cast(adjacency.edges.schema["src"].dataType)
            .alias("previous_id"),
        )
        distance = add_cost(F.col("route.distance"), adjacency.edges)
        message = F.struct(
            distance.alias("distance"),
            (F.col("route.hops") + 1).alias("hops"),
            F.col("src").alias("previous_id"),
        )
        seeds = graph.vertices.where(F.col("id") == origin).select(
            "id", initial_route.alias("route")
        )
        return (
            Relaxation(adjacency, {"route": F.when(distance.isNotNull(), message)})
            .run(seeds)
            .select("id", "route.*")
        )


@scoped
def nearest_source(graph: Graph, sources: Condition, weight: str) -> DataFrame:
    """Return the vertices with the ``distance`` and ``source_id`` of the nearest vertex matching ``sources``.

    Ties are broken by smallest source id, and both columns are null for unreachable vertices. This is a
    single multi-source search, so the work does not grow with the number of sources.
    """
    with Adjacency(_min_cost_arcs(graph, weight)) as adjacency:
        initial_state = F.struct(
            _zero_cost(adjacency).alias("distance"), F.col("id").alias("source_id")
        )
        distance = add_cost(F.col("nearest.distance"), adjacency.edges)
        message = F.when(
            distance.isNotNull(), F.col("nearest").withField("distance", distance)
        )
        seeds = graph.vertices.where(sources).select(
            "id", initial_state.alias("nearest")
        )
        reached = Relaxation(adjacency, {"nearest": message}).run(seeds)
    return graph.annotate(reached.select("id", "nearest.*"))


@scoped
def first_arrivals(
    edges: DataFrame, origin: VertexId, departs: str, arrives: str
) -> DataFrame:
    """Return the earliest ``arrival_time`` at each ``id`` other than ``origin``, over time-respecting paths.

    A path may leave ``origin`` at any time, and each later edge must depart no earlier than the previous
    one arrived. Edges that have a null value or arrive before they depart are ignored.
    """
    require_columns(edges, "edges", "src", "dst", departs, arrives)
    temporal_edges = edges.select(
        "src", "dst", F.col(departs).alias("departs"), F.col(arrives).alias("arrives")
    )
    valid_edges = (
        temporal_edges.where("departs <= arrives AND src != dst")
        .where(F.col("dst") != origin)
        .distinct()
    )
    with Adjacency(valid_edges) as adjacency:
        origin_edges = adjacency.edges.where(F.col("src") == origin)
        seeds = origin_edges.groupBy(F.col("dst").alias("id")).agg(
            F.min("arrives").alias("arrival_time")
        )
        message = F.when(F.col("departs") >= F.col("arrival_time"), F.col("arrives"))
        return Relaxation(adjacency, {"arrival_time": message}).run(seeds)


def _min_cost_arcs(graph: Graph, weight: str) -> DataFrame:
    return weighted(graph, weight).arcs(F.min("cost").alias("cost"))


def _zero_cost(adjacency: Adjacency) -> Column:
    return F.lit(0).cast(adjacency.edges.schema["cost"].dataType)
