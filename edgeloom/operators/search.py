"""Breadth-first search between two sets of vertices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from edgeloom.graph import Condition, Graph, as_column
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import balanced_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def breadth_first_search(
    graph: Graph,
    start: Condition,
    goal: Condition,
    edge_filter: Condition | None = None,
    max_hops: int = 10,
) -> DataFrame:
    """Return every path with the fewest edges from any ``start`` vertex to any ``goal`` vertex.

    The minimum length is global, not per pair. Each row has ``hops`` and the struct arrays ``vertices``
    and ``edges`` in travel order; parallel edges produce separate rows. A start vertex that is also a
    goal yields a zero-length path. The result is empty if no goal is reachable within ``max_hops``.
    """
    if max_hops < 0:
        raise ValueError("max_hops must not be negative")
    if edge_filter is not None:
        graph = graph.filter_edges(edge_filter)
    *earlier_levels, last_level = _levels(
        graph, as_column(start), as_column(goal), max_hops
    )
    levels = [*earlier_levels, last_level.where("is_goal")]
    depths = union_by_name(
        *(
            level.select("id", F.lit(depth).alias("depth"))
            for depth, level in enumerate(levels)
        )
    )
    visited_vertices = graph.vertices.select("id", F.struct("*").alias("vertex")).join(
        depths, "id"
    )

    edges = graph.edges.select(
        F.col("src").alias("id"),
        F.col("dst").alias("head"),
        F.struct("*").alias("edge"),
    )
    heads = depths.selectExpr("id AS head", "depth - 1 AS depth")
    bfs_edges = materialize(
        edges.join(visited_vertices, "id").join(heads, ["head", "depth"], "left_semi"),
        *(
            F.count_if(F.col("depth") == depth).alias(f"from_{depth}")
            for depth in range(len(earlier_levels))
        ),
    )

    # Build paths backwards from the goals so that every partial path contributes to the result.
    empty_edges = F.array().cast(ArrayType(bfs_edges.frame.schema["edge"].dataType))
    paths = visited_vertices.where(F.col("depth") == len(earlier_levels)).select(
        F.col("id").alias("head"),
        F.array("vertex").alias("vertices"),
        empty_edges.alias("edges"),
    )
    max_paths = 1
    for depth in reversed(range(len(earlier_levels))):
        max_paths *= bfs_edges.metrics[f"from_{depth}"]
        paths = balanced_join(
            paths, bfs_edges.frame.where(F.col("depth") == depth), ["head"], max_paths
        ).select(
            F.col("id").alias("head"),
            F.array_prepend("vertices", F.col("vertex")).alias("vertices"),
            F.array_prepend("edges", F.col("edge")).alias("edges"),
        )
    return paths.select(
        F.lit(len(earlier_levels)).cast("long").alias("hops"), "vertices", "edges"
    )


def _levels(
    graph: Graph, start: Column, goal: Column, max_hops: int
) -> list[DataFrame]:
    """Return the vertices first reached at each depth, up to the first level that contains a goal."""
    goal_count = F.count_if("is_goal").alias("goals")
    goal_flags = graph.vertices.select("id", goal.alias("is_goal"))
    frontier = materialize(
        graph.vertices.where(start).select("id", goal.alias("is_goal")), goal_count
    )
    levels = [frontier.frame]
    while frontier.rows and not frontier.metrics["goals"] and len(levels) <= max_hops:
        out_edges = graph.edges.join(
            frontier.frame.select(F.col("id").alias("src")), "src", "left_semi"
        )
        unvisited = (
            out_edges.select(F.col("dst").alias("id"))
            .distinct()
            .join(union_by_name(*levels), "id", "left_anti")
        )
        frontier = materialize(goal_flags.join(unvisited, "id"), goal_count)
        levels.append(frontier.frame)
    return levels
