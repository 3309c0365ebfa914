"""Strong bridges: arcs whose removal splits a strongly connected component.

These are the arcs that lie on every path from a chosen root to some vertex, or on every path back. Based on Italiano,
Laura and Santaroni, "Finding strong bridges and strong articulation points in linear time", 2012.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.degrees import degrees
from edgeloom.operators.euler_tour import root_forest
from edgeloom.operators.forest import find_roots
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped


@scoped
def strong_bridges(arcs: DataFrame) -> DataFrame:
    """Return ``src`` and ``dst`` of each arc that is the only path between its endpoints.

    ``arcs`` must be the distinct arcs within strongly connected components, with the component id in ``unit``.
    Chains of vertices with in-degree and out-degree 1 are contracted first, so long cycles need few iterations.
    The remaining graph takes one iteration per BFS level, and at most one row per vertex and level.
    """
    chain_vertices = materialize(
        degrees(arcs).where("degree = 2").selectExpr("id AS src")
    ).frame
    chain_arcs, branch_arcs = (
        skew_safe_join(arcs, chain_vertices, "src", how)
        for how in ("left_semi", "left_anti")
    )
    # Exclude components that are a single cycle, since their chain has no end.
    open_chain_arcs = skew_safe_join(
        chain_arcs, branch_arcs.select("unit").distinct(), "unit", "left_semi"
    )
    chain_ends = find_roots(
        materialize(open_chain_arcs.selectExpr("src AS id", "dst AS parent")).frame
    ).frame
    contracted = branch_arcs.join(
        chain_ends.selectExpr("id AS dst", "parent AS end"), "dst", "left"
    )
    chain_bridges = chain_arcs.select("src", "dst").union(
        contracted.where("end IS NOT NULL").select("src", "dst")
    )

    # Traverse the graph and its reverse together, as one graph with twice the vertices.
    both_directions = """inline(array(
        ((true AS forward, src AS id) AS src, (true AS forward, end AS id) AS dst),
        ((false AS forward, end AS id) AS src, (false AS forward, src AS id) AS dst)))"""
    contracted = contracted.withColumn("end", F.coalesce("end", "dst")).where(
        "src != end"
    )
    flow_graph = materialize(
        contracted.selectExpr("unit", "(src, dst) AS arc", both_directions)
    )
    return (
        chain_bridges.union(
            _find_dominating_arcs(flow_graph).select("arc.*")
        ).distinct()
        if flow_graph.rows
        else chain_bridges
    )


def _find_dominating_arcs(flow_graph: Snapshot) -> DataFrame:
    """Return each ``arc`` that lies on every path from its component's root to its destination.

    Only BFS tree arcs can qualify. A tree arc can be bypassed if and only if a backward search from its
    destination, using the other arcs, leaves the destination's subtree.
    """
    roots = flow_graph.frame.groupBy("unit", "src.forward").agg(
        F.expr("min(src) AS id"), F.expr("min(arc) AS arc")
    )
    seeds = roots.selectExpr(
        "id", "(0L AS depth, id AS parent, IF(false, arc, NULL) AS arc) AS way"
    )
    bfs_message = F.expr(
        "IF(way IS NULL, NULL, (way.depth + 1 AS depth, src AS parent, arc))"
    )
    with Adjacency(flow_graph) as adjacency:
        tree = materialize(
            Relaxation(adjacency, {"way": bfs_message}).run(seeds).select("id", "way.*")
        ).frame
    rooted = root_forest(
        Graph(tree, tree.selectExpr("parent AS src", "id AS dst")), is_root="depth = 0"
    )
    tree = tree.join(rooted, "id").selectExpr(
        "id", "arc AS way_in", "number AS first", "number + size - 1 AS last"
    )

    numbered_arcs = skew_safe_join(
        flow_graph.frame, tree.withColumnRenamed("id", "dst"), "dst"
    )
    numbered_arcs = materialize(
        skew_safe_join(numbered_arcs, rooted.selectExpr("id AS src", "number"), "src")
    ).frame
    seeds = (
        numbered_arcs.where("arc != way_in")
        .selectExpr("first", "last", "number AS id", "1 AS seen")
        .distinct()
    )
    with Adjacency(
        numbered_arcs.selectExpr("first AS src", "number AS dst")
    ) as reverse_adjacency:
        subtree_messages = {
            "seen": F.expr("IF(src > first AND src <= last, seen, NULL)")
        }
        reached = Relaxation(
            reverse_adjacency, subtree_messages, keys=["first", "last"]
        ).run(seeds)
    bypassed = reached.where("id NOT BETWEEN first AND last").select("first").distinct()
    return (
        numbered_arcs.where("arc = way_in")
        .join(bypassed, "first", "left_anti")
        .select("arc")
    )
