"""Graph condensation: group mutually reachable vertices in few iterations, regardless of graph depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.components import strongly_connected_components
from edgeloom.operators.degrees import degrees
from edgeloom.operators.forest import Forest, break_cycles
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import NotConverged, materialize

# A graph is treated as deep if its labels do not converge within this many steps.
SHALLOW_STEPS = 18


def find_strong_components(graph: Graph) -> DataFrame:
    """Return the strongly connected components, adding shortcut edges if the graph is deep.

    Shortcuts along a spanning forest preserve the components while reducing the depth of any chain.
    """
    try:
        return strongly_connected_components(graph, SHALLOW_STEPS)
    except NotConverged:
        shortcuts = Forest(break_cycles(select_parents(graph.edges))).jumps
        edges = graph.edges
        for jump in shortcuts:
            edges = edges.union(jump.select("up", "id"))
        return strongly_connected_components(graph.with_edges(edges))


def select_parents(arcs: DataFrame) -> DataFrame:
    """Select one ``parent`` for each ``id`` with incoming arcs.

    The predecessor with the highest in-degree is chosen, since all of its own predecessors inherit its label.
    """
    candidates = skew_safe_join(
        arcs, degrees(arcs).selectExpr("id AS src", "in_degree"), "src"
    )
    return materialize(
        candidates.groupBy(F.col("dst").alias("id")).agg(
            F.expr("max((in_degree, src)).src parent")
        )
    ).frame
