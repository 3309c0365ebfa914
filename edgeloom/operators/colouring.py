"""Greedy colouring as a vertex program. Based on Jones and Plassmann, "A parallel graph coloring heuristic", 1993."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.programs import VertexProgram, run_program

# In iteration 1, each vertex sends every neighbour a flag for whether it precedes that neighbour in priority order.
# Once coloured, it sends its colour exactly once to its lower-priority neighbours.
IS_EARLIER_TEMPLATE = "(xxhash64(edge.{0}) AS draw, edge.{0} AS id) < (xxhash64(edge.{1}) AS draw, edge.{1} AS id)"
MESSAGE_EXPR = f"IF(iteration = 1 OR {IS_EARLIER_TEMPLATE}, ({IS_EARLIER_TEMPLATE} AS is_earlier, sender.colour AS colour), NULL)"
PENDING_COUNT_EXPR = "IF(iteration = 1, nvl(earlier, 0), awaited - nvl(earlier, 0))"
IS_READY_EXPR = f"colour IS NULL AND {PENDING_COUNT_EXPR} = 0"
USED_COLOURS_EXPR = "array_union(taken, nvl(told, array()))"
FIRST_FREE_COLOUR_EXPR = f"array_min(array_except(sequence(0L, size({USED_COLOURS_EXPR})), {USED_COLOURS_EXPR}))"

GREEDY_COLOURING = VertexProgram(
    start={
        "neighbour_count": "0L",
        "colour": "bigint(NULL)",
        "awaited": "0L",
        "taken": "CAST(array() AS array<bigint>)",
        "has_news": "true",
    },
    to_dst=MESSAGE_EXPR.format("src", "dst"),
    to_src=MESSAGE_EXPR.format("dst", "src"),
    aggregates={
        "heard": "count(*)",
        "earlier": "count_if(message.is_earlier)",
        "told": "collect_set(message.colour)",
    },
    update={
        "neighbour_count": "greatest(neighbour_count, heard)",
        "colour": f"IF({IS_READY_EXPR}, {FIRST_FREE_COLOUR_EXPR}, colour)",
        "awaited": PENDING_COUNT_EXPR,
        "taken": f"IF({PENDING_COUNT_EXPR} > 0, {USED_COLOURS_EXPR}, array())",
        "has_news": IS_READY_EXPR,
    },
    halts="NOT has_news",
)


def colour_vertices(graph: Graph, max_iterations: int = 10_000) -> DataFrame:
    """Return the vertices with their ``neighbour_count`` and a zero-based ``colour`` that no neighbour shares.

    Edge direction is ignored. Vertices have a deterministic pseudo-random priority, and each takes the smallest
    available colour as soon as its higher-priority neighbours are coloured, so even long chains need few
    iterations. A high-degree vertex stores only the distinct colours of its neighbours. Raises
    :class:`NotConverged` rather than leaving a vertex uncoloured.
    """
    id_type = graph.vertices.schema["id"].dataType
    simple_graph = graph.ids_only().with_edges(
        graph.links().select(F.col("src").cast(id_type), F.col("dst").cast(id_type))
    )
    coloured = run_program(
        simple_graph, GREEDY_COLOURING, max_iterations=max_iterations
    )
    return graph.annotate(coloured.select("id", "neighbour_count", "colour"))
