"""Message passing along edges, with aggregation per receiving vertex."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, as_column, require_columns
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.snapshots import scoped


def aggregate_messages(
    graph: Graph,
    *aggregates: Column | str,
    to_src: Column | str | None = None,
    to_dst: Column | str | None = None,
) -> DataFrame:
    """Send a message along every edge, in either or both directions, and aggregate per receiver.

    Messages are expressions over the structs ``src``, ``edge`` and ``dst``; ``aggregates`` are
    expressions over the ``message`` column. Null messages are dropped, and vertices that receive
    no messages are omitted from the result::

        aggregate_messages(graph, "sum(message) AS ages", to_src="dst.age", to_dst="src.age")
    """
    message_structs = [
        F.struct(
            F.col(f"{endpoint}.id").alias("id"), as_column(message).alias("message")
        )
        for endpoint, message in (("src", to_src), ("dst", to_dst))
        if message is not None
    ]
    if not message_structs:
        raise ValueError("Give a message for at least one direction: to_src or to_dst")
    if not aggregates:
        raise ValueError("Give at least one aggregate over the column 'message'")
    messages = (
        graph.triplets()
        .select(F.inline(F.array(*message_structs)))
        .where(F.col("message").isNotNull())
    )
    return messages.groupBy("id").agg(*map(as_column, aggregates))


def in_neighbour_sets(graph: Graph) -> DataFrame:
    """Collect the distinct in-neighbours of each ``id`` with an incoming edge into the sorted array ``neighbours``.

    Each row holds an entire neighbourhood. Edges are deduplicated first, so no extra values are
    collected. If one row per neighbour is sufficient, use ``Graph.merged_edges`` instead.
    """
    neighbours = F.sort_array(F.collect_list("src")).alias("neighbours")
    return graph.merged_edges().groupBy(F.col("dst").alias("id")).agg(neighbours)


def with_lowest_in_neighbour(graph: Graph, value: str) -> DataFrame:
    """Return the vertices with ``lowest``: the (``value``, ``id``) struct of the in-neighbour with the minimum value.

    Null values are ignored and ties are broken by the smaller id. ``lowest`` is null if there is no candidate.
    """
    require_columns(graph.vertices, "vertices", value)
    message = _value_id_struct(F.col("src")[value], F.col("src.id"))
    return graph.annotate(
        aggregate_messages(graph, "min(message) AS lowest", to_dst=message)
    )


@scoped
def propagate_min(graph: Graph, value: str, iterations: int) -> DataFrame:
    """Return the vertices with ``lowest``: the minimum (``value``, ``id``) struct within ``iterations`` hops upstream.

    The vertex itself is included. Null values are ignored and ties are broken by the smaller id.
    """
    require_columns(graph.vertices, "vertices", value)
    seeds = graph.vertices.select(
        "id", _value_id_struct(F.col(value), F.col("id")).alias("lowest")
    )
    with Adjacency(graph.arcs()) as adjacency:
        propagated, _ = Relaxation(adjacency, {"lowest": F.col("lowest")}).advance(
            seeds, iterations
        )
    return graph.annotate(propagated)


def _value_id_struct(value: Column, vertex_id: Column) -> Column:
    return F.when(
        value.isNotNull(), F.struct(value.alias("value"), vertex_id.alias("id"))
    )
