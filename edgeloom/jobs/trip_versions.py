"""Publish point-in-time versions of the trip graph from the trip log, and diff two published versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, explode_endpoints
from edgeloom.operators.ordering import get_latest_records
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.sources.graph_store import publish_graph


@scoped
def publish_trip_graph(log: DataFrame, location: str) -> int:
    """Publish each trip's latest version as an edge, with stations as vertices. Trips with a null station are dropped."""
    latest_trips_df = get_latest_records(log, "trip_id", "logged_at").dropna(
        subset=["start_station", "end_station"]
    )
    edges_df = materialize(
        latest_trips_df.withColumnsRenamed(
            {"start_station": "src", "end_station": "dst"}
        )
    ).frame
    return publish_graph(
        Graph(explode_endpoints(edges_df).distinct(), edges_df), location
    )


def compare_graphs(old_graph: Graph, new_graph: Graph) -> DataFrame:
    """Diff two graphs by counting each vertex (keyed by ``src``) and edge (keyed by ``src`` and ``dst``) in both.

    ``kind`` is 'vertex' or 'edge', and ``status`` is 'added', 'removed', 'same' or 'changed'.
    """
    tagged_dfs = [
        graph.as_rows([F.col("id").alias("src")], ["src", "dst"]).withColumn(
            "is_new", F.lit(is_new)
        )
        for graph, is_new in ((old_graph, False), (new_graph, True))
    ]
    count_exprs = F.expr("count_if(NOT is_new) AS old_count"), F.expr(
        "count_if(is_new) AS new_count"
    )
    status_expr = """CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed'
        WHEN old_count = new_count THEN 'same' ELSE 'changed' END"""
    return (
        union_by_name(*tagged_dfs)
        .groupBy("kind", "src", "dst")
        .agg(*count_exprs)
        .withColumn("status", F.expr(status_expr))
    )
