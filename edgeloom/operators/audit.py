"""Data quality checks to run on a graph before analysing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join

# Contribution to each metric from one distinct (src, dst) pair, which represents `count` edge rows.
EDGE_AUDIT_METRICS = {
    "edge_rows": "count",
    "null_end_edges": "IF(src IS NULL OR dst IS NULL, count, 0)",
    "dangling_edges": "IF(src IS NULL OR dst IS NULL OR is_valid, 0, count)",
    "self_loops": "IF(is_valid AND src = dst, count, 0)",
    "parallel_edges": "IF(is_valid, count - 1, 0)",
}


def audit_graph(graph: Graph) -> DataFrame:
    """Return a single row of data quality metrics for a graph.

    Of the ``vertex_rows``, ``null_ids`` have a null id; ``repeated_ids`` counts duplicated ids. Of the
    ``edge_rows``, ``null_end_edges`` have a null endpoint and ``dangling_edges`` reference an unknown vertex.
    The remaining edges are valid: ``self_loops`` have equal endpoints, and ``parallel_edges`` duplicate the
    endpoints of another edge. ``isolated_vertices`` counts vertices with no valid edge.
    """
    id_counts = graph.vertices.groupBy("id").agg(F.count("*").alias("vertex_rows"))
    edge_counts = graph.edges.groupBy("src", "dst").count()
    for endpoint in ("src", "dst"):
        edge_counts = skew_safe_join(
            edge_counts, id_counts.toDF(endpoint, f"{endpoint}_rows"), endpoint, "left"
        )

    # Emit a row per endpoint to mark both as referenced; only the first carries the metrics, to avoid double counting.
    endpoint_metrics = edge_counts.selectExpr(
        "*",
        "src_rows IS NOT NULL AND dst_rows IS NOT NULL AS is_valid",
        "posexplode(array(src, dst)) AS (side, id)",
    ).selectExpr(
        "id",
        "is_valid",
        *(
            f"IF(side = 0, {expr}, 0) AS {name}"
            for name, expr in EDGE_AUDIT_METRICS.items()
        ),
    )

    def sum_or_zero(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    by_id = union_by_name(id_counts, endpoint_metrics).groupBy("id")
    return by_id.agg(
        F.count_if("is_valid").alias("uses"),
        sum_or_zero("vertex_rows"),
        *map(sum_or_zero, EDGE_AUDIT_METRICS),
    ).agg(
        sum_or_zero("vertex_rows"),
        F.expr("coalesce(sum(vertex_rows) FILTER (WHERE id IS NULL), 0) AS null_ids"),
        F.expr("count_if(id IS NOT NULL AND vertex_rows > 1) AS repeated_ids"),
        *map(sum_or_zero, EDGE_AUDIT_METRICS),
        F.expr(
            "count_if(id IS NOT NULL AND vertex_rows > 0 AND uses = 0) AS isolated_vertices"
        ),
    )
