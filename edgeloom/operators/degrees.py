"""Vertex degrees and graph size. Parallel edges count separately, and a self-loop counts once in each direction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.tables import combine_summaries
from edgeloom.runtime.skew import skew_safe_join


def graph_size(graph: Graph) -> DataFrame:
    """Return a single row with ``vertex_count`` and ``edge_count``."""
    return combine_summaries(
        graph.vertices.agg(F.count("*").alias("vertex_count")),
        graph.edges.agg(F.count("*").alias("edge_count")),
    )


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``in_degree`` for every id with an incoming edge."""
    return _count_by_endpoint(edges, "dst", "in_degree")


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``out_degree`` for every id with an outgoing edge."""
    return _count_by_endpoint(edges, "src", "out_degree")


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``in_degree``, ``out_degree`` and their sum ``degree``, using one scan and one shuffle."""
    endpoints = edges.select(
        F.posexplode(F.array("src", "dst")).alias("side", "id")
    ).where(F.col("id").isNotNull())
    return endpoints.groupBy("id").agg(
        F.count_if(F.col("side") == 1).alias("in_degree"),
        F.count_if(F.col("side") == 0).alias("out_degree"),
        F.count("*").alias("degree"),
    )


def degree_ratios(edges: DataFrame) -> DataFrame:
    """Return the ratio of in-degree to out-degree for ids with both incoming and outgoing edges."""
    nonzero_degrees = degrees(edges).where("in_degree > 0 AND out_degree > 0")
    return nonzero_degrees.drop("degree").withColumn(
        "degree_ratio", F.col("in_degree") / F.col("out_degree")
    )


def with_degrees(graph: Graph) -> DataFrame:
    """Return the vertices with ``in_degree``, ``out_degree`` and ``degree``, which are 0 for isolated vertices."""
    vertex_degrees = skew_safe_join(graph.vertices, degrees(graph.edges), "id", "left")
    return vertex_degrees.fillna(0, ["in_degree", "out_degree", "degree"])


def degree_histogram(graph: Graph) -> DataFrame:
    """Return ``vertex_count`` and ``at_least_count`` per ``direction`` and ``degree``, over valid edges.

    ``at_least_count`` is the number of vertices with that degree or higher. Its window processes
    one row per distinct degree, which is at most about ``sqrt(2 * edge_count)`` rows.
    """
    degree_by_direction = F.create_map(
        F.lit("in"), "in_degree", F.lit("out"), "out_degree"
    )
    histogram = (
        with_degrees(Graph(graph.vertices.select("id"), graph.valid_edges()))
        .select(F.explode(degree_by_direction).alias("direction", "degree"))
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("vertex_count"))
    )
    descending_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn(
        "at_least_count", F.sum("vertex_count").over(descending_window)
    )


def count_edges_by_pair(edges: DataFrame, output_col: str = "edge_count") -> DataFrame:
    """Count the edges for each (``src``, ``dst``) pair, including null endpoints."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias(output_col))


def _count_by_endpoint(edges: DataFrame, endpoint: str, output_col: str) -> DataFrame:
    return (
        edges.where(F.col(endpoint).isNotNull())
        .groupBy(F.col(endpoint).alias("id"))
        .agg(F.count("*").alias(output_col))
    )
