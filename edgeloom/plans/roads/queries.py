"""Road network queries. Weighted queries exclude and log roads with a null or negative score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import symmetrize_edges
from edgeloom.operators.blocks import weak_points
from edgeloom.operators.distances import nearest_source, shortest_path_tree
from edgeloom.operators.euler_tour import root_forest
from edgeloom.operators.ordering import sliding_windows
from edgeloom.operators.routes import (
    TravelMode,
    routes_by_mode,
    shortest_routes,
    summarize_routes,
)
from edgeloom.operators.spanning import minimum_spanning_forest
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import road_graph

ORIGIN, DESTINATION = "a", "z"
PATH_AS_TEXT = "array_join(path, '>') AS path"


def fewest_hop_routes(
    spark: SparkSession,
    data_dir: str,
    origin: str = ORIGIN,
    destination: str = DESTINATION,
) -> DataFrame:
    """Return all shortest paths by hop count between two junctions."""
    graph = road_graph(spark, data_dir)
    destination_name = (
        graph.vertices.where(F.col("id") == destination).agg(F.min("name")).scalar()
    )
    routes = shortest_routes(graph, origin, destination)
    return routes.selectExpr(PATH_AS_TEXT, "distance").withColumn(
        "destination_name", destination_name
    )


def cheapest_route(
    spark: SparkSession,
    data_dir: str,
    origin: str = ORIGIN,
    destination: str = DESTINATION,
) -> DataFrame:
    """Return one directed and one undirected minimum-cost route between two junctions."""
    modes = {
        "directed": TravelMode("score"),
        "undirected": TravelMode("score", directed=False),
    }
    routes = routes_by_mode(
        road_graph(spark, data_dir), origin, destination, modes, all_ties=False
    )
    return routes.selectExpr(
        "travel_mode", "distance", "size(path) - 1L AS hops", PATH_AS_TEXT
    )


def tied_shortest_routes(
    spark: SparkSession,
    data_dir: str,
    origin: str = ORIGIN,
    destination: str = DESTINATION,
) -> DataFrame:
    """Return all tied shortest routes by score (directed and undirected) and by hop count (undirected)."""
    modes = {
        "directed_score": TravelMode("score"),
        "undirected_score": TravelMode("score", directed=False),
        "undirected_hops": TravelMode(directed=False),
    }
    routes = routes_by_mode(road_graph(spark, data_dir), origin, destination, modes)
    return routes.selectExpr("travel_mode", PATH_AS_TEXT, "distance")


def shortest_paths(
    spark: SparkSession,
    data_dir: str,
    origin: str = ORIGIN,
    destination: str = DESTINATION,
) -> DataFrame:
    """Return one row with the destination's attributes, minimum total score and newline-separated tied routes."""
    graph = road_graph(spark, data_dir)
    summary = summarize_routes(
        graph, shortest_routes(graph, origin, destination, "score")
    )
    return summary.withColumn(
        "paths",
        F.array_join(F.transform("paths", lambda path: F.array_join(path, ">")), "\n"),
    )


def road_distances(
    spark: SparkSession, data_dir: str, origin: str = ORIGIN
) -> DataFrame:
    """Return the shortest-path tree from ``origin``, with the minimum cost to each reachable junction."""
    return shortest_path_tree(road_graph(spark, data_dir), origin, "score")


def nearest_depot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each junction to the depot with the lowest-cost route to it."""
    assignments = nearest_source(road_graph(spark, data_dir), "kind = 'depot'", "score")
    return assignments.selectExpr("id", "source_id AS depot_id", "distance")


def road_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum spanning forest of the road network, weighted by score."""
    return minimum_spanning_forest(
        road_graph(spark, data_dir), "score"
    ).withColumnRenamed("cost", "score")


def rooted_road_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root the minimum spanning forest and return each junction's parent, depth, root distance and subtree size."""
    graph = road_graph(spark, data_dir)
    trees = root_forest(
        graph.with_edges(
            minimum_spanning_forest(graph, "score").toDF("src", "dst", "cost")
        ),
        "cost",
    )
    return trees.selectExpr(
        "id",
        "root AS root_id",
        "parent AS parent_id",
        "depth",
        "distance",
        "size AS subtree_size",
    )


def road_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bridges and articulation points, with the number of junctions that removing each would disconnect."""
    return weak_points(road_graph(spark, data_dir)).replace(
        "vertex", "junction", ["kind"]
    )


def undirected_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every road and its reverse edge, without deduplication or filtering."""
    return road_graph(spark, data_dir).undirected().edges
