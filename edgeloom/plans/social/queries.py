"""Social graph queries. Edges with a null or unknown endpoint count towards degrees but are otherwise ignored."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.jobs.component_table import ComponentTable
from edgeloom.jobs.social_report import SocialReport
from edgeloom.operators import distances, triangles
from edgeloom.operators.colouring import colour_vertices
from edgeloom.operators.communities import propagate_labels
from edgeloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from edgeloom.operators.degrees import (
    degree_histogram,
    degree_ratios,
    degrees,
    with_degrees,
)
from edgeloom.operators.messages import aggregate_messages
from edgeloom.operators.motifs import (
    MUTUAL,
    TWO_HOP,
    Motif,
    count_matches,
    find,
    parse_pattern,
)
from edgeloom.operators.ordering import with_row_number
from edgeloom.operators.sampled_betweenness import estimate_betweenness
from edgeloom.operators.search import breadth_first_search
from edgeloom.operators.sketches import neighbourhood_sizes
from edgeloom.operators.suggestions import suggest_neighbours
from edgeloom.operators.tables import publish_view
from edgeloom.runtime.skew import repeat_rows, with_group_size
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import SCHEMAS, read_table, social_graph
from edgeloom.sources.graph_store import load_graph, save_graph

SEARCH_NAME = "Ysolvene"
IS_FRIEND = "relationship = 'friend'"
IS_FOLLOW = "relationship = 'follow'"
LAST_WEEK_START = datetime(2024, 3, 25)


def social_graph_report(
    spark: SparkSession, data_dir: str, start_name: str = SEARCH_NAME
) -> DataFrame:
    """Return summary metrics for the social graph, one metric per row."""
    graph = social_graph(spark, data_dir)
    return SocialReport(graph, start_name, _landmarks(graph)).summary


def graph_save_load(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Round-trip the graph through Parquet and return its rows."""
    location = location or scratch_path(spark, "graph")
    save_graph(social_graph(spark, data_dir), location)
    return load_graph(spark, location).as_rows()


def eye_color_sql_view(
    spark: SparkSession, data_dir: str, pattern: str = "b%"
) -> DataFrame:
    """Register the ``typed_people`` view and query it for people whose eye colour matches a LIKE pattern."""
    publish_view(
        read_table(spark, data_dir, "people"), "typed_people", SCHEMAS["people"]
    )
    return spark.sql(
        "SELECT name, eye_color FROM typed_people WHERE eye_color LIKE :pattern",
        {"pattern": pattern},
    )


def youngest_over_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youngest person older than 30, breaking ties by smallest id."""
    people = read_table(spark, data_dir, "people").select("id", "name", "age")
    return people.where("age > 30").orderBy("age", "id").limit(1)


def social_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and total degree of each edge endpoint, with null in place of zero."""
    degrees_df = degrees(read_table(spark, data_dir, "relationships"))
    return degrees_df.withColumns(
        {column: F.nullifzero(column) for column in ("in_degree", "out_degree")}
    )


def degree_ratio_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all ids by the ratio of in-degree to out-degree, descending."""
    return with_row_number(
        degree_ratios(read_table(spark, data_dir, "relationships")),
        [F.desc("degree_ratio"), "id"],
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree distributions, which show the graph's skew."""
    return degree_histogram(social_graph(spark, data_dir)).withColumnRenamed(
        "vertex_count", "people_count"
    )


def over_30_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph induced by people older than 30."""
    return _graph_to_rows(social_graph(spark, data_dir).filter_vertices("age > 30"))


def friend_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendship subgraph of people older than 30, excluding isolated vertices."""
    return _graph_to_rows(
        social_graph(spark, data_dir)
        .filter_vertices("age > 30")
        .filter_edges(IS_FRIEND)
        .drop_isolated()
    )


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the name and age of both endpoints."""
    triplets = social_graph(spark, data_dir).triplets()
    return triplets.selectExpr(
        "src.id AS src",
        "src.name AS src_name",
        "src.age AS src_age",
        "edge.relationship",
        "dst.id AS dst",
        "dst.name AS dst_name",
        "dst.age AS dst_age",
    )


def neighbour_age_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the ages of each person's neighbours over all incoming and outgoing edges."""
    agg_exprs = ("sum(message) AS summed_ages", "count(*) AS message_count")
    return aggregate_messages(
        social_graph(spark, data_dir), *agg_exprs, to_src="dst.age", to_dst="src.age"
    )


def two_hop_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two-hop paths whose start and end vertices differ."""
    paths = find(_projected_social_graph(spark, data_dir), TWO_HOP).where(
        "a.id != c.id"
    )
    return paths.selectExpr(
        "a.id AS a_id", "b.id AS b_id", "c.id AS c_id", *_relationship_exprs("ab", "bc")
    )


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges that are reciprocated by someone older than 30."""
    pairs = find(_projected_social_graph(spark, data_dir, "age"), MUTUAL).where(
        "b.age > 30"
    )
    person_exprs = ("a.id AS a_id", "a.age AS a_age", "b.id AS b_id", "b.age AS b_age")
    return pairs.selectExpr(*person_exprs, *_relationship_exprs("ab", "ba"))


def social_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every directed 3-cycle, once per starting vertex."""
    graph = social_graph(spark, data_dir)
    distinct_edges = graph.with_edges(
        graph.edges.groupBy("src", "dst", "relationship").count()
    ).valid_edges()
    cycles = triangles.directed_triangles(distinct_edges)
    return repeat_rows(cycles, F.expr("ab.count * bc.count * ca.count")).selectExpr(
        "ab.src AS a_id",
        "bc.src AS b_id",
        "ca.src AS c_id",
        *_relationship_exprs("ab", "bc", "ca"),
    )


def friends_shared_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reciprocal friends (smaller id first) and each person over 30 they both follow who links to neither."""
    conditions = {
        "ab": IS_FRIEND,
        "ba": IS_FRIEND,
        "ac": IS_FOLLOW,
        "bc": IS_FOLLOW,
        "c": "age > 30",
    }
    motif = Motif(
        parse_pattern("ab", "ba", "ac", "bc"),
        conditions,
        parse_pattern("ca", "cb"),
        ["a", "b"],
    )
    graph = _projected_social_graph(spark, data_dir, "age")
    matches = find(graph.with_edges(graph.edges.distinct()), motif, distinct=True)
    return matches.selectExpr(
        "a.id AS a_id", "b.id AS b_id", "c.id AS followed_id", "c.age AS followed_age"
    )


def lockstep_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count butterfly motifs (two accounts following the same two people) per person to detect coordinated accounts.

    Each other follower counts once for every pair of followed people that the two accounts have in common.
    """
    butterfly = Motif(parse_pattern("ac", "ad", "bc", "bd"), ascending=["c", "d"])
    match_counts = count_matches(
        social_graph(spark, data_dir).filter_edges(IS_FOLLOW), {"butterfly": butterfly}
    )
    return match_counts.selectExpr("id", "match_count AS lockstep_count")


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's triangle count and local clustering coefficient."""
    coefficients = triangles.clustering_coefficients(social_graph(spark, data_dir))
    return coefficients.select("id", "neighbour_count", "triangle_count", "coefficient")


def friend_suggestions(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return each person's top friends of friends, ranked by the number of friends in common."""
    suggestions = suggest_neighbours(
        social_graph(spark, data_dir).filter_edges(IS_FRIEND), count
    )
    return suggestions.withColumnRenamed("shared", "shared_friends")


def filtered_search_paths(
    spark: SparkSession, data_dir: str, start_name: str = SEARCH_NAME
) -> DataFrame:
    """Find the shortest paths from ``start_name`` to anyone under 32, using at most three non-friend edges."""
    graph = social_graph(spark, data_dir)
    paths = breadth_first_search(
        graph, F.col("name") == start_name, "age < 32", f"NOT ({IS_FRIEND})", max_hops=3
    )
    return paths.selectExpr(
        "vertices[0].id AS from_id",
        "element_at(vertices, -1).id AS to_id",
        "hops",
        "array_join(CAST(vertices.id AS ARRAY<STRING>), '>') AS path",
        "array_join(edges.relationship, '>') AS labels",
    )


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hop count from each person to each of two landmarks, or nulls if neither is reachable."""
    graph = social_graph(spark, data_dir)
    distances_df = distances.landmark_distances(graph, _landmarks(graph))
    return distances_df.select(
        "id", F.explode_outer("distances").alias("landmark", "hops")
    )


def social_components(
    spark: SparkSession, data_dir: str, progress_dir: str | None = None
) -> DataFrame:
    """Return each person's weakly connected component and its size."""
    labels = connected_components(social_graph(spark, data_dir), progress_dir)
    return with_group_size(
        labels.select("id", "component"), "component", "component_size"
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's strongly connected component and its size."""
    labels = strongly_connected_components(social_graph(spark, data_dir))
    return with_group_size(
        labels.select("id", "component"), "component", "component_size"
    )


def incremental_components(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Return component labels before and after incrementally updating a stored table with the last week's edges."""
    graph = social_graph(spark, data_dir)
    is_new = F.coalesce(
        F.col("created_at") >= LAST_WEEK_START.isoformat(), F.lit(False)
    )
    table = ComponentTable(spark, table_dir or scratch_path(spark, "components"))
    table.build(graph.filter_edges(~is_new))
    table.update(graph.edges.where(is_new), batch=1)
    return (
        table.labels(through=0)
        .withColumnRenamed("component", "old_component")
        .join(table.labels(), "id")
    )


def social_colouring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour the graph so that no two neighbours share a colour, using a vertex program run to convergence."""
    return colour_vertices(social_graph(spark, data_dir)).select(
        "id", "neighbour_count", "colour"
    )


def component_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, edge count, age statistics and highest-degree member of each friendship component."""
    friend_graph = social_graph(spark, data_dir).filter_edges(IS_FRIEND)
    members = with_degrees(
        Graph(connected_components(friend_graph), friend_graph.links())
    )
    return members.groupBy("component").agg(
        F.count("*").alias("members"),
        F.expr("sum(degree) div 2 AS friendships"),
        F.min("age").alias("youngest_age"),
        F.avg("age").alias("mean_age"),
        F.min_by("id", F.struct(-F.col("degree"), "id")).alias("hub_id"),
    )


def label_communities(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Detect friend communities by label propagation and return each person's community and its size."""
    labels = propagate_labels(
        social_graph(spark, data_dir).filter_edges(IS_FRIEND), iterations
    )
    return with_group_size(
        labels.select("id", "community"), "community", "community_size"
    )


def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people within three hops of each person."""
    return neighbourhood_sizes(social_graph(spark, data_dir), hops=3).select(
        "id", "reach"
    )


def approx_social_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each person's betweenness centrality."""
    return estimate_betweenness(social_graph(spark, data_dir)).select(
        "id", "betweenness"
    )


def _first_four_ids(graph: Graph) -> list[int]:
    return [row.id for row in graph.vertices.select("id").orderBy("id").take(4)]


def _landmarks(graph: Graph) -> list[int]:
    """Return the smallest and fourth-smallest vertex ids, omitting any that do not exist."""
    return _first_four_ids(graph)[::3]


def _graph_to_rows(graph: Graph) -> DataFrame:
    return graph.as_rows(["id", "name", "age"], ["src", "dst", "relationship"])


def _relationship_exprs(*edge_aliases: str) -> list[str]:
    return [f"{alias}.relationship AS {alias}_relationship" for alias in edge_aliases]


def _projected_social_graph(
    spark: SparkSession, data_dir: str, *vertex_cols: str
) -> Graph:
    """Load the social graph, keeping only ids, ``vertex_cols`` and each edge's relationship type."""
    graph = social_graph(spark, data_dir)
    return Graph(
        graph.vertices.select("id", *vertex_cols),
        graph.edges.select("src", "dst", "relationship"),
    )
