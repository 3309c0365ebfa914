"""Social graph report: motifs, a subgraph, breadth-first search, degrees, distances and neighbour aggregates."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, VertexId
from edgeloom.operators.degrees import degree_ratios, degrees
from edgeloom.operators.distances import landmark_distances
from edgeloom.operators.messages import aggregate_messages
from edgeloom.operators.motifs import MUTUAL, find
from edgeloom.operators.ordering import top
from edgeloom.operators.search import breadth_first_search
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.concurrency import run_in_parallel
from edgeloom.runtime.snapshots import materialize


class SocialReport:
    """Analytics over people (``name``, ``age``) and their edges (``relationship``), sharing one materialized edge table.

    Each result is a cached property computed on first access. The breadth-first search starts from
    everyone named ``start_name`` and targets anyone younger than ``goal_age``. The subgraph and the
    ``mutual_over_30`` metric are filtered to people older than ``older_than``.
    """

    def __init__(
        self,
        graph: Graph,
        start_name: str,
        landmarks: Sequence[VertexId],
        older_than: int = 30,
        goal_age: int = 32,
    ):
        self._all_edges = graph.edges
        self._graph = graph.with_edges(materialize(graph.valid_edges()).frame)
        self._start_name = start_name
        self._landmarks = landmarks
        self._is_older = F.col("age") > older_than
        self._goal_age = goal_age

    @cached_property
    def mutual_links(self) -> DataFrame:
        """Reciprocal edges, as the struct columns ``a``, ``ab``, ``b`` and ``ba``."""
        return find(self._graph, MUTUAL)

    @cached_property
    def friend_subgraph(self) -> Graph:
        """The subgraph of friend edges between people older than ``older_than``, without isolated vertices."""
        return (
            self._graph.filter_vertices(self._is_older)
            .filter_edges("relationship = 'friend'")
            .drop_isolated()
        )

    @cached_property
    def search_paths(self) -> DataFrame:
        """The shortest paths of at most three hops, excluding friend edges."""
        is_start = F.col("name") == self._start_name
        is_goal = F.col("age") < self._goal_age
        return breadth_first_search(
            self._graph, is_start, is_goal, "relationship != 'friend'", max_hops=3
        )

    @cached_property
    def top_degree_ratios(self) -> DataFrame:
        """The ten ids with the highest ratio of in-degree to out-degree."""
        return top(degree_ratios(self._all_edges), 10, [F.desc("degree_ratio"), "id"])

    @cached_property
    def landmark_distances(self) -> DataFrame:
        """Each person with a map from landmark to hop distance."""
        return landmark_distances(self._graph, self._landmarks)

    @cached_property
    def neighbour_ages(self) -> DataFrame:
        """The sum of each person's neighbours' ages, as ``summed_ages``."""
        return aggregate_messages(
            self._graph,
            "sum(message) AS summed_ages",
            to_src="dst.age",
            to_dst="src.age",
        )

    @cached_property
    def summary(self) -> DataFrame:
        """Summary metrics for all results, unpivoted into ``metric`` and ``amount`` columns."""
        run_in_parallel(
            self._graph.spark,
            lambda: self.search_paths,
            lambda: self.landmark_distances,
        )
        metric_dfs = [
            self._graph.vertices.selectExpr("min(age) AS youngest_age"),
            self._all_edges.selectExpr(
                "count_if(relationship = 'follow') AS follow_edges"
            ),
            self._pattern_counts(),
            self.friend_subgraph.edges.selectExpr("count(*) AS subgraph_edges"),
            self.friend_subgraph.vertices.selectExpr("count(*) AS subgraph_vertices"),
            self.search_paths.selectExpr("min(hops) AS search_hops"),
            degree_ratios(self._all_edges).selectExpr("count(*) AS ratio_vertices"),
            self.landmark_distances.selectExpr(
                "nvl(sum(size(distances)), 0) AS landmark_pairs"
            ),
            self.neighbour_ages.selectExpr("sum(summed_ages) AS summed_ages"),
        ]
        return union_by_name(
            *(df.unpivot([], df.columns, "metric", "amount") for df in metric_dfs)
        )

    def _pattern_counts(self) -> DataFrame:
        """Count motif matches by multiplying edge counts; enumerating them would be quadratic at high-degree vertices."""
        edges = self._graph.edges
        pair_counts_df = edges.groupBy("src", "dst").count()
        reciprocal_df = pair_counts_df.join(
            pair_counts_df.selectExpr("dst AS src", "src AS dst", "count AS back"),
            ["src", "dst"],
        )
        mutual_counts_df = reciprocal_df.groupBy(F.col("dst").alias("id")).agg(
            F.expr("sum(count * back) AS mutual")
        )
        people_df = self._graph.vertices.select("id", self._is_older.alias("is_older"))
        vertex_stats_df = (
            degrees(edges)
            .join(mutual_counts_df, "id", "left")
            .join(people_df, "id")
            .fillna(0, ["mutual"])
        )
        return vertex_stats_df.selectExpr(
            "nvl(sum(in_degree * out_degree - mutual), 0) AS two_hop_chains",
            "nvl(sum(mutual), 0) AS mutual_links",
            "nvl(sum(IF(is_older, mutual, 0)), 0) AS mutual_over_30",
        )
