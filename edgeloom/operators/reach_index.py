"""Reachability queries for any table of vertex pairs, answered from precomputed, persisted interval labels.

The graph is condensed into its strongly connected components (the ``unit`` column). Each component keeps one
parent, and the resulting spanning forest is numbered depth-first, so every subtree is a contiguous interval. A
component's label is its own interval plus those of the subtrees it reaches through non-tree arcs. A tree needs
one interval per vertex regardless of depth, and ancestor-descendant pairs are never enumerated. Based on Agrawal,
Borgida and Jagadish, "Efficient management of transitive relationships in large data and knowledge bases", 1989.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.condensation import select_parents, find_strong_components
from edgeloom.operators.euler_tour import root_forest
from edgeloom.operators.forest import Forest
from edgeloom.operators.ordering import with_preceding_aggregates
from edgeloom.operators.pairs import Pairs
from edgeloom.operators.strong_bridges import strong_bridges
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped
from edgeloom.sources.versioned_store import StoredIndex


@dataclass(frozen=True)
class ReachabilityIndex(StoredIndex):
    """Index of ``members`` (``id``, ``unit``), ``labels`` (``unit``, ``first``, ``last``) and the graph's ``arcs``.

    A component is identified by its depth-first number, and the intervals within a label do not overlap.
    """

    KIND = "reach index"
    members: DataFrame
    labels: DataFrame
    arcs: DataFrame

    @classmethod
    @scoped
    def build(cls, graph: Graph, location: str) -> Self:
        """Build and save the index for a graph. Labels stay small as long as most components have only one parent."""
        simple_graph = Graph(graph.ids_only().vertices, materialize(graph.arcs()).frame)
        components = materialize(
            find_strong_components(simple_graph).toDF("id", "unit")
        ).frame
        condensed_arcs = (
            _with_component_ids(simple_graph.edges, components)
            .where("unit != target")
            .selectExpr("unit AS src", "target AS dst")
        )
        condensed_arcs = materialize(condensed_arcs.distinct()).frame

        parents = select_parents(condensed_arcs)
        representatives = components.where("id = unit").join(parents, "id", "left")
        trees = root_forest(
            Graph(representatives, parents.toDF("src", "dst")), is_root="parent IS NULL"
        )
        members = skew_safe_join(
            components, trees.selectExpr("id AS unit", "number"), "unit"
        ).selectExpr("id", "number AS unit")
        return cls(members, _labels(condensed_arcs, trees), simple_graph.edges).save(
            location
        )

    @scoped
    def reaches(
        self, pairs: DataFrame, origin: str = "src", destination: str = "dst"
    ) -> DataFrame:
        """Add ``reaches`` to each row of ``pairs``: whether its destination is reachable from its origin.

        A vertex reaches itself. The result is null only if an endpoint is null or not in the graph.
        """
        query_pairs = Pairs(pairs, origin, destination, self.members)
        queries = materialize(
            _with_component_ids(query_pairs.different, self.members)
        ).frame
        labels = skew_safe_join(
            self.labels, queries.select("unit").distinct(), "unit", "left_semi"
        )
        coverage = _with_interval_coverage(
            queries, labels.withColumn("times", F.lit(1))
        )
        return query_pairs.answered(
            coverage.selectExpr("src", "dst", "cover > 0 AS reaches")
        )

    @scoped
    def implied_arcs(self) -> DataFrame:
        """Return every arc with ``is_implied``: whether its ``dst`` is still reachable from its ``src`` without it.

        An arc between components is implied if another arc out of the source component leads to the target.
        An arc within a component is implied unless it is a strong bridge, whose removal splits the component.
        """
        arcs = materialize(_with_component_ids(self.arcs, self.members)).frame
        internal_arcs = arcs.where("unit = target")
        cross_arcs = arcs.where("unit != target")
        arc_counts = cross_arcs.groupBy("unit", "target").agg(
            F.count("*").alias("times")
        )
        successor_labels = balanced_join(
            arc_counts, self.labels.withColumnRenamed("unit", "target"), ["target"]
        )
        bridges = strong_bridges(internal_arcs.drop("target")).withColumn(
            "is_implied", F.lit(False)
        )
        internal_results = internal_arcs.join(
            bridges, ["src", "dst"], "left"
        ).selectExpr("src", "dst", "is_implied IS NULL")
        return (
            _with_interval_coverage(cross_arcs, successor_labels)
            .selectExpr("src", "dst", "cover > 1 AS is_implied")
            .union(internal_results)
        )


def _with_component_ids(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add the component id of ``src`` as ``unit`` and that of ``dst`` as ``target``."""
    return skew_safe_join(
        skew_safe_join(pairs, members.toDF("src", "unit"), "src"),
        members.toDF("dst", "target"),
        "dst",
    )


def _labels(arcs: DataFrame, trees: DataFrame) -> DataFrame:
    """Compute the interval labels of each component.

    The subtree intervals reached through non-tree arcs are propagated to all ancestors. Each iteration
    then doubles the number of non-tree arcs that a path may use.
    """
    subtrees = trees.selectExpr(
        "id AS dst", "parent", "number AS first", "number + size - 1 AS last"
    )
    arc_intervals = skew_safe_join(
        skew_safe_join(arcs, subtrees, "dst"),
        trees.selectExpr("id AS src", "number AS unit"),
        "src",
    )
    arc_intervals = materialize(
        arc_intervals.selectExpr("unit", "first", "last", "src = parent AS is_in_tree")
    ).frame

    tree_intervals = subtrees.selectExpr("first AS unit", "first", "last")

    def filter_outside_subtree(intervals: DataFrame) -> DataFrame:
        """Keep the intervals outside their component's own subtree. Only this small subset is iterated on."""
        with_bounds = skew_safe_join(
            intervals.toDF(*tree_intervals.columns),
            tree_intervals.selectExpr("unit", "last AS end"),
            "unit",
        )
        return with_bounds.where("first NOT BETWEEN unit AND end").drop("end")

    def merge_intervals(new_intervals: DataFrame) -> Snapshot:
        merged = _drop_nested_intervals(
            labels.frame.union(filter_outside_subtree(new_intervals))
        )
        labels.discard()
        return merged

    labels = _drop_nested_intervals(
        filter_outside_subtree(arc_intervals.where("NOT is_in_tree").drop("is_in_tree"))
    )
    if labels.rows:
        for jump in Forest(
            arc_intervals.where("is_in_tree").selectExpr(
                "first AS id", "unit AS parent"
            )
        ).jumps:
            labels = merge_intervals(
                labels.frame.join(jump.toDF("unit", "up"), "unit").select(
                    "up", "first", "last"
                )
            )
    previous_coverage = None
    while labels.rows and previous_coverage != labels.metrics["covered"]:
        previous_coverage = labels.metrics["covered"]
        transitive_labels = balanced_join(
            labels.frame.selectExpr("unit AS holder", "first AS unit"),
            labels.frame,
            ["unit"],
        )
        labels = merge_intervals(transitive_labels.select("holder", "first", "last"))
    return tree_intervals.union(labels.frame)


def _drop_nested_intervals(labels: DataFrame) -> Snapshot:
    """Materialize each component's outermost intervals. Two subtree intervals are either nested or disjoint."""
    outermost = with_preceding_aggregates(
        labels.distinct(), ["unit"], "first", last=F.max
    ).where("nvl(earlier_last < first, true)")
    coverage_metric = F.expr("sum(CAST(last - first + 1 AS decimal(28))) AS covered")
    return materialize(outermost.select("unit", "first", "last"), coverage_metric)


def _with_interval_coverage(queries: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``cover``: the sum of ``times`` over the intervals of a query's ``unit`` that contain its ``target``.

    A sweep line over interval endpoints and targets avoids joining each of a component's queries to all its intervals.
    """
    endpoints_expr = "inline(array((2 * first AS position, times AS change), (2 * last + 2 AS position, -times AS change)))"
    events = intervals.selectExpr("unit", endpoints_expr).union(
        queries.selectExpr("unit", "2 * target + 1", "0")
    )
    deltas = materialize(
        events.groupBy("unit", "position").agg(F.sum("change").alias("change"))
    ).frame
    running_totals = with_preceding_aggregates(
        deltas, ["unit"], "position", change=F.sum
    ).where("position % 2 = 1")
    coverage = running_totals.selectExpr(
        "unit", "position div 2 AS target", "nvl(earlier_change, 0) AS cover"
    )
    return queries.join(coverage, ["unit", "target"])
