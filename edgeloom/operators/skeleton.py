"""Decompose a directed graph into trees and a much smaller graph of the paths between them.

A vertex with exactly one incoming arc is a child of that arc's source. Every other vertex is a *root*, as is one
vertex of each isolated cycle, so a tree can be entered only at its root. An arc into a root is an *exit* of its
source's tree. The *fork* of a subtree is the deepest vertex that all paths out of it pass through, so a traversal
between trees only needs roots and forks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.degrees import degrees
from edgeloom.operators.forest import Forest, break_cycles
from edgeloom.operators.ordering import top_n_per_group
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize


class Skeleton:
    """The trees of materialized, distinct ``arcs`` without self-loops, contracted in a logarithmic number of steps.

    ``trees`` holds each ``id`` with its ``out_degree``, ``parent``, ``root`` and ``depth``; the ``size`` and maximum
    depth (``deepest``) of its subtree; and, if the subtree has an exit, its ``fork`` and ``fork_depth``.
    ``arcs`` connect roots and forks, each with the ``length`` of the path it replaces.
    Set ``is_acyclic`` to skip cycle detection when the graph is known to have no cycles.
    """

    def __init__(self, arcs: DataFrame, is_acyclic: bool = False):
        candidates = arcs.groupBy(F.col("dst").alias("id")).agg(
            F.expr("IF(count(*) = 1, min(src), NULL) AS parent")
        )
        parents = materialize(
            candidates.dropna() if is_acyclic else break_cycles(candidates.dropna())
        ).frame
        exits = skew_safe_join(
            arcs, parents.selectExpr("id AS dst"), "dst", "left_anti"
        ).selectExpr("src", "dst", "1L length")
        self._forest = Forest(parents)

        vertices = materialize(
            degrees(arcs).select("id", "out_degree").join(parents, "id", "left")
        ).frame
        seeds = vertices.selectExpr(
            "id",
            "bigint(parent IS NOT NULL) AS depth",
            "IF(parent IS NULL, id, NULL) AS root",
        )
        rooted = materialize(
            self._forest.over_ancestors(seeds, depth=F.sum, root=F.max).join(
                vertices, "id"
            )
        ).frame
        vertex_stats = union_by_name(
            rooted.selectExpr("id", "1L AS size", "depth AS deepest"),
            exits.selectExpr("src AS id", "1L AS exits", "src AS first_exit"),
        )
        subtree_stats = self._forest.over_subtrees(
            vertex_stats, size=F.sum, deepest=F.max, exits=F.sum, first_exit=F.min
        )
        # Subtrees that share an exit are nested, so equal exit counts imply identical exit sets.
        subtree_stats = subtree_stats.selectExpr(
            "id",
            "size",
            "deepest",
            "IF(exits > 0, (first_exit, exits), NULL) AS ways_out",
        )
        annotated = materialize(rooted.join(subtree_stats, "id")).frame

        with_exits = annotated.where("ways_out IS NOT NULL")
        path_aggs = (
            "max_by(id, depth) fork",
            "max(depth) fork_depth",
            "min((depth, id, parent)) top",
        )
        paths = materialize(
            with_exits.groupBy("ways_out").agg(*map(F.expr, path_aggs))
        ).frame
        self.trees = union_by_name(
            skew_safe_join(with_exits, paths.drop("top"), "ways_out"),
            annotated.where("ways_out IS NULL"),
        )
        fork_arcs = paths.selectExpr(
            "nvl(top.parent, top.id)", "fork", "fork_depth - greatest(top.depth - 1, 0)"
        )
        self.arcs = materialize(exits.union(fork_arcs).where("length > 0"))

    def deepest_elsewhere(self) -> DataFrame:
        """Return, as ``elsewhere``, the maximum depth in each ``id``'s tree outside its own subtree (null for a root)."""
        children = self.trees.where("parent IS NOT NULL").select(
            "id", "parent", "depth", "deepest"
        )
        top_two = top_n_per_group(children, "parent", 2, [F.desc("deepest")]).groupBy(
            "parent"
        )
        top_two = top_two.agg(
            F.expr("max(deepest) best"),
            F.expr("max(IF(place = 2, deepest, depth - 1)) second"),
        )
        sibling_depths = skew_safe_join(children, top_two, "parent").selectExpr(
            "id", "IF(deepest = best, second, best) AS elsewhere"
        )
        return self._forest.over_ancestors(
            union_by_name(sibling_depths, self.trees.where("id = root").select("id")),
            elsewhere=F.max,
        )
