"""Worst-case optimal join for cyclic patterns, extending matches one vertex at a time instead of one edge at a time.

The next vertex of a partial match must appear in an adjacency list of every matched neighbour. Candidates come
from the shortest of these lists and are filtered by the others, so the work is bounded by the largest possible
output for a graph of this size. Based on Ngo, Ré and Rudra, "Skew strikes back", 2013.

Two further optimizations stop hubs (high-degree vertices) from inflating intermediate results with paths that
never form a match. Each partial match picks its own next vertex, which avoids expanding through a hub, and
partial matches that look up the same lists share a single intersection.

Counting does not need to enumerate the last vertex: the number of completions of a partial match is the size of
its intersection, minus the vertices excluded by constraints. Two hubs with n common neighbours therefore cost n
rows instead of n squared. If all of a partial match's lists are short, they are joined to it as arrays and are
never exploded into rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.ordering import with_preceding_aggregates
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join, balanced_join, fits_one_tile
from edgeloom.runtime.snapshots import Snapshot, materialize, estimate_partitions

# Pattern edges as (source position, destination position, edge kind) tuples, all zero-based.
Shape = Sequence[tuple[int, int, int]]
NamedEdges = list[tuple[str, str, int]]

VERTEX_STATS_EXPRS = (
    "count_if(kind = {0} AND end = 0) AS outs_{0}",
    "count_if(kind = {0} AND end = 1) AS ins_{0}",
    "bool_or(kind = {0} AND is_loop) AS has_loop_{0}",
)

LOOKUP_STATS_EXPRS = (
    "nvl(sum(double(shortest)), 0) AS proposals",
    "nvl(sum(IF(by_arrays, 0, double(shortest))), 0) AS row_proposals",
    "nvl(max(IF(by_arrays, 0, size(lists))), 0) AS most_lists",
)

MAX_LONG = 2**63 - 1
# Used in place of a vertex number to refer to all members of a list.
WHOLE_LIST_SENTINEL = "-1L"
# Adjacency lists up to this size count as short and can be shuffled as a single array.
MAX_SHORT_LIST = 256


@dataclass(frozen=True)
class EncodedPattern:
    """A connected ``shape`` over the vertices ``v0``, ``v1``, ..., optionally required to be ``distinct``.

    A match must have none of the ``absent`` edges, and its vertex numbers must increase along the positions
    in ``ascending``, which must be unique.
    """

    shape: Shape
    distinct: bool
    absent: Shape = ()
    ascending: Sequence[int] = ()

    @property
    def names(self) -> list[str]:
        return [
            f"v{position}"
            for position in range(max(max(src, dst) for src, dst, _ in self.shape) + 1)
        ]

    @property
    def edges(self) -> NamedEdges:
        """The deduplicated edges by vertex name, excluding self-loops."""
        return list(
            dict.fromkeys(
                (f"v{src}", f"v{dst}", kind)
                for src, dst, kind in self.shape
                if src != dst
            )
        )

    @property
    def loops(self) -> Shape:
        return [(src, dst, kind) for src, dst, kind in self.shape if src == dst]

    @property
    def is_allowed(self) -> Column:
        """Whether the vertices matched so far satisfy the self-loop, distinctness and ordering constraints."""
        predicates = [f"v{src}.has_loop_{kind}" for src, _, kind in self.loops]
        predicates += [
            f"{a}.number != {b}.number"
            for a, b in combinations(self.names, 2)
            if self.distinct
        ]
        predicates += [
            f"v{a}.number < v{b}.number" for a, b in combinations(self.ascending, 2)
        ]
        return reduce(
            and_,
            (F.expr(f"({predicate}) IS NOT FALSE") for predicate in predicates),
            F.lit(True),
        )

    def room_for(self, name: str) -> Column:
        """Return the allowed numbers for the last vertex: the range [``low``, ``high``), excluding ``taken``."""
        ordered_pairs = [(f"v{a}", f"v{b}") for a, b in pairwise(self.ascending)]
        low = next((f"{a}.number + 1" for a, b in ordered_pairs if b == name), "0L")
        high = next((f"{b}.number" for a, b in ordered_pairs if a == name), MAX_LONG)

        def exclusion_expr(other: str) -> str:
            # A vertex appears in its own adjacency list only if it has a self-loop.
            loops = [
                f"{other}.has_loop_{kind}"
                for src, dst, kind in self.edges
                if {src, dst} == {name, other}
            ]
            return f"IF({' AND '.join([f'{other}.number BETWEEN {low} AND {high} - 1', *loops])}, {other}.number, NULL)"

        exclusions = ", ".join(
            exclusion_expr(other) for other in self.names if other != name
        )
        return F.expr(f"({low} AS low, {high} AS high, array({exclusions}) AS taken)")


class _Intersections(NamedTuple):
    """Adjacency list lookups and their results.

    ``asked`` holds the partial matches with the ``lists`` to intersect for their ``next`` vertex.
    ``answers`` holds one row per ``member`` of each intersection.
    """

    asked: DataFrame
    answers: DataFrame
    most_per_question: float

    def stored(self) -> "_Intersections":
        """Return a copy with ``answers`` materialized, for plans that read it more than once."""
        return self._replace(
            answers=materialize(self.answers, free_shuffles=True).frame
        )

    def extended(self, names: list[str]) -> DataFrame:
        """Extend each partial match with every candidate for its next vertex."""
        joined = balanced_join(
            self.asked, self.answers, ["lists"], self.most_per_question
        )
        return joined.selectExpr(
            *(f"IF(next = '{name}', member, {name}) AS {name}" for name in names)
        )

    def tallies(self, pattern: EncodedPattern) -> DataFrame:
        """Return signed ``count`` rows per ``v0`` that sum to the completions allowed by ordering and ``distinct``."""
        rows = _with_last_vertex_bounds(self.asked, pattern)
        members = self.answers.select("lists", "member.number")
        if not pattern.ascending:
            return _count_remaining_members(rows, members, pattern.distinct)
        range_counts = _count_members_in_range(rows, members)
        if not pattern.distinct:
            return range_counts
        excluded = rows.select("v0", "lists", F.explode("taken").alias("number")).where(
            "number IS NOT NULL"
        )
        return range_counts.union(
            excluded.join(members, ["lists", "number"], "left_semi").selectExpr(
                "v0", "-1L"
            )
        )


class AdjacencyLists:
    """An adjacency index, reusable across patterns, built from one DataFrame of distinct edges per edge kind.

    Vertices are encoded as numbers that preserve id order, and ``ids`` maps them back. Each vertex has a successor
    list and a predecessor list per kind, so a list contains only valid candidates for a pattern edge. A vertex is
    represented as a struct of its ``number`` and, for each kind k, ``outs_k``, ``ins_k`` and ``has_loop_k``.
    """

    def __init__(self, *edge_dfs: DataFrame):
        self._lists_per_vertex = 2 * len(edge_dfs)
        arcs = union_by_name(
            *(
                df.selectExpr("src", "dst", f"{kind} AS kind")
                for kind, df in enumerate(edge_dfs)
            )
        )
        arcs = materialize(arcs).frame
        endpoints = arcs.selectExpr(
            "posexplode(array(src, dst)) AS (end, id)", "src = dst AS is_loop", "kind"
        )
        stats = [
            F.expr(template.format(kind))
            for kind in range(len(edge_dfs))
            for template in VERTEX_STATS_EXPRS
        ]
        sorted_stats = endpoints.groupBy("id").agg(*stats).orderBy("id")
        vertices = materialize(
            sorted_stats.select(F.monotonically_increasing_id().alias("number"), "*")
        ).frame
        self.ids = vertices.select("number", "id")

        vertex_struct = F.struct(*vertices.drop("id").columns)
        for endpoint, name in (("src", "tail"), ("dst", "head")):
            arcs = skew_safe_join(
                arcs,
                vertices.select("id", vertex_struct).toDF(endpoint, name),
                endpoint,
            )
        self._arcs = materialize(arcs.select("kind", "tail", "head")).frame
        outs, ins = (
            ", ".join(f"{stat}_{kind}" for kind in range(len(edge_dfs)))
            for stat in ("tail.outs", "head.ins")
        )
        successors = f"({self._list('tail', 'kind')} AS list, head AS member, array({outs})[kind] AS size)"
        predecessors = f"({self._list('head', 'kind')} + 1 AS list, tail AS member, array({ins})[kind] AS size)"
        entries = self._arcs.selectExpr(f"inline(array({successors}, {predecessors}))")
        self._lists = entries.drop("size")

        short_lists = entries.where(F.col("size") <= MAX_SHORT_LIST).groupBy("list")
        self._short_lists = short_lists.agg(
            F.expr("sort_array(collect_list(member.number)) AS own")
        )

    def match(self, pattern: EncodedPattern) -> DataFrame:
        """Return every match as a row of vertex numbers."""
        return self._accepted(self._grown(pattern, len(pattern.names)), pattern)

    def count(self, pattern: EncodedPattern) -> DataFrame:
        """Return the match ``count`` per vertex number ``v0``.

        The last vertex is enumerated only if it is part of a self-loop or an absent edge.
        """
        names = pattern.names
        if len(names) <= 2:
            return self.match(pattern).groupBy("v0").count()
        constrained = sorted(
            {
                f"v{pos}"
                for src, dst, _ in (*pattern.loops, *pattern.absent)
                for pos in (src, dst)
            }
        )
        is_enumerated = F.col("next").isin(constrained)
        lookups = self._ask(
            self._grown(pattern, len(names) - 1),
            pattern,
            by_arrays=~is_enumerated & F.col("is_short"),
        )
        last_step = self._intersect(lookups).stored()
        counts = last_step._replace(
            asked=last_step.asked.where(~is_enumerated)
        ).tallies(pattern)
        counts = counts.union(self._short_tallies(lookups, pattern))
        if constrained:
            enumerated = last_step._replace(
                asked=last_step.asked.where(is_enumerated)
            ).extended(names)
            counts = counts.union(
                self._accepted(enumerated, pattern).selectExpr("v0", "1L")
            )
        return counts.groupBy("v0").agg(F.sum("count").alias("count"))

    def _grown(self, pattern: EncodedPattern, size: int) -> DataFrame:
        """Build partial matches of ``size`` vertices, with a struct per matched vertex and null for the rest."""
        names, edges = pattern.names, pattern.edges
        seed_cols = dict(zip(edges[0], ("tail", "head"))) if edges else {"v0": "tail"}
        arcs = (
            self._of_kind(edges[0][2])
            if edges
            else self._of_kind(pattern.shape[0][2]).where("tail = head")
        )
        for src, dst, kind in edges[1:]:
            if {src, dst} == seed_cols.keys():
                arcs = arcs.join(
                    self._of_kind(kind).toDF(seed_cols[src], seed_cols[dst]),
                    ["tail", "head"],
                    "left_semi",
                )
        rows = arcs.selectExpr(
            *(
                f"{seed_cols.get(name, 'IF(false, tail, NULL)')} AS {name}"
                for name in names
            )
        )
        for _ in range(2, size):
            step = self._intersect(self._ask(rows, pattern, by_arrays=F.lit(False)))
            # Only a tiled join reads the intersections more than once and needs them materialized.
            rows = (
                step if fits_one_tile(step.most_per_question) else step.stored()
            ).extended(names)
        return rows

    def _accepted(self, rows: DataFrame, pattern: EncodedPattern) -> DataFrame:
        """Return the vertex numbers of the complete matches that satisfy all constraints."""
        rows = rows.where(pattern.is_allowed).selectExpr(
            *(f"{name}.number AS {name}" for name in pattern.names)
        )
        for src, dst, kind in pattern.absent:
            forbidden_arcs = self._of_kind(kind).selectExpr(
                "tail.number AS tail", "head.number AS head"
            )
            rows = rows.join(
                forbidden_arcs, F.expr(f"v{src} = tail AND v{dst} = head"), "left_anti"
            )
        return rows

    def _of_kind(self, kind: int) -> DataFrame:
        return self._arcs.where(F.col("kind") == kind).drop("kind")

    def _list(self, vertex: str, kind: int | str) -> str:
        """Return the SQL for the id of a vertex's successor list of this kind. Add 1 for its predecessor list."""
        return f"{self._lists_per_vertex} * {vertex}.number + 2 * {kind}"

    def _ask(
        self, rows: DataFrame, pattern: EncodedPattern, by_arrays: Column
    ) -> Snapshot:
        """Choose the next vertex for each row: the unmatched vertex with the shortest adjacency list.

        Rows flagged ``by_arrays`` are materialized separately, so scans of the other rows skip them.
        """
        best_lookup = F.least(
            *(self._question(name, pattern.edges) for name in pattern.names)
        )
        lookups = (
            rows.where(pattern.is_allowed)
            .select("*", F.inline(F.array(best_lookup)))
            .where("shortest > 0")
        )
        lookups = lookups.withColumn("by_arrays", by_arrays).drop("is_short")
        return materialize(
            lookups,
            *map(F.expr, LOOKUP_STATS_EXPRS),
            free_shuffles=True,
            split_by="by_arrays",
        )

    def _short_tallies(self, asked: Snapshot, pattern: EncodedPattern) -> DataFrame:
        """Return ``v0`` and the ``count`` of completions for partial matches that look up only short lists."""
        num_partitions = estimate_partitions(
            asked.frame.sparkSession, asked.metrics["proposals"]
        )
        rows = _with_last_vertex_bounds(asked.frame.where("by_arrays"), pattern)
        rows = rows.withColumn("members", F.lit(None).cast("array<long>"))
        arrays = self._short_lists.repartition(num_partitions, "list").hint("merge")
        for i in range(
            _max_lists_per_vertex(pattern.edges, pattern.names, len(pattern.names) - 1)
        ):
            rows = rows.withColumn(
                "list", F.expr(f"nvl(get(lists, {i}), lists[0])")
            ).repartition(num_partitions, "list")
            rows = rows.join(arrays, "list").withColumn(
                "members", F.expr("nvl(array_intersect(members, own), own)")
            )
            rows = rows.drop("own")
        members = (
            "filter(members, number -> number >= low AND number < high)"
            if pattern.ascending
            else "members"
        )
        members = f"array_except({members}, taken)" if pattern.distinct else members
        return rows.selectExpr("v0", f"bigint(size({members})) AS count")

    def _intersect(self, asked: Snapshot) -> _Intersections:
        """Intersect the adjacency lists of rows not flagged ``by_arrays``, producing one row per member."""
        rows = asked.frame.where("NOT by_arrays")
        lookups, max_per_list, max_per_lookup = _plan_lookups(
            rows, asked.metrics["row_proposals"]
        )
        members = balanced_join(
            lookups.selectExpr("lists", "lists[0] AS list"),
            self._lists,
            ["list"],
            max_per_list,
        )
        entries = self._lists.selectExpr("list", "member.number")
        for i in range(1, asked.metrics["most_lists"]):
            join_keys = {
                "list": F.expr(f"nvl(get(lists, {i}), list)"),
                "number": F.col("member.number"),
            }
            members = members.withColumns(join_keys).join(
                entries, list(join_keys), "left_semi"
            )
        return _Intersections(
            rows.drop("shortest", "by_arrays"),
            members.select("lists", "member"),
            max_per_lookup,
        )

    def _question(self, name: str, edges: NamedEdges) -> Column:
        """Build the lookup struct for a vertex: the ``lists`` it must appear in, shortest first.

        The result is null if the vertex is already matched or has no matched neighbour.
        """
        out_lists = [
            (f"{src}.outs_{kind}", self._list(src, kind))
            for src, dst, kind in edges
            if dst == name
        ]
        in_lists = [
            (f"{dst}.ins_{kind}", f"{self._list(dst, kind)} + 1")
            for src, dst, kind in edges
            if src == name
        ]
        lists = ", ".join(
            f"({size} AS size, {list_id} AS list)"
            for size, list_id in out_lists + in_lists
        )
        sorted_lists = F.expr(
            f"sort_array(filter(array({lists}), own -> own.list IS NOT NULL))"
        )
        sizes = [size for size, _ in out_lists + in_lists]
        min_size = F.least(F.lit(None), *sizes)
        is_short = F.greatest(F.lit(0), *sizes) <= MAX_SHORT_LIST
        lookup = {
            "shortest": min_size,
            "next": F.lit(name),
            "lists": sorted_lists["list"],
            "is_short": is_short,
        }
        is_eligible = F.col(name).isNull() & min_size.isNotNull()
        return F.when(
            is_eligible,
            F.struct(*(value.alias(field) for field, value in lookup.items())),
        )


def _plan_lookups(asked: DataFrame, total: float) -> tuple[DataFrame, float, float]:
    """Return the distinct ``lists`` lookups and upper bounds on the join output per list and per lookup.

    Each row carries the size of its shortest list, so neither the lists nor the intersections need to be counted.
    """
    if fits_one_tile(total):
        return asked.select("lists").distinct(), total, total
    lookups = asked.groupBy("lists", "shortest").agg(
        F.expr("sum(double(shortest)) AS per_question")
    )
    snapshot = materialize(
        lookups, F.max("per_question").alias("most"), free_shuffles=True
    )
    per_list = snapshot.frame.groupBy(F.col("lists")[0]).agg(
        F.expr("sum(double(shortest)) AS proposals")
    )
    return (
        snapshot.frame,
        per_list.agg(F.max("proposals")).first()[0],
        snapshot.metrics["most"],
    )


def _with_last_vertex_bounds(asked: DataFrame, pattern: EncodedPattern) -> DataFrame:
    """Project each partial match to its ``v0`` number, its ``lists`` and the bounds on its last vertex."""
    bounds = F.coalesce(
        *(
            F.when(F.col("next") == name, pattern.room_for(name))
            for name in pattern.names
        )
    )
    return asked.select(
        F.expr("v0.number AS v0"), "lists", bounds.alias("room")
    ).select("v0", "lists", "room.*")


def _count_remaining_members(
    rows: DataFrame, members: DataFrame, distinct: bool
) -> DataFrame:
    """Return each row's ``v0`` with its intersection size as ``count`` and, if ``distinct``, -1 per ``taken`` member.

    A single join looks up both, so ``rows`` is read only once.
    """
    sizes = members.groupBy("lists").count()
    if not distinct:
        return skew_safe_join(rows, sizes, "lists").select("v0", "count")
    probes = rows.selectExpr(
        "v0", "lists", f"explode(array_append(taken, {WHOLE_LIST_SENTINEL})) AS number"
    )
    deltas = members.selectExpr("*", "-1L AS count").union(
        sizes.selectExpr("lists", WHOLE_LIST_SENTINEL, "count")
    )
    return (
        probes.where("number IS NOT NULL")
        .join(deltas, ["lists", "number"])
        .select("v0", "count")
    )


def _count_members_in_range(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Return each row's ``v0`` with a positive ``count`` of members below ``high`` and a negative one below ``low``.

    The bounds are sorted together with the members, so a single running count ranks all of them.
    """
    bounds = rows.selectExpr(
        "v0",
        "lists",
        "inline(array((high AS number, 1 AS sign), (low AS number, -1 AS sign)))",
    )
    bounds = bounds.where("number > 0").withColumn("mark", F.struct("lists", "number"))
    points = members.selectExpr("*", "1L AS members").union(
        bounds.selectExpr("lists", "number", "0L")
    )
    points = points.groupBy("lists", "number").agg(F.sum("members").alias("members"))
    ranks = with_preceding_aggregates(points, ["lists"], "number", members=F.sum).where(
        "earlier_members > 0"
    )
    ranked = skew_safe_join(
        bounds,
        ranks.select(F.struct("lists", "number").alias("mark"), "earlier_members"),
        "mark",
    )
    return ranked.selectExpr("v0", "sign * earlier_members AS count")


def _max_lists_per_vertex(edges: NamedEdges, names: list[str], num_matched: int) -> int:
    """Return the maximum number of edges between any one vertex and ``num_matched`` others."""
    pairs = [{src, dst} for src, dst, _ in edges]
    return max(
        sum(sorted(pairs.count({name, other}) for other in names)[-num_matched:])
        for name in names
    )
