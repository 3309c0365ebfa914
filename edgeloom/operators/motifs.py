"""Join-based graph pattern matching (motif finding)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Condition, Graph
from edgeloom.operators.generic_join import AdjacencyLists, EncodedPattern, Shape
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.concurrency import run_in_parallel
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import materialize, scoped


class Hop(NamedTuple):
    """One edge of a pattern, given as the names of its source vertex, the edge and its destination vertex."""

    src: str
    edge: str
    dst: str


Pattern = Sequence[tuple[str, str, str]]

TWO_HOP = (Hop("a", "ab", "b"), Hop("b", "bc", "c"))
MUTUAL = (Hop("a", "ab", "b"), Hop("b", "ba", "a"))
TRIANGLE = (Hop("a", "ab", "b"), Hop("b", "bc", "c"), Hop("c", "ca", "a"))


def parse_pattern(*edges: str) -> list[Hop]:
    """Parse two-letter edge names into a pattern, where 'ab' is an edge from vertex 'a' to vertex 'b'."""
    return [Hop(src, src + dst, dst) for src, dst in edges]


@dataclass(frozen=True)
class Motif:
    """A connected pattern with constraints that are applied before or during matching.

    ``where`` maps vertex or edge names to predicates on their own columns; null is treated as false. ``without``
    lists edges between the pattern's vertices that must not exist, and these can have predicates too. Ids must
    increase along the vertex names in ``ascending``, which breaks symmetry so a symmetric match is returned once.
    """

    pattern: Pattern
    where: Mapping[str, Condition] = field(default_factory=dict)
    without: Pattern = ()
    ascending: Sequence[str] = ()

    def __post_init__(self):
        vertices = set(self.vertices)
        edges = [hop.edge for hop in self.hops + self.absent]
        if len(set(edges)) < len(edges) or vertices.intersection(edges):
            raise ValueError("Every edge of a pattern needs a name of its own")
        if len(set(self.ascending)) < len(self.ascending):
            raise ValueError("Ids cannot rise along a vertex name that comes twice")
        referenced = {
            *self.ascending,
            *_vertex_names(self.absent),
            *(self.where.keys() - edges),
        }
        if unknown := referenced - vertices:
            raise ValueError(
                f"The pattern has no vertex {', '.join(map(repr, sorted(unknown)))}"
            )

    @property
    def hops(self) -> list[Hop]:
        """The required edges in join order, so that each shares a vertex with an earlier one."""
        return _sort_hops_for_join([Hop(*hop) for hop in self.pattern])

    @property
    def absent(self) -> list[Hop]:
        return [Hop(*hop) for hop in self.without]

    @property
    def vertices(self) -> list[str]:
        return _vertex_names(self.hops)


class _EdgeKinds:
    """The distinct edge sets that motifs need. Hops with the same src, edge and dst conditions share a kind."""

    def __init__(self, *motifs: Motif):
        hop_conditions = (
            self._conditions(motif, hop)
            for motif in motifs
            for hop in motif.hops + motif.absent
        )
        self._kinds = {
            self._key(conditions): conditions for conditions in hop_conditions
        }

    def of(self, motif: Motif, hop: Hop) -> int:
        return list(self._kinds).index(self._key(self._conditions(motif, hop)))

    def edges(self, graph: Graph, merged: bool) -> list[DataFrame]:
        """Return the valid edges of each kind, reduced to distinct (``src``, ``dst``) pairs if ``merged``."""
        edge_dfs = []
        for src_condition, edge_condition, dst_condition in self._kinds.values():
            filtered = graph.edges.where(edge_condition)
            edges = filtered = (
                filtered.select("src", "dst").distinct() if merged else filtered
            )
            for key, condition in (("src", src_condition), ("dst", dst_condition)):
                edges = skew_safe_join(
                    edges,
                    graph.vertices.where(condition).select(F.col("id").alias(key)),
                    key,
                    "left_semi",
                )
            edge_dfs.append(edges.select(*filtered.columns))
        return edge_dfs

    @staticmethod
    def _conditions(motif: Motif, hop: Hop) -> list[Condition]:
        return [motif.where.get(name, "true") for name in hop]

    @staticmethod
    def _key(conditions: list[Condition]) -> tuple:
        # Column objects cannot be compared by value, so use object identity.
        return tuple(
            condition if isinstance(condition, str) else id(condition)
            for condition in conditions
        )


@scoped
def find(graph: Graph, pattern: Pattern | Motif, distinct: bool = False) -> DataFrame:
    """Find all matches of a connected pattern, with one struct column per vertex and edge name.

    A repeated vertex name refers to the same vertex. Unless ``distinct`` is set, different names may also bind
    the same vertex or edge. Parallel edges multiply the matches. The constraints of a :class:`Motif` are pushed
    down to avoid work on excluded rows; for a predicate involving several names, filter the result::

        find(graph, Motif([("a", "ab", "b"), ("b", "bc", "c")], where={"b": "age > 30"})).where("a.age < c.age")

    Cyclic patterns are matched one vertex at a time (see :mod:`generic_join`), so open paths through a hub
    are never enumerated. Qualifying edges are materialized with all their columns, so select the ones you
    need first. Vertex attributes are joined last, and that join is skipped if ``id`` is the only vertex column.
    """
    motif = _as_motif(pattern)
    hops = motif.hops
    names = motif.vertices
    kinds = _EdgeKinds(motif)
    edge_dfs = [materialize(edges).frame for edges in kinds.edges(graph, merged=False)]

    def select_hop(hop: Hop) -> DataFrame:
        edges = edge_dfs[kinds.of(motif, hop)]
        endpoints = {hop.src: "src", hop.dst: "dst"}
        return (edges.where("src = dst") if hop.src == hop.dst else edges).select(
            F.struct("*").alias(hop.edge),
            *(
                F.col(key).alias(_id_column_name(name))
                for name, key in endpoints.items()
            ),
        )

    def apply_constraints(
        matches: DataFrame, bound_before: set[str], bound_after: set[str]
    ) -> DataFrame:
        """Apply the constraints whose vertices have just become fully bound."""
        for lower, upper in pairwise(motif.ascending):
            if {lower, upper} <= bound_after and not {lower, upper} <= bound_before:
                matches = matches.where(
                    F.col(_id_column_name(lower)) < F.col(_id_column_name(upper))
                )
        for hop in motif.absent:
            if (
                endpoints := {hop.src, hop.dst}
            ) <= bound_after and not endpoints <= bound_before:
                matches = matches.join(
                    select_hop(hop),
                    sorted(map(_id_column_name, endpoints)),
                    "left_anti",
                )
        return matches

    matches, bound = None, set()
    if len(
        {frozenset((hop.src, hop.dst)) for hop in hops if hop.src != hop.dst}
    ) >= len(names):
        adjacency = AdjacencyLists(
            *(edges.select("src", "dst").distinct() for edges in edge_dfs)
        )
        matches, bound = adjacency.match(_encode_motif(motif, kinds, distinct)), set(
            names
        )
        for number_col, name in zip(matches.columns, names):
            matches = matches.join(
                adjacency.ids.toDF(number_col, _id_column_name(name)), number_col
            ).drop(number_col)
    for hop in hops:
        endpoints = {hop.src, hop.dst}
        if matches is not None and len(hops) > 2:
            # A balanced join reads its inputs several times, so recomputation would compound with each hop.
            matches = materialize(matches).frame
        matches = (
            select_hop(hop)
            if matches is None
            else balanced_join(
                matches,
                select_hop(hop),
                sorted(map(_id_column_name, endpoints & bound)),
            )
        )
        matches, bound = (
            apply_constraints(matches, bound, bound | endpoints),
            bound | endpoints,
        )
    if distinct:
        matches = matches.where(
            F.size(F.array_distinct(F.array(*map(_id_column_name, names))))
            == len(names)
        )
    for name in names:
        if graph.vertices.columns == ["id"]:
            matches = matches.withColumn(
                name, F.struct(F.col(_id_column_name(name)).alias("id"))
            )
        else:
            vertex_structs = graph.vertices.select(
                F.col("id").alias(_id_column_name(name)), F.struct("*").alias(name)
            )
            matches = matches.join(vertex_structs, _id_column_name(name))
    return matches.select(*dict.fromkeys(name for hop in motif.pattern for name in hop))


@scoped
def count_matches(
    graph: Graph, patterns: Mapping[str, Pattern | Motif], distinct: bool = True
) -> DataFrame:
    """Return the ``match_count`` per named ``pattern`` and ``id`` of the pattern's first vertex, or 0 if none match.

    A match here is an assignment of vertices, so parallel edges count once. Counts are exact, but candidates for
    the last vertex are counted without being enumerated, so the cost can be far below the number of matches.
    The last vertex is enumerated only if it is part of a self-loop or an absent edge in the pattern.
    """
    motifs = {name: _as_motif(pattern) for name, pattern in patterns.items()}
    if not motifs:
        raise ValueError("Give at least one pattern")
    kinds = _EdgeKinds(*motifs.values())
    adjacency = AdjacencyLists(*kinds.edges(graph, merged=True))

    def count_motif(name: str) -> DataFrame:
        counts = adjacency.count(
            _encode_motif(motifs[name], kinds, distinct)
        ).withColumnRenamed("v0", "number")
        counts_by_id = graph.ids_only().annotate(counts.join(adjacency.ids, "number"))
        return counts_by_id.select(
            F.lit(name).alias("pattern"), "id", F.expr("nvl(count, 0) AS match_count")
        )

    return union_by_name(
        *run_in_parallel(graph.spark, *(partial(count_motif, name) for name in motifs))
    )


def _as_motif(pattern: Pattern | Motif) -> Motif:
    return pattern if isinstance(pattern, Motif) else Motif(pattern)


def _encode_motif(motif: Motif, kinds: _EdgeKinds, distinct: bool) -> EncodedPattern:
    index_of = motif.vertices.index

    def encode_hops(hops: list[Hop]) -> Shape:
        return [
            (index_of(hop.src), index_of(hop.dst), kinds.of(motif, hop)) for hop in hops
        ]

    return EncodedPattern(
        encode_hops(motif.hops),
        distinct,
        encode_hops(motif.absent),
        [*map(index_of, motif.ascending)],
    )


def _vertex_names(hops: list[Hop]) -> list[str]:
    return list(dict.fromkeys(name for hop in hops for name in (hop.src, hop.dst)))


def _id_column_name(vertex: str) -> str:
    return f"_{vertex}_id"


def _sort_hops_for_join(hops: list[Hop]) -> list[Hop]:
    """Order the hops so that each shares a vertex with an earlier one."""
    if not hops:
        raise ValueError("A pattern needs at least one edge")
    ordered, remaining = hops[:1], hops[1:]
    while remaining:
        bound = set(_vertex_names(ordered))
        next_hop = max(
            remaining, key=lambda hop: (hop.src in bound) + (hop.dst in bound)
        )
        if not bound & {next_hop.src, next_hop.dst}:
            raise ValueError("The edges of a pattern must be connected")
        remaining.remove(next_hop)
        ordered.append(next_hop)
    return ordered
