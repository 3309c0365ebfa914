"""Weakly and strongly connected components. Each component is labeled with its minimum vertex id."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from edgeloom.graph import Graph, VertexId, symmetrize_edges
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import NotConverged, Snapshot, materialize, scoped
from edgeloom.sources.batch_table import BatchTable

STEPS_PER_CONTRACTION = 6


def connected_components(
    graph: Graph, progress_dir: str | None = None, max_iterations: int = 1000
) -> DataFrame:
    """Return the vertices with their weakly connected ``component``. An isolated vertex is its own component.

    If ``progress_dir`` is set, each phase is checkpointed there, and a later run on the same links resumes
    after the last saved phase. Raises :class:`NotConverged` rather than returning unconverged labels.
    """
    return _label_vertices(
        graph, component_members(graph.links(), progress_dir, max_iterations)
    )


@scoped
def component_members(
    links: DataFrame, progress_dir: str | None = None, max_iterations: int = 1000
) -> DataFrame:
    """Return ``id`` and ``component`` for every endpoint in ``links``, which should be deduplicated.

    Each phase propagates the minimum mark (a provisional label) for a few steps, then contracts vertices
    with the same mark. The first phase uses ids as marks and collapses most of a well-connected graph. Later
    phases use random marks, which shortens any chain severalfold, so the number of phases is logarithmic.
    """
    arcs = materialize(
        symmetrize_edges(links.select("src", "dst")),
        F.expr("bit_xor(xxhash64(src, dst)) AS fingerprint"),
    )
    checkpoints = None
    if progress_dir:
        checkpoints = BatchTable(
            links.sparkSession,
            f"{progress_dir}/components_{arcs.rows}_{arcs.metrics['fingerprint']}",
        )

    levels = []
    for phase in count():
        if checkpoints and checkpoints.has_batch(phase):
            marks = checkpoints.read(through=phase)
            converged = False
        else:
            marks, converged = _spread_marks(arcs, phase, max_iterations)
        if checkpoints:
            checkpoints.replace(marks, phase)
        levels.append(marks)
        previous_arcs = arcs
        arcs = None if converged else materialize(_contract_arcs(arcs.frame, marks))
        previous_arcs.discard()
        if converged or not arcs.rows:
            return _resolve_marks(levels)


def compute_label_updates(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Return the rows of ``labels`` (``id``, ``component``) changed by ``new_edges``, with their new labels.

    Only the contracted graph of existing components and new edges is searched; the old edges are not needed.
    """
    component_edges = _contract_arcs(
        new_edges.select("src", "dst").distinct(), labels.select("id", "component")
    )
    merges = (
        component_members(component_edges)
        .where("id != component")
        .toDF("component", "merged")
    )
    return skew_safe_join(labels, merges, "component").selectExpr(
        "id", "merged AS component"
    )


@scoped
def strongly_connected_components(
    graph: Graph, max_iterations: int = 10_000
) -> DataFrame:
    """Return the vertices with their strongly connected ``component`` (a set of mutually reachable vertices).

    Each pass finds every vertex's minimum ancestor and minimum descendant under a pseudo-random
    ordering. If the two match, that vertex's component is resolved. An edge whose endpoints differ
    in either value cannot lie on a cycle and is dropped, so chains of components are split in a
    logarithmic number of passes. ``max_iterations`` limits both the passes and the steps per pass;
    reaching it raises :class:`NotConverged`.
    """
    bidirectional_expr = "inline(array((src, dst, true AS forward), (dst AS src, src AS dst, false AS forward)))"
    arcs = materialize(
        _trim_sources_and_sinks(graph.arcs().selectExpr(bidirectional_expr))
    )
    resolved = []
    for seed in count():
        marks = _min_reachable_marks(arcs, seed, max_iterations)
        resolved.append(
            marks.where("ancestor = descendant").selectExpr(
                "id", f"({seed} AS seed, ancestor) AS mark"
            )
        )
        previous_arcs = arcs
        arcs = materialize(
            _trim_sources_and_sinks(_filter_unresolved_arcs(arcs.frame, marks))
        )
        previous_arcs.discard()
        if not arcs.rows:
            return _label_vertices(
                graph, materialize(_label_by_min_id(union_by_name(*resolved))).frame
            )
        if len(resolved) >= max_iterations:
            raise NotConverged(max_iterations)


def _spread_marks(
    arcs: Snapshot, phase: int, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Return the minimum ``mark`` within a few hops of each ``id``, and whether propagation has converged."""
    steps = min(STEPS_PER_CONTRACTION, max_iterations - STEPS_PER_CONTRACTION * phase)
    if steps <= 0:
        raise NotConverged(max_iterations)
    with Adjacency(arcs) as adjacency:
        seeds = adjacency.senders.withColumn(
            "mark", _random_priority(adjacency.senders, phase) if phase else F.col("id")
        )
        marks, converged = Relaxation(adjacency, {"mark": F.col("mark")}).advance(
            seeds, steps
        )
    return marks.select("id", _mark_to_key(marks, "mark")), converged


def _random_priority(
    ids: DataFrame, seed: int, min_vertex: VertexId | None = None
) -> Column:
    """Return a unique pseudo-random priority for each ``id``. If given, ``min_vertex`` gets the minimum value."""
    is_integral = isinstance(ids.schema["id"].dataType, IntegralType)

    def hash_vertex(vertex: Column) -> Column:
        return F.xxhash64(F.lit(seed), vertex.cast("long") if is_integral else vertex)

    priority = hash_vertex(F.col("id"))
    if min_vertex is not None:
        priority = priority.bitwiseXOR(hash_vertex(F.lit(min_vertex))).bitwiseXOR(
            -(2**63)
        )
    # Hashes of a single 64-bit integer never collide. String hashes can, so the id breaks ties.
    return priority if is_integral else F.struct(priority.alias("draw"), "id")


def _mark_to_key(marks: DataFrame, name: str) -> Column:
    """Reduce a mark to a scalar key, for use once its sort order no longer matters."""
    return F.col(
        f"{name}.id" if marks.schema[name].dataType.typeName() == "struct" else name
    ).alias(name)


def _contract_arcs(arcs: DataFrame, marks: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        arcs = skew_safe_join(arcs, marks.toDF(endpoint, f"{endpoint}_mark"), endpoint)
    return (
        arcs.selectExpr("src_mark AS src", "dst_mark AS dst")
        .where("src != dst")
        .distinct()
    )


def _resolve_marks(levels: list[DataFrame]) -> DataFrame:
    """Resolve component labels. First-level marks are ids, including each component's minimum; later levels group them."""
    first_level, *later_levels = levels
    if not later_levels:
        return first_level.toDF("id", "component")
    # Marks are unique only within a level, so each final mark is paired with the last level that assigned it.
    final_marks = later_levels[0].selectExpr(
        "id", "(0 AS level, mark AS value) AS mark"
    )
    for level, marks in enumerate(later_levels[1:]):
        next_marks = marks.selectExpr(
            f"({level} AS level, id AS value) AS mark",
            f"({level + 1} AS level, mark AS value) AS next",
        )
        final_marks = final_marks.join(next_marks, "mark", "left").selectExpr(
            "id", "coalesce(next, mark) AS mark"
        )
    mark_to_component = materialize(_label_by_min_id(final_marks)).frame.toDF(
        "mark", "component"
    )
    return first_level.join(mark_to_component, "mark", "left").selectExpr(
        "id", "coalesce(component, mark) AS component"
    )


def _label_by_min_id(marks: DataFrame) -> DataFrame:
    return skew_safe_join(
        marks, marks.groupBy("mark").agg(F.min("id").alias("component")), "mark"
    ).select("id", "component")


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop the forward and reverse arcs of vertices with no incoming or no outgoing edges."""
    direction_flags = arcs.groupBy(F.col("src").alias("id")).agg(
        F.expr("min(forward) != max(forward) AS has_both")
    )
    return Graph(direction_flags.where("has_both"), arcs).valid_edges()


def _min_reachable_marks(arcs: Snapshot, seed: int, max_iterations: int) -> DataFrame:
    """Return the minimum ``ancestor`` and ``descendant`` marks for each ``id``, including the vertex itself."""
    messages = {
        "ancestor": F.expr("IF(forward, ancestor, NULL)"),
        "descendant": F.expr("IF(forward, NULL, descendant)"),
    }
    # The first pass pivots on the highest-degree vertex, whose marks cover a giant component in the fewest steps.
    pivot = (
        None
        if seed
        else arcs.frame.groupBy("src").count().orderBy(F.desc("count"), "src").first()
    )
    with Adjacency(arcs) as adjacency:
        mark = _random_priority(adjacency.senders, seed, pivot.src if pivot else None)
        seeds = adjacency.senders.withColumns(dict.fromkeys(messages, mark))
        marks = Relaxation(adjacency, messages).run(seeds, max_iterations)
    return materialize(
        marks.select("id", *(_mark_to_key(marks, name) for name in messages))
    ).frame


def _filter_unresolved_arcs(arcs: DataFrame, marks: DataFrame) -> DataFrame:
    """Return the arcs whose endpoints have no component yet and match on both marks."""
    unresolved = marks.where("ancestor != descendant").select(
        "id", F.struct("ancestor", "descendant")
    )
    marked_arcs = arcs.join(unresolved.toDF("src", "src_marks"), "src").join(
        unresolved.toDF("dst", "dst_marks"), "dst"
    )
    return marked_arcs.where("src_marks = dst_marks").select(*arcs.columns)


def _label_vertices(graph: Graph, members: DataFrame) -> DataFrame:
    return graph.annotate(members).withColumn(
        "component", F.coalesce("component", "id")
    )
