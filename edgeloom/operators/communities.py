"""Community detection by label propagation and modularity optimization. Both ignore edge direction."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped

# A Louvain level stops once a sweep improves modularity by less than this fraction of the level's total gain.
MIN_IMPROVEMENT_RATIO = 0.1


@scoped
def propagate_labels(graph: Graph, iterations: int = 5) -> DataFrame:
    """Return the vertices with a ``community`` assigned by synchronous label propagation.

    Every vertex starts with its own id as its label and adopts its neighbours' most frequent label in each
    iteration. Ties go to the smallest label, and a vertex's own label is not counted.
    """
    most_frequent_label = F.min_by(
        "community", F.struct(-F.col("count"), "community")
    ).alias("community")
    with Adjacency(symmetrize_edges(graph.links())) as adjacency:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                adjacency.send(labels)
                .groupBy(F.col("dst").alias("id"), "community")
                .count()
            )
            return label_counts.groupBy("id").agg(most_frequent_label)

        labels = adjacency.run(
            graph.vertices.selectExpr("id", "id AS community"),
            update_labels,
            iterations=iterations,
        ).frame
    return _label_vertices(graph, labels)


@scoped
def maximize_modularity(
    graph: Graph, resolution: float = 1.0, min_gain: float = 1e-3
) -> DataFrame:
    """Return the vertices with a ``community``, labelled by its smallest id, found by modularity optimization.

    Every edge has weight 1, so parallel edges add up. This is the Louvain method (Blondel et al.,
    2008) with synchronous moves: vertices move to the neighbouring community with the highest gain,
    communities become the vertices of the next level, and the search stops at the first level that
    gains less than ``min_gain``. A higher ``resolution`` gives smaller communities. The result is deterministic.
    """
    if resolution <= 0 or min_gain <= 0:
        raise ValueError("resolution and min_gain must be positive")
    level = materialize(
        _build_symmetric_weighted_edges(graph), F.sum("weight").alias("total")
    )
    total_weight = level.metrics["total"]
    members = graph.vertices.selectExpr("id", "id AS community")
    gain = math.inf if total_weight else 0
    while gain >= min_gain:
        assignment, gain = _move_vertices(
            level.frame, total_weight, resolution, min_gain
        )
        members = members.join(
            assignment.toDF("community", "merged"), "community"
        ).selectExpr("id", "merged AS community")
        if gain >= min_gain:
            previous = level
            level = materialize(_aggregate_community_edges(level.frame, assignment))
            previous.discard()
    level.discard()

    members = materialize(members).frame
    with_min_id = skew_safe_join(
        members,
        members.groupBy("community").agg(F.min("id").alias("smallest")),
        "community",
    )
    return _label_vertices(graph, with_min_id.selectExpr("id", "smallest AS community"))


def modularity(
    graph: Graph, communities: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Return a single row of quality metrics for an assignment (``id``, ``community``) of all vertices.

    ``inside_share`` is the fraction of intra-community edges, ``modularity`` is its excess over the fraction
    expected by chance, and ``community_count`` is the number of communities with at least one edge.
    """
    community_edges = _aggregate_community_edges(
        _build_symmetric_weighted_edges(graph), communities.select("id", "community")
    )
    totals = community_edges.groupBy("src").agg(
        F.expr("sum(IF(src = dst, weight, 0)) AS inside"),
        F.expr("double(sum(weight)) AS strength"),
    )
    inside_share = F.sum("inside") / F.sum("strength")
    expected_share = F.sum(F.col("strength") ** 2) / F.sum("strength") ** 2
    return totals.agg(
        F.count("*").alias("community_count"),
        inside_share.alias("inside_share"),
        (inside_share - resolution * expected_share).alias("modularity"),
    )


def _build_symmetric_weighted_edges(graph: Graph) -> DataFrame:
    return graph.undirected().merged_edges(F.count("*").alias("weight"))


def _aggregate_community_edges(edges: DataFrame, communities: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = skew_safe_join(
            edges, communities.toDF(endpoint, f"{endpoint}_community"), endpoint
        )
    pairs = edges.groupBy(
        F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
    )
    return pairs.agg(F.sum("weight").alias("weight"))


def _move_vertices(
    edges: DataFrame, total_weight: int, resolution: float, min_gain: float
) -> tuple[DataFrame, float]:
    """Run one level's local moving phase, returning the best assignment and its modularity gain over singletons."""
    singletons = edges.groupBy(F.col("src").alias("id")).agg(
        F.sum("weight").alias("strength")
    )
    best = state = _propose_moves(
        edges, singletons.withColumn("community", F.col("id")), total_weight, resolution
    )
    sweeps = [state]
    initial_quality = state.metrics["quality"]
    while state.metrics["applicants"]:
        state = _propose_moves(
            edges, _apply_moves(state.frame, seed=len(sweeps)), total_weight, resolution
        )
        sweeps.append(state)
        gain = state.metrics["quality"] - best.metrics["quality"]
        if gain > 0:
            best = state
        if gain < max(
            min_gain,
            MIN_IMPROVEMENT_RATIO * (best.metrics["quality"] - initial_quality),
        ):
            break
    for sweep in sweeps:
        if sweep is not best:
            sweep.discard()
    return (
        best.frame.select("id", "community"),
        best.metrics["quality"] - initial_quality,
    )


def _propose_moves(
    edges: DataFrame, state: DataFrame, total_weight: int, resolution: float
) -> Snapshot:
    """Score the current assignment and propose a ``target`` community for each vertex that should move.

    ``room`` is how much the target's volume can grow before the move stops improving modularity. A singleton
    only proposes moving to a larger community, which prevents two singletons from swapping. The ``quality``
    metric is the modularity up to a per-level constant.
    """
    candidate_edges = skew_safe_join(
        edges.where("src != dst"),
        state.selectExpr("id AS dst", "community AS candidate"),
        "dst",
    )
    candidates = (
        candidate_edges.selectExpr("src AS id", "candidate", "weight")
        .union(state.selectExpr("id", "community", "0L"))
        .groupBy("id", "candidate")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = state.groupBy(F.col("community").alias("candidate")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = skew_safe_join(
        skew_safe_join(candidates, state, "id"), volumes, "candidate"
    )

    is_current = F.col("candidate") == F.col("community")
    volume_without_self = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    score = F.col("weight") - resolution * F.col("strength") * (
        volume_without_self / total_weight
    )
    tie_breaker = F.struct("volume", F.xxhash64("candidate").alias("draw"))
    scored_candidate = F.struct(
        score.alias("fit"), tie_breaker.alias("standing"), "candidate"
    )
    best_candidates = candidates.groupBy("id", "strength", "community").agg(
        F.max(F.when(is_current, scored_candidate)).alias("own"),
        F.max(scored_candidate).alias("best"),
    )
    should_move = F.expr(
        "best.fit > own.fit AND (own.standing.volume > strength OR best.standing > own.standing)"
    )
    headroom = (
        (F.col("best.fit") - F.col("own.fit"))
        * total_weight
        / (resolution * F.col("strength"))
    )
    target = F.when(should_move, F.col("best.candidate"))
    return materialize(
        best_candidates.select(
            *state.columns, "own.fit", target.alias("target"), headroom.alias("room")
        ),
        F.round(F.sum("fit") / total_weight, 10).alias("quality"),
        F.count("target").alias("applicants"),
    )


def _apply_moves(proposals: DataFrame, seed: int) -> DataFrame:
    """Apply a pseudo-random subset of the proposed moves.

    Moves that each improve modularity can make a community too large when applied together. Each is therefore
    accepted with probability ``room`` divided by the total strength of the other vertices proposing the same
    target. The move with the largest ``room`` for each target is always accepted.
    """
    target_stats = proposals.groupBy("target").agg(
        F.sum("strength").alias("demand"), F.max("room").alias("most_room")
    )
    uniform_sample = F.pmod(F.xxhash64(F.lit(seed), "id"), 2**32) / 2**32
    is_accepted = (F.col("room") == F.col("most_room")) | (
        uniform_sample * (F.col("demand") - F.col("strength")) <= F.col("room")
    )
    community = F.when(is_accepted, F.col("target")).otherwise(F.col("community"))
    return skew_safe_join(proposals, target_stats, "target", "left").select(
        "id", "strength", community.alias("community")
    )


def _label_vertices(graph: Graph, labels: DataFrame) -> DataFrame:
    return graph.annotate(labels).withColumn("community", F.coalesce("community", "id"))
