"""Enumerate half paths along known shortest-path steps, from each meeting vertex (``middle``) to an endpoint.

A positive-cost step always leads on to the endpoint. Zero-cost (``is_free``) steps can lead to a dead end
or to a region cut off by the path itself, and there are exponentially many such detours. An *exit* is the
endpoint or a vertex with a positive-cost step. A path takes a zero-cost step immediately only if that
leaves it no farther from an exit than its closest so far. Any other zero-cost step is deferred until a
search finds an exit that the path has not blocked. Every extended path therefore becomes part of a
route, and the work is polynomial in the output size.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.snapshots import (
    Snapshot,
    iterate,
    materialize,
    estimate_partitions,
)

HOPS_PER_SNAPSHOT = 9
HOPS_BETWEEN_MERGES = 3

SIDE_KEYS = ["mode", "to_origin"]
HALF_PATH_KEYS = [*SIDE_KEYS, "middle", "distance"]
EXTENDED_PATH_EXPR = "IF(head IS NULL, path, IF(to_origin, array(next) || path, path || array(next))) AS path"


def preferred_halves(middles: DataFrame, steps: Snapshot, end: Column) -> Snapshot:
    """Return one ``path`` between each meeting vertex and each endpoint, in travel order.

    Ties are broken by :func:`deduplicate_routes`.
    """

    def extend_paths(half_paths: DataFrame) -> Snapshot:
        for hop in range(1, HOPS_PER_SNAPSHOT + 1):
            half_paths = _join_next_steps(half_paths, steps.frame).select(
                *HALF_PATH_KEYS,
                F.expr(EXTENDED_PATH_EXPR),
                F.nullif("next", end).alias("head")
            )
            if hop % HOPS_BETWEEN_MERGES == 0:
                half_paths = deduplicate_routes(half_paths)
        return materialize(half_paths, F.count("head").alias("open"))

    return iterate(
        extend_paths(_start(middles, end)),
        lambda state: extend_paths(_repartition_by_size(state.frame, state.rows)),
        _is_finished,
    )


def all_halves(middles: DataFrame, steps: Snapshot, end: Column) -> Snapshot:
    """Return every simple ``path`` (no repeated vertex) between each meeting vertex and endpoint, in travel order."""
    with ExitStack() as stack:
        if steps.metrics["free"]:
            zero_cost_edges = steps.frame.where("is_free").selectExpr(
                *SIDE_KEYS, "head AS src", "next AS dst"
            )
            exits = materialize(_find_exits(steps.frame, end)).frame
            annotated_steps = materialize(
                _with_hops_to_exit(steps.frame, zero_cost_edges, exits)
            ).frame
            zero_cost_edges = stack.enter_context(Adjacency(zero_cost_edges, SIDE_KEYS))
        else:
            zero_cost_edges, exits, annotated_steps = (
                None,
                None,
                steps.frame.withColumn("to_exit", F.lit(0)),
            )

        # ``closest`` is the fewest zero-cost hops to an exit from any vertex the path has visited at its current cost.
        must_defer = F.col("is_free") & (F.col("to_exit") > F.col("closest"))
        next_hop_cols = (
            F.expr(EXTENDED_PATH_EXPR),
            F.when(must_defer, None).otherwise(F.nullif("next", end)).alias("head"),
            F.when(must_defer, F.col("next"))
            .otherwise(F.col("waiting"))
            .alias("waiting"),
            F.expr("IF(NOT is_free, to_exit, least(closest, to_exit)) AS closest"),
        )

        def extend_paths(half_paths: DataFrame) -> Snapshot:
            for _ in range(HOPS_PER_SNAPSHOT):
                half_paths = _join_next_steps(half_paths, annotated_steps).select(
                    *HALF_PATH_KEYS, *next_hop_cols
                )
            return materialize(
                half_paths,
                F.expr("count(nvl(head, waiting)) AS open"),
                F.count("waiting").alias("waiting"),
            )

        def prune_and_extend(state: Snapshot) -> Snapshot:
            half_paths = (
                _prune_dead_ends(state.frame, zero_cost_edges, exits)
                if state.metrics["waiting"]
                else state.frame
            )
            return extend_paths(_repartition_by_size(half_paths, state.rows))

        initial_paths = _start(middles, end).selectExpr(
            "*", "IF(false, head, NULL) AS waiting", "0 AS closest"
        )
        return iterate(extend_paths(initial_paths), prune_and_extend, _is_finished)


def deduplicate_routes(routes: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``path``, preferring the fewest vertices, then the smallest reversed ids."""
    preferred_path = F.min_by("path", F.struct(F.size("path"), F.reverse("path")))
    return routes.groupBy(*(name for name in routes.columns if name != "path")).agg(
        preferred_path.alias("path")
    )


def _start(middles: DataFrame, end: Column) -> DataFrame:
    """Create two single-vertex paths per meeting vertex. ``head`` is the vertex to extend from, or null at the end."""
    initial_paths = middles.selectExpr(
        "*", "explode(array(true, false)) AS to_origin", "array(middle) AS path"
    )
    return initial_paths.withColumn("head", F.nullif("middle", end))


def _join_next_steps(half_paths: DataFrame, steps: DataFrame) -> DataFrame:
    return half_paths.join(steps, [*SIDE_KEYS, "head"], "left").where(
        "head IS NULL OR NOT array_contains(path, next)"
    )


def _repartition_by_size(half_paths: DataFrame, row_count: int) -> DataFrame:
    num_partitions = estimate_partitions(half_paths.sparkSession, row_count)
    return half_paths.repartition(num_partitions) if num_partitions > 1 else half_paths


def _is_finished(state: Snapshot) -> bool:
    return not state.metrics["open"]


def _find_exits(steps: DataFrame, end: Column) -> DataFrame:
    """Return the targets of zero-cost steps that are the endpoint or have an outgoing positive-cost step."""
    zero_cost_targets = (
        steps.where("is_free").selectExpr(*SIDE_KEYS, "next AS id").distinct()
    )
    positive_cost_sources = (
        steps.where("NOT is_free").selectExpr(*SIDE_KEYS, "head AS id").distinct()
    )
    return zero_cost_targets.join(
        positive_cost_sources, [*SIDE_KEYS, "id"], "left_semi"
    ).union(zero_cost_targets.where(F.col("id") == end))


def _with_hops_to_exit(
    steps: DataFrame, zero_cost_edges: DataFrame, exits: DataFrame
) -> DataFrame:
    """Add ``to_exit``, the fewest zero-cost hops from ``next`` to an exit. Defaults to 0, a safe bound, if unknown."""
    with Adjacency(
        zero_cost_edges.toDF(*SIDE_KEYS, "dst", "src"), SIDE_KEYS
    ) as reverse_adjacency:
        relaxation = Relaxation(
            reverse_adjacency, {"to_exit": F.col("to_exit") + 1}, SIDE_KEYS
        )
        hops = relaxation.run(exits.withColumn("to_exit", F.lit(0))).withColumnRenamed(
            "id", "next"
        )
    return steps.join(hops, [*SIDE_KEYS, "next"], "left").fillna(0, ["to_exit"])


def _prune_dead_ends(
    half_paths: DataFrame, zero_cost_edges: Adjacency, exits: DataFrame
) -> DataFrame:
    """Resume deferred paths that can still reach an exit without revisiting a vertex, and drop those that cannot."""
    deferred = half_paths.where("waiting IS NOT NULL")
    search_keys = [*SIDE_KEYS, "path"]
    message_exprs = {
        "is_open": F.when(~F.array_contains("path", F.col("dst")), F.col("is_open"))
    }
    reached = Relaxation(zero_cost_edges, message_exprs, search_keys).run(
        deferred.selectExpr(*search_keys, "waiting AS id", "true AS is_open")
    )
    viable = deferred.join(
        reached.join(exits, [*SIDE_KEYS, "id"], "left_semi"), search_keys, "left_semi"
    )
    resumed = viable.withColumns({"head": F.col("waiting"), "waiting": F.col("head")})
    return materialize(half_paths.where("waiting IS NULL").unionByName(resumed)).frame
