"""Aggregations over rooted trees in a logarithmic number of joins, regardless of tree depth or fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.ordering import AggregateFn
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import Snapshot, iterate, materialize

# Pointer-jumping joins between snapshots, for root finding and list ranking respectively.
JUMPS_PER_SNAPSHOT = 6
ROUNDS_PER_SNAPSHOT = 3

# Total row count at which cycle contraction stops, and the maximum successors one row absorbs per round.
FEW_POINTERS, ROWS_TAKEN_IN = 20_000, 5

# Each row represents the list segment after its id, up to ``next``. These expressions build a
# single-pointer segment, and merge a segment with its successor ``more``.
INITIAL_SEGMENT_EXPRS = ("id", "next", "next AS least", "1L AS ahead", "1L AS seen")
MERGED_SEGMENT_EXPRS = (
    "id",
    "nvl(more.next, next) AS next",
    "least(least, more.least) AS least",
    "IF(more.least < least, seen + more.ahead, ahead) AS ahead",
    "seen + nvl(more.seen, 0) AS seen",
)
NEXT_SEGMENT_EXPRS = ("id AS next", "(next, least, ahead, seen) AS more")


class Forest:
    """Rooted trees defined by ``id`` and ``parent``, with one row per non-root vertex.

    ``jumps`` holds binary lifting tables that map each ``id`` to its ancestor 1, 2, 4, ... levels ``up``. Every
    distance is a unique sum of these, so a value that takes each jump at most once reaches every ancestor or
    descendant exactly once.
    """

    def __init__(self, parents: DataFrame):
        self.jumps = []
        jump = materialize(parents.selectExpr("id", "parent AS up"))
        while jump.rows:
            self.jumps.append(jump.frame)
            jump = materialize(
                skew_safe_join(
                    jump.frame, jump.frame.toDF("up", "next"), "up"
                ).selectExpr("id", "next AS up")
            )

    def over_subtrees(
        self, values: DataFrame, **aggregations: AggregateFn
    ) -> DataFrame:
        """Aggregate each named column of ``values`` over every ``id`` and its descendants."""
        values = _aggregate_by_id(values, aggregations)
        for jump in self.jumps:
            contributions = values.join(jump, "id", "left").withColumn(
                "id", F.explode(F.array("id", "up"))
            )
            values = _aggregate_by_id(
                contributions.where("id IS NOT NULL"), aggregations
            )
        return values

    def over_ancestors(
        self, values: DataFrame, **aggregations: AggregateFn
    ) -> DataFrame:
        """Aggregate each named column over every ``id`` and its ancestors. ``values`` must have one row per vertex."""
        values = materialize(values).frame
        self_pointers = values.selectExpr("id", "id AS up")
        for jump in self.jumps:
            values = _aggregate_by_id(
                skew_safe_join(
                    jump.union(self_pointers),
                    values.withColumnRenamed("id", "up"),
                    "up",
                ),
                aggregations,
            )
        return values


def find_roots(parent_pointers: DataFrame) -> Snapshot:
    """Resolve each ``parent`` to its root by pointer jumping. Each snapshot multiplies the distance one jump covers."""

    def advance_pointers(pointers: DataFrame) -> Snapshot:
        active = pointers.where("moved")
        parent_lookup = pointers.selectExpr("id AS parent", "parent AS next")
        for _ in range(JUMPS_PER_SNAPSHOT):
            active = active.join(parent_lookup, "parent", "left").selectExpr(
                "id", "coalesce(next, parent) AS parent", "next IS NOT NULL AS moved"
            )
        return materialize(
            active.union(pointers.where("NOT moved")),
            F.count_if("moved").alias("moving"),
        )

    initial = parent_pointers.selectExpr("id", "parent", "true AS moved")
    return iterate(
        advance_pointers(initial),
        lambda state: advance_pointers(state.frame),
        lambda state: not state.metrics["moving"],
    )


def rank_lists(pointers: DataFrame) -> Snapshot:
    """Run list ranking: for each ``id`` whose ``next`` pointers lead into a cycle, find the ``least`` reachable id.

    ``ahead`` is the distance to that id, which is the cycle length for a cycle's own minimum id. The ``cycles``
    metric counts those minimum ids. Each row's segment grows fourfold per snapshot, until no row finds
    a smaller id. Based on Wyllie, "The complexity of parallel computations", 1979.
    """
    initial = materialize(pointers.selectExpr(*INITIAL_SEGMENT_EXPRS))
    ranks = _extend_segments(initial.frame)
    initial.discard()
    return ranks


def rank_cycles(pointers: DataFrame) -> Snapshot:
    """Compute :func:`rank_lists` with linear work, provided every ``id`` is the ``next`` of exactly one row.

    In each contraction round, leader rows absorb their successors, leaving about a third of the rows. Only the
    few that remain are ranked by pointer doubling, and their ranks are propagated back to the absorbed rows.
    """
    open_count = F.expr("count_if(id != next) AS open")
    segments = materialize(pointers.selectExpr(*INITIAL_SEGMENT_EXPRS), open_count)
    levels = []
    while segments.metrics["open"] > FEW_POINTERS:
        rows = segments.frame.where("id != next")
        is_leader = F.expr(
            f"xxhash64({len(levels)}, id) < 0 AND xxhash64({len(levels)}, next) >= 0"
        )
        leaders = materialize(
            _absorb_successors(rows.where(is_leader), rows.where(~is_leader))
        ).frame
        levels.append((segments.frame, leaders))
        unabsorbed = rows.where(~is_leader).join(
            leaders.selectExpr("explode(taken) AS id").hint("merge"), "id", "left_anti"
        )
        segments = materialize(
            unabsorbed.union(leaders.select(*unabsorbed.columns)), open_count
        )
    if not levels:
        return _extend_segments(segments.frame)

    def select_closed_cycles(rows: DataFrame) -> DataFrame:
        return rows.where("id = next").selectExpr(
            "id", "least", "ahead", "seen AS length"
        )

    rows = segments.frame.where("id != next")
    ranks = _extend_segments(rows).frame.select("id", "least", "ahead")
    cycle_lengths = (
        ranks.join(rows.select("id", "seen"), "id")
        .groupBy("least")
        .agg(F.sum("seen").alias("length"))
    )
    ranks = select_closed_cycles(segments.frame).unionByName(
        skew_safe_join(ranks, cycle_lengths, "least")
    )
    for rows, leaders in reversed(levels):
        members_expr = "inline(arrays_zip(array_append(nvl(taken, array()), id), array_append(nvl(offsets, array()), 0L)))"
        expanded = ranks.join(leaders.select("id", "taken", "offsets"), "id", "left")
        expanded = expanded.selectExpr(
            "least", "ahead", "length", f"{members_expr} AS (id, offset)"
        )
        ahead_expr = "pmod(ahead - offset - 1, length) + 1 AS ahead"
        ranks = select_closed_cycles(rows).union(
            expanded.selectExpr("id", "least", ahead_expr, "length")
        )
    return materialize(ranks.drop("length"), F.expr("count_if(id = least) AS cycles"))


def break_cycles(parents: DataFrame) -> DataFrame:
    """Convert a table of one ``parent`` per ``id`` to a forest by dropping the row for each cycle's minimum id."""
    cycle_roots = rank_lists(parents.selectExpr("id", "parent AS next")).frame.where(
        "id = least"
    )
    return parents.join(cycle_roots, "id", "left_anti")


def _absorb_successors(leaders: DataFrame, non_leaders: DataFrame) -> DataFrame:
    """Extend each leader's segment with successors from ``non_leaders``, recorded in ``taken`` and ``offsets``."""
    segments = leaders.selectExpr(
        "*", "array_repeat(id, 0) AS taken", "array_repeat(0L, 0) AS offsets"
    )
    tracking_exprs = (
        "IF(more IS NULL, taken, array_append(taken, next)) AS taken",
        "IF(more IS NULL, offsets, array_append(offsets, seen)) AS offsets",
    )
    successors = non_leaders.selectExpr(*NEXT_SEGMENT_EXPRS).hint("merge")
    for _ in range(ROWS_TAKEN_IN):
        segments = segments.join(successors, "next", "left").selectExpr(
            *MERGED_SEGMENT_EXPRS, *tracking_exprs
        )
    return segments


def _extend_segments(segments: DataFrame) -> Snapshot:
    """Extend materialized ``segments`` until each contains its minimum reachable id."""
    metrics = F.count_if("has_fallen").alias("falling"), F.expr(
        "count_if(id = least) AS cycles"
    )

    def extend(state: DataFrame) -> Snapshot:
        extended = state.withColumn("has_fallen", F.lit(False))
        successors = state.selectExpr(*NEXT_SEGMENT_EXPRS)
        for _ in range(ROUNDS_PER_SNAPSHOT):
            extended = extended.join(successors, "next").selectExpr(
                *MERGED_SEGMENT_EXPRS, "has_fallen OR more.least < least has_fallen"
            )
        return materialize(extended, *metrics)

    return iterate(
        extend(segments),
        lambda state: extend(state.frame),
        lambda state: not state.metrics["falling"],
    )


def _aggregate_by_id(
    rows: DataFrame, aggregations: dict[str, AggregateFn]
) -> DataFrame:
    return rows.groupBy("id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )
