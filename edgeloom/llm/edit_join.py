"""Edit-distance self-join of lines, implemented with native Spark expressions only.

Lines are joined on the blocking keys from :mod:`segments` and verified in the join condition, so the join
emits only true matches. Boilerplate creates skewed buckets, and three lossless optimizations avoid comparing
all of their pairs: a sorted-neighbourhood pass resolves most lines that have many near-duplicates, buckets are
repartitioned on the content their lines do not share, and the rest is joined in tiles with an integer parity prefilter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.graph import require_columns
from edgeloom.llm.edit_distance import (
    bounded_edit_distance,
    passes_parity_filter,
    parities,
)
from edgeloom.llm.segments import (
    is_worth_splitting,
    generate_segment_keys,
    split_crowded,
)
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join, balanced_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped

# Number of lines on each side that a line is compared with in sorted order.
NEIGHBOUR_WINDOW_SIZE = 4


@scoped
def edit_join(lines: DataFrame, max_edits: int = 2, crowded: int = 32) -> DataFrame:
    """Return all pairs of rows whose ``line`` is within ``max_edits``, as the smaller ``id``, ``other_id`` and ``distance``.

    Ids must be unique and non-null. Null lines never match. Identical lines also form pairs, so deduplicate
    large groups of exact copies first. ``lines`` is read three times, so persist it if it is expensive to compute.
    Buckets with more than ``crowded`` rows get extra filters, which never change the result.
    """
    candidates = _find_candidate_lines(lines, max_edits, crowded)
    pairs = _find_similar_pairs(
        candidates, candidates.frame.withColumn("is_open", F.lit(True)), max_edits
    )
    ordered_ids = F.least("id", "other_id").alias("id"), F.greatest(
        "id", "other_id"
    ).alias("other_id")
    distance = bounded_edit_distance(F.col("line"), F.col("other_line"), max_edits)
    return pairs.select(*ordered_ids, distance.alias("distance")).distinct()


@scoped
def later_variants(
    lines: DataFrame, max_edits: int = 2, crowded: int = 32
) -> DataFrame:
    """Return each ``id`` that is the larger id of an :func:`edit_join` pair, without enumerating all of its pairs."""
    candidates = _find_candidate_lines(lines, max_edits, crowded)
    duplicate_ids = candidates.frame.select("id").limit(0)
    if candidates.metrics["crowded"]:
        duplicate_ids = _find_sorted_neighbour_duplicates(
            candidates.frame.where("parities IS NOT NULL"), max_edits
        )
    flagged = candidates.frame.join(
        duplicate_ids.withColumn("is_open", F.lit(False)), "id", "left"
    ).fillna(True, ["is_open"])
    return duplicate_ids.union(
        _find_similar_pairs(candidates, flagged, max_edits).select(
            F.greatest("id", "other_id")
        )
    ).distinct()


def _find_candidate_lines(lines: DataFrame, max_edits: int, crowded: int) -> Snapshot:
    """Return lines that share a blocking key, with those ``keys`` and, if any of their buckets is oversized, ``parities``."""
    require_columns(lines, "lines", "id", "line")
    lines = lines.select("id", "line").dropna()
    keys = generate_segment_keys(lines, max_edits)
    buckets = keys.groupBy("key").agg(
        F.count("*").alias("size"), F.bool_or("is_indexed").alias("has_entry")
    )
    shared_keys = skew_safe_join(
        keys, buckets.where("size > 1 AND has_entry"), "key"
    ).groupBy("id")
    shared_keys = shared_keys.agg(
        F.collect_set(F.struct("key", "is_indexed")).alias("keys"),
        F.max("size").alias("size"),
    )
    shared_keys = materialize(shared_keys, free_shuffles=True).frame
    size = F.col("size").cast("double")
    return materialize(
        lines.join(shared_keys, "id").withColumn(
            "parities", F.when(size > crowded, parities(F.col("line")))
        ),
        F.count("parities").alias("crowded"),
        F.bool_or(is_worth_splitting(size * size, size, max_edits)).alias(
            "is_worth_splitting"
        ),
        free_shuffles=True,
    )


def _find_sorted_neighbour_duplicates(df: DataFrame, max_edits: int) -> DataFrame:
    """Return ids that match a smaller id nearby in sorted order, repeating on the rest while a pass removes over half."""
    record = F.struct("id", "line", "parities")
    window = Window.partitionBy("range").orderBy("line")
    neighbours = F.array(
        *(
            F.lag(record, offset).over(window)
            for offset in range(-NEIGHBOUR_WINDOW_SIZE, NEIGHBOUR_WINDOW_SIZE + 1)
            if offset
        )
    )
    is_variant = F.exists(
        "around",
        lambda other: _is_within_distance(
            other["line"], other["parities"], other["id"] < F.col("id"), max_edits
        ),
    )
    duplicate_dfs = []
    while True:
        partitioned = df.select("id", "line", "parities").repartitionByRange("line")
        partitioned = partitioned.withColumn(
            "range", F.spark_partition_id()
        ).withColumn("around", neighbours)
        flagged = partitioned.select(
            "id", "line", "parities", is_variant.alias("is_variant")
        )
        flagged = materialize(
            flagged, F.count_if("is_variant").alias("variants"), free_shuffles=True
        )
        duplicate_dfs.append(flagged.frame.where("is_variant").select("id"))
        if 2 * flagged.metrics["variants"] <= flagged.rows:
            return union_by_name(*duplicate_dfs)
        df = flagged.frame.where("NOT is_variant")


def _find_similar_pairs(
    candidates: Snapshot, df: DataFrame, max_edits: int
) -> DataFrame:
    """Return pairs within ``max_edits`` whose larger id is unresolved (``is_open``). Pairs may be repeated."""
    entries = df.select("id", "is_open", "line", "parities", F.inline("keys"))
    if candidates.metrics["is_worth_splitting"]:
        # Prune lines whose id exceeds every unresolved id in the bucket, since they cannot produce a pair there.
        max_open_ids = (
            entries.where("is_open").groupBy("key").agg(F.max("id").alias("last_open"))
        )
        pruned = (
            skew_safe_join(entries, max_open_ids, "key")
            .where("id <= last_open")
            .drop("parities", "last_open")
        )
        entries = split_crowded(
            materialize(pruned, free_shuffles=True).frame, max_edits
        ).join(df.drop("keys"), "id")
    # Unresolved lines probe all indexed lines; resolved lines probe only the unresolved ones.
    entries = entries.withColumn("length", F.length("line"))
    columns = ("id", "is_open", "line", "parities", "length")
    probes = entries.selectExpr("key", "is_open AS lane", *columns)
    lane_expr = "explode(array_distinct(array(true, NOT is_open))) AS lane"
    index = entries.where("is_indexed").selectExpr(
        "key", lane_expr, *(f"{name} AS other_{name}" for name in columns)
    )

    length_diff = F.col("length") - F.col("other_length")
    has_larger_id = F.col("id") > F.col("other_id")
    should_compare = length_diff.between(1, max_edits) | (
        (length_diff == 0) & has_larger_id
    )
    should_compare &= F.when(has_larger_id, F.col("is_open")).otherwise(
        F.col("other_is_open")
    )
    is_match = _is_within_distance(
        F.col("other_line"), F.col("other_parities"), should_compare, max_edits
    )
    return balanced_join(probes, index, ["key", "lane"]).where(is_match)


def _is_within_distance(
    other_line: Column, other_parities: Column, should_compare: Column, max_edits: int
) -> Column:
    """Check that ``should_compare`` holds and the pair is within ``max_edits``. CASE ensures the cheap checks run first."""
    passes_prefilter = F.coalesce(
        passes_parity_filter(F.col("parities"), other_parities, max_edits), F.lit(True)
    )
    is_match = bounded_edit_distance(F.col("line"), other_line, max_edits) <= max_edits
    return F.when(passes_prefilter & should_compare, is_match).otherwise(False)
