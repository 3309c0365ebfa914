"""Blocking keys for an edit-distance join: any two lines within k edits are guaranteed to share a key.

If a line is split into k + 1 segments, k edits leave at least one unchanged. Each line is indexed by its
segments, and probes with the few substrings that could be a segment of an equally long or slightly shorter
line. Based on Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity joins", 2011.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.edit_distance import common_affix_length
from edgeloom.llm.expressions import record
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped

# Storing and shuffling one row costs about as much as rejecting this many candidate pairs.
ROW_COST = 200
# Once any bucket is worth splitting, ROW_COST is scaled by this factor, which leaves few candidate pairs per line.
SPLIT_ROW_SHARE = 0.025
# A split may increase the cost by this fraction, since it shortens the lines even if it doesn't separate any yet.
SPLIT_SLACK = 0.1


def generate_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per probe ``key`` of each ``line``, with the substring's ``start``, ``width`` and ``is_indexed`` flag.

    Leading segments are anchored to the start of the line and the rest to its end, and lines of
    similar length share a segment width. At least one unchanged segment has no more edits than segments
    before it, and likewise after it, which bounds its shift. With two edits, most lines therefore
    need five keys, compared to twelve with a separate index per exact length.
    """
    length, width = F.col("length"), F.col("width")
    widths = F.array_distinct(
        F.array(
            _segment_width(length, max_edits),
            _segment_width(length - max_edits, max_edits),
        )
    )
    # UTF-32 is fixed-width, so substrings can be located without scanning the line.
    encoded_df = lines.withColumn("wide", F.encode("line", "UTF-32")).selectExpr(
        "*", "int(length(wide) div 4) AS length"
    )
    encoded_df = encoded_df.select("*", F.posexplode(widths).alias("choice", "width"))

    keys = []
    for segment in range(max_edits + 1):
        max_shift = min(segment, max_edits - segment)
        start = (
            segment * width
            if segment == max_shift
            else length - (max_shift + 1) * width
        )
        for shift in range(-max_shift, max_shift + 1):
            key = F.xxhash64(
                F.lit(segment), F.substr("wide", 4 * (start + shift) + 1, 4 * width)
            )
            keys.append(
                record(
                    key=key,
                    start=start + shift,
                    is_indexed=(F.col("choice") == 0) & F.lit(shift == 0),
                )
            )
    return encoded_df.select(*lines.columns, "width", F.inline(F.array(*keys)))


def is_worth_splitting(num_pairs: Column, rows: Column, max_edits: int) -> Column:
    """Return whether comparing a bucket's candidate pairs costs more than the rows a split would generate."""
    return num_pairs > rows * (2 * max_edits + 1) * ROW_COST


@scoped
def split_crowded(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split skewed buckets into finer keys without losing any matching pair.

    ``entries`` has the columns ``id``, ``is_open``, ``line``, ``key`` and ``is_indexed``.

    A prefix or suffix shared by all lines in a bucket does not affect their edit distance, and neither does
    a matched segment. Both are stripped and the remainder is segmented again, for as long as this reduces
    the cost. Lines from the same template are thus separated by the small parts in which they differ.
    """
    finalized_dfs = []
    while (
        skewed_buckets := materialize(
            _find_skewed_buckets(entries, max_edits), free_shuffles=True
        )
    ).rows:
        stripped_line = F.expr(
            "substr(line, head + 1, length(line) - head - tail) AS line"
        )
        parents_df = skew_safe_join(
            entries, skewed_buckets.frame, "key"
        ).withColumnsRenamed({"key": "parent", "is_indexed": "was"})
        children_df = generate_segment_keys(
            parents_df.select("id", "is_open", "parent", "was", stripped_line),
            max_edits,
        ).selectExpr(
            "id",
            "is_open",
            "left(line, start) || substr(line, start + width + 1) AS line",
            "xxhash64(parent, key) AS key",
            "was AND is_indexed AS is_indexed",
            "parent",
        )
        children_df = materialize(children_df, free_shuffles=True).frame
        costs_df = children_df.groupBy("parent", "key").agg(
            (_pairs() + ROW_COST * _rows()).alias("cost")
        )
        costs_df = (
            costs_df.groupBy(F.col("parent").alias("key"))
            .agg(F.sum("cost").alias("cost"))
            .join(skewed_buckets.frame, "key")
        )
        keys_to_split = materialize(
            costs_df.where(F.col("cost") <= (1 + SPLIT_SLACK) * F.col("pairs")).select(
                "key"
            )
        )
        if not keys_to_split.rows:
            break
        finalized_dfs.append(
            skew_safe_join(entries, keys_to_split.frame, "key", "left_anti")
        )
        entries = skew_safe_join(
            children_df, keys_to_split.frame.toDF("parent"), "parent", "left_semi"
        ).drop("parent")
    return materialize(
        union_by_name(*finalized_dfs, entries).select("id", "key", "is_indexed"),
        free_shuffles=True,
    ).frame


def _find_skewed_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys worth splitting, with their ``pairs`` count and common prefix (``head``) and suffix (``tail``) lengths."""
    bucket_sizes_df = entries.groupBy("key").agg(
        _pairs().alias("pairs"), _rows().alias("rows")
    )
    skewed_df = skew_safe_join(
        entries,
        bucket_sizes_df.where(
            is_worth_splitting(F.col("pairs"), F.col("rows"), max_edits)
        ),
        "key",
    )
    # The common prefix of the lexicographic min and max is shared by every line in the bucket.
    min_max_df = skewed_df.groupBy("key", "pairs").agg(
        F.expr("array(min(line), max(line)) AS forwards"),
        F.expr("array(min(reverse(line)), max(reverse(line))) AS backwards"),
        F.expr("min(length(line)) AS shortest"),
    )
    prefix_len, suffix_len = (
        common_affix_length(F.col(direction)[0], F.col(direction)[1], F.left)
        for direction in ("forwards", "backwards")
    )
    affix_cols = {
        "head": prefix_len,
        "tail": F.least(suffix_len, F.col("shortest") - prefix_len),
    }
    return (
        min_max_df.where("forwards[0] != forwards[1]")
        .withColumns(affix_cols)
        .select("key", "pairs", *affix_cols)
    )


def _rows() -> Column:
    return SPLIT_ROW_SHARE * F.count("*")


def _pairs() -> Column:
    """Count a bucket's (probe, indexed) row pairs, excluding those where neither row has ``is_open`` set."""
    closed_pairs_expr = (
        "double(count_if(NOT is_open)) * count_if(is_indexed AND NOT is_open)"
    )
    return F.expr(f"double(count(*)) * count_if(is_indexed) - {closed_pairs_expr}")


def _segment_width(length: Column, max_edits: int) -> Column:
    """Divide the length evenly among the segments, rounding down to the three most significant bits."""
    base_width = F.floor(F.greatest(length, F.lit(0)) / (max_edits + 1)).cast("int")
    dropped_bits = F.greatest(F.length(F.bin(base_width)) - 3, F.lit(0))
    return F.call_function(
        "shiftleft",
        F.call_function("shiftright", base_width, dropped_bits),
        dropped_bits,
    )
