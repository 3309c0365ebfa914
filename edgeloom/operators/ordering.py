"""Row numbering, top-k and window operations that avoid sorting a whole table or group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize

ROWS_PER_BLOCK = 20_000

SortOrder = Sequence[Column | str]
# An aggregate that can be applied to its own partial results, such as sum, min or max.
AggregateFn = Callable[[str], Column]


def top(rows: DataFrame, count: int, order_by: SortOrder) -> DataFrame:
    """Return the first ``count`` rows with their 1-based rank in ``place``. Each task emits only its local top rows."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return rows.orderBy(*order_by).limit(count).select(rank.alias("place"), "*")


def top_n_per_group(
    rows: DataFrame, key: str, count: int, order_by: SortOrder
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their rank in ``place``.

    Spark also applies a small ``row_number`` limit before the shuffle, so skewed groups are trimmed map-side.
    """
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked.where(F.col("place") <= count).withColumn(
        "place", F.col("place").cast("long")
    )


def with_row_number(
    rows: DataFrame, order_by: SortOrder, name: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    Rows are range-partitioned and numbered within each partition. The partition sizes, one row
    per task, are then used to compute each partition's offset.
    """
    partitioned = rows.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    materialized = materialize(partitioned).frame
    partition_stats = materialized.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.col("last")
    offsets = F.broadcast(partition_stats.select("_range", offset.alias("_offset")))
    return materialized.join(offsets, "_range").select(
        *rows.columns, (F.col("_serial") + F.col("_offset")).alias(name)
    )


def with_group_row_number(
    rows: DataFrame, key: str, order_by: SortOrder, name: str = "place"
) -> DataFrame:
    """Add a 1-based row number within each non-null key. Safe for skewed keys."""
    numbered = with_row_number(rows, [key, *order_by], name)
    group_starts = numbered.groupBy(key).agg(F.min(name).alias("_start"))
    return (
        skew_safe_join(numbered, group_starts, key)
        .withColumn(name, F.col(name) - F.col("_start") + 1)
        .drop("_start")
    )


def sliding_windows(
    rows: DataFrame, key: str, order_by: SortOrder, names: Sequence[str]
) -> DataFrame:
    """Return every window of ``len(names)`` consecutive rows sharing a non-null key, as one struct column per name.

    Rows are partitioned by fixed-size block rather than by key. The first rows of each block are
    copied to the end of the previous block, so windows that cross a boundary are found exactly once.
    """
    overlap = len(names) - 1
    if not 0 <= overlap < ROWS_PER_BLOCK:
        raise ValueError(f"A run must have between 1 and {ROWS_PER_BLOCK} rows")
    own_block = F.expr(f"_place div {ROWS_PER_BLOCK}")
    earliest_block = F.expr(f"(_place - {overlap}) div {ROWS_PER_BLOCK}")
    blocks = with_row_number(
        rows.where(F.col(key).isNotNull()), [key, *order_by], "_place"
    ).select(
        F.struct(*rows.columns).alias("_row"),
        "_place",
        F.explode(F.array_distinct(F.array(earliest_block, own_block))).alias("_block"),
    )
    block_window = Window.partitionBy("_block").orderBy("_place")
    windows = blocks.withColumns(
        {
            name: F.lead("_row", offset).over(block_window)
            for offset, name in enumerate(names)
        }
    )
    same_key = F.col(names[0])[key] == F.col(names[-1])[key]
    return windows.where((F.col("_block") == own_block) & same_key).select(*names)


def with_preceding_aggregates(
    rows: DataFrame, keys: Sequence[str], position: str, **agg_fns: AggregateFn
) -> DataFrame:
    """Add ``earlier_<name>``: each named column aggregated over rows with the same keys and a smaller ``position``.

    Positions must be integers that are unique within a key. Windows are partitioned by blocks of positions, and
    each block starts with one row that aggregates all preceding blocks, so a skewed key is spread across tasks.
    """

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str
    ) -> list[Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [agg_fn(name).over(window) for name, agg_fn in agg_fns.items()]

    bucketed = rows.withColumn("_block", F.expr(f"{position} div {ROWS_PER_BLOCK}"))
    block_totals = bucketed.groupBy(*keys, "_block").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )
    carry_rows = block_totals.withColumns(
        dict(zip(agg_fns, aggregate_preceding(keys, "_block")))
    ).dropna("all", subset=list(agg_fns))
    preceding_cols = dict(
        zip(
            (f"earlier_{name}" for name in agg_fns),
            aggregate_preceding([*keys, "_block"], position),
        )
    )
    aggregated = bucketed.unionByName(carry_rows, allowMissingColumns=True).withColumns(
        preceding_cols
    )
    return aggregated.where(F.col(position).isNotNull()).drop("_block")


def get_latest_records(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Return the full row with the highest ``version`` for each key."""
    value_cols = [name for name in rows.columns if name != key]
    latest = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), version).alias("_row")
    )
    return latest.select(key, "_row.*").select(*rows.columns)
