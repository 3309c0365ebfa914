"""Build a summary report over collections of lines, numbers and key-value pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.tables import (
    compare_key_counts,
    join_pairs,
    combine_summaries,
    to_pairs,
)
from edgeloom.sources.local import TableLike, to_dataframe
from edgeloom.sources.row_sink import Sink, write_to_sink


@dataclass(frozen=True)
class CollectionReport:
    """A single-row ``summary`` of metrics and the underlying detail DataFrames."""

    summary: DataFrame
    matching_lines: DataFrame
    line_pairs: DataFrame
    joined_pairs: DataFrame


def build_collection_report(
    spark: SparkSession,
    lines: DataFrame | list[str | None],
    numbers: TableLike,
    left_pairs: TableLike,
    right_pairs: TableLike,
    *,
    sink: Sink,
    needle: str,
    position: int,
    start: int = 0,
) -> CollectionReport:
    """Write every line to ``sink``, then count, filter, pair, sum and join the collections.

    Each collection is a DataFrame or a small local list: ``lines`` has ``line_id`` and ``line``,
    ``numbers`` has one integer column, and the pairs have a string key and an integer value.

    The summary contains ``line_count``, ``matching_lines`` (number of lines containing ``needle``),
    ``pair_count``, ``line_at_position`` (zero-based, ordered by id), the exact ``integer_sum``,
    ``side_total`` (that sum plus ``start``) and ``joined_pairs`` (the join's row count).
    """
    lines = to_dataframe(
        spark,
        lines if isinstance(lines, DataFrame) else enumerate(lines),
        "line_id long, line string",
    )
    numbers = to_dataframe(spark, numbers, "value long").toDF("value")
    left_df, right_df = (
        to_dataframe(spark, pairs, "key string, value long")
        for pairs in (left_pairs, right_pairs)
    )

    write_result = write_to_sink(lines, sink)
    matching_df = lines.where(F.col("line").contains(needle))
    pairs_df = to_pairs(lines, "line")
    total = F.sum(F.col("value").cast("decimal(38,0)"))
    summary_df = combine_summaries(
        matching_df.agg(
            F.lit(write_result.rows).cast("long").alias("line_count"),
            F.count("*").alias("matching_lines"),
        ),
        pairs_df.selectExpr("count(*) AS pair_count"),
        lines.orderBy("line_id")
        .offset(position)
        .limit(1)
        .selectExpr("line AS line_at_position"),
        numbers.agg(
            total.alias("integer_sum"),
            (F.coalesce(total, F.lit(0)) + start).alias("side_total"),
        ),
        compare_key_counts(left_df, right_df).selectExpr(
            "nvl(sum(left_count * right_count), 0) AS joined_pairs"
        ),
    )
    return CollectionReport(
        summary_df, matching_df, pairs_df, join_pairs(left_df, right_df)
    )
