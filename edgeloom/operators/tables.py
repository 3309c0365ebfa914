"""General-purpose DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edgeloom.runtime.skew import balanced_join


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def publish_view(df: DataFrame, name: str, schema: str) -> DataFrame:
    """Cast ``df`` to a DDL schema and register it as a temporary view."""
    typed_df = df.to(StructType.fromDDL(schema))
    typed_df.createOrReplaceTempView(name)
    return typed_df


def to_pairs(df: DataFrame, key: Column | str) -> DataFrame:
    """Map each row to the pair (``key``, ``value`` = 1)."""
    return df.select(key).toDF("key").withColumn("value", F.lit(1).cast("long"))


def join_pairs(
    left: DataFrame, right: DataFrame, names: Sequence[str] = ("key", "left", "right")
) -> DataFrame:
    """Inner join two (key, value) DataFrames on their key. Null keys never match."""
    return balanced_join(
        left.toDF("key", "left"), right.toDF("key", "right"), ["key"]
    ).toDF(*names)


def compare_key_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_count`` and ``right_count`` for each non-null ``key`` in either input, with 0 where it is absent."""

    def count_by_key(pairs: DataFrame, name: str) -> DataFrame:
        return (
            pairs.toDF("key", "value")
            .where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.count("*").alias(name))
        )

    joined = count_by_key(left, "left_count").join(
        count_by_key(right, "right_count"), "key", "full"
    )
    return joined.fillna(0, ["left_count", "right_count"])
