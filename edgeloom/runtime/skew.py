"""Skew-safe joins and row expansion for data with hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.snapshots import materialize, estimate_partitions

# A join key with more output rows than this is salted into tiles (salt pairs) of at most this size.
PAIRS_PER_TILE = 1_000_000
COPIES_PER_CHUNK = 10_000


def skew_safe_join(
    rows: DataFrame, per_key_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a table of per-key values.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not the case for a side that was just grouped by the key. Exploding that
    side's key from a one-element array forces a separate shuffle.
    """
    return rows.join(per_key_df.withColumn(key, F.explode(F.array(key))), key, how)


def with_group_size(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add the row count of each non-null key. Avoids a window, which would put a whole group in one task."""
    return skew_safe_join(
        rows, rows.groupBy(key).agg(F.count("*").alias(name)), key
    ).select(*rows.columns, name)


def repeat_rows(
    rows: DataFrame, num_copies: Column, index: str | None = None
) -> DataFrame:
    """Repeat each row ``num_copies`` times, numbering the copies from 0 in column ``index`` if given.

    The copies are split into chunks and repartitioned first, so no single task explodes a huge count.
    """
    chunks_df = (
        rows.withColumn("_copies", num_copies.cast("long"))
        .where("_copies > 0")
        .withColumn(
            "_first",
            F.explode(
                F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_CHUNK))
            ),
        )
    )
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    last_index = F.least(F.col("_first") + COPIES_PER_CHUNK, F.col("_copies")) - 1
    return (
        chunks_df.repartition(num_partitions)
        .withColumn(index or "_copy", F.explode(F.sequence("_first", last_index)))
        .drop("_copies", "_first", "_copy")
    )


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], at_most: float = math.inf
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to balance the output across tasks.

    AQE only sees input sizes, so it misses a key whose few thousand rows on each side multiply
    into millions. This function counts rows per key first, salts both sides of each hot key, and
    joins every pair of salts separately. If the output per key is known to be small, pass that
    upper bound as ``at_most`` to skip the count.
    """
    keys = list(keys)
    if fits_one_tile(at_most):
        return left.join(right, keys)
    hot_keys = materialize(
        _find_hot_keys(left, right, keys), F.sum("_pairs").alias("pairs")
    )
    if not hot_keys.rows:
        hot_keys.discard()
        return left.join(right, keys)

    salted_keys = [*keys, "_left", "_right"]
    num_partitions = estimate_partitions(left.sparkSession, hot_keys.metrics["pairs"])
    salted_left = _salt_hot_keys(
        left, hot_keys.frame, keys, own="_left", other="_right"
    ).repartition(num_partitions, *salted_keys)
    salted_right = _salt_hot_keys(
        right, hot_keys.frame, keys, own="_right", other="_left"
    ).repartition(num_partitions, *salted_keys)
    skewed_df = (
        salted_left.hint("merge")
        .join(salted_right, salted_keys)
        .drop("_left", "_right")
    )
    unskewed_df = left.join(hot_keys.frame, keys, "left_anti").join(
        right.join(hot_keys.frame, keys, "left_anti"), keys
    )
    return unskewed_df.unionByName(skewed_df)


def fits_one_tile(num_pairs: float) -> bool:
    """Return whether a join key with ``num_pairs`` output rows is small enough for a single task."""
    return num_pairs <= PAIRS_PER_TILE


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys whose join output exceeds ``PAIRS_PER_TILE``, with the number of salts for each side."""

    def compute_num_salts(own: str, other: str) -> Column:
        return F.ceil(
            F.col(own)
            / F.greatest(
                F.lit(math.isqrt(PAIRS_PER_TILE)), PAIRS_PER_TILE / F.col(other)
            )
        )

    tagged_df = left.select(*keys, F.lit(True).alias("_is_left")).union(
        right.select(*keys, F.lit(False))
    )
    return (
        tagged_df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count_if("_is_left").alias("_left"),
            F.count_if(~F.col("_is_left")).alias("_right"),
        )
        .withColumn("_pairs", F.col("_left").cast("double") * F.col("_right"))
        .where(F.col("_pairs") > PAIRS_PER_TILE)
        .withColumns(
            {
                "_left_bands": compute_num_salts("_left", "_right"),
                "_right_bands": compute_num_salts("_right", "_left"),
            }
        )
        .drop("_left", "_right")
    )


def _salt_hot_keys(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each hot-key row one salt for its own side and replicate it for every salt of the other side.

    The salt is derived from a generated row ID rather than the row's values, which are left unchanged,
    so duplicate rows are distributed too. It is materialized so that retried tasks see the same salts.
    """
    salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), f"{own}_bands")
    salted_df = materialize(
        rows.join(hot_keys_df, keys).select(
            *rows.columns, salt.alias(own), f"{other}_bands"
        )
    ).frame
    return salted_df.select(
        *rows.columns,
        own,
        F.explode(F.sequence(F.lit(0), F.col(f"{other}_bands") - 1)).alias(other),
    )
