"""Deterministic sampling that is independent of input order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key_col: str, fraction: float, seed: int) -> DataFrame:
    """Sample about ``fraction`` of the keys, keeping all rows of each sampled key. Null keys are dropped.

    A key is kept when the first 32 bits of the MD5 of ``"<seed>:<key>"`` are below ``fraction * 2**32``,
    so any system can reproduce the sample and a larger fraction yields a superset of a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    return df.where(
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") < fraction * 2**32
    )
