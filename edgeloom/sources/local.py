"""Create small DataFrames from in-memory data on the driver. Read large inputs from files instead."""

from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

TableLike = DataFrame | pd.DataFrame | Iterable


def to_dataframe(
    spark: SparkSession, data: TableLike, schema: str | list[str] | None = None
) -> DataFrame:
    """Convert a pandas DataFrame, tuples or scalars to a Spark DataFrame. A Spark DataFrame is returned unchanged.

    ``schema`` is a list of column names or a DDL string such as ``"id long, name string"``.
    Array columns may contain lists of different lengths.
    """
    if isinstance(data, DataFrame):
        return data
    if isinstance(data, pd.DataFrame):
        return spark.createDataFrame(
            pa.Table.from_pandas(data, preserve_index=False), schema
        )
    return spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in data], schema
    )
