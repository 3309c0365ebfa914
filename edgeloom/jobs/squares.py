"""Apply user-supplied squaring functions as UDFs to a Spark DataFrame or a small pandas DataFrame."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from edgeloom.functions.rules import make_typed_udf
from edgeloom.sources.local import TableLike, to_dataframe


def square(number: float) -> float:
    """Square a number, preserving its int or float type. This is the default scalar rule."""
    return number * number


def square_each(numbers: list[int | None]) -> list[float | None]:
    """Square each element as a float, preserving nulls. This is the default array rule."""
    return [None if number is None else square(float(number)) for number in numbers]


def with_squares(
    spark: SparkSession,
    table: TableLike,
    names: Mapping[str, str],
    rule: Callable = square,
) -> DataFrame:
    """Apply ``rule`` to each input column in ``names`` and add the result under the mapped output name.

    Results that are not 32-bit integers become null.
    """
    int_udf = make_typed_udf(rule, "int")
    return to_dataframe(spark, table).withColumns(
        {output_col: int_udf(input_col) for input_col, output_col in names.items()}
    )


def with_squared_lists(
    spark: SparkSession, table: TableLike, column: str, rule: Callable = square_each
) -> DataFrame:
    """Add a ``squares`` column of type ``array<float>`` by applying ``rule`` to each array in ``column``."""
    return to_dataframe(spark, table).withColumn(
        "squares", make_typed_udf(rule, "array<float>")(column)
    )
