"""Count the lines of text that contain each of the given letters."""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators.text import count_lines_containing
from edgeloom.sources.files import read_lines


def count_letter_lines(
    spark: SparkSession, path: str, letters: str = "ab"
) -> DataFrame:
    """Return a single row with a ``lines_with_<letter>`` count per letter for a text file or directory."""
    return count_lines_containing(
        read_lines(spark, path), {f"lines_with_{letter}": letter for letter in letters}
    )
