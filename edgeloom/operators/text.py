"""Line and word counts over text. Matching is literal and case-sensitive, with no normalisation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^ \t\r\n]+"


def count_lines_containing(
    lines: DataFrame, substrings: Mapping[str, str], column: str = "line"
) -> DataFrame:
    """Count the lines containing each substring in a single scan. Return one row with a column per ``substrings`` key."""
    return lines.agg(
        *(
            F.count_if(F.col(column).contains(text)).alias(name)
            for name, text in substrings.items()
        )
    )


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return each ``word`` with its total ``occurrences`` and the number of lines containing it (``line_count``).

    Each line emits its words followed by its distinct words, so both counts are simple sums that
    are partially aggregated before a single shuffle.
    """
    words = lines.select(
        F.regexp_extract_all(column, F.lit(WORD_PATTERN), 0).alias("words")
    )
    concatenated = words.select(
        F.size("words").alias("length"),
        F.concat("words", F.array_distinct("words")).alias("words"),
    )
    exploded = concatenated.select(
        "length", F.posexplode_outer("words").alias("index", "word")
    )
    counts = exploded.groupBy("word").agg(
        F.count_if(F.col("index") < F.col("length")).alias("occurrences"),
        F.count_if(F.col("index") >= F.col("length")).alias("line_count"),
    )
    return counts.where("occurrences > 0")
