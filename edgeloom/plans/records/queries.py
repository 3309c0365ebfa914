"""Queries over text lines, numbers and key-value pairs, including Python UDFs and custom sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.arrays import lookup_by_position, square_elements
from edgeloom.jobs.collection_report import build_collection_report
from edgeloom.jobs.squares import square, square_each, with_squared_lists, with_squares
from edgeloom.operators.ordering import top
from edgeloom.operators.tables import compare_key_counts, join_pairs, to_pairs
from edgeloom.operators.text import count_words
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import read_table
from edgeloom.sources.row_sink import JsonLinesSink, Sink, write_to_sink

COMPASS_LABELS = ("north", "east", "south", "west", "centre")
SEARCH_TEXT = "spark"
INITIAL_TOTAL = 10


def collection_report(
    spark: SparkSession, data_dir: str, sink: Sink | None = None
) -> DataFrame:
    """Summarize all three datasets in one row and write every line to ``sink`` (default: a scratch directory)."""
    report = build_collection_report(
        spark,
        read_table(spark, data_dir, "text_lines"),
        read_table(spark, data_dir, "number_rows").select("integers"),
        *_read_feeds(spark, data_dir),
        sink=sink or JsonLinesSink(spark, scratch_path(spark, "lines")),
        needle=SEARCH_TEXT,
        position=2,
        start=INITIAL_TOTAL,
    )
    return report.summary.withColumnsRenamed(
        {"matching_lines": "spark_lines", "line_at_position": "third_line"}
    )


def lines_containing(
    spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT
) -> DataFrame:
    """Return the lines that contain ``text`` as a literal substring."""
    return read_table(spark, data_dir, "text_lines").where(F.col("line").contains(text))


def map_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line to the pair (line, 1) for aggregation by key."""
    return to_pairs(read_table(spark, data_dir, "text_lines"), "line")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word and the number of lines that contain it."""
    return count_words(read_table(spark, data_dir, "text_lines"))


def pair_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the two feeds on term, returning every combination of their amounts."""
    return join_pairs(
        *_read_feeds(spark, data_dir), names=("term", "x_amount", "y_amount")
    )


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's row count in both feeds, showing which terms an inner join would drop."""
    return compare_key_counts(*_read_feeds(spark, data_dir)).toDF(
        "term", "x_count", "y_count"
    )


def doubled_first_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Double the first ten numbers, returning null on 64-bit overflow."""
    doubled = read_table(spark, data_dir, "number_rows").selectExpr(
        "row_id", "try_multiply(integers, 2) AS doubled"
    )
    return top(doubled, 10, ["row_id"])


def position_lookup(
    spark: SparkSession, data_dir: str, values: Sequence[str] = COMPASS_LABELS
) -> DataFrame:
    """Return each number with the entry at that index in the small lookup list ``values``."""
    entry = lookup_by_position(values, F.col("integers"))
    return read_table(spark, data_dir, "number_rows").select(
        "row_id", "integers", entry.alias("entry")
    )


def user_function_squares(
    spark: SparkSession, data_dir: str, rule: Callable = square
) -> DataFrame:
    """Apply a Python UDF to an integer and a float column. Results that are not 32-bit integers become null."""
    numbers = read_table(spark, data_dir, "number_rows").select(
        "row_id", "integers", "floats"
    )
    return with_squares(
        spark, numbers, {"integers": "int_squared", "floats": "float_squared"}, rule
    )


def array_squares(
    spark: SparkSession, data_dir: str, rule: Callable = square_each
) -> DataFrame:
    """Apply a Python UDF that maps each array to an array of 32-bit floats, then explode the result."""
    numbers = read_table(spark, data_dir, "number_rows")
    return _explode_squares(with_squared_lists(spark, numbers, "integers_arrays", rule))


def array_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square array elements as 32-bit floats in the JVM, without a Python UDF, then explode the result."""
    numbers = read_table(spark, data_dir, "number_rows")
    return _explode_squares(
        numbers.withColumn("squares", square_elements("integers_arrays"))
    )


def row_sink_with_total(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the numbers to a Python sink on the executors and read them back with the accumulated total."""
    numbers = read_table(spark, data_dir, "number_rows").select("row_id", "integers")
    sink = JsonLinesSink(spark, folder or scratch_path(spark, "numbers"))
    write_result = write_to_sink(
        numbers, sink, total_of="integers", start=INITIAL_TOTAL
    )
    written_df = sink.read(spark, numbers.schema.toDDL())
    return written_df.withColumn(
        "side_total", F.lit(write_result.total).cast("decimal(38,0)")
    )


def _explode_squares(df: DataFrame) -> DataFrame:
    elements = df.selectExpr(
        "row_id",
        "array_size(squares) size",
        "posexplode_outer(squares) AS (index, squared)",
    )
    return elements.selectExpr(
        "row_id",
        "bigint(index) AS element_index",
        "bigint(size) AS list_size",
        "squared",
    )


def _read_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    pairs = read_table(spark, data_dir, "term_pairs")
    return [
        pairs.where(F.col("feed") == feed).select("term", "amount")
        for feed in ("x", "y")
    ]
