"""A validating CSV reader that reads even a single large file in parallel.

Spark's built-in reader either splits a file and misreads quoted line breaks, or reads it in one task and
infers the line ending from the first line. It also silently tolerates malformed records. This reader finds
record boundaries first, then validates each record against the RFC 4180 grammar before splitting it into fields.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped

# Matches a quoted field with embedded quotes doubled, or a field that does not start with a quote.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,\n]*+)'

# A longer record is assumed to contain an unclosed quote and is rejected before its lines are concatenated.
MAX_RECORD_BYTES = 64 << 20

# Control characters used as a dummy delimiter when a line must not be split.
UNUSED_DELIMITER = "\x1f\x1e\x1d"


class MalformedCsvError(ValueError):
    """Raised when CSV files cannot be split into records."""


@scoped
def read_fields(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read CSV files into one string column per header field. Empty fields are null; see ``files.read_csv``."""
    header_row = spark.read.text(path).first()
    if header_row is None or not header_row.value:
        raise MalformedCsvError(f"{path} has no header")
    column_names = next(csv.reader([header_row.value]))
    if multiline or len(column_names) == 1:
        # In a single-column file, a blank line is a valid record.
        records_df = _read_multiline_records(spark, path, header_row.value).where(
            (F.trim("record") != "") | (len(column_names) == 1)
        )
    else:
        records_df = _read_single_line_records(spark, path, header_row.value)
    # Unlike a projection, explode is not pruned, so validation runs even for queries that use none of the fields.
    fields_df = records_df.select(
        F.explode(F.array(_parse_fields(F.col("record"), len(column_names)))).alias(
            "fields"
        )
    )
    return fields_df.select(
        *(
            _unquote(F.col("fields")[i]).alias(name)
            for i, name in enumerate(column_names)
        )
    )


def _read_single_line_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read each line as a ``record``. Spark validates and skips each file's header as a single column name."""
    reader = spark.read.schema(StructType().add(header, StringType()))
    lines = reader.csv(
        path,
        header=True,
        enforceSchema=False,
        sep=UNUSED_DELIMITER,
        quote="",
        mode="FAILFAST",
    )
    return lines.toDF("record")


def _read_multiline_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read records whose quoted fields may span multiple lines."""
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        position.alias("place"),
        F.col("value").alias("record"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("toggles"),
    )
    stripped_record = F.regexp_replace("record", r"\r\z", "")
    is_header = F.lower(stripped_record) == F.lower(F.lit(header))
    if _are_single_line_records(lines, is_header):
        return lines.where(~is_header).select(stripped_record.alias("record"))

    snapshot = materialize(lines, F.sum("toggles").alias("toggles"))
    records_df = (
        _merge_continuation_lines(snapshot.frame)
        if snapshot.metrics["toggles"]
        else snapshot.frame
    )
    records_df = records_df.withColumn("record", stripped_record)

    headers_df = materialize(
        records_df.groupBy("file").agg(
            F.min(F.struct("place", "record")).alias("first")
        )
    ).frame
    if mismatch := headers_df.where(
        F.lower("first.record") != F.lower(F.lit(header))
    ).first():
        raise MalformedCsvError(f"The header of {mismatch.file} is not {header!r}")
    return skew_safe_join(records_df, headers_df, "file").where(
        F.col("place") != F.col("first.place")
    )


def _are_single_line_records(lines: DataFrame, is_header: Column) -> bool:
    """Return whether every line is a complete record and each file has the header on its first line only.

    Such lines need no stable ordering, so they do not have to be materialized.
    """
    agg_exprs = (
        "sum(toggles) AS toggles",
        "count(header) AS headers",
        "min(header) <=> min(place.line) AS is_headed",
    )
    flagged_df = lines.withColumn("header", F.when(is_header, F.col("place.line")))
    block_stats_df = flagged_df.groupBy("file", "place.block").agg(
        *map(F.expr, agg_exprs)
    )
    return block_stats_df.where(
        "toggles > 0 OR IF(block = 0, headers != 1 OR NOT is_headed, headers > 0)"
    ).isEmpty()


def _merge_continuation_lines(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A line starts a record if an even number of quotes precede it in its file."""
    record_start_expr = "1 - (total - toggles) % 2 AS begins"
    flagged_df = _with_running_sum(lines, "toggles").selectExpr(
        "file", "place", "record", record_start_expr
    )
    by_record = materialize(
        _with_running_sum(materialize(flagged_df).frame, "begins")
    ).frame.groupBy("file", "total")
    if (
        oversized := by_record.agg(F.sum(F.octet_length("record")).alias("n"))
        .where(F.col("n") > MAX_RECORD_BYTES)
        .first()
    ):
        raise MalformedCsvError(
            f"Record {oversized.total} of {oversized.file} has an unclosed quote"
        )
    record_text = F.concat_ws(
        "\n", F.sort_array(F.collect_list(F.struct("place", "record")))["record"]
    )
    return materialize(
        by_record.agg(F.min("place").alias("place"), record_text.alias("record"))
    ).frame


def _with_running_sum(lines: DataFrame, name: str) -> DataFrame:
    """Add the per-file running sum of column ``name`` as ``total``. No window spans more than one block's lines."""
    lines = lines.withColumn("block", F.struct("file", "place.block"))
    block_sums_df = lines.groupBy("block").agg(F.sum(name).alias("own"))
    block_offset = F.sum("own").over(
        Window.partitionBy("block.file").orderBy("block.block")
    ) - F.col("own")
    sum_within_block = F.sum(name).over(
        Window.partitionBy("block").orderBy("place.line")
    )
    offsets_df = block_sums_df.select("block", block_offset.alias("before"))
    return lines.join(offsets_df, "block").withColumn(
        "total", sum_within_block + F.col("before")
    )


def _parse_fields(record: Column, count: int) -> Column:
    error_prefix = f"Malformed CSV record, with an unclosed quote or other than {count} fields (see multiline): "
    split_fields = F.split(record, ",")
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return (
        F.when(~record.contains('"') & (F.size(split_fields) == count), split_fields)
        .when(
            record.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{count - 1}}}+\z"),
            regex_fields,
        )
        .otherwise(
            F.raise_error(
                F.concat_ws("", F.lit(error_prefix), F.left(record, F.lit(500)))
            )
        )
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
