"""Read and write CSV files, and read plain text files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from edgeloom.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_month_day_year,
)
from edgeloom.graph import require_columns
from edgeloom.sources.csv_records import UNUSED_DELIMITER, read_fields

# RFC 4180: include a header row, escape quotes by doubling them, and preserve whitespace in fields.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    infer_types: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV files with a common header. LF and CRLF line endings may be mixed; empty fields are null.

    Large files are read in parallel. A record with an unclosed quote or the wrong number of fields
    fails the job, so no record is silently dropped or corrupted; only blank lines are skipped. With
    ``multiline``, quoted fields may contain line breaks, which are preserved. This costs a second pass,
    and intermediate data is materialized if any field does span lines.

    All columns are strings by default. With ``infer_types``, a second pass detects numeric columns.
    """
    df = read_fields(spark, path, multiline)
    if not infer_types:
        return df
    columns = [df[i] for i in range(len(df.columns))]

    def infer_type(column: Column) -> Column:
        is_castable = {
            type_name: F.count(column.try_cast(type_name)) == F.count(column)
            for type_name in ("long", "double")
        }
        return (
            F.when(F.count(column) == 0, "string")
            .when(is_castable["long"], "long")
            .when(is_castable["double"], "double")
        )

    inferred_types = df.agg(*map(infer_type, columns)).first()
    return df.select(
        *(
            column.cast(type_name or "string")
            for column, type_name in zip(columns, inferred_types)
        )
    ).toDF(*df.columns)


def read_typed_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    timestamp_format: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read files with :func:`read_csv` and cast them to ``schema``. Values that cannot be cast become null.

    Columns are matched by header name, in any order; see :func:`normalize_column_names`. Timestamps are
    parsed as ISO 8601 unless a format is given.
    """
    target_schema = StructType.fromDDL(schema)
    df = normalize_column_names(read_csv(spark, path, multiline=multiline))
    require_columns(df, "CSV files", *target_schema.names)

    def cast_field(field: StructField) -> Column:
        if not timestamp_format or not field.dataType.typeName().startswith(
            "timestamp"
        ):
            return F.col(field.name).try_cast(field.dataType)
        options = {
            "timestampFormat": timestamp_format,
            "timestampNTZFormat": timestamp_format,
            "sep": UNUSED_DELIMITER,
        }
        return F.from_csv(field.name, f"time {field.dataType.simpleString()}", options)[
            "time"
        ]

    return df.select(*map(cast_field, target_schema)).toDF(*target_schema.names)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename headers like ``Start Station`` to ``start_station``."""
    return df.toDF(*map(_normalize_header, df.columns))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files in the dialect that :func:`read_csv` reads."""
    df.write.options(**CSV_DIALECT, timestampNTZFormat=CSV_TIMESTAMP_FORMAT).csv(path)


def read_stations(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read stations from CSV, parsing numbers and dates. Invalid values become null and their rows are kept."""
    raw_df = normalize_column_names(
        read_csv(spark, path, multiline=multiline)
    ).withColumnRenamed("long", "lon")
    return raw_df.select(
        F.col("station_id").try_cast("long").alias("station_id"),
        "name",
        parse_decimal("lat").alias("lat"),
        parse_decimal("lon").alias("lon"),
        parse_integer("dockcount").alias("dockcount"),
        "landmark",
        parse_month_day_year("installation").alias("installation"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file or directory into one ``line`` per row. Accepts LF, CR and CRLF line endings."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def _normalize_header(header: str) -> str:
    return re.sub(r"\W+", "_", header.lower()).strip("_")
