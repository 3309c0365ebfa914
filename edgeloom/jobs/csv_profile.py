"""Profile the completeness and cardinality of each column in a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.sources.files import read_csv, normalize_column_names


def profile_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a CSV file or directory with ``files.read_csv``, normalize column names and run :func:`profile_columns`."""
    return profile_columns(
        normalize_column_names(read_csv(spark, path, multiline=multiline))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the row, null and distinct counts, total length and top value of each string column in one pass.

    ``top_value`` is the most frequent non-null value, with ties broken by the smallest. If there is none, it is
    null and ``top_count`` is 0. Values are pre-aggregated before the shuffle, so frequent values do not cause skew.
    """
    value_counts_df = (
        df.select(F.posexplode(F.array("*")).alias("number", "value"))
        .groupBy("number", "value")
        .count()
    )
    placeholder_df = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id)", "NULL", "0"
    )
    most_frequent = F.min(
        F.when(
            F.col("value").isNotNull(),
            F.struct((-F.col("count")).alias("rank"), "value"),
        )
    )
    stats = value_counts_df.union(placeholder_df).groupBy("number")
    stats = stats.agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        F.count("value").alias("distinct_count"),
        F.expr("sum(count * coalesce(length(value), 0)) AS total_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rank"], F.lit(0)).alias("top_count"),
    )
    return stats.select(
        F.lit(df.columns)[F.col("number")].alias("column_name"), *stats.columns[1:]
    )
