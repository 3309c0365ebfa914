"""Repair missing or misspelled station names by terminal id, so the affected trips can be included in the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.skew import skew_safe_join


def repair_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Replace each unmatched station name with its terminal's name, if known. Returns one row per input row."""
    repaired_df = trips
    for endpoint in ("start", "end"):
        name_col = f"{endpoint}_station"
        joined_df = _join_station_lookup(
            repaired_df, stations, name_col, f"{endpoint}_terminal"
        )
        resolved_name = F.when(F.col("is_listed"), F.col(name_col)).otherwise(
            F.coalesce("repaired_name", name_col)
        )
        repaired_df = joined_df.withColumn(name_col, resolved_name).select(
            *trips.columns
        )
    return repaired_df


def summarize_unmatched_endpoints(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Count trip endpoints (``end_count``) per unmatched ``raw_name`` and ``terminal``, with any ``repaired_name``."""
    endpoints_df = trips.selectExpr(
        "stack(2, start_station, start_terminal, end_station, end_terminal)"
    )
    counts_df = (
        endpoints_df.toDF("raw_name", "terminal")
        .groupBy("raw_name", "terminal")
        .agg(F.count("*").alias("end_count"))
    )
    unmatched_df = _join_station_lookup(
        counts_df, stations, "raw_name", "terminal"
    ).where("is_listed IS NULL")
    return unmatched_df.select("raw_name", "terminal", "repaired_name", "end_count")


def _join_station_lookup(
    df: DataFrame, stations: DataFrame, name_col: str, terminal_col: str
) -> DataFrame:
    """Add ``is_listed`` (the name is in ``stations``) and ``repaired_name`` (the terminal's minimum station name)."""
    named_stations_df = stations.where("name != ''")
    name_lookup_df = (
        named_stations_df.select("name", F.lit(True))
        .distinct()
        .toDF(name_col, "is_listed")
    )
    terminal_lookup_df = (
        named_stations_df.groupBy("station_id")
        .agg(F.min("name"))
        .toDF(terminal_col, "repaired_name")
    )
    return skew_safe_join(
        skew_safe_join(df, name_lookup_df, name_col, "left"),
        terminal_lookup_df,
        terminal_col,
        "left",
    )
