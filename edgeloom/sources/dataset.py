"""Table and graph loaders for a data directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph

# Explicit schemas avoid a schema inference job on each read and are required for streaming reads.
SCHEMAS = {
    "stations": (
        "station_id bigint, name string, lat string, lon string, dockcount string, landmark string, installation string"
    ),
    "trips": (
        "trip_id bigint, duration bigint, start_time timestamp_ntz, start_station string, start_terminal bigint, "
        "end_time timestamp_ntz, end_station string, end_terminal bigint, bike_id bigint, subscriber_type string, "
        "zip_code string, logged_at timestamp_ntz"
    ),
    "people": "id bigint, name string, age bigint, eye_color string",
    "relationships": "src bigint, dst bigint, relationship string, created_at timestamp_ntz",
    "reporting_lines": "src bigint, dst bigint, weight bigint, relationship string",
    "players": "id string, firstname string, lastname string, rating bigint",
    "teammates": "src string, dst string",
    "junctions": "id string, name string, kind string",
    "roads": "src string, dst string, score bigint",
    "text_lines": "line_id bigint, line string",
    "number_rows": "row_id bigint, integers bigint, floats double, integers_arrays array<bigint>",
    "term_pairs": "term string, amount bigint, feed string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def station_graph(stations: DataFrame, trips: DataFrame) -> Graph:
    """Build a graph with stations as vertices, keyed by name, and trips as edges. Names are not deduplicated."""
    return Graph.from_tables(
        stations, trips, key="name", source="start_station", target="end_station"
    )


def bike_graph(spark: SparkSession, data_dir: str) -> Graph:
    return station_graph(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "trips")
    )


def social_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "relationships"),
    )


def management_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "people"),
        read_table(spark, data_dir, "reporting_lines"),
    )


def team_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "players"), read_table(spark, data_dir, "teammates")
    )


def road_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(
        read_table(spark, data_dir, "junctions"), read_table(spark, data_dir, "roads")
    )
