"""Streaming queries that incrementally update a live table. Reruns with the same ``folder`` read only new files."""

from pyspark.sql import DataFrame, SparkSession

from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import SCHEMAS, read_table, table_path
from edgeloom.streaming.links import FollowerCounts, MutualPairs
from edgeloom.streaming.live_table import read_file_stream
from edgeloom.streaming.trips import (
    BikeSessions,
    HourlyStationFlows,
    LatestTrips,
    RouteCounts,
)


def stream_route_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each route's trip count and latest start time as trips arrive."""
    return RouteCounts(spark, _resolve_folder(spark, folder)).catch_up(
        _read_table_stream(spark, data_dir, "trips")
    )


def stream_hourly_station_flows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count deduplicated departures and arrivals per station and hour. Late rows count in their event-time hour."""
    return HourlyStationFlows(spark, _resolve_folder(spark, folder)).catch_up(
        _read_table_stream(spark, data_dir, "trips")
    )


def stream_trip_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert trips into an edge table, keeping the latest version of each regardless of arrival order."""
    return LatestTrips(spark, _resolve_folder(spark, folder)).catch_up(
        _read_table_stream(spark, data_dir, "trips")
    )


def stream_bike_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each bike's trips, starting a new session after a gap of more than one hour."""
    return BikeSessions(spark, _resolve_folder(spark, folder)).catch_up(
        _read_table_stream(spark, data_dir, "trips")
    )


def stream_follower_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each person's follower and following counts. Invalid edges are quarantined."""
    counts = FollowerCounts(
        spark, _resolve_folder(spark, folder), read_table(spark, data_dir, "people")
    )
    return counts.catch_up(_read_table_stream(spark, data_dir, "relationships"))


def stream_mutual_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the id pairs with reciprocal edges and the time each pair became mutual."""
    return MutualPairs(spark, _resolve_folder(spark, folder)).catch_up(
        _read_table_stream(spark, data_dir, "relationships")
    )


def _resolve_folder(spark: SparkSession, folder: str | None) -> str:
    return folder or scratch_path(spark, "stream")


def _read_table_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
