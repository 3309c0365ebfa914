"""Live tables built from the trip log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.operators.ordering import get_latest_records
from edgeloom.streaming.live_table import LiveTable, deduplicate_stream

SESSION_GAP = "INTERVAL 60 MINUTES"


def _truncate_to_hour_sql(column: str) -> str:
    """Return SQL truncating a local timestamp to the hour. ``date_trunc`` would convert via the session time zone."""
    return f"make_timestamp_ntz(year({column}), month({column}), day({column}), hour({column}), 0, 0)"


class RouteCounts(LiveTable):
    """Row count (``trip_count``) and latest start time (``last_start``) per route (``src``, ``dst``)."""

    def changes(self, stream: DataFrame) -> DataFrame:
        trips = stream.selectExpr(
            "start_station AS src",
            "end_station AS dst",
            "1L AS trip_count",
            "start_time",
        )
        return trips.dropna(subset=["src", "dst"]).withColumnRenamed(
            "start_time", "last_start"
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        routes = rows.groupBy("src", "dst")
        return routes.agg(
            F.sum("trip_count").alias("trip_count"),
            F.max("last_start").alias("last_start"),
        )


class LatestTrips(LiveTable):
    """An edge table with the latest record for each trip by ``logged_at``, regardless of arrival order."""

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "trip_id",
            "start_station AS src",
            "end_station AS dst",
            "start_time",
            "end_time",
            "duration",
            "logged_at",
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        return get_latest_records(rows, "trip_id", "logged_at")


class HourlyStationFlows(LiveTable):
    """Distinct trip counts for ``departures`` and ``arrivals`` per ``station`` and ``hour_start``."""

    def changes(self, stream: DataFrame) -> DataFrame:
        endpoints = stream.selectExpr(
            "trip_id",
            "stack(2, start_station, start_time, 1L, end_station, end_time, 0L) AS (station, at, departures)",
        )
        events = endpoints.dropna().selectExpr(
            "trip_id",
            "station",
            f"{_truncate_to_hour_sql('at')} AS hour_start",
            "departures",
        )
        return deduplicate_stream(events).selectExpr(
            "station", "hour_start", "departures", "1 - departures AS arrivals"
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("station", "hour_start")
        return grouped.agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )


class BikeSessions(LiveTable):
    """Usage sessions per bike, split where consecutive ride starts are more than an hour apart.

    Each ride starts as its own session, and sessions within the gap are merged. Open sessions are
    therefore always in the table, and a late ride can bridge two existing sessions.
    """

    def changes(self, stream: DataFrame) -> DataFrame:
        rides = deduplicate_stream(
            stream.select("trip_id", "bike_id", "start_time").dropna()
        )
        return rides.selectExpr(
            "bike_id",
            "start_time AS first_start",
            "start_time AS last_start",
            "1L AS ride_count",
        )

    def merge(self, rows: DataFrame) -> DataFrame:
        session_aggs = (
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("ride_count").alias("ride_count"),
        )
        # Sessions that start in the same clock hour always merge. Pre-aggregating them limits the window
        # input to one row per bike and hour, however many rides a bike has.
        hourly = rows.groupBy(
            "bike_id", F.expr(_truncate_to_hour_sql("first_start")).alias("hour")
        ).agg(*session_aggs)
        bike_window = Window.partitionBy("bike_id").orderBy("first_start")
        prev_last_start = F.max("last_start").over(
            bike_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = hourly.withColumn(
            "after_pause", F.col("first_start") > prev_last_start + F.expr(SESSION_GAP)
        )
        sessionized = flagged.withColumn(
            "session", F.count_if("after_pause").over(bike_window)
        )
        return (
            sessionized.groupBy("bike_id", "session").agg(*session_aggs).drop("session")
        )
