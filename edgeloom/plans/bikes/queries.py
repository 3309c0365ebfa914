"""Bike network queries. Station names are matched exactly, and every trip row counts unless a query says otherwise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions.parsing import parse_decimal
from edgeloom.graph import Graph
from edgeloom.jobs.bike_report import find_disconnected_stations
from edgeloom.jobs.trip_repair import summarize_unmatched_endpoints, repair_trips
from edgeloom.jobs.trip_versions import compare_graphs, publish_trip_graph
from edgeloom.jobs.weekly_report import weekly_report
from edgeloom.operators.communities import maximize_modularity, modularity
from edgeloom.operators.degrees import (
    count_edges_by_pair,
    graph_size,
    in_degrees,
    with_degrees,
)
from edgeloom.operators.distances import first_arrivals
from edgeloom.operators.motifs import Pattern, count_matches, parse_pattern
from edgeloom.operators.nearest import nearest_neighbours
from edgeloom.operators.ordering import sliding_windows, get_latest_records, top
from edgeloom.operators.sampling import hash_sample
from edgeloom.operators.sketches import approx_distinct_count, find_heavy_hitters
from edgeloom.operators.triangles import directed_triangles
from edgeloom.runtime.skew import skew_safe_join, with_group_size
from edgeloom.runtime.snapshots import estimate_partitions
from edgeloom.runtime.storage import scratch_path
from edgeloom.sources.dataset import bike_graph, read_table
from edgeloom.sources.graph_store import load_graph, publish_graph

MAIN_STATION = "Velmora Quay"
MIN_BUCKETS = 16
LAST_WEEK_START = "2024-03-25"
CLOSED_PATTERNS = {
    "shortcut": parse_pattern("ab", "bc", "ac"),
    "ring": parse_pattern("ab", "bc", "cd", "da"),
    "braced_ring": parse_pattern("ab", "bc", "cd", "da", "ac"),
}


def top_in_degree(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the stations with the most arrivals."""
    return top(
        in_degrees(bike_graph(spark, data_dir).edges),
        count,
        [F.desc("in_degree"), "id"],
    )


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct station rows and the trips in the bike graph."""
    return graph_size(bike_graph(spark, data_dir))


def station_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct station row as a vertex, with its departure and arrival counts."""
    attributes = (
        "id",
        "station_id",
        "lat",
        "lon",
        "dockcount",
        "landmark",
        "installation",
    )
    station_degrees = with_degrees(bike_graph(spark, data_dir))
    return station_degrees.selectExpr(
        *attributes, "out_degree AS departures", "in_degree AS arrivals"
    )


def station_incident_subgraph(
    spark: SparkSession, data_dir: str, station: str = MAIN_STATION
) -> DataFrame:
    """Return all stations, and the trips that start or end at ``station``."""
    return (
        bike_graph(spark, data_dir)
        .incident_to(station)
        .as_rows(["id", "station_id"], ["trip_id", "src", "dst"])
    )


def route_counts(
    spark: SparkSession, data_dir: str, station: str = MAIN_STATION
) -> DataFrame:
    """Count the trips on each route that starts or ends at ``station``. The other endpoint may be null."""
    return count_edges_by_pair(
        bike_graph(spark, data_dir).incident_to(station).edges, "trip_count"
    )


def top_routes(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the routes with the most trips."""
    return top(
        count_edges_by_pair(_trips_with_endpoints(spark, data_dir), "trip_count"),
        count,
        [F.desc("trip_count"), "src", "dst"],
    )


def route_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each direction for each station pair, to show where bikes accumulate."""
    trips = _trips_with_endpoints(spark, data_dir).where("src != dst")
    pairs = trips.groupBy(
        F.least("src", "dst").alias("a_id"), F.greatest("src", "dst").alias("b_id")
    )
    trip_counts = pairs.agg(
        F.expr("count_if(src < dst) AS ab_trips"),
        F.expr("count_if(src > dst) AS ba_trips"),
    )
    return trip_counts.selectExpr(
        "*",
        "ab_trips - ba_trips AS net_trips",
        "ab_trips > 0 AND ba_trips > 0 AS is_mutual",
    )


def town_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, route count and mean trip duration between and within towns."""
    towns = _station_towns(spark, data_dir)
    routes = _trips_with_endpoints(spark, data_dir).groupBy("src", "dst")
    routes = routes.agg(
        F.count("*").alias("trips"),
        F.expr("count_if(duration > 0) AS timed_trips"),
        F.expr("sum(double(duration)) FILTER (WHERE duration > 0) AS seconds"),
    )
    town_routes = skew_safe_join(
        skew_safe_join(routes, towns.toDF("src", "from_town"), "src"),
        towns.toDF("dst", "to_town"),
        "dst",
    )
    return town_routes.groupBy("from_town", "to_town").agg(
        F.sum("trips").alias("trip_count"),
        F.count("*").alias("route_count"),
        F.try_divide(F.sum("seconds"), F.sum("timed_trips")).alias("mean_duration"),
    )


def station_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed walks of three routes, each with its number of matching trip combinations."""
    routes = bike_graph(spark, data_dir).merged_edges(F.count("*").alias("trips"))
    return directed_triangles(routes).selectExpr(
        "ab.src AS a_id",
        "bc.src AS b_id",
        "ca.src AS c_id",
        "CAST(ab.trips AS DECIMAL(38, 0)) * bc.trips * ca.trips AS match_count",
    )


def sampled_components(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return the stations disconnected from the first station in a sample of the trips, with their components."""
    return find_disconnected_stations(bike_graph(spark, data_dir), fraction, seed)


def modularity_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Group stations into service areas by maximizing modularity, labelling each area with its first station."""
    communities = maximize_modularity(
        bike_graph(spark, data_dir).ids_only(), resolution
    )
    return with_group_size(
        communities, "community", "community_size"
    ).withColumnRenamed("id", "station")


def town_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of grouping stations by town, as a baseline for the detected service areas."""
    towns = _station_towns(spark, data_dir).toDF("id", "community")
    return modularity(Graph(towns, bike_graph(spark, data_dir).edges), towns)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, origin: str = MAIN_STATION
) -> DataFrame:
    """Return the earliest arrival time at each station from ``origin``, following trips in chronological order."""
    trips = bike_graph(spark, data_dir).edges
    return first_arrivals(trips, origin, "start_time", "end_time").withColumnRenamed(
        "id", "station"
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count van relocations per terminal pair, where a bike ended a trip at one and started its next at the other."""
    trip_pairs = _consecutive_trips(
        spark, data_dir, ["before", "after"], ["start_terminal", "end_terminal"]
    )
    moves = trip_pairs.selectExpr(
        "before.end_terminal from_terminal",
        "after.start_terminal to_terminal",
        "after.bike_id",
    )
    terminal_pairs = moves.where("from_terminal != to_terminal").groupBy(
        "from_terminal", "to_terminal"
    )
    return terminal_pairs.agg(
        F.count("*").alias("move_count"),
        F.count_distinct("bike_id").alias("bike_count"),
    )


def bike_triangle_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of three consecutive trips that took a bike through three distinct stations and back to the first."""
    trip_triples = _consecutive_trips(
        spark, data_dir, ["ab", "bc", "ca"], ["src", "dst", "end_time"]
    )
    closed_tours = trip_triples.where(
        "ab.dst = bc.src AND bc.dst = ca.src AND ca.dst = ab.src"
    )
    return closed_tours.where(
        "ab.src != bc.src AND bc.src != ca.src AND ca.src != ab.src"
    ).selectExpr(
        "ab.trip_id AS first_trip_id",
        "ab.bike_id",
        "ab.src AS a_id",
        "bc.src AS b_id",
        "ca.src AS c_id",
        "ab.start_time AS started_at",
        "ca.end_time AS ended_at",
    )


def trip_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips as edges weighted by minutes ridden, with infinite cost for a null endpoint or invalid duration."""
    is_incomplete = F.col("src").isNull() | F.col("dst").isNull()
    minutes = F.col("duration") / 60
    kind = (
        F.when(is_incomplete, "incomplete")
        .when(F.col("src") == F.col("dst"), "round")
        .otherwise("one_way")
    )
    cost = F.when(~is_incomplete & (F.col("duration") >= 0), minutes).otherwise(
        float("inf")
    )
    return bike_graph(spark, data_dir).edges.select(
        "trip_id",
        "src",
        "dst",
        minutes.alias("duration_minutes"),
        kind.alias("trip_kind"),
        cost.alias("edge_cost"),
    )


def trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of trips that keeps all versions of a trip together."""
    trips = read_table(spark, data_dir, "trips").select(
        "trip_id", "start_station", "end_station", "logged_at"
    )
    return hash_sample(trips, "trip_id", fraction, seed)


def trips_to_unlisted_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose non-null end station has no match in the stations table."""
    station_names = read_table(spark, data_dir, "stations").select(
        F.col("name").alias("end_station")
    )
    trips = read_table(spark, data_dir, "trips").where("end_station IS NOT NULL")
    return trips.join(station_names, "end_station", "left_anti").select(
        "trip_id", "end_station", "end_terminal"
    )


def trip_endpoint_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and misspelt station names in trips, each with the correct name looked up by terminal."""
    return summarize_unmatched_endpoints(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "stations")
    )


def repaired_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full trip log, with unmatched station names replaced by the names looked up by terminal."""
    return repair_trips(
        read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "stations")
    )


def approx_station_variety(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's departure count, with approximate distinct counts of destinations and bikes."""
    departures = read_table(spark, data_dir, "trips").where("start_station IS NOT NULL")
    return departures.groupBy(F.col("start_station").alias("station")).agg(
        F.count("*").alias("trip_count"),
        approx_distinct_count("end_station").alias("destination_count"),
        approx_distinct_count("bike_id").alias("bike_count"),
    )


def approx_route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's median and 95th-percentile trip duration, for use as edge weights."""
    routes = (
        _trips_with_endpoints(spark, data_dir)
        .where("duration > 0")
        .groupBy("src", "dst")
    )
    quantiles = F.percentile_approx("duration", [0.5, 0.95], accuracy=2000)
    return routes.agg(
        F.count("*").alias("trip_count"),
        quantiles[0].alias("median_duration"),
        quantiles[1].alias("p95_duration"),
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the routes that account for at least ``min_share`` of trips, without counting every route."""
    heavy_hitters = find_heavy_hitters(
        _trips_with_endpoints(spark, data_dir), ["src", "dst"], min_share
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_trips")


def _station_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station name to its town, taken as its minimum ``landmark``. Stations without one are dropped."""
    return (
        read_table(spark, data_dir, "stations")
        .groupBy("name")
        .agg(F.min("landmark").alias("town"))
        .dropna()
    )


def _trips_with_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips with non-null ``src`` and ``dst``, whether or not those are in the stations table."""
    return bike_graph(spark, data_dir).edges.where(
        "src IS NOT NULL AND dst IS NOT NULL"
    )


def _consecutive_trips(
    spark: SparkSession, data_dir: str, names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return sliding windows of consecutive trips per bike, using the latest version of each trip."""
    trips = bike_graph(spark, data_dir).edges.select(
        "trip_id", "logged_at", "bike_id", "start_time", *columns
    )
    latest_trips = (
        get_latest_records(trips, "trip_id", "logged_at")
        .where("start_time IS NOT NULL")
        .drop("logged_at")
    )
    return sliding_windows(latest_trips, "bike_id", ["start_time", "trip_id"], names)


def weekly_network_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly traffic, new routes, connected components and the busiest destination from one cached graph."""
    return weekly_report(
        read_table(spark, data_dir, "stations"), read_table(spark, data_dir, "trips")
    )


def station_pattern_counts(
    spark: SparkSession,
    data_dir: str,
    patterns: Mapping[str, Pattern] = CLOSED_PATTERNS,
) -> DataFrame:
    """Count the closed route motifs over three or four distinct stations that start at each station."""
    return count_matches(bike_graph(spark, data_dir), patterns)


def trip_graph_versions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    old_before: str = LAST_WEEK_START,
) -> DataFrame:
    """Return the stations and routes that changed between two published versions of the trip graph, a week apart."""
    trip_log, location = read_table(spark, data_dir, "trips"), location or scratch_path(
        spark, "trip-graph"
    )
    versions = [
        publish_trip_graph(trips, location)
        for trips in (trip_log.where(F.col("logged_at") < old_before), trip_log)
    ]
    changes = compare_graphs(
        *(load_graph(spark, location, version) for version in versions)
    )
    return changes.replace({"vertex": "station", "edge": "route"}, subset=["kind"])


def town_departures(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Aggregate departures by town and subscriber type, from a bucketed graph that co-locates trips and stations.

    A station listed in several towns is assigned to the first by name. Trips from unmatched stations are excluded.
    """
    stations = read_table(spark, data_dir, "stations").groupBy(
        F.col("name").alias("id")
    )
    trips = read_table(spark, data_dir, "trips").withColumnsRenamed(
        {"start_station": "src", "end_station": "dst"}
    )
    graph = Graph(stations.agg(F.min("landmark").alias("town")), trips)
    location = location or scratch_path(spark, "trip-graph")
    version = publish_graph(
        graph,
        location,
        buckets=max(MIN_BUCKETS, estimate_partitions(spark, trips.count())),
    )
    departures = (
        load_graph(spark, location, version)
        .edges_with_sources()
        .groupBy("src.town", "edge.subscriber_type")
    )
    return departures.agg(
        F.count("*").alias("trip_count"),
        F.max("edge.duration").alias("longest_duration"),
    )


def nearest_stations(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each station's ``count`` nearest neighbours by coordinates, with the number of trips to each."""
    coordinates = {name: parse_decimal(name) for name in ("lat", "lon")}
    points = read_table(spark, data_dir, "stations").withColumns(
        {"id": F.col("name"), **coordinates}
    )
    trip_counts = (
        read_table(spark, data_dir, "trips")
        .groupBy("start_station", "end_station")
        .count()
    )
    neighbours = nearest_neighbours(points, count)
    joined = neighbours.join(
        trip_counts.toDF("id", "neighbour_id", "trips"), ["id", "neighbour_id"], "left"
    )
    return joined.selectExpr(*neighbours.columns, "nvl(trips, 0) AS trip_count")
