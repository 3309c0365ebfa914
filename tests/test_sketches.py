from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.sketches import approx_distinct_count, find_heavy_hitters
from edgeloom.plans.bikes.queries import approx_route_durations, approx_station_variety
from edgeloom.plans.social.queries import approx_three_hop_reach
from edgeloom.sources.dataset import read_table, social_graph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import table


def test_approx_distinct_count_includes_empty_strings_and_ignores_nulls(spark):
    df = table(
        spark,
        [(1, ""), (1, "x"), (1, "x"), (1, None), (2, None)],
        "key long, value string",
    )
    assert_same_rows(
        df.groupBy("key").agg(approx_distinct_count("value")), [(1, 2), (2, 0)]
    )


def test_finds_heavy_hitters_in_long_tailed_data_across_partitions(spark):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 45 = 1 THEN -2 WHEN id % 90 = 2 THEN NULL ELSE id END"
    )
    df = spark.range(9000, numPartitions=7).select(key.alias("key"))
    assert_same_rows(find_heavy_hitters(df, ["key"], 0.02), [(-1, 3000), (-2, 200)])


def test_approx_station_variety(spark, medium_data):
    departures = defaultdict(list)
    for trip in (
        read_table(spark, medium_data, "trips")
        .where("start_station IS NOT NULL")
        .collect()
    ):
        departures[trip.start_station].append(trip)
    rows = approx_station_variety(spark, medium_data).collect()
    assert {row.station: row.trip_count for row in rows} == {
        name: len(trips) for name, trips in departures.items()
    }
    for row in rows:
        for estimate, column in (
            (row.destination_count, "end_station"),
            (row.bike_count, "bike_id"),
        ):
            exact_count = len(
                {trip[column] for trip in departures[row.station]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_route_durations(spark, medium_data):
    durations = defaultdict(list)
    trips = read_table(spark, medium_data, "trips").select(
        "start_station", "end_station", "duration"
    )
    for src, dst, duration in trips.dropna().where("duration > 0").collect():
        durations[src, dst].append(duration)
    rows = approx_route_durations(spark, medium_data).collect()
    assert {(row.src, row.dst): row.trip_count for row in rows} == {
        k: len(v) for k, v in durations.items()
    }
    for row in rows:
        route_durations = durations[row.src, row.dst]
        for estimate, quantile in (
            (row.median_duration, 0.5),
            (row.p95_duration, 0.95),
        ):
            assert estimate in route_durations
            assert sum(value <= estimate for value in route_durations) >= (
                quantile - 0.01
            ) * len(route_durations)
            assert sum(value < estimate for value in route_durations) <= (
                quantile + 0.01
            ) * len(route_durations)


def test_approx_three_hop_reach(spark, medium_data):
    graph = social_graph(spark, medium_data)
    neighbours = brute_force.neighbours(graph.valid_edges().collect())
    reachable = {row.id: {row.id} for row in graph.vertices.collect()}
    for _ in range(3):
        reachable = {
            v: ids.union(*(reachable[u] for u in neighbours[v]))
            for v, ids in reachable.items()
        }
    estimates = dict(approx_three_hop_reach(spark, medium_data).collect())
    assert estimates == pytest.approx(
        {vertex: len(ids) for vertex, ids in reachable.items()}, rel=0.1, abs=2
    )
    assert all(estimates[vertex] == 1 for vertex in reachable if not neighbours[vertex])
