from datetime import datetime

import pytest

from edgeloom import Graph
from edgeloom.jobs.bike_report import bike_report
from edgeloom.jobs.collection_report import build_collection_report
from edgeloom.jobs.component_table import ComponentTable
from edgeloom.jobs.letter_counts import count_letter_lines
from edgeloom.jobs.social_report import SocialReport
from edgeloom.jobs.trip_ingest import ingest_trips, read_ingested
from edgeloom.jobs.trip_repair import repair_trips
from edgeloom.jobs.weekly_report import WeeklyNetwork
from edgeloom.sources.batch_table import BatchTable
from edgeloom.sources.dataset import SCHEMAS
from edgeloom.sources.files import read_stations, write_csv
from edgeloom.sources.row_sink import JsonLinesSink
from tests import brute_force
from tests.comparison import assert_same_rows, physical_plan
from tests.graphs import SampleGraph, friends_graph, random_sample_graph, table


def make_trip_row(
    trip_id, logged_at, src="A", dst="B", start=1, end=2, terminals=(1, 2)
):
    start, end, logged_at = (
        hour and datetime(2024, 3, 10, hour, 30, 0, 7)
        for hour in (start, end, logged_at)
    )
    return (
        trip_id,
        60,
        start,
        src,
        terminals[0],
        end,
        dst,
        terminals[1],
        5,
        "Customer",
        None,
        logged_at,
    )


def test_bike_report(spark, tmp_path):
    (tmp_path / "stations.csv").write_text(
        "station_id,name\n1,A\n1,A\n2,B\n3,C\n4,D\n5,E\n6,\n"
    )
    (tmp_path / "trips.csv").write_text(
        "Trip ID,Start Station,End Station\n1,A,B\n2,A,B\n3,,A\n4,D,C\n5,C,X\n6,X,A\n"
    )
    report = bike_report(
        spark,
        f"{tmp_path}/stations.csv",
        f"{tmp_path}/trips.csv",
        "A",
        top=2,
        fraction=1,
    )
    assert_same_rows(
        report,
        [
            ("stations", None, None, 6),
            ("graph_trips", None, None, 6),
            ("source_trips", None, None, 6),
            ("route", "A", "B", 2),
            ("route", None, "A", 1),
            ("route", "X", "A", 1),
            ("top_arrivals", "A", None, 2),
            ("top_arrivals", "B", None, 2),
            ("component", "C", "C", None),
            ("component", "D", "C", None),
            ("component", "E", "E", None),
        ],
    )


def test_ingest_classifies_every_row_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_trip_row(1, 3),
        make_trip_row(1, 4),
        make_trip_row(1, 4),
        make_trip_row(2, 3),
    ]
    rows += [
        make_trip_row(2, 4, dst=""),
        make_trip_row(3, 3, start=5),
        make_trip_row(4, 3, src="a"),
    ]
    write_csv(
        table(
            spark,
            [*rows, make_trip_row(None, 3), make_trip_row(None, 3, dst="A")],
            SCHEMAS["trips"],
        ),
        f"{tmp_path}/csv",
    )
    ingest_args = (
        spark,
        f"{tmp_path}/csv",
        table(spark, ["A", "B", "B", None], "name string"),
        f"{tmp_path}/out",
    )

    def assert_expected_tables(tables):
        assert_same_rows(
            tables.edges.select("trip_id", "src", "logged_at", "copies"),
            [(1, "A", rows[1][-1], 2)],
        )
        rejected = [
            (1, "superseded"),
            (2, "superseded"),
            (2, "missing_field"),
            (3, "bad_time"),
            (4, "unknown_station"),
        ]
        assert_same_rows(
            tables.quarantine.select("trip_id", "status"),
            rejected + [(None, "missing_key")] * 2,
        )

    def fail_after_first_write(*args, replace=BatchTable.replace):
        replace(*args)
        raise InterruptedError

    assert_expected_tables(ingest_trips(*ingest_args))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "replace", fail_after_first_write)
        ingest_trips(*ingest_args)
    assert_expected_tables(read_ingested(spark, f"{tmp_path}/out"))
    assert_expected_tables(ingest_trips(*ingest_args))


def test_repair_preserves_valid_station_names_and_all_rows(spark):
    station_rows = [(1, "A"), (1, "A"), (2, "C"), (2, "B"), (2, ""), (3, None)]
    stations = table(spark, station_rows, "station_id long, name string")
    unrepairable = make_trip_row(3, 1, "?", None, terminals=(3, None))
    trips = table(
        spark,
        [make_trip_row(1, 1, "a ", None)] * 2
        + [make_trip_row(2, 1, "C", ""), unrepairable],
        SCHEMAS["trips"],
    )
    assert_same_rows(
        repair_trips(trips, stations),
        [
            make_trip_row(1, 1),
            make_trip_row(1, 1),
            make_trip_row(2, 1, "C"),
            unrepairable,
        ],
    )


def test_component_table_updates_incrementally(spark, tmp_path):
    sample = random_sample_graph(23, vertices=70, edges=50)
    initial, *batches = (
        SampleGraph(sample.ids, sample.rows[start::3]) for start in range(3)
    )
    component_table = ComponentTable(spark, str(tmp_path))
    component_table.build(initial.graph(spark))
    for batch_id, batch in [
        (1, batches[0]),
        (1, batches[0]),
        (2, batches[1]),
        (3, batches[1]),
    ]:
        ComponentTable(spark, str(tmp_path)).update(batch.graph(spark).edges, batch_id)
    assert dict(component_table.labels(through=0).collect()) == brute_force.components(
        sample.ids, initial.edges
    )
    assert_same_rows(
        component_table.labels(),
        brute_force.components(sample.ids, sample.edges).items(),
    )


def test_social_report_returns_expected_tables(spark):
    graph = friends_graph(spark)
    report = SocialReport(
        Graph(graph.vertices.selectExpr("*", "upper(id) AS name"), graph.edges),
        "E",
        ["a", "d"],
    )
    assert_same_rows(
        report.mutual_links.select("a.name", "b.age"), [("B", 30), ("C", 36)]
    )
    assert_same_rows(
        report.friend_subgraph.edges.select("src", "dst"), [("a", "b"), ("a", "e")]
    )
    assert_same_rows(report.search_paths.select("vertices.id"), [(["e", "f", "c"],)])
    assert (
        "".join(row.id for row in report.top_degree_ratios.orderBy("place").collect())
        == "bcdfae"
    )
    assert dict(report.summary.collect()) == {
        "youngest_age": 29,
        "follow_edges": 4,
        "two_hop_chains": 8,
        "mutual_links": 2,
        "mutual_over_30": 1,
        "subgraph_edges": 2,
        "subgraph_vertices": 3,
        "search_hops": 2,
        "ratio_vertices": 6,
        "landmark_pairs": 6,
        "summed_ages": 526,
    }


def test_collection_report_accepts_local_lists(spark, tmp_path):
    lines = ["flint", None, "a spark", "sparks", "Spark"]
    sink = JsonLinesSink(spark, f"{tmp_path}/lines")
    pairs = [("k", 1), ("m", 4), (None, 0)], [("k", 2), ("m", 5), (None, 0)]
    report = build_collection_report(
        spark,
        lines,
        range(1, 6),
        *pairs,
        sink=sink,
        needle="spark",
        position=2,
        start=10,
    )
    assert_same_rows(report.summary, [(5, 2, 5, "a spark", 15, 25, 2)])
    assert_same_rows(report.matching_lines, [(2, "a spark"), (3, "sparks")])
    assert_same_rows(report.line_pairs, [(line, 1) for line in lines])
    assert_same_rows(report.joined_pairs, [("k", 1, 2), ("m", 4, 5)])
    assert_same_rows(sink.read(spark, "line_id long, line string"), enumerate(lines))


@pytest.mark.parametrize(
    "names", [[], ['two\r\nlines, "quoted"', " padded\\"]], ids=["empty", "awkward"]
)
def test_file_jobs_handle_empty_files_and_special_characters(spark, tmp_path, names):
    station_rows = [
        (i, name, "1", "2", "3", None, "1/2/2020") for i, name in enumerate(names)
    ]
    trip_rows = [make_trip_row(i, 3, name, names[0]) for i, name in enumerate(names)]
    paths = f"{tmp_path}/stations", f"{tmp_path}/trips"
    write_csv(table(spark, station_rows, SCHEMAS["stations"]), paths[0])
    write_csv(table(spark, trip_rows, SCHEMAS["trips"]), paths[1])

    stations = read_stations(spark, paths[0], multiline=True)
    assert_same_rows(stations.select("name"), zip(names))
    ingested = ingest_trips(
        spark, paths[1], stations, f"{tmp_path}/tables", multiline=True
    )
    assert_same_rows(ingested.edges.select("src"), zip(names))
    report = bike_report(spark, *paths, "elsewhere", multiline=True).where(
        "section IN ('stations', 'graph_trips')"
    )
    assert [row.n for row in report.collect()] == [len(names)] * 2
    (tmp_path / "names.txt").write_text("".join(names))
    assert count_letter_lines(spark, f"{tmp_path}/names.txt").first() == (
        len(names) // 2,
        0,
    )


def test_weekly_metrics_use_cached_graph(spark, tmp_path):
    trip_rows = [
        make_trip_row(1, 3),
        make_trip_row(2, 3, "B", "B"),
        make_trip_row(3, 3, "A", "?"),
    ]
    table(spark, trip_rows, SCHEMAS["trips"]).write.parquet(f"{tmp_path}/t")
    network = WeeklyNetwork(
        table(spark, "ABC", "name string"), spark.read.parquet(f"{tmp_path}/t")
    )
    assert not network.is_cached
    with network:
        # Corrupt the source files so that any read that bypasses the cache fails.
        for file in (tmp_path / "t").glob("*.parquet"):
            file.write_bytes(b"spoilt")
        assert network.is_cached and "InMemoryTableScan" in physical_plan(
            network.traffic()
        )
        metric_dfs = (
            network.traffic(),
            network.new_routes(),
            network.groups(),
            network.busiest_destination(),
        )
        assert [df.first()[1:] for df in metric_dfs] == [
            (2, 2),
            (2,),
            (2, 1, 1, 2),
            ("B", 2),
        ]
    assert not network.is_cached
