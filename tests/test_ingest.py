"""Tests for the I/O cost of trip ingestion, using synthetic trips."""

from datetime import datetime

from edgeloom.jobs.trip_ingest import classify_versions, ingest_trips
from edgeloom.sources.dataset import SCHEMAS
from edgeloom.sources.files import read_csv, write_csv
from tests.comparison import assert_same_rows
from tests.graphs import table
from tests.traffic import measure_io


def test_full_trip_rows_are_shuffled_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    time_exprs = (
        f"TIMESTAMP_NTZ '{datetime(2024, 3, 1)}' AS {name}"
        for name in ("logged_at", "start_time", "end_time")
    )
    note_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id, ':', n), 512)), '') AS note"
    station_exprs = "'A' AS start_station", "IF(id < 10, 'X', 'B') AS end_station"
    trips = spark.range(1000).selectExpr(
        "id AS trip_id", *time_exprs, *station_exprs, note_expr
    )
    io_stats = measure_io(
        spark, classify_versions(trips, table(spark, ["A", "B"], "name string")).collect
    )
    assert [row.status for row in sorted(io_stats.result)] == [
        "unknown_station"
    ] * 10 + ["accepted"] * 990
    assert io_stats.bytes < 1.5 * sum(len(row.note) for row in io_stats.result)


def write_trip_versions(spark, path, versions):
    """Write trip versions as CSV and return the arguments for ``ingest_trips``.

    Each version is a (trip_id, logged_at offset in days, start_station, end_station) tuple.
    """
    noon = "TIMESTAMP_NTZ '2024-03-01 12:00:00'"
    df = table(
        spark,
        versions,
        "trip_id long, day int, start_station string, end_station string",
    )
    logged_at = f"{noon} + make_dt_interval(day) AS logged_at"
    df = df.selectExpr(
        "*", logged_at, f"{noon} AS start_time", f"{noon} AS end_time"
    ).drop("day")
    write_csv(
        table(spark, [], SCHEMAS["trips"]).unionByName(df, allowMissingColumns=True),
        f"{path}/csv",
    )
    return (
        spark,
        f"{path}/csv",
        table(spark, ["A", "B", "B", None], "name string"),
        f"{path}/tables",
    )


def test_ingest_reads_trips_at_most_five_times(spark, tmp_path):
    ingest_args = write_trip_versions(
        spark,
        tmp_path,
        [(trip_id, 0, "A", "B" if trip_id % 10 else "X") for trip_id in range(1000)],
    )
    io_stats = measure_io(spark, lambda: ingest_trips(*ingest_args))
    assert (io_stats.result.edges.count(), io_stats.result.quarantine.count()) == (
        900,
        100,
    )
    assert io_stats.rows_read < 5.5 * 1000


def test_null_and_duplicate_versions_keep_their_status(spark, tmp_path):
    station_pairs = [
        (None, None),
        (None, "X"),
        ("A", None),
        ("X", "B"),
        ("A", "X"),
        ("X", "X"),
        ("A", "B"),
    ]
    versions = [
        (trip_id, day, *pair)
        for trip_id, pair in enumerate(station_pairs)
        for day in (0, 1, 2, 2)
    ]
    tables = ingest_trips(
        *write_trip_versions(
            spark, tmp_path, [*versions, (None, 3, "X", "B"), (6, None, "A", "B")]
        )
    )
    rejected = [(trip_id, "superseded", 1) for trip_id in range(7)] * 2 + [
        (None, "missing_key", 1),
        (6, "missing_key", 1),
    ]
    rejected += [
        (trip_id, "missing_field" if trip_id < 3 else "unknown_station", 2)
        for trip_id in range(6)
    ]
    assert_same_rows(tables.quarantine.select("trip_id", "status", "copies"), rejected)
    assert_same_rows(
        tables.edges.select("trip_id", "src", "dst", "copies"), [(6, "A", "B", 2)]
    )
    assert tables.edges.columns[-1] == "copies" and tables.quarantine.columns[-2:] == [
        "copies",
        "status",
    ]


def test_empty_export_produces_empty_tables(spark, tmp_path):
    tables = ingest_trips(*write_trip_versions(spark, tmp_path, []))
    assert tables.edges.isEmpty() and tables.quarantine.isEmpty()


def test_files_without_quoted_newlines_are_not_materialized(
    spark, tmp_path, stored_rows
):
    (tmp_path / "one.csv").write_bytes(b'id,name\r\n1,"A,"\r\n2,B\n')
    (tmp_path / "two.csv").write_bytes(b"id,name\n3,C\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), multiline=True),
        [("1", "A,"), ("2", "B"), ("3", "C")],
    )
    assert not stored_rows()
