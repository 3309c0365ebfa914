from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgeloom.plans import get_reference_sql
from edgeloom.plans.streams import queries
from edgeloom.sources.batch_table import BatchTable
from edgeloom.sources.dataset import SCHEMAS, table_path
from edgeloom.streaming.links import FollowerCounts
from edgeloom.streaming.live_table import read_file_stream
from edgeloom.streaming.trips import BikeSessions
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.graphs import table

STREAMED_TABLES = {
    queries.stream_route_counts: "trips",
    queries.stream_hourly_station_flows: "trips",
    queries.stream_trip_upsert: "trips",
    queries.stream_bike_sessions: "trips",
    queries.stream_follower_counts: "relationships",
    queries.stream_mutual_pairs: "relationships",
}


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")


@pytest.mark.parametrize("query", STREAMED_TABLES, ids=lambda query: query.__name__)
def test_order_repeats_and_stops_do_not_change_the_result(
    spark, small_data, tmp_path, monkeypatch, query
):
    name = STREAMED_TABLES[query]
    folder = f"{tmp_path}/live"
    pq.write_table(
        pq.read_table(table_path(small_data, "people")), tmp_path / "people.parquet"
    )
    (tmp_path / f"{name}.parquet").mkdir()
    rows = pq.read_table(table_path(small_data, name))
    rows = pa.concat_tables([rows, rows.slice(0, 300)])
    parts = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)

    def arrive_and_catch_up(number):
        pq.write_table(
            rows.take(parts[number]), tmp_path / f"{name}.parquet" / f"{number}.parquet"
        )
        return query(spark, str(tmp_path), folder)

    def write_and_stop(*args, add=BatchTable.add):
        add(*args)
        raise InterruptedError(
            "Stopped by the test after the table took the batch and before Spark recorded that"
        )

    assert_matches_sql(arrive_and_catch_up(0), get_reference_sql(query), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped by the test"
    ):
        patch.setattr(BatchTable, "add", write_and_stop)
        arrive_and_catch_up(1)
    assert_matches_sql(arrive_and_catch_up(2), get_reference_sql(query), str(tmp_path))


def test_state_is_kept_in_rocksdb_without_changing_the_session(
    spark, small_data, tmp_path
):
    settings = spark.conf.getAll
    queries.stream_mutual_pairs(spark, small_data, str(tmp_path))
    assert list(tmp_path.glob("checkpoint/state/**/*.changelog"))
    assert not list(tmp_path.glob("checkpoint/state/**/*.delta"))
    assert spark.conf.getAll == settings


def test_a_late_ride_joins_two_sessions(spark, tmp_path):
    schema = "trip_id long, bike_id long, start_time timestamp_ntz"
    one, two, three = (datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3))
    just_too_late = datetime(2024, 3, 10, 4, 30, 0, 1)

    def arrive(*rides):
        table(spark, rides, schema).repartition(2).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        stream = read_file_stream(spark, f"{tmp_path}/in", schema, files_per_batch=1)
        return BikeSessions(spark, f"{tmp_path}/live").catch_up(stream).drop("bike_id")

    apart = arrive(
        (1, 7, one), (3, 7, three), (4, 7, just_too_late), (5, None, two), (6, 7, None)
    )
    assert_same_rows(
        apart, [(start, start, 1) for start in (one, three, just_too_late)]
    )
    assert_same_rows(
        arrive((2, 7, two), (1, 7, one)),
        [(one, three, 3), (just_too_late, just_too_late, 1)],
    )


def test_broken_links_are_quarantined_once(spark, tmp_path):
    links = [
        (1, 2, "follow", None),
        (1, 1, "follow", None),
        (1, None, "friend", None),
        (9, 2, "follow", None),
    ]
    table(spark, links, SCHEMAS["relationships"]).write.parquet(f"{tmp_path}/in")
    counts = FollowerCounts(
        spark, f"{tmp_path}/live", table(spark, [1, 2, 3], "id long")
    )
    for _ in range(2):
        counts.catch_up(
            read_file_stream(spark, f"{tmp_path}/in", SCHEMAS["relationships"])
        )
    assert_same_rows(counts.read(), [(1, 0, 1), (2, 1, 0)])
    assert_same_rows(
        counts.quarantine().select("src", "dst", "reason"),
        [(1, None, "null_end"), (9, 2, "unknown_end")],
    )
