import shutil
from contextlib import contextmanager
from datetime import date, datetime

import pandas as pd
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from edgeloom.jobs.letter_counts import count_letter_lines
from edgeloom.runtime.storage import WorkerFolder, to_arrow_uri
from edgeloom.sources import batch_table
from edgeloom.sources.batch_table import BatchTable
from edgeloom.sources.files import read_csv, read_stations, read_typed_csv, write_csv
from edgeloom.sources.graph_store import load_graph, save_graph
from edgeloom.sources.local import to_dataframe
from edgeloom.sources.row_sink import JsonLinesSink, write_to_sink, for_each_row
from tests.comparison import assert_same_rows
from tests.graphs import random_sample_graph, table


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "two\nlines",
        "back\\slash\\",
        "École – Ø",
    ]
    names += ["#hash", " ", None, "x" * 9000]
    rows = [(name, n) for n, name in enumerate([*names, ""])]
    write_csv(table(spark, rows, "name string, n long"), f"{tmp_path}/csv")
    result = read_csv(spark, f"{tmp_path}/csv", multiline=True)
    assert_same_rows(result, [(name, str(n)) for n, name in enumerate([*names, None])])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_stations_casts_types_and_nulls_malformed_fields(
    spark, tmp_path, line_end
):
    # The station records and their malformed values are synthetic.
    lines = [
        "station_id,name,lat,long,dockcount,landmark,installation",
        '1,"Quay, ""North""", +44.5 ,-33,007, Town ,2/29/2020',
        '2,,"44,3",1e3,12.5,,2/30/2021',
        "3,x,.5,5.,1234567890123456789,y,5/9/21",
        "4,x,NaN,٣,-4,y, 08/06/2013 ",
        "5,x,,,,y,1/1/0000",
    ]
    (tmp_path / "stations.csv").write_bytes(line_end.join(lines).encode())
    assert_same_rows(
        read_stations(spark, str(tmp_path)),
        [
            (1, 'Quay, "North"', 44.5, -33.0, 7, " Town ", date(2020, 2, 29)),
            (2, None, None, None, None, None, None),
            (3, "x", None, None, None, "y", None),
            (4, "x", None, None, -4, "y", date(2013, 8, 6)),
            (5, "x", None, None, None, "y", None),
        ],
    )


def test_csv_explicit_and_inferred_schemas(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "Start Time,Fare,Trip ID\n3/10/2024 2:30,1.5,7\nsoon,2,8\n"
    )
    path = str(tmp_path)
    schema = "trip_id long, start_time timestamp_ntz"
    typed_df = read_typed_csv(spark, path, schema, timestamp_format="M/d/yyyy H:mm")
    assert_same_rows(typed_df, [(7, datetime(2024, 3, 10, 2, 30)), (8, None)])
    assert [dtype for _, dtype in read_csv(spark, path, infer_types=True).dtypes] == [
        "string",
        "double",
        "bigint",
    ]
    with pytest.raises(ValueError, match="no column 'bike_id'"):
        read_typed_csv(spark, path, "bike_id long")


def test_count_letter_lines_handles_mixed_line_endings(spark, tmp_path):
    (tmp_path / "text.txt").write_bytes("ab\ra\r\nA\ná\na\u0301\n\nb".encode())
    assert count_letter_lines(spark, str(tmp_path)).first().asDict() == {
        "lines_with_a": 3,
        "lines_with_b": 2,
    }


def test_to_dataframe_converts_local_data(spark):
    pandas_df = pd.DataFrame({"n": [1, 2, 3], "lists": [[1, 2], [], None]})
    assert_same_rows(to_dataframe(spark, pandas_df), [(1, [1, 2]), (2, []), (3, None)])
    assert to_dataframe(spark, range(3), ["n"]).dtypes == [("n", "bigint")]
    assert_same_rows(
        to_dataframe(spark, [(1, None)], "id long, name string"), [(1, None)]
    )


def test_save_graph_round_trips_and_rejects_overwrite(spark, tmp_path):
    graph = random_sample_graph(22, text_ids=True).graph(spark)
    save_graph(graph, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_graph(graph.reverse(), str(tmp_path))
    loaded_df = load_graph(spark, str(tmp_path)).as_rows()
    assert loaded_df.dtypes == graph.as_rows().dtypes
    assert_same_rows(loaded_df, graph.as_rows().collect())


def test_batch_writes_are_idempotent_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "PARTS_PER_MERGE", 2)
    totals = BatchTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
    )
    with pytest.raises(FileNotFoundError):
        totals.read()
    table(spark, [("k", 999)], "key string, n long").write.parquet(
        f"{tmp_path}/_staged-before-a-stop"
    )
    for batch_id in (0, 1, 1, 2, 0, 3, 3, 4):
        totals.add(
            table(spark, [("k", 10**batch_id)] * 2, "key string, n long"), batch_id
        )
    assert_same_rows(totals.read(), [("k", 22222)])
    assert_same_rows(totals.read(through=2), [("k", 222)])
    for path in totals.superseded_paths():
        shutil.rmtree(path)
    assert len(list(tmp_path.glob("batches-*"))) == 2
    assert_same_rows(totals.read(), [("k", 22222)])

    totals.replace(table(spark, [("k", 5)], "key string, n long"), 6)
    totals.add(table(spark, [("k", 1)], "key string, n long"), 7)
    assert_same_rows(totals.read(), [("k", 6)])


def test_out_of_order_batch_is_rejected(spark, tmp_path):
    numbers = BatchTable(spark, str(tmp_path))
    numbers.add(spark.range(1), 0)
    with pytest.raises(ValueError, match="Batch 2 is out of order"):
        numbers.add(spark.range(2), 2)
    assert numbers.last_batch == 0


def test_hadoop_uri_schemes_are_mapped_or_rejected_on_driver(spark):
    assert to_arrow_uri("s3a://bucket/rows") == "s3://bucket/rows"
    with pytest.raises(ValueError, match="cannot open wasbs"):
        JsonLinesSink(spark, "wasbs://container/rows")
    assert (
        WorkerFolder(spark, "wasbs://container/my rows", LocalFileSystem()).open()[1]
        == "container/my rows"
    )


def test_write_to_sink_processes_every_row_and_accumulates_total(spark, tmp_path):
    sink = for_each_row(lambda row: (tmp_path / str(row["n"])).touch())
    result = write_to_sink(
        table(spark, [20, 30, 40, 50, None], "n long"), sink, total_of="n", start=10
    )
    assert (result.rows, result.total) == (5, 150)
    assert {path.name for path in tmp_path.iterdir()} == {
        "20",
        "30",
        "40",
        "50",
        "None",
    }


def test_task_retries_do_not_duplicate_or_double_count_rows(spark, tmp_path):
    sink = JsonLinesSink(spark, f"{tmp_path}/rows with spaces")

    @contextmanager
    def fail_once_after_write(partition_id):
        with sink(partition_id) as write_row:
            yield write_row
        if not (marker := tmp_path / f"failed-{partition_id}").exists():
            marker.touch()
            raise OSError("A failure made up for the test")

    rows = [(2**63 - 1,), (2**63 - 1,), (None,)]
    result = write_to_sink(
        table(spark, rows, "n long").repartition(2), fail_once_after_write, total_of="n"
    )
    assert list(tmp_path.glob("failed-*"))
    assert result.total == 2**64 - 2
    assert_same_rows(sink.read(spark, "n long"), rows)
