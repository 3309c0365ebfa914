"""Test that CSV reads never drop or alter records. All files, including the malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from edgeloom.cli import main
from edgeloom.jobs.csv_profile import profile_csv
from edgeloom.sources import csv_records
from edgeloom.sources.csv_records import MalformedCsvError
from edgeloom.sources.files import read_csv, write_csv
from tests.comparison import assert_same_rows
from tests.graphs import table

PARAMETRIZE_MULTILINE = pytest.mark.parametrize("multiline", [False, True])


def written(folder, text, filename="rows.csv"):
    (folder / filename).write_bytes(text.encode())
    return str(folder)


@PARAMETRIZE_MULTILINE
@pytest.mark.parametrize("first, second", [("\r\n", "\n"), ("\n", "\r\n")])
def test_reads_mixed_line_endings(spark, tmp_path, multiline, first, second):
    text = f'\ufeffid,name{first}1,A{first}2,"B,"{second}{second}id,name{second}3, C {first}4,{second}#5,""'
    df = read_csv(spark, written(tmp_path, text), multiline=multiline)
    assert df.columns == ["id", "name"]
    assert_same_rows(
        df,
        [
            ("1", "A"),
            ("2", "B,"),
            ("id", "name"),
            ("3", " C "),
            ("4", None),
            ("#5", None),
        ],
    )


@PARAMETRIZE_MULTILINE
@pytest.mark.parametrize("broken", ["2", "2,B,extra", '2,"B', '2,"B"C', '"2","B",""'])
def test_malformed_record_raises_even_on_count(spark, tmp_path, multiline, broken):
    with pytest.raises(Exception, match="Malformed CSV record"):
        read_csv(
            spark,
            written(tmp_path, f"id,name\n1,A\n{broken}\n3,C\n"),
            multiline=multiline,
        ).count()


def test_quote_in_unquoted_field_is_literal_unless_multiline(spark, tmp_path):
    path = written(tmp_path, 'id,name\n1,5" pipe\n2,B\n')
    assert_same_rows(read_csv(spark, path), [("1", '5" pipe'), ("2", "B")])
    with pytest.raises(Exception, match="Malformed CSV record"):
        read_csv(spark, path, multiline=True).collect()


@PARAMETRIZE_MULTILINE
def test_rejects_mismatched_headers(spark, tmp_path, multiline):
    written(tmp_path, "id,name\n1,A\n", "first.csv")
    with pytest.raises(Exception, match="header"):
        read_csv(
            spark, written(tmp_path, "name,id\nB,2\n"), multiline=multiline
        ).collect()


@PARAMETRIZE_MULTILINE
def test_single_file_is_split_into_multiple_partitions(
    spark, tmp_path, set_conf, multiline
):
    set_conf("spark.sql.files.maxPartitionBytes", "3k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng, buffer = random.Random(0), io.StringIO()
    tokens = [*'ab é,"\\', *(["\n", "\r\n", "\r", "\n\n"] if multiline else [])]
    rows = [
        (str(number), "".join(rng.choices(tokens, k=rng.randint(1, 9))))
        for number in range(1500)
    ]
    rows.append(("long", "".join(rng.choices(tokens, k=12_000))))
    for row in [("id", "name"), *rows]:
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(row)
    df = read_csv(spark, written(tmp_path, buffer.getvalue()), multiline=multiline)
    assert df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(df, rows)


def test_round_trip_preserves_embedded_line_breaks(spark, tmp_path):
    rows = [
        (str(number), name)
        for number, name in enumerate(
            ["A\r\nB", "end\r", "\rstart", "\n", "a\n\n\nb", '"\n"']
        )
    ]
    write_csv(table(spark, rows, "id string, name string"), f"{tmp_path}/csv")
    assert_same_rows(read_csv(spark, f"{tmp_path}/csv", multiline=True), rows)


def test_unclosed_quote_raises_at_record_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    with pytest.raises(MalformedCsvError, match="Record 2 .* unclosed quote"):
        read_csv(
            spark, written(tmp_path, 'id,name\n1,"A\n' + "2,B\n" * 100), multiline=True
        )


def test_blank_line_is_null_in_single_column_file(spark, tmp_path):
    assert_same_rows(
        read_csv(spark, written(tmp_path, "name\na\n\n \n")), [("a",), (None,), (" ",)]
    )


def test_profile_csv_cli(spark, tmp_path):
    path = (
        written(tmp_path, 'Trip ID,Note,Zip\n9,"é\n🙂",\n10,x,\r\n10,,\n9,x,\n')
        + "/rows.csv"
    )
    main(["profile-csv", path, "--multiline", "--output", f"{tmp_path}/profile"])
    expected = [
        ("trip_id", 4, 0, 2, 6, "10", 2),
        ("note", 4, 1, 2, 5, "x", 2),
        ("zip", 4, 4, 0, 0, None, 0),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/profile"), expected)


def test_profiles_header_only_file(spark, tmp_path):
    assert_same_rows(
        profile_csv(spark, written(tmp_path, "a,b\n")),
        [(name, 0, 0, 0, 0, None, 0) for name in "ab"],
    )
