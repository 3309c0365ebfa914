import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import ordering, tables
from edgeloom.operators.sampling import hash_sample
from edgeloom.operators.text import count_lines_containing, count_words
from tests.comparison import assert_same_rows
from tests.graphs import table


@pytest.fixture
def events(spark, set_conf):
    """Return skewed (key, time) rows as a list and a DataFrame, with about half the rows on one key.

    Partition coalescing is disabled so that a sort produces several range partitions.
    """
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 4 + ["a", "b", "z", None]), time)
        for time in rng.sample(range(1000), 120)
    ]
    rows += [("single", 1000)]
    return rows, table(spark, rows, "key string, time long").repartition(3)


def groups(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(row for row in rows if row[0]), key=lambda row: row[0]
        )
    ]


def test_row_numbers_are_consecutive_across_range_partitions(events):
    rows, df = events
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(rows, key=lambda row: -row[1]), 1)
    ]
    assert_same_rows(ordering.with_row_number(df, [F.desc("time")]), expected)
    assert_same_rows(
        ordering.top(df, 3, [F.desc("time")]).select("key", "time", "place"),
        expected[:3],
    )


def test_row_numbers_within_groups(events):
    rows, df = events
    expected = [
        (*row, row_number)
        for group in groups(rows)
        for row_number, row in enumerate(group, 1)
    ]
    assert_same_rows(ordering.with_group_row_number(df, "key", ["time"]), expected)
    assert_same_rows(
        ordering.top_n_per_group(df.dropna(), "key", 2, ["time"]),
        [r for r in expected if r[2] <= 2],
    )


def test_sliding_windows_across_block_boundaries_are_emitted_once(events, tiny_tasks):
    rows, df = events
    expected = [
        (x[1], y[1], z[1])
        for group in groups(rows)
        for x, y, z in zip(group, group[1:], group[2:])
    ]
    windows_df = ordering.sliding_windows(df, "key", ["time"], ["x", "y", "z"])
    assert_same_rows(windows_df.select("x.time", "y.time", "z.time"), expected)


def test_get_latest_records_preserves_nulls(spark):
    df = table(
        spark,
        [("old", 1, 1), (None, 1, 2), (None, 1, 2), ("only", 2, 0)],
        "note string, key long, at long",
    )
    assert_same_rows(
        ordering.get_latest_records(df, "key", "at"), [(None, 1, 2), ("only", 2, 0)]
    )


def test_hash_sample_is_independent_of_partitioning(spark):
    expected = [
        (n,)
        for n in range(2000)
        if int(hashlib.md5(f"7:{n}".encode()).hexdigest()[:8], 16) < 0.25 * 2**32
    ]
    for num_partitions in (1, 5):
        assert_same_rows(
            hash_sample(
                spark.range(2000, numPartitions=num_partitions), "id", 0.25, seed=7
            ),
            expected,
        )
    assert [
        hash_sample(spark.range(50), "id", fraction, seed=7).count()
        for fraction in (0, 1)
    ] == [0, 50]


def test_key_value_pair_operators(spark):
    left = table(
        spark, [("k", 1), ("k", None), ("K", 2), (None, 3)], "term string, amount long"
    )
    right = table(spark, [("k", 5), ("r", 6), (None, 7)], "word string, number long")
    assert_same_rows(tables.join_pairs(left, right), [("k", 1, 5), ("k", None, 5)])
    assert_same_rows(
        tables.compare_key_counts(left, right), [("k", 2, 1), ("K", 1, 0), ("r", 0, 1)]
    )
    assert_same_rows(tables.to_pairs(right, "word"), [("k", 1), ("r", 1), (None, 1)])


def test_publish_view_applies_declared_schema(spark):
    tables.publish_view(
        table(spark, [("blue", 7)], "colour string, id int"),
        "declared",
        "id long, colour string",
    )
    assert spark.sql("SELECT * FROM declared").dtypes == [
        ("id", "bigint"),
        ("colour", "string"),
    ]


def test_word_and_line_counts(spark):
    lines = table(
        spark,
        ["b a\tb\r\nB", "a\u00a0b a", "", "  ", None, "b " * 5000 + "end"],
        "line string",
    )
    assert_same_rows(
        count_words(lines),
        [("a", 2, 2), ("b", 5002, 2), ("B", 1, 1), ("a\u00a0b", 1, 1), ("end", 1, 1)],
    )
    assert_same_rows(
        count_lines_containing(
            lines, {"with_a": "a", "with_end": "end", "with_dot": "."}
        ),
        [(2, 1, 0)],
    )
