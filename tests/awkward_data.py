"""Generate a small edge-case dataset that still satisfies each table's key constraints.

All values, including the malformed text, are synthetic.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom.sources.dataset import SCHEMAS, table_path

# The last two sort differently as UTF-8 and as UTF-16.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "b",
    "B ",
    "O'Neil",
    '"quoted", twice"',
    "back\\",
    "two\nlines",
    "cr\r\nlf\r",
    "é",
    "é",
    "ｚ",
    "😀",
]
BOUNDARY_INTEGERS = [2**31, -(2**31) - 1, 46341, 2**62, 2**63 - 1, -(2**63)]


def write_edge_case_data(folder: str, seed: int = 0) -> None:
    """Write every table to ``folder``. Requires an active Spark session to parse the schemas."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.08 else rng.choice(list(values))

    def make_rows(count, *columns):
        sampled = [tuple(map(sample_nullable, columns)) for _ in range(count)]
        return sampled + sampled[: count // 10]

    def make_keyed_rows(keys, *columns):
        return [(key, *map(sample_nullable, columns)) for key in keys]

    def make_timestamps(start, step_minutes):
        return [
            start + timedelta(minutes=step_minutes * step, microseconds=step % 3 // 2)
            for step in range(60)
        ]

    names = ["Velmora Quay"] * 4 + ["Mill", "Pier"] * 3 + EDGE_CASE_STRINGS
    numbers = ["44.3", " -33.25 ", "44,3", "+7", "n/a", "", "1e3", "12\n", "9" * 19]
    dates = [
        "8/14/2021",
        " 02/29/2020",
        "2/30/2021",
        "5/9/21",
        "13/1/2020",
        "10/10/1582",
        "2021-08-14",
    ]
    timestamps = make_timestamps(datetime(2024, 3, 9, 20), 30)
    rider_types = ["Subscriber", "Customer", "customer", ""]
    trip_columns = (
        [0, -5, 61, 600, 900, 10**6],
        timestamps,
        names,
        range(9),
        timestamps,
        names,
        range(9),
        [-1, 1],
        rider_types,
        EDGE_CASE_STRINGS,
    )
    trips = [
        (*row, logged_at)
        for logged_at in timestamps[12:14]
        for row in make_keyed_rows(rng.sample(range(-40, 260), 200), *trip_columns)
    ]
    people = [-(2**63), -5, 0, *range(3, 100, 4), 2**63 - 1]
    players = [str(number) for number in range(5, 25)]
    junctions = ["a", "z", *EDGE_CASE_STRINGS, *"cdefghij"]
    link_types = ["friend"] * 4 + ["follow"] * 4 + ["Friend", ""]
    scores = [0, 1, 1, 2, 2, 3, -1, 2**40]
    lines = [*EDGE_CASE_STRINGS, "a spark\ta", "Spark sparks", "\ufeffab", "a\0b"]
    tables = {
        "stations": make_keyed_rows(
            [*range(8)] * 3,
            names[:-2],
            numbers,
            numbers,
            numbers,
            EDGE_CASE_STRINGS[:5],
            dates,
        )
        * 2,
        "trips": trips + trips[:20],
        "people": make_keyed_rows(
            people[2:],
            EDGE_CASE_STRINGS,
            [18, 30, 31, 32, 45, 60, 124],
            EDGE_CASE_STRINGS,
        )
        + make_keyed_rows(people[:2], ["Ysolvene"], [50], EDGE_CASE_STRINGS),
        "relationships": make_rows(
            110,
            people + [1],
            people + [1],
            link_types,
            make_timestamps(datetime(2024, 3, 1), 720),
        ),
        "reporting_lines": make_rows(
            45,
            people + [1],
            people + [1],
            scores,
            ["manager"] * 4 + ["Manager", "mentor"],
        ),
        "players": make_keyed_rows(
            players, EDGE_CASE_STRINGS, EDGE_CASE_STRINGS, [-1, 0, 50, 50, 99]
        ),
        "teammates": make_rows(40, players + ["07"], players + ["07"]),
        "junctions": make_keyed_rows(
            junctions, EDGE_CASE_STRINGS, ["depot", "Depot", "signal", "signal"]
        ),
        "roads": make_rows(90, junctions + ["a "], junctions + ["a "], scores),
        "text_lines": make_keyed_rows(rng.sample(range(-50, 50), 40), lines),
        "number_rows": make_keyed_rows(
            rng.sample(range(-50, 50), 40),
            [*range(-1, 6), *BOUNDARY_INTEGERS],
            [3.0, -0.0, 1e200, float("nan"), float("-inf")],
            [[], [None], [1, None, -3], BOUNDARY_INTEGERS],
        ),
        "term_pairs": [
            (*pair, rng.choice("xxyz"))
            for pair in make_rows(60, EDGE_CASE_STRINGS, [-1, 1, 2**62])
        ],
    }
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            table_path(folder, name),
        )
