"""Small test graphs with hand-computed results, and random graphs that cover edge cases."""

import random
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgeloom import Graph


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a JVM-backed local DataFrame, so that scanning it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        dict(zip(spark_schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def friends_graph(spark: SparkSession) -> Graph:
    """Build a graph of seven people with ages, connected by friend and follow edges."""
    ages = {"a": 34, "b": 36, "c": 30, "d": 29, "e": 32, "f": 36, "g": 60}
    links = {"friend": ["ab", "ae", "da", "ed"], "follow": ["bc", "cb", "ef", "fc"]}
    edges = [
        (*pair, relationship) for relationship, pairs in links.items() for pair in pairs
    ]
    return Graph(
        table(spark, ages.items(), "id string, age long"),
        table(spark, edges, "src string, dst string, relationship string"),
    )


def graph_from_weights(
    spark: SparkSession, weights: dict[str, object], weight_type: str = "long"
) -> Graph:
    """Build a graph with single-letter ids from edge weights keyed by letter pair."""
    edges = [(*pair, weight) for pair, weight in weights.items()]
    return Graph(
        table(spark, sorted(set("".join(weights))), "id string"),
        table(spark, edges, f"src string, dst string, weight {weight_type}"),
    )


@dataclass
class SampleGraph:
    """A graph stored as Python lists. ``rows`` are (src, dst, weight) and may have null or unknown endpoints."""

    ids: list
    rows: list[tuple]

    @property
    def edges(self) -> list[tuple]:
        known_ids = set(self.ids)
        return [row for row in self.rows if row[0] in known_ids and row[1] in known_ids]

    def graph(self, spark: SparkSession) -> Graph:
        id_type = "string" if self.ids and isinstance(self.ids[0], str) else "long"
        edges = table(spark, self.rows, f"src {id_type}, dst {id_type}, weight long")
        return Graph(
            table(spark, self.ids, f"id {id_type}"),
            edges.select("weight", "dst", "src"),
        )


def random_sample_graph(
    seed: int,
    vertices: int = 40,
    edges: int = 90,
    text_ids: bool = False,
    hub: bool = True,
) -> SampleGraph:
    """Generate a multigraph with edge cases.

    Includes self-loops, duplicate and dangling edges, invalid weights, an isolated vertex and an optional hub.
    """
    rng = random.Random(seed)
    numbers = rng.sample(range(-50, 10**6), vertices + 1)
    *ids, unknown_id = (
        [rng.choice(["", "é", "O'", "[", "Z,"]) + str(n) for n in numbers]
        if text_ids
        else numbers
    )
    endpoint_ids = ids[:-1]

    def pick_vertex():
        return (
            endpoint_ids[0] if hub and rng.random() < 0.2 else rng.choice(endpoint_ids)
        )

    rows = [
        (pick_vertex(), pick_vertex(), rng.choice([0, 1, 1, 1, 2, 2, 3, 5]))
        for _ in range(edges)
    ]
    rows += rng.sample(rows, 5)
    rows += [
        (vertex, vertex, 1)
        for vertex in (endpoint_ids[0], endpoint_ids[0], pick_vertex())
    ]
    rows += [
        (pick_vertex(), None, 1),
        (None, pick_vertex(), 1),
        (None, None, None),
        (pick_vertex(), unknown_id, 0),
        (unknown_id, pick_vertex(), 0),
    ]
    rows += [
        (pick_vertex(), pick_vertex(), None),
        (pick_vertex(), pick_vertex(), -3),
        (pick_vertex(), pick_vertex(), 2**40),
    ]
    rng.shuffle(rows)
    return SampleGraph(ids, rows)


def chain(length: int, seed: int = 0) -> SampleGraph:
    """Generate a path graph with ``length`` edges of weight 2. Its ``ids`` are random and listed in path order."""
    ids = random.Random(seed).sample(range(10 * length), length + 1)
    return SampleGraph(ids, [(src, dst, 2) for src, dst in zip(ids, ids[1:])])


def random_cyclic_hierarchy(seed: int, size: int = 120) -> SampleGraph:
    """Generate deep trees with multi-parent vertices, cycles with and without chords, and a separate simple cycle."""
    rng = random.Random(seed)
    edges = [
        (rng.randrange(max(0, child - 5), child), child)
        for child in range(1, size)
        if rng.random() < 0.93
    ]
    for _ in range(size // 3):
        src = rng.randrange(size)
        edges.append((src, min(size - 1, max(0, src + rng.randint(-9, 6)))))
    edges += [(size + offset, size + (offset + 1) % 5) for offset in range(5)] + [
        (size + 2, size + 5)
    ]
    ids = rng.sample(range(10 * size), size + 7)
    return SampleGraph(ids, [(ids[src], ids[dst], 1) for src, dst in edges])
