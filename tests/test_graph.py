from collections import Counter

import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.operators import degrees
from edgeloom.operators.audit import audit_graph
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, friends_graph, random_sample_graph, table


def letters(graph):
    edges = sorted(src + dst for src, dst in graph.edges.select("src", "dst").collect())
    return "".join(sorted(row.id for row in graph.vertices.collect())), edges


def test_missing_column_error_includes_column_name(spark):
    graph = friends_graph(spark)
    with pytest.raises(ValueError, match="vertices have no column 'id'"):
        Graph(graph.vertices.drop("id"), graph.edges)
    with pytest.raises(ValueError, match="edges have no column 'dst'"):
        Graph(graph.vertices, graph.edges.drop("dst"))


def test_from_tables_deduplicates_vertices_and_keeps_duplicate_edges(spark):
    stations = table(
        spark, [("x", 1), ("x", 1), ("x", 2), (None, 3)], "name string, docks long"
    )
    trips = table(
        spark, [("x", "y")] * 2, "`Start Station` string, `End Station` string"
    )
    graph = Graph.from_tables(
        stations, trips, key="name", source="Start Station", target="End Station"
    )
    assert_same_rows(degrees.graph_size(graph), [(3, 2)])
    assert_same_rows(graph.ids_only().vertices, [("x",)])


def test_subgraphs(spark):
    over_30 = friends_graph(spark).filter_vertices("age > 30")
    assert letters(over_30) == ("abefg", ["ab", "ae", "ef"])
    friends_over_30 = over_30.filter_edges(F.col("relationship") == "friend")
    assert letters(friends_over_30) == ("abefg", ["ab", "ae"])
    assert letters(friends_over_30.drop_isolated()) == ("abe", ["ab", "ae"])
    assert letters(friends_graph(spark).incident_to("c")) == (
        "abcdefg",
        ["bc", "cb", "fc"],
    )


def test_reverse_and_undirected_preserve_rows_and_attributes(spark):
    sample = random_sample_graph(1)
    reversed_rows = [(dst, src, weight) for src, dst, weight in sample.rows]
    assert_same_rows(
        sample.graph(spark).reverse().edges.select("src", "dst", "weight"),
        reversed_rows,
    )
    assert_same_rows(
        sample.graph(spark).undirected().edges.select("src", "dst", "weight"),
        sample.rows + reversed_rows,
    )


def test_edge_views_exclude_invalid_edges(spark):
    sample = random_sample_graph(2, text_ids=True)
    graph = sample.graph(spark)
    pairs = [(src, dst) for src, dst, _ in sample.edges if src != dst]
    assert_same_rows(
        graph.triplets().select("src.id", "dst.id", "edge.weight"), sample.edges
    )
    assert_same_rows(
        graph.arcs(F.count("*")),
        [(*pair, count) for pair, count in Counter(pairs).items()],
    )
    assert_same_rows(graph.links(), {tuple(sorted(pair)) for pair in pairs})


def test_annotate_overwrites_existing_columns(spark):
    annotated = friends_graph(spark).annotate(
        table(spark, [("a", 1), ("unknown", 2)], "id string, age long")
    )
    assert dict(annotated.collect()) == dict.fromkeys("bcdefg") | {"a": 1}


def test_caching(spark):
    graph = friends_graph(spark)
    assert graph.persist().is_cached
    assert not graph.unpersist().is_cached


def test_degrees(spark):
    graph = friends_graph(spark)
    assert dict(degrees.in_degrees(graph.edges).collect()) == {
        "a": 1,
        "b": 2,
        "c": 2,
        "d": 1,
        "e": 1,
        "f": 1,
    }
    assert dict(degrees.out_degrees(graph.edges).collect()) == {
        "a": 2,
        "b": 1,
        "c": 1,
        "d": 1,
        "e": 2,
        "f": 1,
    }
    ratios = degrees.degree_ratios(graph.edges).select("id", "degree_ratio")
    assert dict(ratios.collect()) == {
        "a": 0.5,
        "b": 2,
        "c": 2,
        "d": 1,
        "e": 0.5,
        "f": 1,
    }
    histogram = [
        (direction, *counts)
        for direction in ("in", "out")
        for counts in [(0, 1, 7), (1, 4, 6), (2, 2, 2)]
    ]
    assert_same_rows(degrees.degree_histogram(graph), histogram)


def test_audit_counts_each_data_quality_issue(spark):
    rows = [
        (1, 2, 0),
        (1, 2, 0),
        (1, 1, 0),
        (1, 1, 0),
        (3, 9, 0),
        (None, 3, 0),
        (None, None, 0),
    ]
    assert audit_graph(
        SampleGraph([1, 1, 2, 3, None, None], rows).graph(spark)
    ).first().asDict() == {
        "vertex_rows": 6,
        "null_ids": 2,
        "repeated_ids": 1,
        "edge_rows": 7,
        "null_end_edges": 2,
        "dangling_edges": 1,
        "self_loops": 2,
        "parallel_edges": 2,
        "isolated_vertices": 1,
    }
