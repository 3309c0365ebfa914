import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from edgeloom.runtime.snapshots import with_settings
from edgeloom.sources import graph_store, versioned_store
from edgeloom.sources.graph_store import (
    get_graph_store,
    load_graph,
    publish_graph,
    save_graph,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.graphs import SampleGraph, friends_graph, random_sample_graph


def assert_same_graph(actual, expected):
    assert actual.as_rows().dtypes == expected.as_rows().dtypes
    assert_same_rows(actual.as_rows(), expected.as_rows().collect())


def with_failing_edges(graph):
    error_col = F.raise_error("made-up fault").cast("string")
    return graph.with_edges(graph.edges.repartition(2).withColumn("dst", error_col))


@pytest.mark.parametrize("buckets", [None, 3])
def test_partial_save_is_not_visible_and_can_be_retried(spark, tmp_path, buckets):
    graph = friends_graph(spark)
    location = f"{tmp_path}/it's here"
    with pytest.raises(Exception, match="made-up fault"):
        save_graph(with_failing_edges(graph), location, buckets)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        load_graph(spark, location)
    save_graph(graph, location, buckets)
    assert_same_graph(load_graph(spark, location), graph)
    (abandoned_path,) = get_graph_store(spark, location).abandoned_paths()
    assert Path(abandoned_path, "vertices", "_SUCCESS").exists()


def test_publish_does_not_overwrite_concurrent_commit(spark, tmp_path, monkeypatch):
    def write_after_concurrent_publish(*args):
        monkeypatch.undo()
        publish_graph(friends_graph(spark), str(tmp_path))
        versioned_store._write(*args)

    monkeypatch.setattr(versioned_store, "_write", write_after_concurrent_publish)
    with pytest.raises(FileExistsError, match="meanwhile"):
        publish_graph(friends_graph(spark).reverse(), str(tmp_path))
    assert_same_graph(load_graph(spark, str(tmp_path)), friends_graph(spark))


def test_bucketed_graph_joins_without_shuffle_and_leaves_catalog_unchanged(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    graph = random_sample_graph(43, text_ids=True).graph(spark)
    tables_before = spark.catalog.listTables()
    save_graph(graph, str(tmp_path), buckets=4)
    loaded = load_graph(spark, str(tmp_path))
    joined, expected = (
        g.edges.join(g.vertices, F.expr("src = id")) for g in (loaded, graph)
    )
    assert "Exchange" not in physical_plan(joined.groupBy("src").count())
    assert_same_rows(joined, expected.collect())
    assert spark.catalog.listTables() == tables_before


def test_loads_graph_from_external_parquet_directories(spark, tmp_path):
    graph = friends_graph(spark)
    graph.vertices.write.parquet(f"{tmp_path}/vertices")
    graph.edges.write.parquet(f"{tmp_path}/edges")
    assert_same_graph(load_graph(spark, str(tmp_path)), graph)
    with pytest.raises(FileExistsError):
        save_graph(graph, str(tmp_path))


@pytest.mark.parametrize("hubs", [[0], [None], [0, None, -1]])
def test_hub_edges_are_not_bucketed_and_source_join_avoids_shuffle(
    spark, tmp_path, monkeypatch, hubs
):
    monkeypatch.setattr(graph_store, "MIN_HUB_EDGES", 10)
    edges = [
        (n, (7 * n + step) % 2000, step) for n in range(2000) for step in (1, 2)
    ] + [(None, None, None)]
    edges += [(hub, n, 0) for hub in hubs for n in range(2000)]
    graph = SampleGraph([*range(2000)], edges).graph(spark)
    publish_graph(graph, str(tmp_path), buckets=8)
    loaded = load_graph(spark, str(tmp_path))
    assert_same_graph(loaded, graph)
    assert_same_rows(loaded.triplets(), graph.triplets().collect())
    assert (
        loaded.bucketed.edges.groupBy(F.expr("pmod(hash(src), 8)"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 650
    )

    # At this threshold, only the hubs are small enough to broadcast.
    joined = with_settings(
        loaded.edges_with_sources(), {"spark.sql.autoBroadcastJoinThreshold": "6000"}
    )
    plan = physical_plan(joined)
    assert (
        "SortMergeJoin" in plan
        and "BroadcastHashJoin" in plan
        and "Exchange hashpartitioning" not in plan
    )


@pytest.mark.parametrize("buckets", [None, 3])
def test_load_rejects_partial_copy_and_accepts_complete_copy(spark, tmp_path, buckets):
    graph = random_sample_graph(47).graph(spark)
    publish_graph(
        graph.with_edges(graph.edges.repartition(3)), f"{tmp_path}/original", buckets
    )
    part_file = next(tmp_path.glob("original/*/edges/part-*.parquet"))
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "broken",
        ignore=shutil.ignore_patterns(part_file.name),
    )
    shutil.copytree(
        tmp_path / "original",
        tmp_path / "whole",
        ignore=shutil.ignore_patterns("*.crc", "_SUCCESS"),
    )
    with pytest.raises(OSError, match="edges is damaged"):
        load_graph(spark, f"{tmp_path}/broken")
    assert_same_graph(load_graph(spark, f"{tmp_path}/whole"), graph)
