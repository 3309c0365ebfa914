from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from edgeloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from edgeloom.operators.distances import shortest_path_tree
from edgeloom.operators.sampled_betweenness import estimate_betweenness
from edgeloom.operators.triangles import clustering_coefficients
from edgeloom.runtime import skew
from edgeloom.runtime.adjacency import Adjacency, receiver_id
from edgeloom.runtime.snapshots import (
    materialize,
    get_input_paths,
    pin,
    with_fixed_partitions,
)
from edgeloom.runtime.storage import get_shared_folder
from tests.comparison import assert_same_rows, physical_plan
from tests.graphs import SampleGraph, friends_graph, table


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shared_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    original_folder = get_shared_folder(spark)
    session = SimpleNamespace(
        sparkContext=spark.sparkContext,
        conf={"spark.checkpoint.dir": str(tmp_path)},
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    try:
        folder = get_shared_folder(session)
        assert Path(urlparse(folder).path).parent == tmp_path
        assert get_shared_folder(session) == folder
    finally:
        spark.sparkContext.setCheckpointDir(original_folder)


def test_snapshot_discard_deletes_only_its_own_files(spark):
    folder = Path(urlparse(get_shared_folder(spark)).path)
    materialize(spark.range(3))
    existing_paths = set(folder.glob("snapshot-*"))
    snapshot = materialize(spark.range(5), F.sum("id").alias("total"))
    assert snapshot.metrics == {"rows": 5, "total": 10}
    snapshot.discard()
    assert set(folder.glob("snapshot-*")) == existing_paths


@pytest.mark.parametrize(
    "operator",
    [
        estimate_betweenness,
        strongly_connected_components,
        clustering_coefficients,
        connected_components,
    ],
)
def test_operator_cleans_up_intermediate_snapshots(spark, new_snapshots, operator):
    graph = friends_graph(spark)
    edges = materialize(graph.edges).frame
    result = operator(graph.with_edges(edges))
    assert result.count() == 7
    assert new_snapshots() == get_input_paths(result) | get_input_paths(edges)


@pytest.mark.parametrize(
    "operator", [lambda graph: shortest_path_tree(graph, 0, "weight")]
)
def test_shuffle_size_shrinks_with_frontier(spark, monkeypatch, operator):
    """The star converges immediately, while the attached chain keeps one or two vertices active for many iterations."""
    edges = [(0, leaf, 1) for leaf in range(30, 3000)] + [
        (src, src + 1, 1) for src in range(29)
    ]
    graph = SampleGraph(list(range(3000)), edges).graph(spark)
    shuffle_bytes = []
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    def pin_and_record_shuffle(*args):
        bytes_before = get_total_shuffle_bytes()
        snapshot = pin(*args)
        shuffle_bytes.append(get_total_shuffle_bytes() - bytes_before)
        return snapshot

    monkeypatch.setattr("edgeloom.runtime.adjacency.pin", pin_and_record_shuffle)
    expected = operator(graph).collect()
    bytes_with_inactive_rows = shuffle_bytes[-1]
    monkeypatch.setattr("edgeloom.runtime.adjacency.LIGHT_TASK_ROWS", 2000)
    monkeypatch.setattr("edgeloom.runtime.adjacency.SHORT_STRIDE", 6)
    assert_same_rows(operator(graph), expected)
    assert shuffle_bytes[-1] < bytes_with_inactive_rows / 20


def test_fixed_partitioning_does_not_modify_caller_session(spark, set_conf):
    counts_df = spark.range(100).groupBy(F.expr("id % 7")).count()
    assert with_fixed_partitions(counts_df, 3).rdd.getNumPartitions() == 3
    assert "AdaptiveSparkPlan" in physical_plan(counts_df)
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    pinned_df = pin(spark.sql("SELECT 1").select(F.current_timezone()), 3).frame
    assert pinned_df.sparkSession is spark
    assert pinned_df.first()[0] == "Asia/Tokyo"


def test_step_shuffles_once_without_reshuffling_edges(spark):
    with Adjacency(
        spark.range(60_000).selectExpr("id % 999 AS src", "id % 1000 AS dst")
    ) as adjacency:

        def step(state):
            return adjacency.send_and_keep(state).groupBy(receiver_id()).count()

        state = adjacency.run(spark.range(1000), step, iterations=1).frame
        plan = physical_plan(with_fixed_partitions(step(state), adjacency.partitions))
    plan_above_cache, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert cache_scan and plan_above_cache.count("Exchange") == 1


def test_high_degree_vertex_is_spread_across_partitions(spark):
    edges = spark.range(300_000).selectExpr("IF(id % 3 < 2, 0, id) AS src", "id AS dst")
    with Adjacency(edges, load=100) as adjacency:
        messages = pin(adjacency.send(spark.range(300_000)), adjacency.partitions)
        assert messages.rows == 300_000
        assert max_partition_fraction(messages.frame) < 0.5


def test_with_group_size_uses_skew_join_for_hot_key(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(50_000, numPartitions=10).selectExpr(
        "IF(id % 3 < 2, 0, id) AS key", "id"
    )
    result = skew.with_group_size(df, "key", "size")
    assert max(row.size for row in result.collect()) == 33_334
    assert "skew=true" in physical_plan(result)


def test_balanced_join_spreads_identical_hot_key_rows_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 250_000)
    df = spark.range(4000).selectExpr("'hot' AS key")
    joined = skew.balanced_join(df, df, ["key"])
    assert joined.count() == 4000**2
    assert max_partition_fraction(joined) < 0.5


def test_balanced_join_matches_inner_join(spark, tiny_tasks):
    left = [("hot", n % 4 or None) for n in range(23)] + [
        ("cold", 1),
        (None, 2),
        ("alone", 3),
    ]
    right = [("hot", n % 2) for n in range(9)] + [("cold", 4), ("cold", 4), (None, 5)]
    joined = skew.balanced_join(
        table(spark, left, "k string, x long"),
        table(spark, right, "k string, y long"),
        ["k"],
    )
    assert_same_rows(
        joined,
        [
            (key, x, y)
            for key, x in left
            for right_key, y in right
            if key and key == right_key
        ],
    )


def test_balanced_join_preserves_negative_zero_and_map_values(spark, tiny_tasks):
    df = table(
        spark, [("hot", -0.0, {"a": 1})] * 6, "k string, x double, m map<string, int>"
    )
    joined = skew.balanced_join(df, df.select("k"), ["k"]).collect()
    assert [(str(row.x), row.m) for row in joined] == [("-0.0", {"a": 1})] * 36


def test_repeat_rows(spark, tiny_tasks):
    repeated = skew.repeat_rows(
        table(spark, [0, 1, 7, None], "n long"), F.col("n"), index="copy"
    )
    assert_same_rows(repeated, [(1, 0), *((7, copy_index) for copy_index in range(7))])
