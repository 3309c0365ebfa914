from edgeloom.cli import main
from edgeloom.sources.dataset import read_table
from edgeloom.sources.files import write_csv
from edgeloom.sources.graph_store import save_graph
from tests.graphs import SampleGraph, friends_graph


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "top_routes: The busiest routes." in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, small_data, tmp_path):
    main(["query", "top_in_degree", small_data, "--output", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_routes_finds_shortest_path_in_saved_graph(spark, tmp_path, capsys):
    save_graph(
        SampleGraph([1, 2, 3], [(2, 1, 1), (3, 2, 1), (3, 1, 5)]).graph(spark),
        str(tmp_path),
    )
    main(["routes", str(tmp_path), "1", "3", "--weight", "weight", "--undirected"])
    assert "[1, 2, 3]" in capsys.readouterr().out


def test_match_finds_pattern_in_published_graph(spark, tmp_path):
    graph = friends_graph(spark)
    paths = [f"{tmp_path}/{name}" for name in ("vertices", "edges", "graph")]
    graph.vertices.write.parquet(paths[0])
    graph.edges.write.parquet(paths[1])
    main(["publish-graph", *paths, "--buckets", "2"])
    filter_args = [
        "--where",
        "b",
        "age > 30",
        "--where",
        "b",
        "age < 36",
        "--without",
        "ca",
        "--distinct",
    ]
    main(["match", paths[2], "ab", "bc", *filter_args, "--output", f"{tmp_path}/found"])
    matches_df = spark.read.parquet(f"{tmp_path}/found").select("a.id", "b.id", "c.id")
    assert sorted(matches_df.collect()) == [("a", "e", "f"), ("d", "a", "b")]
    main(
        [
            "match",
            paths[2],
            "ab",
            "bc",
            *filter_args,
            "--count",
            "--output",
            f"{tmp_path}/counted",
        ]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counted").where("match_count > 0")
    assert sorted(counts_df.collect()) == [("ab bc", "a", 1), ("ab bc", "d", 1)]


def test_index_is_built_once_and_reused_across_commands(spark, tmp_path, capsys):
    graph = SampleGraph([1, 2, 3], [(2, 1, 1), (3, 2, 1), (3, 1, 5)]).graph(spark)
    save_graph(graph, f"{tmp_path}/graph")
    graph.edges.write.parquet(f"{tmp_path}/pairs")
    main(
        [
            "build-index",
            "routes",
            f"{tmp_path}/graph",
            f"{tmp_path}/index",
            "--weight",
            "weight",
        ]
    )
    main(["look-up", "routes", f"{tmp_path}/index", f"{tmp_path}/pairs"])
    assert "[3, 2, 1]" in capsys.readouterr().out
    main(
        [
            "edge-loads",
            f"{tmp_path}/index",
            f"{tmp_path}/pairs",
            "--amount",
            "weight",
            "--output",
            f"{tmp_path}/used",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/used").collect()) == [
        (2, 1, 6, 1),
        (3, 2, 6, 1),
    ]
    graph.vertices.where("id = 1").write.parquet(f"{tmp_path}/sites")
    main(
        [
            "nearest-sites",
            f"{tmp_path}/index",
            f"{tmp_path}/sites",
            "--inbound",
            "--output",
            f"{tmp_path}/served",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/served").collect()) == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
    ]


def test_ingest_counts_each_trip_version_once(spark, small_data, tmp_path):
    for name in ("stations", "trips"):
        write_csv(read_table(spark, small_data, name), f"{tmp_path}/{name}")
    paths = [f"{tmp_path}/{name}" for name in ("stations", "trips", "tables")]
    main(["ingest-trips", *paths, "--output", f"{tmp_path}/n"])
    num_versions = (
        read_table(spark, small_data, "trips")
        .select("trip_id", "logged_at")
        .distinct()
        .count()
    )
    assert (
        sum(count for _, count in spark.read.parquet(f"{tmp_path}/n").collect())
        == num_versions
    )
