from functools import cache

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import hierarchy
from edgeloom.operators.distances import (
    first_arrivals,
    landmark_distances,
    nearest_source,
    shortest_path_tree,
)
from edgeloom.operators.hierarchy import chart_levels, downstream_reach
from edgeloom.operators.search import breadth_first_search
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import (
    SampleGraph,
    chain,
    friends_graph,
    random_sample_graph,
    table,
    random_cyclic_hierarchy,
)


def collect_path_strings(paths):
    return sorted(
        "".join(vertex.id for vertex in row.vertices) for row in paths.collect()
    )


def test_bfs_on_friends_graph(spark):
    graph = friends_graph(spark)
    assert collect_path_strings(
        breadth_first_search(
            graph, "id = 'e'", "age < 32", "relationship != 'friend'", 3
        )
    ) == ["efc"]
    assert collect_path_strings(
        breadth_first_search(graph, "id = 'e'", "age < 32")
    ) == ["ed"]
    assert collect_path_strings(
        breadth_first_search(graph, "id IN ('a', 'd')", "age < 32")
    ) == ["d"]
    assert (
        collect_path_strings(
            breadth_first_search(graph, "id = 'a'", "age < 32", max_hops=1)
        )
        == []
    )
    assert (
        collect_path_strings(breadth_first_search(graph, "id = 'b'", "id = 'a'")) == []
    )


def test_bfs_returns_one_row_per_edge_sequence(spark):
    rows = [
        (1, 2, 5),
        (1, 2, 6),
        (2, 4, 7),
        (2, 4, 7),
        (1, 9, 0),
        (9, 4, 0),
        (1, 3, 0),
        (3, 2, 0),
        (1, None, 0),
    ]
    paths = breadth_first_search(
        SampleGraph([1, 2, 3, 4], rows).graph(spark), "id = 1", "id >= 4"
    )
    expected = [(2, [1, 2, 4], [5, 7]), (2, [1, 2, 4], [6, 7])] * 2
    assert_same_rows(paths.select("hops", "vertices.id", "edges.weight"), expected)


def test_landmark_distances_are_measured_from_vertex_to_landmark(spark):
    distances_df = landmark_distances(
        friends_graph(spark), ["a", "d", "d", "unknown"]
    ).select("id", "distances")
    expected_reachable = {
        "a": {"a": 0, "d": 2},
        "d": {"a": 1, "d": 0},
        "e": {"a": 2, "d": 1},
    }
    assert (
        dict(distances_df.collect()) == dict.fromkeys("bcfg", {}) | expected_reachable
    )


def test_landmark_distances_with_hub(spark, tiny_tasks):
    sample = random_sample_graph(9)
    landmarks = sample.ids[:11]
    edge_costs = brute_force.min_edge_costs(sample.edges, weighted=False)
    all_dists = {
        vertex: brute_force.distances(edge_costs, vertex) for vertex in sample.ids
    }
    expected = {
        vertex: {dst: dists[dst][0] for dst in landmarks if dst in dists}
        for vertex, dists in all_dists.items()
    }
    assert (
        dict(landmark_distances(sample.graph(spark), landmarks).collect()) == expected
    )


def test_shortest_path_tree(spark, tiny_tasks):
    sample = random_sample_graph(10, text_ids=True)
    edge_costs = brute_force.min_edge_costs(sample.edges)
    dists = brute_force.distances(edge_costs, sample.ids[0])

    def find_predecessor(vertex):
        in_neighbors = [src for src in dists if vertex in edge_costs[src]]
        candidates = {
            src: (dists[src][0] + edge_costs[src][vertex], dists[src][1] + 1)
            for src in in_neighbors
        }
        return min(
            (
                src
                for src, candidate in candidates.items()
                if candidate == dists[vertex]
            ),
            default=None,
        )

    expected = [(vertex, *dists[vertex], find_predecessor(vertex)) for vertex in dists]
    assert_same_rows(
        shortest_path_tree(sample.graph(spark), sample.ids[0], "weight"), expected
    )


def test_nearest_source(spark):
    sample = random_sample_graph(11, text_ids=True)
    all_dists = {
        source: brute_force.distances(brute_force.min_edge_costs(sample.edges), source)
        for source in sample.ids[:6]
    }
    expected = [
        (
            vertex,
            *min(
                (
                    (dists[vertex][0], src)
                    for src, dists in all_dists.items()
                    if vertex in dists
                ),
                default=(None, None),
            ),
        )
        for vertex in sample.ids
    ]
    assert_same_rows(
        nearest_source(
            sample.graph(spark), F.col("id").isin(list(all_dists)), "weight"
        ),
        expected,
    )


def test_first_arrivals_follow_only_time_respecting_paths(spark):
    legs = [
        ("o", "a", 5, 7),
        ("o", "a", 1, 9),
        ("a", "b", 7, 8),
        ("a", "c", 6, 7),
        ("b", "c", 8, 8),
        ("c", "o", 9, 9),
    ]
    unusable_legs = [
        ("b", "x", 12, 10),
        ("b", "y", None, 9),
        ("b", None, 9, 9),
        ("a", "missed", 2, 3),
    ]
    edges = table(
        spark, legs + unusable_legs, "src string, dst string, out long, back long"
    )
    assert dict(first_arrivals(edges, "o", "out", "back").collect()) == {
        "a": 7,
        "b": 8,
        "c": 8,
    }


@pytest.mark.parametrize(
    "sample, hub_pairs",
    [
        (random_sample_graph(12, edges=45), 10**6),
        (random_sample_graph(12, edges=45), 1),
        (random_sample_graph(32, vertices=60, edges=80), 4),
        (
            SampleGraph(
                [*"abhxyz"],
                [(*pair, 1) for pair in ("ah", "bh", "hx", "xy", "yz", "az")],
            ),
            1,
        ),
    ],
    ids=["plain", "hub_in_a_cycle", "many_hubs", "shortcut_past_the_hub"],
)
def test_downstream_reach(spark, monkeypatch, sample, hub_pairs):
    monkeypatch.setattr(hierarchy, "HUB_PAIRS", hub_pairs)
    children = brute_force.min_edge_costs(sample.edges, weighted=False)
    expected = []
    for vertex in list(children):
        reachable = brute_force.distances(children, vertex)
        in_cycle = any(vertex in children[other] for other in reachable)
        expected.append(
            (
                vertex,
                len(children[vertex]),
                len(reachable) - 1,
                max(reachable.values())[0],
                in_cycle,
            )
        )
    assert_same_rows(downstream_reach(sample.graph(spark)), expected)


@pytest.mark.parametrize("seed, hub_pairs", [(1, 10_000), (2, 3)])
def test_downstream_reach_with_deep_trees_and_cycles(
    spark, monkeypatch, seed, hub_pairs
):
    test_downstream_reach(spark, monkeypatch, random_cyclic_hierarchy(seed), hub_pairs)


def test_state_size_stays_linear_on_long_chain_ending_in_diamond(spark, stored_rows):
    sample = chain(5000)
    diamond = [
        (sample.ids[-1], -1, 1),
        (sample.ids[-1], -2, 1),
        (-1, -3, 1),
        (-2, -3, 1),
    ]
    reach = downstream_reach(
        SampleGraph([*sample.ids, -1, -2, -3], sample.rows + diamond).graph(spark)
    )
    expected = [
        (id, 1 + (n == 5000), 5003 - n, 5002 - n, False)
        for n, id in enumerate(sample.ids)
    ]
    assert_same_rows(reach.where("id >= 0"), expected)
    assert max(stored_rows()) <= 5004 and len(stored_rows()) < 45


@pytest.mark.parametrize("shallow_steps", [100, 1], ids=["stepwise", "folded"])
def test_chart_levels_equal_brute_force(spark, monkeypatch, shallow_steps):
    monkeypatch.setattr(hierarchy, "SHALLOW_STEPS", shallow_steps)
    sample = random_cyclic_hierarchy(3, 60)
    edges = [edge for edge in sample.edges if edge[0] != edge[1]]
    scc_ids = brute_force.components(
        sorted({end for edge in edges for end in edge[:2]}), edges, directed=True
    )

    @cache
    def get_level_and_root(scc):
        parents = [
            get_level_and_root(scc_ids[src])
            for src, dst, _ in edges
            if scc_ids[dst] == scc != scc_ids[src]
        ]
        return (
            (max(level for level, _ in parents) + 1, min(root for _, root in parents))
            if parents
            else (0, scc)
        )

    assert_same_rows(
        chart_levels(sample.graph(spark)),
        [(id, scc, *get_level_and_root(scc)) for id, scc in scc_ids.items()],
    )


def test_chart_levels_on_deep_hierarchy_materializes_few_tables(spark, stored_rows):
    sample = chain(5000)
    shortcuts = [
        (sample.ids[src], sample.ids[dst], 1)
        for src, dst in ((0, 4000), (10, 2500), (3000, 5000))
    ]
    levels = chart_levels(SampleGraph(sample.ids, sample.rows + shortcuts).graph(spark))
    assert_same_rows(
        levels, [(id, id, level, sample.ids[0]) for level, id in enumerate(sample.ids)]
    )
    assert len(stored_rows()) < 100


@pytest.mark.parametrize("chained", [False, True])
def test_state_size_stays_bounded_with_many_hubs(spark, stored_rows, chained):
    size, edges = 150, [(hub, hub + 1, 1) for hub in range(19) if chained]
    for hub in range(20):
        offset = 1000 * (hub + 1)
        edges += [
            pair
            for n in range(size)
            for pair in ((offset + n, hub, 1), (hub, offset + size + n, 1))
        ]
    reach = downstream_reach(
        SampleGraph(sorted({end for edge in edges for end in edge[:2]}), edges).graph(
            spark
        )
    )
    expected_root_row = (
        (1000, 1, 20 * size + 20, 21, False)
        if chained
        else (1000, 1, size + 1, 2, False)
    )
    assert reach.where("id = 1000").first() == expected_root_row
    assert max(stored_rows()) < (6 if chained else 1.1) * len(edges)
