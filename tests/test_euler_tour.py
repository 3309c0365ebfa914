import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from edgeloom.operators import forest, ordering
from edgeloom.operators.euler_tour import aggregate_subtrees, root_forest
from edgeloom.operators.forest import rank_lists
from edgeloom.operators.ordering import with_preceding_aggregates
from edgeloom.plans.roads.queries import rooted_road_backbone
from edgeloom.sources.dataset import road_graph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import (
    SampleGraph,
    chain,
    graph_from_weights,
    random_sample_graph,
    table,
)


def compute_root_paths(ids, edges):
    """Map each vertex to its path and distance to the root. Each tree is rooted at its first vertex in ``ids``."""
    adjacency = brute_force.min_edge_costs(edges, directed=False)
    root_paths = {}
    for root in ids:
        stack = [([root], 0)]
        while stack:
            path, distance = stack.pop()
            if path[0] not in root_paths:
                root_paths[path[0]] = path, distance
                stack += [
                    ([neighbor, *path], distance + cost)
                    for neighbor, cost in adjacency[path[0]].items()
                ]
    return root_paths


def expected_tree_rows(root_paths):
    sizes = Counter(vertex for path, _ in root_paths.values() for vertex in path)
    return [
        (id, path[-1], [*path, None][1], len(path) - 1, cost, sizes[id])
        for id, (path, cost) in root_paths.items()
    ]


def test_running_aggregates_carry_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 7)
    positions = sorted(random.Random(46).sample(range(-60, 60), 40))
    rows = [
        (key, position, position % 9) for key in ("a", None) for position in positions
    ]
    actual = with_preceding_aggregates(
        table(spark, rows, "key string, position long, n long"),
        ["key"],
        "position",
        n=F.sum,
    )
    prefix_sums = [None, *accumulate(position % 9 for position in positions[:-1])]
    assert_same_rows(
        actual, [(*row, total) for row, total in zip(rows, prefix_sums * 2)]
    )


def test_rank_lists_finds_min_id_of_each_cycle(spark):
    pointers = [(5, 9), (9, 2), (2, 7), (7, 5), (8, 5), (3, 3), (10, 11), (11, 12)]
    ranked = rank_lists(table(spark, pointers, "id long, next long"))
    expected = [(5, 2, 2), (9, 2, 1), (2, 2, 4), (7, 2, 3), (8, 2, 3), (3, 3, 1)]
    assert_same_rows(ranked.frame.select("id", "least", "ahead"), expected)
    assert ranked.metrics["cycles"] == 2


@pytest.mark.parametrize("text_ids, chosen", [(True, 0), (False, 4)])
def test_rooted_trees_and_subtree_aggregates_equal_brute_force(
    spark, monkeypatch, text_ids, chosen
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 9)
    sample = random_sample_graph(47, 120, 100, text_ids)
    edges = brute_force.spanning_forest(sample.edges)
    dirty_edges = [(high, low, cost + 1) for low, high, cost in edges[::3]] + [
        row for row in sample.rows if None in row
    ]
    roots = sorted(sample.ids[:chosen])
    trees = root_forest(
        SampleGraph(sample.ids * 2, edges + dirty_edges).graph(spark),
        "weight",
        F.col("id").isin(roots),
    )
    root_paths = compute_root_paths(roots + sorted(sample.ids), edges)
    assert_same_rows(trees.drop("total", "number"), expected_tree_rows(root_paths))

    rows = {row.id: row for row in trees.collect()}
    subtrees = {
        vertex: [
            rows[id].number for id, (path, _) in root_paths.items() if vertex in path
        ]
        for vertex in rows
    }
    assert sorted(row.number for row in rows.values()) == [*range(len(rows))]
    assert all(
        sorted(subtrees[id]) == [*range(row.number, row.number + row.size)]
        for id, row in rows.items()
    )
    assert all(row.total == rows[row.root].size for row in rows.values())
    squares = aggregate_subtrees(
        trees.withColumn("square", F.expr("number * number")), square=F.sum
    )
    assert_same_rows(
        squares,
        [
            (vertex, sum(number**2 for number in numbers))
            for vertex, numbers in subtrees.items()
        ],
    )


def test_long_chain_is_rooted_in_few_iterations(spark, stored_rows):
    sample = chain(5000)
    trees = root_forest(sample.graph(spark), is_root=F.col("id") == sample.ids[0])
    assert_same_rows(
        trees.select("id", "depth", "size"),
        [(id, n, 5001 - n) for n, id in enumerate(sample.ids)],
    )
    assert len(stored_rows()) <= 13 and max(stored_rows()) == 2 * 5000


@pytest.mark.parametrize(
    "links", [["ab", "bc", "ca", "de"], ["ab", "ac", "ad", "be", "ce", "de"]]
)
def test_root_forest_rejects_cycles(spark, links):
    with pytest.raises(ValueError, match="no forest"):
        root_forest(graph_from_weights(spark, dict.fromkeys(links, 1)))


def test_rooted_road_backbone(spark, small_data):
    graph = road_graph(spark, small_data)
    backbone = brute_force.spanning_forest(graph.valid_edges().collect())
    expected = expected_tree_rows(
        compute_root_paths(sorted(row.id for row in graph.vertices.collect()), backbone)
    )
    assert_same_rows(rooted_road_backbone(spark, small_data), expected)


def test_long_tours_are_contracted_before_ranking(spark, monkeypatch, stored_rows):
    monkeypatch.setattr(forest, "FEW_POINTERS", 400)
    rng = random.Random(57)
    ids = rng.sample(range(10**6), 1500)
    # Build one deep tree and many small trees of one to three vertices.
    edges = [
        (ids[rng.randrange(max(0, n - 4), n)], ids[n], n % 7) for n in range(1, 1200)
    ]
    edges += [(ids[n - 1], ids[n], 1) for n in range(1201, 1500) if n % 3 and n % 7]
    trees = root_forest(SampleGraph(ids, edges).graph(spark), "weight")
    assert_same_rows(
        trees.drop("total", "number"),
        expected_tree_rows(compute_root_paths(sorted(ids), edges)),
    )
    assert sum(row_count >= 2 * len(edges) for row_count in stored_rows()) == 3
