import random
from itertools import product

import pytest

from edgeloom.operators.reach_index import ReachabilityIndex
from edgeloom.operators.strong_bridges import strong_bridges
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import (
    SampleGraph,
    chain,
    random_sample_graph,
    table,
    random_cyclic_hierarchy,
)


def is_implied(arcs, arc):
    return arc[1] in brute_force.distances(
        brute_force.min_edge_costs((*other, 1) for other in arcs - {arc}), arc[0]
    )


@pytest.mark.parametrize(
    "sample",
    [random_cyclic_hierarchy(48), random_sample_graph(49, 50, 70, True)],
    ids=["deep", "odd"],
)
def test_all_pairs_reachability_and_implied_arcs_match_brute_force(
    spark, tmp_path, monkeypatch, sample
):
    monkeypatch.setattr("edgeloom.operators.ordering.ROWS_PER_BLOCK", 16)
    graph = sample.graph(spark)
    ReachabilityIndex.build(graph, str(tmp_path))
    index = ReachabilityIndex.load(spark, str(tmp_path))

    reachable = {
        id: brute_force.distances(
            brute_force.min_edge_costs(sample.edges, weighted=False), id
        )
        for id in sample.ids
    }
    pairs = [*product(sample.ids, repeat=2), *(row[:2] for row in sample.rows)]
    id_type = graph.vertices.dtypes[0][1]
    expected = [
        (src, dst, dst in reachable[src] if {src, dst} <= reachable.keys() else None)
        for src, dst in pairs
    ]
    assert_same_rows(
        index.reaches(table(spark, pairs, f"src {id_type}, dst {id_type}")), expected
    )

    arcs = {(src, dst) for src, dst, _ in sample.edges if src != dst}
    assert_same_rows(
        index.implied_arcs(), [(*arc, is_implied(arcs, arc)) for arc in arcs]
    )


def test_strong_bridges_match_brute_force(spark):
    rng, rows, expected = random.Random(50), [], []
    for scc_id in range(0, 6000, 100):
        # Ear decomposition: adding paths that start and end at existing vertices keeps the graph strongly connected.
        ids, arcs = [scc_id], set()
        for _ in range(rng.randint(1, 9)):
            path = [
                rng.choice(ids),
                *range(scc_id + len(ids), scc_id + len(ids) + rng.randint(0, 3)),
                rng.choice(ids),
            ]
            ids += path[1:-1]
            arcs |= {(src, dst) for src, dst in zip(path, path[1:]) if src != dst}
        rows += [(*arc, scc_id) for arc in arcs]
        expected += [arc for arc in arcs if not is_implied(arcs, arc)]
    assert_same_rows(
        strong_bridges(table(spark, rows, "src long, dst long, unit long")), expected
    )


def test_long_chain_with_cycle_needs_one_interval_per_scc_and_few_steps(
    spark, tmp_path, stored_rows
):
    path_graph = chain(5000)
    shortcuts = [
        (path_graph.ids[100], path_graph.ids[900]),
        (path_graph.ids[3500], path_graph.ids[4000]),
    ]
    rows = [
        *path_graph.rows,
        (path_graph.ids[5000], path_graph.ids[3000], 1),
        *((*shortcut, 1) for shortcut in shortcuts),
    ]
    index = ReachabilityIndex.build(
        SampleGraph(path_graph.ids, rows).graph(spark), str(tmp_path)
    )
    assert index.labels.count() == 3001

    position_pairs = [*product(range(0, 5001, 125), repeat=2)]
    pairs = table(
        spark,
        [(path_graph.ids[a], path_graph.ids[b], a, b) for a, b in position_pairs],
        "src long, dst long, a int, b int",
    )
    assert_same_rows(
        index.reaches(pairs).drop("src", "dst"),
        [(a, b, min(a, 3000) <= b) for a, b in position_pairs],
    )
    assert_same_rows(
        index.implied_arcs().where("is_implied").select("src", "dst"), shortcuts
    )
    assert len(stored_rows()) < 150 and max(stored_rows()) < 25 * 5000
