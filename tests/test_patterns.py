import re
from collections import Counter
from itertools import combinations, product

import pytest

from edgeloom.operators.motifs import MUTUAL, TRIANGLE, TWO_HOP, find
from edgeloom.operators.suggestions import (
    SharedNeighbours,
    suggest_neighbours,
    two_hop_candidates,
)
from edgeloom.operators.triangles import clustering_coefficients, directed_triangles
from edgeloom.plans.social.queries import two_hop_chains
from edgeloom.runtime import skew
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, friends_graph, random_sample_graph


def collect_match_strings(matches, names):
    return sorted("".join(row[name].id for name in names) for row in matches.collect())


def test_finds_motifs_in_friends_graph(spark):
    graph = friends_graph(spark)
    assert (
        collect_match_strings(find(graph, TWO_HOP).where("a.id != c.id"), "abc")
        == "abc aed aef dab dae eda efc fcb".split()
    )
    assert collect_match_strings(find(graph, MUTUAL).where("b.age > 30"), "ab") == [
        "cb"
    ]
    assert collect_match_strings(find(graph, TRIANGLE), "abc") == ["aed", "dae", "eda"]


def test_patterns_allow_any_edge_order_and_self_loops(spark):
    sample = random_sample_graph(3, vertices=12, edges=20)
    matches = find(
        sample.graph(spark), [("a", "loop", "a"), ("c", "cb", "b"), ("a", "ab", "b")]
    )
    assert matches.columns == ["a", "loop", "c", "cb", "b", "ab"]
    triples = product(sample.edges, repeat=3)
    expected = [
        (ab[0], ab[1], cb[0])
        for loop, cb, ab in triples
        if loop[0] == loop[1] == ab[0] and cb[1] == ab[1]
    ]
    assert expected
    assert_same_rows(matches.select("a.id", "b.id", "c.id"), expected)


@pytest.mark.parametrize(
    "pattern, complaint",
    [
        ([], "at least one edge"),
        ([("a", "e", "b"), ("c", "f", "d")], "connected"),
        ([("a", "e", "b"), ("b", "e", "c")], "name of its own"),
        ([("a", "a", "b")], "name of its own"),
    ],
)
def test_rejects_invalid_patterns(spark, pattern, complaint):
    with pytest.raises(ValueError, match=complaint):
        find(friends_graph(spark), pattern)


def test_directed_triangles_and_triangle_motif_match_brute_force(spark, tiny_tasks):
    sample = random_sample_graph(4, vertices=15, edges=60, text_ids=True)
    triples = product(sample.edges, repeat=3)
    cycles = [
        (ab, bc, ca)
        for ab, bc, ca in triples
        if ab[1] == bc[0] and bc[1] == ca[0] and ca[1] == ab[0]
    ]
    columns = [
        f"{edge}.{field}"
        for edge in ("ab", "bc", "ca")
        for field in ("src", "dst", "weight")
    ]
    expected = [ab + bc + ca for ab, bc, ca in cycles]
    assert_same_rows(
        directed_triangles(sample.graph(spark).valid_edges()).select(*columns), expected
    )
    assert_same_rows(find(sample.graph(spark), TRIANGLE).select(*columns), expected)


def test_clustering_coefficients(spark):
    sample = random_sample_graph(5, vertices=25)
    neighbours = brute_force.neighbours(sample.edges)
    expected = []
    for vertex in sample.ids:
        closed_wedges = [
            b in neighbours[a] for a, b in combinations(neighbours[vertex], 2)
        ]
        expected.append(
            (
                vertex,
                len(neighbours[vertex]),
                sum(closed_wedges),
                sum(closed_wedges) / max(len(closed_wedges), 1),
            )
        )
    assert_same_rows(clustering_coefficients(sample.graph(spark)), expected)


@pytest.mark.parametrize("seed, edges", [(6, 70), (7, 160)])
def test_suggestions_match_brute_force_with_hubs(spark, tiny_tasks, seed, edges):
    sample = random_sample_graph(seed, vertices=60, edges=edges)
    neighbours = brute_force.neighbours(sample.edges)
    expected = []
    for vertex in sample.ids:
        candidates = set(sample.ids) - neighbours[vertex] - {vertex}
        top_candidates = sorted(
            (-len(neighbours[vertex] & neighbours[candidate]), candidate)
            for candidate in candidates
        )[:3]
        expected += [
            (vertex, rank, candidate, -neg_count)
            for rank, (neg_count, candidate) in enumerate(top_candidates, 1)
            if neg_count
        ]
    assert_same_rows(suggest_neighbours(sample.graph(spark), 3), expected)


def test_two_hubs_do_not_produce_quadratic_candidate_pairs(spark):
    leaves = range(2, 1002)
    graph = SampleGraph(
        [0, 1, *leaves], [(hub, leaf, 1) for hub in (0, 1) for leaf in leaves]
    ).graph(spark)
    assert two_hop_candidates(graph.links(), 5).count() < 10 * len(leaves)


def test_shared_neighbour_counts_include_all_pairs_with_hubs(spark, tiny_tasks):
    sample = random_sample_graph(34, vertices=50, edges=120)
    neighbours = brute_force.neighbours(sample.edges)
    unlinked_pairs = [
        (a, b)
        for a, b in product(sample.ids, repeat=2)
        if a != b and b not in neighbours[a]
    ]
    expected = Counter(
        len(neighbours[a] & neighbours[b])
        for a, b in unlinked_pairs
        if neighbours[a] & neighbours[b]
    )
    pair_counts = SharedNeighbours(sample.graph(spark).links()).tally()
    assert dict(pair_counts.groupBy("shared").sum("pairs").collect()) == expected
    expected_affinity = sum(
        1 / len(neighbours[via])
        for a, b in unlinked_pairs
        for via in neighbours[a] & neighbours[b]
    )
    assert pair_counts.selectExpr("sum(pairs * affinity)").first()[0] == pytest.approx(
        expected_affinity
    )


def test_skewed_two_hop_chains_prune_columns_and_scan_sources_once(
    spark, small_data, monkeypatch, stored_plans
):
    monkeypatch.setattr(skew, "PAIRS_PER_TILE", 50)
    first_plan, *later_plans = stored_plans(two_hop_chains(spark, small_data))
    read_schemas = set(re.findall("ReadSchema: struct<(.*)>", first_plan))
    assert read_schemas == {"id:bigint", "src:bigint,dst:bigint,relationship:string"}
    assert "_left_bands" in later_plans[-1]
    assert not any(small_data in plan for plan in later_plans)
