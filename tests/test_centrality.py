import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.functions.path_sums import compute_path_sums
from edgeloom.operators import centrality
from edgeloom.operators.sampled_betweenness import estimate_betweenness
from edgeloom.plans.social.queries import approx_social_betweenness
from edgeloom.sources.dataset import social_graph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, random_sample_graph


@pytest.fixture(params=["in_tasks", "cut_and_in_tasks", "cut_and_by_joins"])
def method(request, monkeypatch):
    """Force an execution strategy: multiple tasks per component, or block decomposition using tasks or batched joins."""
    monkeypatch.setattr(centrality, "WORK_PER_TASK", 200)
    if request.param != "in_tasks":
        monkeypatch.setattr(centrality, "WORK_WORTH_CUTTING", 100)
    if request.param == "cut_and_by_joins":
        monkeypatch.setattr(centrality, "MAX_LINKS_PER_TASK", 5)
        monkeypatch.setattr(centrality, "_pairs_per_batch", lambda spark: 600)


def firm_graph_with_costs():
    sample = random_sample_graph(18, vertices=32, edges=45, text_ids=True)
    hub, cycle = sample.ids[0], "stuvw"
    sample.ids += [*"pqr", *cycle, *"xyz"]
    sample.rows += [
        ("p", "q", 2),
        ("r", "q", 3),
        (hub, "x", 4),
        ("y", hub, 1),
        ("y", "z", 9),
    ]
    sample.rows += [(src, dst, 2) for src, dst in zip([hub, *cycle], [*cycle, hub])]
    return sample, brute_force.min_edge_costs(
        [edge for edge in sample.edges if edge[2] != 0], directed=False
    )


def normalized_betweenness(sample):
    num_pairs = (len(sample.ids) - 1) * (len(sample.ids) - 2) / 2
    raw_scores = brute_force.betweenness(
        brute_force.min_edge_costs(sample.edges, directed=False, weighted=False)
    )
    return {vertex: raw_scores.get(vertex, 0.0) / num_pairs for vertex in sample.ids}


def test_closeness(spark, method):
    sample, edge_costs = firm_graph_with_costs()
    expected = []
    for vertex in list(edge_costs):
        distances = [
            distance
            for distance, hops in brute_force.distances(edge_costs, vertex).values()
            if hops
        ]
        expected.append(
            (
                vertex,
                len(distances),
                sum(distances),
                max(distances),
                len(distances) / sum(distances),
            )
        )
    assert_same_rows(centrality.closeness(sample.graph(spark), "weight"), expected)


def test_betweenness(spark, method):
    sample, edge_costs = firm_graph_with_costs()
    assert_same_rows(
        centrality.betweenness(sample.graph(spark), "weight"),
        brute_force.betweenness(edge_costs).items(),
    )


def test_chain_of_hubs_is_split_at_every_articulation_point(
    spark, monkeypatch, stored_rows
):
    monkeypatch.setattr(centrality, "MAX_LINKS_PER_TASK", 100)
    edges = [(hub, hub + 1, 1) for hub in range(19)] + [
        (leaf % 20, leaf, 1) for leaf in range(20, 20_000)
    ]
    scores = dict(
        centrality.betweenness(
            SampleGraph(list(range(20_000)), edges).graph(spark), "weight"
        ).collect()
    )
    for hub in range(20):
        component_sizes = [1000 * hub, 1000 * (19 - hub), *[1] * 999]
        assert (
            scores.pop(hub)
            == (sum(component_sizes) ** 2 - sum(size**2 for size in component_sizes))
            / 2
        )
    assert not any(scores.values())
    assert max(stored_rows()) <= 2 * len(edges)


@st.composite
def connected_links(draw):
    num_vertices = draw(st.integers(2, 9))
    pairs = {
        (draw(st.integers(0, dst - 1)), dst)
        for dst in [*range(1, num_vertices)] * draw(st.integers(1, 3))
    }
    return [(*pair, draw(st.integers(1, 3))) for pair in sorted(pairs)]


@settings(deadline=None, database=None, derandomize=True)
@given(connected_links())
def test_partial_betweenness_over_source_partitions_sums_to_total(edges):
    expected = brute_force.betweenness(
        brute_force.min_edge_costs(edges, directed=False)
    )
    partials = [
        compute_path_sums(*np.array(edges).T, np.arange(offset, len(expected), 3), True)
        for offset in range(3)
    ]
    assert dict(
        enumerate(sum(partial["betweenness"] for partial in partials))
    ) == pytest.approx(expected)


def test_estimate_is_exact_when_all_pairs_are_sampled(spark):
    sample = random_sample_graph(19, vertices=35, edges=45, text_ids=True)
    assert_same_rows(
        estimate_betweenness(sample.graph(spark)),
        normalized_betweenness(sample).items(),
    )


def test_estimate_is_within_tolerance_on_larger_graph(spark):
    sample = random_sample_graph(20, vertices=140, edges=260)
    expected = normalized_betweenness(sample)
    estimate = dict(estimate_betweenness(sample.graph(spark)).collect())
    assert estimate == pytest.approx(expected, abs=0.05)
    assert sum(estimate.values()) == pytest.approx(sum(expected.values()), rel=0.1)
    assert all(estimate[vertex] == 0 for vertex in expected if expected[vertex] == 0)


def test_approx_social_betweenness_is_close_to_exact_values(spark, small_data):
    graph = social_graph(spark, small_data)
    num_people = graph.vertices.count()
    exact = dict(
        centrality.betweenness(
            graph.with_edges(graph.edges.selectExpr("*", "1 AS hop")), "hop"
        ).collect()
    )
    estimate = dict(approx_social_betweenness(spark, small_data).collect())
    expected = {
        person: exact.get(person, 0) / ((num_people - 1) * (num_people - 2) / 2)
        for person in estimate
    }
    assert len(estimate) == num_people and estimate == pytest.approx(expected, abs=0.05)
    assert sum(estimate.values()) == pytest.approx(sum(expected.values()), rel=0.1)
