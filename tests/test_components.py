from unittest.mock import patch

import pytest

from edgeloom import NotConverged
from edgeloom.operators import components
from edgeloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from edgeloom.operators.spanning import minimum_spanning_forest
from edgeloom.plans.roads.queries import road_spanning_forest
from edgeloom.sources.dataset import road_graph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, friends_graph, random_sample_graph


def chain(length):
    return SampleGraph(list(range(length)), [(n, n + 1, n) for n in range(length - 1)])


def labels(df):
    return dict(df.select("id", "component").collect())


def test_components_on_friends_graph(spark):
    assert labels(connected_components(friends_graph(spark))) == dict(
        zip("abcdefg", "aaaaaag")
    )
    assert labels(strongly_connected_components(friends_graph(spark))) == dict(
        zip("abcdefg", "abbaafg")
    )


@pytest.mark.parametrize("text_ids, hub", [(False, True), (True, False)])
def test_weakly_connected_components(spark, tiny_tasks, text_ids, hub):
    sample = random_sample_graph(
        13, vertices=150, edges=110, text_ids=text_ids, hub=hub
    )
    assert labels(connected_components(sample.graph(spark))) == brute_force.components(
        sample.ids, sample.edges
    )


@pytest.mark.parametrize("text_ids, hub", [(False, True), (True, False)])
def test_strongly_connected_components(spark, tiny_tasks, text_ids, hub):
    sample = random_sample_graph(14, vertices=80, edges=90, text_ids=text_ids, hub=hub)
    sample.rows += [(dst, src, weight) for src, dst, weight in sample.rows[:25]]
    expected = brute_force.components(sample.ids, sample.edges, directed=True)
    assert labels(strongly_connected_components(sample.graph(spark))) == expected


def test_chains_of_varying_length_converge_in_few_iterations(spark):
    sample = chain(3000)
    starts = [0, 3, 12, 40, 150, 600]
    sample.rows = [row for row in sample.rows if row[1] not in starts]
    actual = labels(connected_components(sample.graph(spark), max_iterations=40))
    assert actual == {
        vertex: max(start for start in starts if start <= vertex)
        for vertex in sample.ids
    }


def test_resumes_from_checkpoint_only_if_edges_are_unchanged(spark, tmp_path):
    connected, disconnected = chain(12), chain(12)
    disconnected.rows[5] = (0, 2, 0)
    with pytest.raises(NotConverged):
        connected_components(
            connected.graph(spark),
            str(tmp_path),
            max_iterations=components.STEPS_PER_CONTRACTION,
        )
    with patch.object(
        components, "_spread_marks", wraps=components._spread_marks
    ) as propagation_spy:
        assert set(
            labels(connected_components(connected.graph(spark), str(tmp_path))).values()
        ) == {0}
    assert 0 not in [call.args[1] for call in propagation_spy.call_args_list]
    assert set(
        labels(connected_components(disconnected.graph(spark), str(tmp_path))).values()
    ) == {0, 6}


@pytest.mark.parametrize(
    "operator", [connected_components, strongly_connected_components]
)
def test_raises_if_labels_do_not_converge(spark, operator):
    with pytest.raises(NotConverged):
        operator(chain(60).graph(spark).undirected(), max_iterations=2)


@pytest.mark.parametrize(
    "sample",
    [random_sample_graph(16, vertices=80, text_ids=True), chain(200)],
    ids=["odd", "chain"],
)
def test_spanning_forest(spark, sample):
    assert_same_rows(
        minimum_spanning_forest(sample.graph(spark), "weight"),
        brute_force.spanning_forest(sample.edges),
    )


def test_road_spanning_forest(spark, small_data):
    graph = road_graph(spark, small_data)
    roads = SampleGraph(
        [row.id for row in graph.vertices.collect()], graph.edges.collect()
    )
    assert_same_rows(
        road_spanning_forest(spark, small_data),
        brute_force.spanning_forest(roads.edges),
    )
