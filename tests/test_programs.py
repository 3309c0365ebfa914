from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from edgeloom import NotConverged
from edgeloom.operators.colouring import colour_vertices
from edgeloom.operators.programs import VertexProgram, run_program
from edgeloom.plans.social.queries import social_colouring
from edgeloom.sources.dataset import social_graph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, chain, friends_graph, random_sample_graph
from tests.traffic import measure_io

CANDIDATE_DISTANCE_EXPR = "IF(edge.weight >= 0, sender.distance + edge.weight, NULL)"


def build_shortest_path_program(origin, **messages):
    return VertexProgram(
        start={
            "distance": F.when(F.col("id") == origin, 0),
            "has_fallen": F.col("id") == origin,
        },
        aggregates={"offer": "min(message)"},
        update={
            "distance": "least(distance, offer)",
            "has_fallen": "nvl(offer < distance, distance IS NULL)",
        },
        halts="NOT has_fallen",
        **messages,
    )


def expected_greedy_colouring(graph):
    neighbours = brute_force.neighbours(
        graph.valid_edges().select("src", "dst").collect()
    )
    colours = {}
    for (vertex,) in graph.vertices.select("id").orderBy(F.xxhash64("id")).collect():
        colours[vertex] = min(
            {*range(len(neighbours[vertex]) + 1)}
            - {*map(colours.get, neighbours[vertex])}
        )
    return [
        (vertex, len(neighbours[vertex]), colour) for vertex, colour in colours.items()
    ]


@pytest.mark.parametrize(
    "directions", [["to_dst"], ["to_src"], ["to_dst", "to_src"]], ids="+".join
)
def test_sends_messages_forward_backward_or_in_both_directions(
    spark, tiny_tasks, directions
):
    sample = random_sample_graph(53, text_ids=True)
    edges_by_direction = {
        "to_dst": sample.edges,
        "to_src": [(dst, src, weight) for src, dst, weight in sample.edges],
    }
    distances = brute_force.distances(
        brute_force.min_edge_costs(
            edge for direction in directions for edge in edges_by_direction[direction]
        ),
        sample.ids[0],
    )
    result = run_program(
        sample.graph(spark),
        build_shortest_path_program(
            sample.ids[0], **dict.fromkeys(directions, CANDIDATE_DISTANCE_EXPR)
        ),
    )
    assert_same_rows(
        result.select("id", "distance"),
        [(id, distances.get(id, [None])[0]) for id in sample.ids],
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_fixed_iterations_update_all_vertices_and_count_only_non_null_messages(
    spark, iterations
):
    program = VertexProgram(
        start={"age": "0L", "src": "age"},
        to_dst="IF(edge.relationship = 'follow', sender.src, NULL)",
        aggregates={"letters": "count(*)"},
        update={"age": "age + iteration * nvl(letters, 100)"},
    )
    result = run_program(friends_graph(spark), program, iterations)
    message_counts = Counter("bccf")
    expected = [
        (id, sum(range(iterations + 1)) * message_counts.get(id, 100))
        for id in "abcdefg"
    ]
    assert result.columns == ["id", "age", "src"]
    assert_same_rows(result.select("id", "age"), expected)


def test_plan_and_state_size_stay_constant_and_max_iterations_raises(spark, stored):
    path_graph = chain(25)
    program = build_shortest_path_program(
        path_graph.ids[0], to_dst=CANDIDATE_DISTANCE_EXPR
    )
    with pytest.raises(NotConverged):
        run_program(path_graph.graph(spark), program, max_iterations=24)
    assert (
        len(
            {
                (plan.count("\n"), observation.get["rows"])
                for plan, observation in stored[-3:]
            }
        )
        == 1
    )


def test_rejects_invalid_programs(spark):
    program = build_shortest_path_program("a", to_dst=CANDIDATE_DISTANCE_EXPR)
    for overrides in (
        {"to_dst": None},
        {"aggregates": {}},
        {"update": {"x": "1"}},
        {"aggregates": {"ID": "count(*)"}},
    ):
        with pytest.raises(ValueError):
            replace(program, **overrides)
    with pytest.raises(ValueError, match="when to stop"):
        run_program(friends_graph(spark), replace(program, halts=None))


@pytest.mark.parametrize(
    "sample",
    [random_sample_graph(55, 30, 200, True), chain(5000)],
    ids=["dense", "chain"],
)
def test_colouring_matches_sequential_greedy_within_iteration_limit(spark, sample):
    graph = sample.graph(spark)
    assert_same_rows(
        colour_vertices(graph, max_iterations=18), expected_greedy_colouring(graph)
    )


def test_social_colouring_matches_sequential_greedy(spark, small_data):
    assert_same_rows(
        social_colouring(spark, small_data),
        expected_greedy_colouring(social_graph(spark, small_data)),
    )


def test_halted_vertices_are_not_shuffled_while_colouring_a_clique(spark):
    graph = SampleGraph(
        [*range(3000)], [(*pair, 1) for pair in combinations(range(12), 2)]
    ).graph(spark)
    io_stats = measure_io(spark, lambda: colour_vertices(graph).collect())
    assert sorted(io_stats.result) == sorted(expected_greedy_colouring(graph))
    assert io_stats.rows < 10 * 3000
