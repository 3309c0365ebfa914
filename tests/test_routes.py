import logging
import random
from decimal import Decimal

import pytest

from edgeloom.operators.routes import (
    TravelMode,
    routes_by_mode,
    shortest_routes,
    summarize_routes,
)
from edgeloom.runtime import adjacency
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, graph_from_weights, random_sample_graph

# Directed edge weights for a road network with six vertices.
ROADS = {
    "ab": 4,
    "ac": 2,
    "bc": 1,
    "bd": 5,
    "cd": 8,
    "ce": 10,
    "de": 2,
    "dz": 6,
    "ez": 5,
}
MODES = {
    "cost": TravelMode("weight"),
    "cost_both_ways": TravelMode("weight", directed=False),
    "hops": TravelMode(),
    "hops_both_ways": TravelMode(directed=False),
}


def make_street_grid(seed, side=5):
    """Build a grid graph with many equal-cost paths, some one-way edges and zero-weight cycles."""
    rng = random.Random(seed)
    ids = rng.sample(range(1000), side * side)
    edges = [
        (n, n + step)
        for n in range(side * side)
        for step in (1, side)
        if step == side or (n + 1) % side
    ]
    edges = [(ids[a], ids[b]) for a, b in edges if b < side * side]
    edges += [(b, a) for a, b in edges if rng.random() < 0.7]
    return SampleGraph(ids, [(a, b, rng.choice([0, 0, 1, 1, 2])) for a, b in edges])


def expected_routes(sample, origin, destination, all_ties):
    for name, mode in MODES.items():
        edge_costs = brute_force.min_edge_costs(
            sample.edges, mode.directed, weighted=mode.weight is not None
        )
        routes = brute_force.shortest_paths(edge_costs, origin, destination)
        routes.sort(key=lambda route: (len(route[1]), route[1][::-1]))
        yield from ((name, *route) for route in (routes if all_ties else routes[:1]))


def test_road_network_routes_in_every_mode(spark):
    graph = graph_from_weights(spark, ROADS)
    summary = summarize_routes(graph, routes_by_mode(graph, "a", "z", MODES))
    assert {
        row.travel_mode: (row.id, row.distance, list(map("".join, row.paths)))
        for row in summary.collect()
    } == {
        "cost": ("z", 15, ["abdz"]),
        "cost_both_ways": ("z", 14, ["acbdz"]),
        "hops": ("z", 3, ["abdz", "acdz", "acez"]),
        "hops_both_ways": ("z", 3, ["abdz", "acdz", "acez"]),
    }


@pytest.mark.parametrize("seed, all_ties", [(1, True), (2, True), (3, False)])
def test_early_termination_finds_all_tied_routes(spark, monkeypatch, seed, all_ties):
    monkeypatch.setattr(adjacency, "LONG_STRIDE", 1)
    sample = make_street_grid(seed)
    endpoints = sample.ids[0], sample.ids[-1]
    routes = routes_by_mode(sample.graph(spark), *endpoints, MODES, all_ties=all_ties)
    assert_same_rows(routes, expected_routes(sample, *endpoints, all_ties))


@pytest.mark.parametrize(
    "gates, count",
    [((1, 1), 1), ((2, 2), 1), ((1, 4), 2)],
    ids=["before", "beyond", "two_gates"],
)
def test_zero_weight_dead_end_is_pruned(spark, stored_rows, gates, count):
    """The zero-weight 10x10 grid only leads back to vertices that the route has already visited."""
    cells = range(100, 200)
    grid_edges = [
        (cell, cell + step)
        for cell in cells
        for step in (1, 10)
        if step == 10 or (cell + 1) % 10
    ]
    grid_edges = [
        pair for a, b in grid_edges if b in cells for pair in ((a, b), (b, a))
    ]
    zero_weight_edges = [
        *grid_edges,
        (gates[1], 100),
        (100, gates[0]),
        (199, gates[0]),
        *([(1, 4)] if count > 1 else []),
    ]
    edges = [
        (0, 1, 1),
        (1, 2, 2),
        (2, 3, 1),
        (4, 2, 2),
        *((*pair, 0) for pair in zero_weight_edges),
    ]
    routes = shortest_routes(
        SampleGraph([*range(5), *cells], edges).graph(spark), 0, 3, "weight"
    )
    assert_same_rows(routes, [(4, [0, 1, 2, 3]), (4, [0, 1, 4, 2, 3])][:count])
    assert max(stored_rows()) < 3 * len(edges)


def test_summary_rejects_too_many_tied_routes(spark, monkeypatch):
    monkeypatch.setattr("edgeloom.operators.routes.MAX_SUMMARY_IDS", 10)
    graph = graph_from_weights(spark, ROADS)
    with pytest.raises(ValueError, match="too many for one row"):
        summarize_routes(graph, shortest_routes(graph, "a", "z"))


def test_distance_overflow_logs_warning(spark, caplog):
    with caplog.at_level(logging.WARNING):
        assert shortest_routes(
            graph_from_weights(spark, {"ab": 2**62, "bc": 2**62}), "a", "c", "weight"
        ).isEmpty()
    assert "can overflow bigint" in caplog.text


def test_handles_edge_case_rows_and_hubs(spark, tiny_tasks):
    sample = random_sample_graph(8, text_ids=True)
    routes = routes_by_mode(sample.graph(spark), sample.ids[3], sample.ids[9], MODES)
    assert_same_rows(
        routes, expected_routes(sample, sample.ids[3], sample.ids[9], all_ties=True)
    )


def test_prefers_lower_cost_over_fewer_hops(spark):
    path = "abcdefghijklmnopq"
    weights = {src + dst: 1 for src, dst in zip(path, path[1:])} | {
        "aq": 17,
        "bq": 2**63 - 1,
    }
    assert_same_rows(
        shortest_routes(graph_from_weights(spark, weights), "a", "q", "weight"),
        [(16, list(path))],
    )


@pytest.mark.parametrize(
    "origin, destination, expected",
    [
        ("z", "a", []),
        ("a", "it's unknown", []),
        ("?", "?", []),
        ("c", "c", [(0, ["c"])]),
    ],
)
def test_unreachable_unknown_and_identical_endpoints(
    spark, origin, destination, expected
):
    routes = shortest_routes(
        graph_from_weights(spark, ROADS), origin, destination, "weight", weighted=False
    )
    assert routes.dtypes == [("distance", "bigint"), ("path", "array<string>")]
    assert_same_rows(routes, expected)


def test_decimal_weights_tie_exactly(spark):
    graph = graph_from_weights(
        spark,
        {"ab": Decimal("0.1"), "bc": Decimal("0.2"), "ac": Decimal("0.3")},
        "decimal(4,1)",
    )
    expected = [(Decimal("0.3"), list(path)) for path in ("abc", "ac")]
    assert_same_rows(shortest_routes(graph, "a", "c", "weight"), expected)


@pytest.mark.parametrize("seed", [0, 1])
def test_finds_route_despite_floating_point_rounding(spark, seed):
    path, rng = "abcdefghijk", random.Random(seed)
    weights = {src + dst: rng.uniform(0, 10) for src, dst in zip(path, path[1:])}
    routes = shortest_routes(
        graph_from_weights(spark, weights, "double"), "a", "k", "weight"
    )
    assert_same_rows(routes, [(sum(weights.values()), list(path))])


@pytest.mark.parametrize(
    "weight, complaint", [("toll", "no column 'toll'"), ("src", "not numbers")]
)
def test_rejects_invalid_weight_column(spark, weight, complaint):
    with pytest.raises(ValueError, match=complaint):
        shortest_routes(graph_from_weights(spark, ROADS), "a", "z", weight)
