from collections import Counter
from itertools import pairwise, permutations, product
from math import comb, prod

import pytest
from pyspark.sql import functions as F

from edgeloom import Graph
from edgeloom.operators import generic_join
from edgeloom.operators.motifs import (
    TRIANGLE,
    TWO_HOP,
    Motif,
    count_matches,
    find,
    parse_pattern,
)
from tests.comparison import assert_same_rows
from tests.graphs import SampleGraph, random_sample_graph
from tests.traffic import measure_io

RING = parse_pattern("ab", "bc", "cd", "da")
PATTERNS = {
    "ring": RING,
    "clique": parse_pattern("ab", "ac", "ad", "bc", "bd", "cd"),
    "tailed": parse_pattern("ab", "ba", "bc", "ca", "dc", "cc"),
    "five": parse_pattern("ab", "cb", "cd", "de", "ae"),
    "loop": parse_pattern("aa"),
}

LIGHT = "weight <= 1"
HEAVY = "weight >= 1"
EVEN = "id % 2 = 0"
PREDICATES = {
    None: lambda value: True,
    LIGHT: lambda weight: weight is not None and weight <= 1,
    HEAVY: lambda weight: weight is not None and weight >= 1,
    EVEN: lambda vertex: vertex % 2 == 0,
}
MOTIFS = {
    "ring": Motif(
        RING,
        {"ab": LIGHT, "cd": HEAVY, "b": EVEN, "bd": HEAVY},
        parse_pattern("ac", "bd"),
        ["a", "c"],
    ),
    "open": Motif(
        TWO_HOP,
        {"bc": LIGHT, "a": EVEN, "cc": HEAVY},
        parse_pattern("ac", "ba", "cc"),
        ["c", "b"],
    ),
    "doubled": Motif(
        [*TRIANGLE, ("a", "again", "b"), ("c", "cc", "c")],
        {"ab": LIGHT, "again": HEAVY, "cc": HEAVY},
    ),
}


def matches(sample, pattern, distinct):
    """Yield the vertex IDs of each match, ordered by variable name, once per combination of parallel edges."""
    variables = sorted({*"".join(hop.edge for hop in pattern)})
    edge_counts = Counter(edge[:2] for edge in sample.edges)
    candidates = (
        permutations(sample.ids, len(variables))
        if distinct
        else product(sample.ids, repeat=len(variables))
    )
    for ids in candidates:
        binding = dict(zip(variables, ids))
        yield from [ids] * prod(
            edge_counts[binding[hop.src], binding[hop.dst]] for hop in pattern
        )


@pytest.mark.parametrize(
    "pattern, distinct",
    [
        (RING, False),
        (PATTERNS["tailed"], True),
        (parse_pattern("ab", "bc", "cd"), True),
    ],
)
def test_matches_equal_brute_force(spark, pattern, distinct):
    sample = random_sample_graph(40, vertices=9, edges=45, text_ids=True)
    expected = list(matches(sample, pattern, distinct))
    assert expected
    assert_same_rows(
        find(sample.graph(spark), pattern, distinct).select(
            "a.id", "b.id", "c.id", "d.id"
        ),
        expected,
    )


def test_counts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("edgeloom.runtime.skew.PAIRS_PER_TILE", 100)
    sample = random_sample_graph(41, vertices=10, edges=60)
    counts = {
        name: Counter(ids[0] for ids in {*matches(sample, pattern, True)})
        for name, pattern in PATTERNS.items()
    }
    assert all(counts.values())
    expected = [
        (name, vertex, counts[name][vertex])
        for name in PATTERNS
        for vertex in sample.ids
    ]
    assert_same_rows(count_matches(sample.graph(spark), PATTERNS), expected)


@pytest.mark.parametrize(
    "pattern, closed", [(TRIANGLE, 6), (RING, 4)], ids=["triangle", "ring"]
)
def test_intermediate_row_counts_stay_near_edge_count_with_hubs(
    spark, monkeypatch, stored_rows, pattern, closed
):
    def counting_join(left, right, keys, at_most):
        join_sizes.append(left.join(right, keys).count())
        return left.join(right, keys)

    monkeypatch.setattr(generic_join, "balanced_join", counting_join)
    join_sizes, spokes = [], range(10, 10_010)
    # One hub has edges to and from every spoke. Two other hubs lie on many paths that never form a cycle.
    edges = [pair for spoke in spokes for pair in ((0, spoke), (spoke, 0))] + [
        (10, 11),
        (11, 12),
    ]
    edges += [
        pair
        for n in range(20_000, 50_000, 3)
        for pair in ((n, 1), (1, n + 1), (n + 1, 2), (2, n + 2))
    ]
    graph = SampleGraph(
        sorted({end for edge in edges for end in edge}), [(*edge, 1) for edge in edges]
    ).graph(spark)
    assert find(graph, pattern, distinct=True).count() == closed
    assert max(join_sizes + stored_rows()) <= 1.1 * len(edges)


def brute_force_motif_matches(sample, motif, distinct):
    def count_edges(binding, src, edge, dst):
        return sum(
            row[:2] == (binding[src], binding[dst])
            and PREDICATES[motif.where.get(edge)](row[2])
            for row in rows
        )

    variables = sorted({name for src, _, dst in motif.pattern for name in (src, dst)})
    rows = sample.edges
    for ids in (
        permutations(sample.ids, len(variables))
        if distinct
        else product(sample.ids, repeat=len(variables))
    ):
        binding = dict(zip(variables, ids))
        passes_filters = all(
            PREDICATES[motif.where.get(name)](binding[name]) for name in variables
        )
        is_ascending = all(
            binding[lower] < binding[upper]
            for lower, upper in pairwise(motif.ascending)
        )
        if (
            passes_filters
            and is_ascending
            and not any(count_edges(binding, *hop) for hop in motif.without)
        ):
            yield from [ids] * prod(count_edges(binding, *hop) for hop in motif.pattern)


@pytest.mark.parametrize("name", MOTIFS)
def test_predicates_negated_edges_and_ordering_equal_brute_force(spark, name):
    sample = random_sample_graph(46, vertices=14, edges=90)
    motif = MOTIFS[name]
    expected = list(brute_force_motif_matches(sample, motif, False))
    assert expected
    assert_same_rows(
        find(sample.graph(spark), motif).select(
            [f"{var}.id" for var in sorted(motif.vertices)]
        ),
        expected,
    )


def test_motifs_with_different_predicates_are_counted_together(spark):
    sample = random_sample_graph(46, vertices=14, edges=90)
    counts = {
        name: Counter(
            ids[0] for ids in {*brute_force_motif_matches(sample, motif, True)}
        )
        for name, motif in MOTIFS.items()
    }
    assert all(counts.values())
    expected = [
        (name, vertex, counts[name][vertex]) for name in MOTIFS for vertex in sample.ids
    ]
    assert_same_rows(count_matches(sample.graph(spark), MOTIFS), expected)


@pytest.mark.parametrize("distinct", [True, False])
def test_counts_respect_ordering_constraints_on_last_vertex(
    spark, tiny_tasks, distinct
):
    motifs = {
        "butterfly": Motif(parse_pattern("ac", "ad", "bc", "bd"), ascending="cd"),
        "between": Motif(RING, {"bc": LIGHT}, ascending="adb"),
        "open": Motif(TWO_HOP),
    }
    sample = random_sample_graph(48, vertices=12, edges=70)
    match_sets = {
        name: {*brute_force_motif_matches(sample, motif, distinct)}
        for name, motif in motifs.items()
    }
    assert all(match_sets.values())
    expected = [
        (name, vertex, sum(ids[0] == vertex for ids in match_sets[name]))
        for name in motifs
        for vertex in sample.ids
    ]
    assert_same_rows(count_matches(sample.graph(spark), motifs, distinct), expected)


def test_counts_rings_through_two_hubs_without_enumerating_matches(
    spark, monkeypatch, stored_rows
):
    def bounded_join(left, right, keys, at_most):
        key_counts = (
            side.groupBy(keys).count().toDF(*keys, name)
            for side, name in ((left, "ours"), (right, "theirs"))
        )
        assert next(key_counts).join(next(key_counts), keys).selectExpr(
            "sum(ours * theirs)"
        ).first()[0] <= 2 * len(edges)
        return left.join(right, keys)

    monkeypatch.setattr(generic_join, "balanced_join", bounded_join)
    spokes = range(2, 30_002)
    edges = [
        (*pair, 1)
        for hub in (0, 1)
        for spoke in spokes
        for pair in ((hub, spoke), (spoke, hub))
    ]
    motifs = {"any": RING, "rising": Motif(RING, ascending="ac")}
    # There are 3.6 billion matches. Each ring consists of both hubs, in opposite positions, and any two spokes.
    ordered_pairs = 2 * comb(len(spokes), 2)
    expected = [
        ("any", 0, ordered_pairs),
        ("any", 1, ordered_pairs),
        ("rising", 0, ordered_pairs),
        ("rising", 1, 0),
    ]
    expected += [("any", spoke, 2 * (len(spokes) - 1)) for spoke in spokes]
    expected += [("rising", spoke, 2 * (spokes[-1] - spoke)) for spoke in spokes]
    assert sorted(
        count_matches(
            SampleGraph([0, 1, *spokes], edges).graph(spark), motifs
        ).collect()
    ) == sorted(expected)
    assert max(stored_rows()) <= len(edges)


def test_predicate_pushdown_avoids_materializing_excluded_matches(spark, stored_rows):
    # Of nearly a million triangles, only 98 start with the single edge whose weight exceeds 1.
    edges = [
        (*pair, 9 if pair == (0, 1) else 1) for pair in permutations(range(100), 2)
    ]
    matches_df = find(
        SampleGraph([*range(100)], edges).graph(spark),
        Motif(TRIANGLE, {"ab": F.col("weight") > 1}),
    )
    assert_same_rows(
        matches_df.select("a.id", "b.id", "c.id"),
        [(0, 1, third) for third in range(2, 100)],
    )
    assert max(stored_rows()) <= len(edges) + 1


def test_unsatisfied_predicate_returns_no_matches(spark):
    graph = random_sample_graph(46).graph(spark)
    null_age_graph = Graph(
        graph.vertices.withColumn("age", F.lit(None).cast("long")), graph.edges
    )
    assert find(null_age_graph, Motif(TRIANGLE, {"b": "age > 30"})).collect() == []


@pytest.mark.parametrize(
    "rules, message",
    [
        ({"where": {"d": "true"}}, "no vertex 'd'"),
        ({"without": parse_pattern("ad")}, "no vertex 'd'"),
        ({"ascending": ["a", "ab"]}, "no vertex 'ab'"),
        ({"ascending": ["a", "a"]}, "comes twice"),
        ({"without": parse_pattern("ab")}, "a name of its own"),
    ],
)
def test_rejects_invalid_motif_constraints(rules, message):
    with pytest.raises(ValueError, match=message):
        Motif(TRIANGLE, **rules)


def test_short_adjacency_lists_are_not_shuffled_per_element(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [(*pair, 1) for pair in permutations(range(60), 2)]
    graph = SampleGraph([*range(60)], edges).graph(spark)
    io_metrics = measure_io(
        spark, lambda: count_matches(graph, {"triangle": TRIANGLE}).collect()
    )
    assert sorted(io_metrics.result) == [
        ("triangle", vertex, 59 * 58) for vertex in range(60)
    ]
    assert io_metrics.rows < 20 * len(edges)


def test_counts_equal_brute_force_with_short_and_long_adjacency_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(generic_join, "MAX_SHORT_LIST", 4)
    sample = random_sample_graph(48, 12, 70)
    motifs = {"ring": Motif(RING), "between": Motif(RING, ascending="adb")}
    match_sets = {
        name: {*brute_force_motif_matches(sample, motif, True)}
        for name, motif in motifs.items()
    }
    expected = [
        (name, vertex, sum(ids[0] == vertex for ids in match_sets[name]))
        for name in motifs
        for vertex in sample.ids
    ]
    assert_same_rows(count_matches(sample.graph(spark), motifs), expected)


def test_partial_matches_with_short_adjacency_lists_are_read_once(spark):
    size = 40
    graph = SampleGraph(
        [*range(size)], [(*pair, 1) for pair in permutations(range(size), 2)]
    ).graph(spark)
    io_metrics = measure_io(
        spark, lambda: count_matches(graph, {"ring": RING}).collect()
    )
    assert sorted(io_metrics.result) == [
        ("ring", vertex, 39 * 38 * 37) for vertex in range(size)
    ]
    num_paths = size * 39 * 38
    assert num_paths <= io_metrics.rows_read < 1.5 * num_paths


def test_long_list_lookups_use_one_pass_and_materialize_only_in_last_step(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(generic_join, "MAX_SHORT_LIST", 0)
    graph = SampleGraph(
        [*range(6)], [(*pair, 1) for pair in permutations(range(6), 2)]
    ).graph(spark)
    counts = count_matches(graph, {"ring": RING})
    *snapshot_plans, result_plan = stored_plans(counts)
    assert result_plan.count("NOT by_arrays") == 1
    # Expected snapshots: arcs, vertices, numbered arcs, partial matches for two steps, and the last step's lookups.
    assert len(snapshot_plans) == 6
    assert_same_rows(counts, [("ring", vertex, 5 * 4 * 3) for vertex in range(6)])


@pytest.mark.parametrize("pairs_per_tile, is_tiled", [(200, False), (10, True)])
def test_join_keys_are_counted_only_if_skew_is_possible(
    spark, monkeypatch, stored_plans, pairs_per_tile, is_tiled
):
    monkeypatch.setattr("edgeloom.runtime.skew.PAIRS_PER_TILE", pairs_per_tile)
    edges = [
        (*pair, 1)
        for start in range(0, 100, 5)
        for pair in permutations(range(start, start + 5), 2)
    ]
    counts = count_matches(
        SampleGraph([*range(100)], edges).graph(spark), {"ring": RING}
    )
    assert_same_rows(counts, [("ring", vertex, 4 * 3 * 2) for vertex in range(100)])
    assert any("_left_bands" in plan for plan in stored_plans(counts)) == is_tiled


@pytest.mark.parametrize("short_list", [0, 256])
def test_counts_ignore_nulls_duplicates_and_dangling_edges(
    spark, monkeypatch, short_list
):
    monkeypatch.setattr(generic_join, "MAX_SHORT_LIST", short_list)
    vertices = spark.createDataFrame(zip([*"abcdda", "", None]), "id string")
    edges = [
        *["ab", "bc", "cd", "da"] * 2,
        "aa",
        "bx",
        "xd",
        ("b", None),
        (None, "d"),
        (None, None),
    ]
    graph = Graph(
        vertices, spark.createDataFrame(map(tuple, edges), "src string, dst string")
    )
    assert_same_rows(
        count_matches(graph, {"ring": RING}),
        [("ring", id, len(id)) for id in [*"abcd", ""]],
    )
    counts_without_edges = count_matches(graph.filter_edges("false"), {"ring": RING})
    assert_same_rows(counts_without_edges, [("ring", id, 0) for id in [*"abcd", ""]])
