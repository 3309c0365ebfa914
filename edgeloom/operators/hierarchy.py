"""Downstream reachability and level assignment for graphs that are mostly hierarchical."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.condensation import SHALLOW_STEPS, find_strong_components
from edgeloom.operators.degrees import degrees
from edgeloom.operators.skeleton import Skeleton
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import Snapshot, materialize, scoped

TYPICAL_ANCESTORS = 8
# A vertex with a parent is treated as a hub if its squared in-degree or out-degree exceeds this threshold.
HUB_PAIRS = 10_000


@scoped
def downstream_reach(graph: Graph) -> DataFrame:
    """Compute ``children``, ``descendants``, ``depth`` and ``in_cycle`` per ``id`` with an edge to another vertex.

    Each descendant is counted once, however many paths reach it, and ``depth`` is the largest shortest-path
    distance to a descendant. Trees are contracted (see :mod:`skeleton`), so traversal is needed only where
    paths merge, and it stops at the first hubs. Ancestors that reach the same hubs at the same relative
    distances share one traversal beyond them, whose results are counted per ancestor without being
    enumerated. Intended for hierarchies; for a densely cyclic graph, see ``sketches.neighbourhood_sizes``.
    """
    skeleton = Skeleton(materialize(graph.arcs()).frame)
    reach = materialize(
        _cross_tree_reach(skeleton), F.count("home_hops").alias("cycles")
    )
    parents = skeleton.trees.where("out_degree > 0")
    # Without a fork, use the vertex's own id as the join key. It matches no fork and avoids skew from null keys.
    parents = skew_safe_join(
        parents.withColumn("ancestor", F.coalesce("fork", "id")),
        reach.frame,
        "ancestor",
        "left",
    )
    if reach.metrics["cycles"]:
        parents = parents.join(skeleton.deepest_elsewhere(), "id")
        parents = parents.withColumn(
            "farthest", F.expr("greatest(farthest, home_hops + elsewhere)")
        )
    return parents.selectExpr(
        "id",
        "out_degree AS children",
        "nvl(home_size, size) - 1 + nvl(others, 0) AS descendants",
        "greatest(deepest, fork_depth + farthest) - depth AS depth",
        "home_hops IS NOT NULL AS in_cycle",
    )


@scoped
def chart_levels(graph: Graph) -> DataFrame:
    """Build an org chart: ``unit_id``, ``level`` and ``top_id`` for each ``id`` connected to another vertex.

    A unit is a strongly connected component, identified by its smallest id. Units with no incoming edges
    are on level 0, and every other unit is one level below its deepest parent unit. ``top_id`` is the
    smallest level-0 id that reaches the vertex. Depth is unlimited: deep hierarchies are contracted
    (see :mod:`skeleton`), after which only the forks and merges along a path cost an iteration each.
    """
    arcs = materialize(graph.arcs()).frame
    subgraph = Graph(graph.vertices.select("id"), arcs).drop_isolated()
    units = materialize(find_strong_components(subgraph).toDF("id", "unit_id")).frame
    for endpoint in ("src", "dst"):
        arcs = skew_safe_join(arcs, units.toDF(endpoint, f"{endpoint}_unit"), endpoint)
    unit_arcs = materialize(
        arcs.selectExpr("src_unit AS src", "dst_unit AS dst")
        .where("src != dst")
        .distinct()
    )

    child_units = unit_arcs.frame.selectExpr("dst AS id").distinct()
    top_units = units.where("id = unit_id").join(child_units, "id", "left_anti")
    seeds = top_units.selectExpr("id", "0L AS height", "id AS top_id")
    levels, converged = _compute_longest_paths(
        unit_arcs, seeds, F.lit(1), SHALLOW_STEPS
    )
    if not converged:
        skeleton = Skeleton(unit_arcs.frame, is_acyclic=True)
        roots, _ = _compute_longest_paths(skeleton.arcs, seeds, F.col("length"), None)
        nodes = skew_safe_join(
            skeleton.trees.select("id", "root", "depth"),
            roots.withColumnRenamed("id", "root"),
            "root",
        )
        levels = seeds.union(
            nodes.where("height < depth").selectExpr("id", "height - depth", "top_id")
        )
    levels = levels.selectExpr("id AS unit_id", "-height AS level", "top_id")
    return skew_safe_join(units, levels, "unit_id").select(
        "id", "unit_id", "level", "top_id"
    )


def _compute_longest_paths(
    arcs: Snapshot, seeds: DataFrame, length: Column, max_steps: int | None
) -> tuple[DataFrame, bool]:
    """Return ``height`` and ``top_id`` per ``id`` after at most ``max_steps`` steps, and whether they converged."""
    with Adjacency(arcs) as adjacency:
        # The unit graph is acyclic, so the minimum height corresponds to the longest path.
        messages = {"height": F.col("height") - length, "top_id": F.col("top_id")}
        return Relaxation(adjacency, messages).advance(seeds, max_steps)


def _cross_tree_reach(skeleton: Skeleton) -> DataFrame:
    """Per fork (``ancestor``), count reachable vertices in other trees (``others``) and the hops to the ``farthest``.

    If a path leads back to the root of the fork's own tree, ``home_hops`` is its length and ``home_size`` is
    the size of that tree.
    """
    arcs = skeleton.arcs
    roots = skeleton.trees.where("id = root").select("id", "size", "deepest")
    fork_roots = skeleton.trees.where("id = fork").selectExpr(
        "id AS ancestor", "root AS home"
    )
    is_hub = (F.col("in_degree") > 0) & (
        F.pow(F.greatest("in_degree", "out_degree"), 2) > HUB_PAIRS
    )
    hubs = materialize(degrees(arcs.frame).where(is_hub).selectExpr("id AS dst"))
    if hubs.rows:
        contributions = _search_via_hubs(arcs, hubs.frame, roots, fork_roots)
    else:
        contributions = _tree_contributions(
            _multi_source_bfs(arcs, _one_hop_paths(arcs.frame)).join(roots, "id"),
            fork_roots,
        )
    max_aggs = (
        F.max(name).alias(name) for name in ("farthest", "home_hops", "home_size")
    )
    return contributions.groupBy("ancestor").agg(
        F.sum("others").alias("others"), *max_aggs
    )


def _one_hop_paths(arcs: DataFrame) -> DataFrame:
    return arcs.selectExpr("src AS ancestor", "dst AS id", "length AS hops")


def _multi_source_bfs(arcs: DataFrame | Snapshot, seeds: DataFrame) -> DataFrame:
    """Compute the minimum ``hops`` to each ``id``, separately for each value of the first column of ``seeds``."""
    with Adjacency(arcs, load=TYPICAL_ANCESTORS) as adjacency:
        return Relaxation(
            adjacency, {"hops": F.expr("hops + length")}, keys=seeds.columns[:1]
        ).run(seeds)


def _tree_contributions(reached: DataFrame, fork_roots: DataFrame) -> DataFrame:
    """Compute each reached tree's contribution to the metrics of the ancestor that reaches it."""
    return skew_safe_join(reached, fork_roots, "ancestor").selectExpr(
        "ancestor",
        "IF(id != home, size, 0) AS others",
        "IF(id != home, hops + deepest, NULL) AS farthest",
        "IF(id = home, hops, NULL) AS home_hops",
        "IF(id = home, size, NULL) AS home_size",
    )


def _search_via_hubs(
    arcs: Snapshot, hubs: DataFrame, roots: DataFrame, fork_roots: DataFrame
) -> DataFrame:
    """Compute tree contributions by combining per-ancestor searches up to the hubs with shared searches past them."""
    local_paths, hub_paths = _search_until_hubs(arcs.frame, hubs)
    groups, seeds = _group_by_hubs(hub_paths)
    shared = _multi_source_bfs(arcs, seeds).join(roots, "id")
    shared = materialize(
        shared.selectExpr(
            "group", "id", "size", "hops AS onward", "hops + deepest AS level"
        )
    ).frame
    levels = materialize(
        shared.groupBy("group", "level").agg(F.sum("size").alias("level_size"))
    ).frame

    # A path through a hub may be shorter than the one already found, or may lead back to the ancestor's own tree.
    paths = local_paths.union(hub_paths).union(
        fork_roots.selectExpr("ancestor", "home", "NULL")
    )
    paths = paths.groupBy("ancestor", "id").agg(F.min("hops").alias("hops"))
    paths = skew_safe_join(
        skew_safe_join(paths, roots, "id"), groups, "ancestor", "left"
    )
    paths = paths.join(shared.drop("size"), ["group", "id"], "left")
    paths = materialize(
        paths.withColumn("hops", F.expr("least(hops, to_hubs + onward)")).dropna(
            subset="hops"
        )
    ).frame

    # Count the remaining vertices past the hubs and find their deepest level without enumerating them.
    per_level = (
        paths.where("level IS NOT NULL")
        .groupBy("ancestor", "group", "level")
        .agg(F.expr("sum(size) AS n"))
    )
    covered = per_level.join(levels, ["group", "level"]).groupBy("ancestor")
    covered = covered.agg(
        F.expr("sum(n) AS listed"),
        F.expr("collect_list(IF(n = level_size, level, NULL)) AS done"),
    )
    totals = levels.groupBy("group").agg(
        F.expr("sum(level_size) AS size"), F.expr("collect_list(level) AS levels")
    )
    coverage = skew_safe_join(groups.join(covered, "ancestor", "left"), totals, "group")
    farthest = "to_hubs + array_max(array_except(levels, nvl(done, array())))"
    remainder = coverage.selectExpr(
        "ancestor", "size - nvl(listed, 0)", farthest, "NULL", "NULL"
    )
    return _tree_contributions(paths, fork_roots).union(remainder)


def _search_until_hubs(arcs: DataFrame, hubs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-hub vertices and the hubs that each ancestor reaches without passing through a hub.

    The final hop into a hub is a single join after the loop, which spreads the hub's many ancestors across tasks.
    """
    non_hub_arcs, hub_arcs = (
        skew_safe_join(arcs, hubs, "dst", how).select(arcs.columns)
        for how in ("left_anti", "left_semi")
    )
    local_paths = _multi_source_bfs(non_hub_arcs, _one_hop_paths(non_hub_arcs))
    extended = (
        hub_arcs.toDF("id", "hub", "length")
        .join(local_paths, "id")
        .selectExpr("ancestor", "hub", "hops + length")
    )
    hub_paths = (
        _one_hop_paths(hub_arcs)
        .union(extended)
        .groupBy("ancestor", "id")
        .agg(F.min("hops").alias("hops"))
    )
    return local_paths, materialize(hub_paths).frame


def _group_by_hubs(hub_paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ancestor's ``group`` and distance ``to_hubs``, and each group's hubs with their relative hops.

    Hops are relative to the nearest hub. The group key is a 128-bit hash of the hubs and their hops, which
    avoids collecting them into a list.
    """
    nearest = hub_paths.groupBy("ancestor").agg(F.min("hops").alias("to_hubs"))
    relative = skew_safe_join(hub_paths, nearest, "ancestor").withColumn(
        "hops", F.col("hops") - F.col("to_hubs")
    )
    group_key = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "id", "hops")).alias(half)
            for half in ("high", "low")
        )
    )
    groups = materialize(
        relative.groupBy("ancestor", "to_hubs").agg(group_key.alias("group"))
    ).frame
    return (
        groups,
        skew_safe_join(relative, groups, "ancestor")
        .select("group", "id", "hops")
        .distinct(),
    )
