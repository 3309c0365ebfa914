"""Root a forest in a logarithmic number of steps, regardless of tree depth or fan-out.

An Euler tour leaves each vertex by the link after the one it arrived on, so it traverses every tree link twice,
once down and once up. After list ranking the tour, parents, subtree sizes and depths follow from positions and
prefix sums. Based on Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Condition, Graph, as_column, symmetrize_edges
from edgeloom.operators.forest import rank_cycles
from edgeloom.operators.ordering import (
    AggregateFn,
    with_preceding_aggregates,
    with_row_number,
)
from edgeloom.operators.tables import union_by_name
from edgeloom.operators.weights import weighted
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def root_forest(
    forest: Graph, weight: str | None = None, is_root: Condition = "false"
) -> DataFrame:
    """Root each tree and return the position of every ``id`` within it.

    Edge direction, duplicate edges and self-loops are ignored. A cycle raises ``ValueError``.

    A tree's ``root`` is its smallest vertex matching ``is_root``, or its smallest vertex if none match. On the
    path to the root, ``parent`` is the next vertex, ``depth`` is the link count, and ``distance`` is the sum of
    ``weight``. ``size`` counts the vertex and its descendants, and ``total`` counts its whole tree. ``number``
    is a zero-based preorder index, so each subtree covers a contiguous range starting at its own root.

    Distances are prefix sums along the tour, so floating-point weights accumulate rounding errors.
    """
    links = (
        weighted(forest, weight).links(F.min("cost").alias("cost"))
        if weight
        else forest.links(F.expr("1L cost"))
    )
    indexed = _index_arcs(forest.vertices, as_column(is_root), links)
    tour_links = _rank_tour_links(indexed.where("dst IS NOT NULL"))

    tour_starts = tour_links.where("root IS NOT NULL").selectExpr(
        "tour", "root", "greatest(ahead, back) div 2 + 1 AS total"
    )
    roots = tour_starts.union(
        indexed.where("dst IS NULL").selectExpr("place", "src", "1L")
    )
    roots = with_preceding_aggregates(roots, [], "tour", total=F.sum).fillna(
        0, ["earlier_total"]
    )

    down_rank = "greatest(ahead, back)"
    up_rank = "least(ahead, back)"
    child_exprs = {
        "id": "IF(ahead > back, dst, src)",
        "parent": "IF(ahead > back, src, dst)",
    }
    child_exprs["size"] = f"({down_rank} - {up_rank} + 1) div 2"
    steps = tour_links.withColumn("fall", F.expr("explode(array(1L, -1L))")).selectExpr(
        "tour",
        f"-IF(fall = 1, {down_rank}, {up_rank}) AS position",
        "fall",
        "IF(fall = 1, 1L, NULL) AS found",
        "IF(fall = 1, cost, -cost) AS cost",
        *(
            f"IF(fall = 1, {expr}, NULL) AS {name}"
            for name, expr in child_exprs.items()
        ),
    )
    prefix_sums = with_preceding_aggregates(
        steps, ["tour"], "position", fall=F.sum, found=F.sum, cost=F.sum
    ).where("id IS NOT NULL")

    indexed = union_by_name(
        skew_safe_join(prefix_sums, roots, "tour"),
        roots.selectExpr("*", "root AS id", "total AS size"),
    )
    depth, distance, preorder = (
        f"nvl(earlier_{name}, 0) + nvl({name}, 0)" for name in ("fall", "cost", "found")
    )
    distance = f"CAST({distance} AS {dict(links.dtypes)['cost']}) AS distance"
    output_exprs = (
        f"{depth} AS depth",
        distance,
        "size",
        "total",
        f"earlier_total + {preorder} AS number",
    )
    return materialize(indexed.selectExpr("id", "root", "parent", *output_exprs)).frame


def aggregate_subtrees(trees: DataFrame, **aggregations: AggregateFn) -> DataFrame:
    """Aggregate each named column over the subtree of every ``id`` in a rooted forest, using a single join.

    As in a segment tree, values are pre-aggregated over aligned ranges of 1, 2, 4, ... preorder numbers,
    and each subtree decomposes into a few of those ranges.
    """
    level_template = "explode(sequence(0, length(bin({})) - 1)) AS level"
    ranges = trees.selectExpr("number", *aggregations, level_template.format("total"))
    ranges = ranges.groupBy("level", F.expr("shiftright(number, level) AS range"))
    ranges = ranges.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )

    bounds = trees.selectExpr(
        "id", "number", "size", level_template.format("size")
    ).selectExpr(
        "id",
        "level",
        "shiftright(number - 1, level) + 1 AS low",
        "shiftright(number + size, level) AS high",
    )
    # A boundary range is used at this level unless its sibling range also lies within the subtree.
    boundary_expr = "explode(array(IF(low % 2 = 1, low, NULL), IF(high % 2 = 1, high - 1, NULL))) AS range"
    partials = (
        bounds.where("low < high")
        .selectExpr("id", "level", boundary_expr)
        .join(ranges, ["level", "range"])
    )
    return partials.groupBy("id").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    )


def _index_arcs(vertices: DataFrame, is_root: Column, links: DataFrame) -> DataFrame:
    """Return both arcs of each link, with a row number ``place`` ordered by endpoints, root candidates first.

    An isolated vertex gets one row with a null ``dst``.
    """
    root_flags = vertices.select(
        F.col("id").alias("src"), is_root.eqNullSafe(True).alias("is_root")
    ).dropna()
    root_flags = root_flags.groupBy("src").agg(F.bool_or("is_root").alias("is_root"))
    return with_row_number(
        skew_safe_join(symmetrize_edges(links), root_flags, "src", "right"),
        [F.desc("is_root"), "src", "dst"],
    ).drop("is_root")


def _rank_tour_links(arcs: DataFrame) -> DataFrame:
    """Return each link with the starting index of its ``tour``, and the ``root`` if the tour starts on this link.

    ``ahead`` is the number of arcs left in the tour at the ``src`` to ``dst`` arc, and ``back`` at the reverse arc.
    Only arc indices are shuffled until the tour is ranked, since vertex ids may be long.
    """
    agg_exprs = (
        "min(IF(src < dst, place, NULL)) AS place",
        "min(IF(src > dst, place, NULL)) AS twin",
        "min(cost) AS cost",
    )
    by_link = arcs.groupBy(
        F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    )
    links = materialize(by_link.agg(*map(F.expr, agg_exprs)))

    arc_bounds = (
        arcs.groupBy("src")
        .agg(F.min("place").alias("first"), F.max("place").alias("twin"))
        .drop("src")
    )
    transitions = links.frame.selectExpr(
        "stack(2, place, twin, twin, place) AS (id, twin)"
    ).join(arc_bounds, "twin", "left")
    ranks = rank_cycles(transitions.selectExpr("id", "nvl(first, twin + 1) AS next"))
    if ranks.metrics["cycles"] != arc_bounds.count() - links.rows:
        raise ValueError("The links are no forest: some of them form a cycle")

    ranked = links.frame.join(
        ranks.frame.selectExpr("id AS place", "(least, ahead) AS there"), "place"
    )
    ranked = ranked.join(
        ranks.frame.selectExpr("id AS twin", "(least, ahead) AS back"), "twin"
    )
    root_expr = "CASE there.least WHEN place THEN low WHEN twin THEN high END AS root"
    rank_exprs = "there.least AS tour", "there.ahead AS ahead", "back.ahead AS back"
    return materialize(
        ranked.selectExpr("low AS src", "high AS dst", "cost", root_expr, *rank_exprs)
    ).frame
