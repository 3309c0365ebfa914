"""Unweighted betweenness centrality estimated from sampled pairs, for graphs too large for a BFS from every vertex.

Each pair is searched with a bidirectional BFS that always expands the frontier with fewer edges, as in
Borassi and Natale, "KADABRA" (2016). The two sides usually meet at a hub before either has to
expand it, so each sample visits only a small part of the graph.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.components import component_members
from edgeloom.operators.ordering import with_row_number
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.propagation import count_walks
from edgeloom.runtime.skew import with_group_size
from edgeloom.runtime.snapshots import materialize, estimate_partitions, scoped

SIDES = (0, 1)


@scoped
def estimate_betweenness(graph: Graph, samples: int = 2500, seed: int = 0) -> DataFrame:
    """Return the vertices with ``betweenness``: their share (0 to 1) of the fewest-hop paths between other vertices.

    Edge direction is ignored. The estimate is unbiased, has a standard error of at most about
    0.5 / sqrt(samples), and is 0 for a vertex on no shortest path. Values are exact if the graph
    has no more ordered pairs than ``samples``.
    """
    if samples < 1:
        raise ValueError("samples must be at least 1")
    undirected_edges = materialize(graph.links()).frame
    arcs = materialize(
        with_group_size(symmetrize_edges(undirected_edges), "dst", "degree")
    ).frame
    endpoints, pairs_per_sample = _sample_pairs(
        arcs, component_members(undirected_edges), samples, seed
    )
    shares = _compute_path_shares(arcs, _bidirectional_bfs(arcs, endpoints))

    num_other_vertices = graph.vertices.count() - 1
    scale = pairs_per_sample / max(num_other_vertices * (num_other_vertices - 1), 1)
    scores = shares.groupBy("id").agg((F.sum("share") * scale).alias("betweenness"))
    return graph.annotate(scores).fillna(0, ["betweenness"])


def _sample_pairs(
    arcs: DataFrame, members: DataFrame, samples: int, seed: int
) -> tuple[DataFrame, float]:
    """Sample connected ordered pairs uniformly. Return their endpoints and the number of pairs each represents."""
    numbered = with_row_number(
        arcs.selectExpr("dst AS id", "degree").distinct().join(members, "id"),
        ["component", "id"],
    )
    components = materialize(
        numbered.groupBy("component")
        .agg(F.min("place").alias("first"), F.count("*").alias("size"))
        .where("size > 2")
        .withColumn("pairs", F.expr("double(size) * (size - 1)")),
        F.sum("pairs").alias("pairs"),
    )
    pairs_per_sample = max((components.metrics["pairs"] or 0) / samples, 1.0)

    def hash_mod(modulus: Column | int, *cols: Column | str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "first", *cols), modulus)

    # Stochastic rounding keeps small components proportionally represented in the sample.
    sample_count = F.floor(F.col("pairs") / pairs_per_sample + hash_mod(2**40) / 2**40)
    sampled = components.frame.where(sample_count > 0).withColumn(
        "number", F.explode(F.sequence(F.lit(0), sample_count - 1))
    )
    if pairs_per_sample == 1:
        start = F.expr("number % size")
        gap = F.expr("number div size")
    else:
        start = hash_mod(F.col("size"), "number", F.lit("start"))
        gap = hash_mod(F.col("size") - 1, "number", F.lit("gap"))
    row_numbers = F.array(
        F.col("first") + start, F.col("first") + (start + gap + 1) % F.col("size")
    )
    sample_id = (F.col("first") * (samples + 1) + F.col("number")).alias("sample")
    endpoints = sampled.select(
        sample_id, F.posexplode(row_numbers).alias("side", "place")
    ).join(numbered, "place")
    return endpoints.select("sample", "side", "id", "degree"), pairs_per_sample


def _bidirectional_bfs(arcs: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Return each side's ``level``, shortest ``paths`` count and ``open`` flag per ``sample`` and visited ``id``.

    A vertex is open until it has been expanded. The two sides overlap only at their meeting vertices.
    Tables with one row per sample are bounded by the number of samples, so they are broadcast.
    """
    visited = materialize(
        _merge_visits(
            _as_visits(endpoints.selectExpr("*", "0 AS level", "1D AS paths"))
        )
    )
    finished = []
    while True:
        status = materialize(
            visited.frame.groupBy("sample").agg(
                F.expr(
                    "bool_or(level_0 IS NOT NULL AND level_1 IS NOT NULL) AS has_met"
                ),
                *(
                    F.expr(f"sum(IF(open_{side}, degree, 0)) AS edges_{side}")
                    for side in SIDES
                ),
            ),
            F.expr("sum(IF(has_met, 0, least(edges_0, edges_1))) AS edges"),
        )
        with_status = visited.frame.join(F.broadcast(status.frame), "sample")
        finished.append(with_status.where("has_met").select(*visited.frame.columns))
        if not status.metrics["edges"]:
            return union_by_name(*finished)

        active = with_status.where("NOT has_met").withColumn(
            "side", F.expr("IF(edges_0 <= edges_1, 0, 1)")
        )
        frontier = active.where("IF(side = 0, open_0, open_1)").selectExpr(
            "sample",
            "side",
            "id AS src",
            "nvl(level_0, level_1) + 1 AS level",
            "nvl(paths_0, paths_1) AS paths",
        )
        frontier = frontier.repartition(
            estimate_partitions(arcs.sparkSession, status.metrics["edges"]),
            "sample",
            "src",
        )
        new_visits = _as_visits(
            frontier.join(arcs, "src").withColumnRenamed("dst", "id")
        )
        closed = active.withColumns(
            {f"open_{s}": F.expr(f"IF(open_{s}, side != {s}, open_{s})") for s in SIDES}
        )
        visited = materialize(
            _merge_visits(
                union_by_name(closed.select(*visited.frame.columns), new_visits)
            )
        )


def _as_visits(reached: DataFrame) -> DataFrame:
    values = {"level": "level", "paths": "paths", "open": "true"}
    columns = (
        f"IF(side = {side}, {value}, NULL) AS {name}_{side}"
        for side in SIDES
        for name, value in values.items()
    )
    return reached.selectExpr("sample", "id", "degree", "true AS is_new", *columns)


def _merge_visits(visits: DataFrame) -> DataFrame:
    """Keep each side's existing visit to a vertex if there is one; otherwise aggregate its new visits."""
    agg_exprs = []
    for side in SIDES:
        for name, agg_fn in (
            (f"level_{side}", "min"),
            (f"paths_{side}", "sum"),
            (f"open_{side}", "min"),
        ):
            agg_exprs.append(
                F.expr(
                    f"nvl(min(IF(is_new, NULL, {name})), {agg_fn}({name})) AS {name}"
                )
            )
    return visits.groupBy("sample", "id", "degree").agg(*agg_exprs)


def _compute_path_shares(arcs: DataFrame, visited: DataFrame) -> DataFrame:
    """Return, per sample and intermediate vertex ``id``, the ``share`` of the sample's shortest paths through it."""
    side_structs = ", ".join(
        f"({s} AS side, level_{s} AS level, paths_{s} AS paths, open_{s} AS open)"
        for s in SIDES
    )
    side_visits = visited.selectExpr(
        "sample", "id", "paths_0 * paths_1 AS through", f"inline(array({side_structs}))"
    )
    # An open vertex that the other side never reached is not on any shortest path.
    side_visits = materialize(
        side_visits.where("through IS NOT NULL OR NOT open")
    ).frame

    meeting_vertices = side_visits.where("through IS NOT NULL")
    path_totals = (
        meeting_vertices.where("side = 0")
        .groupBy("sample")
        .agg(F.sum("through").alias("total"))
    )
    meeting_vertices = meeting_vertices.join(
        F.broadcast(path_totals), "sample"
    ).withColumn("share", F.col("through") / F.col("total"))

    interior_vertices = side_visits.where("NOT open AND level > 0")
    bfs_edges = interior_vertices.selectExpr(
        "sample", "side", "id AS src", "level + 1 AS level"
    ).join(arcs, "src")
    bfs_edges = bfs_edges.join(
        side_visits.withColumnRenamed("id", "dst"),
        ["sample", "side", "dst", "level"],
        "left_semi",
    )
    reversed_edges = bfs_edges.selectExpr("sample", "side", "dst AS src", "src AS dst")
    propagated = count_walks(
        reversed_edges,
        meeting_vertices.selectExpr("*", "share / paths AS amount"),
        ["sample", "side"],
    )

    interior_shares = interior_vertices.join(
        propagated, ["sample", "side", "id"]
    ).selectExpr("id", "paths * received AS share")
    meeting_shares = meeting_vertices.groupBy("sample", "id").agg(
        F.min("level").alias("level"), F.min("share").alias("share")
    )
    return interior_shares.union(
        meeting_shares.where("level > 0").select("id", "share")
    )
