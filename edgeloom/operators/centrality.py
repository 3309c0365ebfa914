"""Exact closeness and betweenness centrality over weighted links, ignoring direction.

Both need a shortest-path search from every vertex, but only within its subgraph (``piece``). Subgraphs are
connected components or, when those are expensive to search, biconnected components (blocks). Splitting at
every articulation point fully decomposes trees and firms connected through hubs. Within a block, each vertex
summarizes all vertices reached through it by their count (``mass``) and maximum distance (``tail``).

A subgraph within the size limit is replicated to a few tasks, which divide its sources among them and never
shuffle vertex pairs. Larger subgraphs are searched with joins, one batch of sources at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from edgeloom.functions.path_sums import compute_path_sums
from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.blocks import block_tree, component_sizes_after_removal
from edgeloom.operators.components import component_members
from edgeloom.operators.forest import Forest
from edgeloom.operators.ordering import top_n_per_group
from edgeloom.operators.tables import union_by_name
from edgeloom.operators.weights import add_cost, edge_cost
from edgeloom.runtime.adjacency import Adjacency
from edgeloom.runtime.propagation import Relaxation, count_walks
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import (
    MAX_ROWS_PER_TASK,
    Snapshot,
    materialize,
    estimate_partitions,
    scoped,
)

MAX_LINKS_PER_TASK = 200_000
# Work is estimated as sources times links. A subgraph is sharded into at most TASKS_PER_CORE tasks per core.
WORK_PER_TASK = 1_000_000
TASKS_PER_CORE = 4
WORK_WORTH_CUTTING = 200_000_000


def closeness(graph: Graph, weight: str) -> DataFrame:
    """Compute ``closeness`` centrality for each ``id`` that has a link.

    Also returns the number of other vertices ``reached``, their ``total_distance`` and the ``farthest`` distance.
    A link is a pair of vertices joined by positive-weight edges; its length is their minimum weight.
    """
    sums = _compute_all_source_sums(graph, weight, with_betweenness=False).drop(
        "betweenness"
    )
    return sums.withColumn(
        "closeness", (F.col("reached") / F.col("total_distance")).cast("double")
    )


def betweenness(graph: Graph, weight: str) -> DataFrame:
    """Compute ``betweenness`` centrality for each ``id`` that has a link.

    This is the fraction of shortest paths through the vertex, summed over all pairs of other vertices.
    Links are as in :func:`closeness`. Follows Brandes, "A Faster Algorithm for Betweenness Centrality" (2001).
    """
    return _compute_all_source_sums(graph, weight, with_betweenness=True).select(
        "id", "betweenness"
    )


@scoped
def _compute_all_source_sums(
    graph: Graph, weight: str, with_betweenness: bool
) -> DataFrame:
    cost = edge_cost(graph, weight)
    links = materialize(
        graph.filter_edges(cost > 0).links(F.min(cost).alias("cost"))
    ).frame
    components = component_members(links)
    subgraphs = links.join(components.toDF("src", "piece"), "src")
    sizes = _estimate_subgraph_work(subgraphs)
    if sizes.metrics["worth_cutting"]:
        return _compute_sums_by_block(
            links, materialize(components).frame, with_betweenness
        )
    for endpoint in ("src", "dst"):
        subgraphs = subgraphs.withColumns(
            {
                f"{endpoint}_mass": F.lit(1).cast("long"),
                f"{endpoint}_tail": _zero_cost(links),
            }
        )
    return _search_subgraphs(subgraphs, sizes, with_betweenness).drop("piece")


def _zero_cost(links: DataFrame) -> Column:
    return F.lit(0).cast(links.schema["cost"].dataType)


def _estimate_subgraph_work(subgraphs: DataFrame) -> Snapshot:
    """Estimate the search ``work`` for each subgraph and whether it ``fits`` in a single task."""
    sizes = (
        symmetrize_edges(subgraphs)
        .groupBy("piece")
        .agg(
            F.expr("count(*) / 2 AS links"),
            F.expr("double(count(DISTINCT src)) AS size"),
            F.expr("sum(double(cost)) AS length"),
        )
    )
    # In-task sums use primitive numeric types, which neither support decimals nor detect overflow.
    is_primitive_type = not isinstance(subgraphs.schema["cost"].dataType, DecimalType)
    fits = (
        (F.col("links") <= MAX_LINKS_PER_TASK)
        & (F.col("length") * F.col("size") < 2.0**62)
        & is_primitive_type
    )
    # A single link needs no search.
    fits |= F.col("size") == 2
    return materialize(
        sizes.select(
            "piece",
            "size",
            (F.col("size") * F.col("links")).alias("work"),
            fits.alias("fits"),
        ),
        F.count_if(F.col("work") > WORK_WORTH_CUTTING).alias("worth_cutting"),
        F.expr("sum(IF(fits, work, 0)) AS small_work"),
        F.expr("sum(IF(fits, 0, size)) AS large_size"),
        F.expr("sum(IF(fits, 0, size * size)) AS large_pairs"),
    )


def _compute_sums_by_block(
    links: DataFrame, components: DataFrame, with_betweenness: bool
) -> DataFrame:
    """Search each block independently, then propagate the sums along the tree linking each vertex to its block head."""
    tree = block_tree(links).withColumnRenamed("block", "piece")
    forest = Forest(tree.selectExpr("id", "head AS parent"))
    roots = components.where("id = component").select(
        "id", _zero_cost(links).alias("depth")
    )
    with Adjacency(symmetrize_edges(links)) as adjacency:
        depths = Relaxation(adjacency, {"depth": add_cost(F.col("depth"), links)}).run(
            roots
        )
    max_depths = forest.over_subtrees(depths.toDF("id", "deepest"), deepest=F.max)
    depths = materialize(depths.join(max_depths, "id")).frame

    subgraphs = materialize(_assign_links_to_blocks(links, tree, depths)).frame
    sums = materialize(
        _search_subgraphs(
            subgraphs, _estimate_subgraph_work(subgraphs), with_betweenness
        )
    ).frame
    heads = (
        tree.where("id = piece")
        .selectExpr("piece", "head AS id", "component")
        .join(sums, ["piece", "id"])
    )
    members = tree.join(sums, ["piece", "id"]).join(depths, "id")
    members = skew_safe_join(
        members, heads.selectExpr("piece", "total_distance AS from_head"), "piece"
    )

    # Moving the source from a block's head to one of its members changes only the distances within that block.
    deltas = members.selectExpr(
        "id",
        "total_distance - from_head AS total_distance",
        "farthest - depth AS beyond",
    )
    root_totals = heads.groupBy(F.col("component").alias("id")).agg(
        F.sum("total_distance").alias("total_distance")
    )
    propagated = forest.over_ancestors(
        union_by_name(deltas, root_totals), total_distance=F.sum, beyond=F.max
    )

    # Every path between two components left by removing a vertex passes through that vertex.
    removal_stats = component_sizes_after_removal(
        tree.withColumnRenamed("piece", "block")
    ).groupBy("id")
    size = F.col("size").cast("decimal(18, 0)")
    separated_pairs = (F.sum(size) * F.sum(size) - F.sum(size * size)).cast(
        "double"
    ) / 2
    removal_stats = removal_stats.agg(
        F.sum("size").alias("reached"), separated_pairs.alias("across")
    )
    block_betweenness = sums.groupBy("id").agg(F.sum("betweenness").alias("within"))
    eccentricity = F.expr("greatest(deepest - depth, depth + beyond)").cast(
        links.schema["cost"].dataType
    )
    joined = (
        propagated.join(depths, "id")
        .join(removal_stats, "id")
        .join(block_betweenness, "id")
    )
    return joined.select(
        "id",
        "reached",
        "total_distance",
        eccentricity.alias("farthest"),
        F.expr("within + across AS betweenness"),
    )


def _assign_links_to_blocks(
    links: DataFrame, tree: DataFrame, depths: DataFrame
) -> DataFrame:
    """Annotate each link with its block (``piece``) and the mass and tail of both endpoints in that block."""
    with_depths = tree.join(depths, "id")
    blocks = with_depths.groupBy(
        "piece", F.col("head").alias("id"), "below", "total"
    ).agg(F.max("deepest").alias("bottom"))
    blocks = materialize(blocks).frame
    descendant_counts = blocks.groupBy("id").agg(F.sum("below").alias("hanging"))
    members = with_depths.join(descendant_counts, "id", "left").selectExpr(
        "piece", "id", "1 + nvl(hanging, 0)", "deepest - depth"
    )

    # A head's tail covers only its other child blocks; distances via its ancestors are added during propagation.
    second_deepest = (
        top_n_per_group(blocks, "id", 2, [F.desc("bottom")])
        .where("place = 2")
        .selectExpr("id", "bottom AS second")
    )
    heads = skew_safe_join(
        blocks, depths.join(second_deepest, "id", "left"), "id"
    ).selectExpr(
        "piece",
        "id",
        "total - below",
        "IF(bottom = deepest, nvl(second, depth), deepest) - depth",
    )
    endpoints = members.union(heads).toDF("piece", "id", "mass", "tail")
    endpoints = materialize(
        endpoints.withColumn("tail", F.col("tail").cast(links.schema["cost"].dataType))
    ).frame

    for side in ("src", "dst"):
        links = skew_safe_join(
            links,
            tree.selectExpr(f"id {side}", f"piece {side}_piece", f"head {side}_head"),
            side,
            "left",
        )
    links = links.selectExpr(
        "IF(src_head = dst, src_piece, dst_piece) AS piece", "src", "dst", "cost"
    )
    for side in ("src", "dst"):
        links = links.join(
            endpoints.toDF("piece", side, f"{side}_mass", f"{side}_tail"),
            ["piece", side],
        )
    return links


def _search_subgraphs(
    subgraphs: DataFrame, sizes: Snapshot, with_betweenness: bool
) -> DataFrame:
    """Compute path sums per ``piece`` and ``id`` over the subgraph's other vertices, applying their mass and tail."""
    subgraphs = skew_safe_join(subgraphs, sizes.frame, "piece")
    bridge_sums = _ends(subgraphs.where("size = 2")).selectExpr(
        "piece",
        "other AS id",
        "mass AS reached",
        "mass * cost AS total_distance",
        "cost + tail AS farthest",
    )
    task_sums = _search_in_tasks(
        subgraphs.where("fits AND size > 2"),
        sizes.metrics["small_work"] or 0,
        with_betweenness,
    )
    sums = [bridge_sums.withColumn("betweenness", F.lit(0.0)), task_sums]
    if num_pairs := sizes.metrics["large_pairs"]:
        sums.append(
            _search_by_joins(
                subgraphs.where("NOT fits"),
                sizes.metrics["large_size"],
                num_pairs,
                with_betweenness,
            )
        )
    return _aggregate_partial_sums(union_by_name(*sums))


def _ends(links: DataFrame) -> DataFrame:
    """Unpivot each link into one row per endpoint, with its ``id``, ``mass``, ``tail`` and the ``other`` endpoint."""
    stack_expr = "stack(2, src, src_mass, src_tail, dst, dst, dst_mass, dst_tail, src) AS (id, mass, tail, other)"
    return links.selectExpr("piece", "cost", stack_expr)


def _aggregate_partial_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy("piece", "id").agg(
        F.sum("reached").alias("reached"),
        F.sum("total_distance").alias("total_distance"),
        F.max("farthest").alias("farthest"),
        F.sum("betweenness").alias("betweenness"),
    )


def _search_in_tasks(
    links: DataFrame, total_work: float, with_betweenness: bool
) -> DataFrame:
    """Search small subgraphs in memory, returning partial sums per vertex and shard of sources."""
    spark = links.sparkSession
    max_shards = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    link = F.struct(
        "cost", "src", "dst", "src_mass", "dst_mass", "src_tail", "dst_tail"
    )
    shards = (
        links.groupBy(
            "piece",
            F.least(F.ceil(F.col("work") / WORK_PER_TASK), F.lit(max_shards)).alias(
                "shares"
            ),
        )
        # Sort so that every shard assigns the same vertex indices, even if this stage is recomputed.
        .agg(F.sort_array(F.collect_list(link)).alias("links"))
        .selectExpr(
            "piece", "links", "shares", "explode(sequence(0, shares - 1)) AS share"
        )
        .repartition(estimate_partitions(spark, total_work))
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subgraph_id, subgraph_links, num_shards, shard_index in zip(
                *batch.columns
            ):
                costs, *endpoint_columns = subgraph_links.values.flatten()
                ids, masses, tails = map(
                    pa.concat_arrays, zip(endpoint_columns[::2], endpoint_columns[1::2])
                )
                encoded_ids = ids.dictionary_encode()
                vertex_indices, first_rows = np.unique(
                    encoded_ids.indices.to_numpy(), return_index=True
                )
                sums = compute_path_sums(
                    *np.split(encoded_ids.indices.to_numpy(), 2),
                    costs.to_numpy(),
                    vertex_indices[shard_index.as_py() :: num_shards.as_py()],
                    with_betweenness,
                    masses.to_numpy()[first_rows],
                    tails.to_numpy()[first_rows],
                )
                yield pa.record_batch(
                    {
                        "piece": pa.repeat(subgraph_id, len(vertex_indices)),
                        "id": encoded_ids.dictionary,
                        **sums,
                    }
                )

    id_type, cost_type = (
        links.schema[column].dataType.simpleString() for column in ("src", "cost")
    )
    schema = f"piece {id_type}, id {id_type}, reached long, total_distance {cost_type}, farthest {cost_type}, betweenness double"
    return shards.mapInArrow(search_shards, schema)


def _search_by_joins(
    links: DataFrame, vertices: float, num_pairs: float, with_betweenness: bool
) -> DataFrame:
    """Compute path sums for subgraphs of any size using joins. Every vertex is a source in exactly one batch."""
    num_batches = math.ceil(num_pairs / _pairs_per_batch(links.sparkSession))
    endpoints = materialize(
        _ends(links).select("piece", "id", "mass", "tail").distinct()
    ).frame
    symmetric_edges = symmetrize_edges(links.select("piece", "src", "dst", "cost"))
    totals = None
    with Adjacency(
        symmetric_edges, keys=["piece"], load=num_pairs / vertices / num_batches
    ) as adjacency:
        for batch in range(num_batches):
            sources = endpoints.withColumnRenamed("id", "source").where(
                F.pmod(F.xxhash64("source"), num_batches) == batch
            )
            sums = _search_source_batch(adjacency, sources, endpoints, with_betweenness)
            previous, totals = totals, materialize(
                _aggregate_partial_sums(sums.union(totals.frame) if totals else sums)
            )
            if previous:
                previous.discard()
    return totals.frame


def _pairs_per_batch(spark: SparkSession) -> int:
    return MAX_ROWS_PER_TASK * spark.sparkContext.defaultParallelism


@scoped
def _search_source_batch(
    adjacency: Adjacency, sources: DataFrame, ends: DataFrame, with_betweenness: bool
) -> DataFrame:
    """Compute the partial sums that one batch of ``sources`` contributes to each ``piece`` and ``id``."""
    search_keys = ["piece", "source"]
    candidate_distance = add_cost(F.col("distance"), adjacency.edges)
    seeds = sources.select(
        *search_keys,
        F.col("source").alias("id"),
        _zero_cost(adjacency.edges).alias("distance"),
    )
    distances = Relaxation(
        adjacency, {"distance": candidate_distance}, search_keys
    ).run(seeds)
    if with_betweenness:
        candidates = adjacency.send(distances).withColumn(
            "distance", candidate_distance
        )
        path_edges = candidates.join(
            distances.withColumnRenamed("id", "dst"),
            [*search_keys, "dst", "distance"],
            "left_semi",
        )
        path_edges = materialize(path_edges.select(*search_keys, "src", "dst")).frame
        path_counts = count_walks(
            path_edges, seeds.withColumn("amount", F.lit(1)), search_keys
        )
        path_counts = path_counts.selectExpr(
            *search_keys, "id", "greatest(received, 1) AS paths"
        )
        targets = path_counts.join(ends, ["piece", "id"]).withColumn(
            "amount", F.col("mass") / F.col("paths")
        )
        dependencies = count_walks(
            path_edges.selectExpr(*search_keys, "dst AS src", "src AS dst"),
            targets,
            search_keys,
        )
        distances = distances.join(path_counts, [*search_keys, "id"]).join(
            dependencies, [*search_keys, "id"]
        )
    vertex_pairs = distances.where("id != source").join(sources, search_keys)
    sums = vertex_pairs.selectExpr(
        "piece",
        "id",
        "mass AS reached",
        "mass * distance AS total_distance",
        "distance + tail AS farthest",
        f"{'mass * paths * received / 2' if with_betweenness else '0D'} AS betweenness",
    )
    return materialize(_aggregate_partial_sums(sums)).frame
