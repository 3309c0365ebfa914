"""Approximate aggregations using fixed-size, mergeable sketches, for groups too large to count exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.runtime.adjacency import Adjacency, receiver_id
from edgeloom.runtime.snapshots import materialize, scoped

# The minimum support accepted by Spark's freqItems.
MIN_SHARE = 1e-4


def approx_distinct_count(column: str, precision: int = 14) -> Column:
    """Return an aggregate estimating the distinct non-null count, with a standard error of 1.04 / sqrt(2^precision).

    Values are hashed first because the HyperLogLog sketch supports few types and ignores empty strings.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, precision))


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the ``keys`` combinations found in at least ``min_share`` of rows with non-null keys, with their ``count``.

    A first pass with a Misra-Gries summary yields at most 1 / ``min_share`` candidates, with no false
    negatives. A second pass counts only those candidates, so the long tail is never shuffled.
    """
    if not MIN_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_SHARE} and 1")
    hashed = df.select(*keys).dropna().withColumn("_hash", F.xxhash64(*keys))
    summary = hashed.freqItems(["_hash"], min_share).toDF("hashes")
    candidates = F.broadcast(
        summary.select(
            F.explode("hashes").alias("_hash"), F.lit(True).alias("_is_candidate")
        )
    )
    # Non-candidate rows share one group with null keys, so they still count towards the total.
    group_keys = [F.when(F.col("_is_candidate"), F.col(key)).alias(key) for key in keys]
    counts = materialize(
        hashed.join(candidates, "_hash", "left").groupBy(*group_keys).count(),
        F.expr("sum(count) total"),
    )
    return counts.frame.dropna().where(
        F.col("count") >= min_share * (counts.metrics["total"] or 0)
    )


@scoped
def neighbourhood_sizes(graph: Graph, hops: int, precision: int = 11) -> DataFrame:
    """Return the vertices with ``reach``, the estimated number of vertices within ``hops`` edges, ignoring direction.

    The count includes the vertex itself. Vertices exchange HyperLogLog sketches rather than sets (Boldi et al.,
    "HyperANF", 2011), so each message is at most 2^precision bytes regardless of neighbourhood size.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    with Adjacency(
        symmetrize_edges(graph.links()), load=2**precision / 256
    ) as adjacency:

        def merge_sketches(sketches: DataFrame) -> DataFrame:
            return (
                adjacency.send_and_keep(sketches)
                .groupBy(receiver_id())
                .agg(F.hll_union_agg("sketch").alias("sketch"))
            )

        neighbours = adjacency.send_and_keep(graph.vertices.select("id")).groupBy(
            receiver_id()
        )
        initial_sketches = neighbours.agg(
            F.hll_sketch_agg(F.xxhash64("src"), precision).alias("sketch")
        )
        sketches = adjacency.run(
            initial_sketches, merge_sketches, iterations=hops - 1
        ).frame
    return graph.annotate(
        sketches.select("id", F.hll_sketch_estimate("sketch").alias("reach"))
    )
