"""Biconnected components (blocks), bridges and articulation points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges, explode_endpoints
from edgeloom.operators.components import component_members
from edgeloom.operators.euler_tour import aggregate_subtrees, root_forest
from edgeloom.operators.spanning import cheapest_forest
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def weak_points(graph: Graph) -> DataFrame:
    """Find all bridges and articulation points, ignoring edge direction.

    ``kind`` is 'link' for a bridge, with the smaller endpoint as ``id`` and the other as ``other_id``, or
    'vertex' for an articulation point. ``pieces`` is the number of parts its component splits into when it is
    removed, and ``cut_off`` counts the vertices outside the largest part.
    """
    tree = block_tree(materialize(graph.links()).frame)
    bridges = tree.where("members = 1").selectExpr(
        "'link' AS kind",
        "least(id, head) AS id",
        "greatest(id, head) AS other_id",
        "2L AS pieces",
        "least(below, total - below) AS cut_off",
    )
    agg_exprs = F.expr("count(*) AS pieces"), F.expr("sum(size) - max(size) AS cut_off")
    removal_stats = component_sizes_after_removal(tree).groupBy("id").agg(*agg_exprs)
    return union_by_name(
        bridges, removal_stats.where("pieces > 1").withColumn("kind", F.lit("vertex"))
    )


@scoped
def block_tree(links: DataFrame) -> DataFrame:
    """Build the block tree of materialized ``links``, rooted at the smallest id of each ``component``.

    A block's ``head`` is its vertex closest to the root. Each non-root ``id`` has one row, for the only
    ``block`` that contains it as a non-head vertex. ``members`` is the block's size excluding its head,
    ``below`` counts the vertices that reach the root through it, and ``total`` is the component's size.

    Each spanning forest edge is identified by its child vertex. Two tree edges share a block if a non-tree edge
    joins their child vertices and neither is an ancestor of the other, or if one is the other's parent edge and
    some edge leads from the child's subtree to outside the parent's. Any spanning forest works, so the number
    of steps is logarithmic regardless of graph depth.
    Based on Tarjan and Vishkin, "An efficient parallel biconnectivity algorithm", 1985.
    """
    spanning_edges = cheapest_forest(links.selectExpr("src", "dst", "0 AS cost")).toDF(
        "src", "dst", "cost"
    )
    tree = root_forest(
        Graph(materialize(explode_endpoints(links).distinct()).frame, spanning_edges)
    )

    non_tree = links.select("src", "dst")
    for endpoint in ("src", "dst"):
        tree_attrs = tree.selectExpr(
            f"id AS {endpoint}", "(number, size, id, parent) AS record"
        )
        non_tree = (
            skew_safe_join(non_tree, tree_attrs, endpoint)
            .withColumn(endpoint, F.col("record"))
            .drop("record")
        )
    non_tree = materialize(
        non_tree.where("NOT (src.parent <=> dst.id OR dst.parent <=> src.id)")
    ).frame
    cross_edges = non_tree.where(
        "src.number + src.size <= dst.number OR dst.number + dst.size <= src.number"
    )

    bounds = (
        symmetrize_edges(non_tree)
        .groupBy("src.id")
        .agg(F.expr("min(dst.number) low"), F.expr("max(dst.number) high"))
    )
    low_high = aggregate_subtrees(
        tree.join(bounds, "id", "left"), low=F.min, high=F.max
    )
    children = tree.where("parent IS NOT NULL")
    with_parent = skew_safe_join(
        children.join(low_high, "id"),
        tree.selectExpr("id parent", "number first", "size reach"),
        "parent",
    )
    same_block_edges = with_parent.where("low < first OR high >= first + reach").select(
        "id", "parent"
    )

    labels = component_members(
        cross_edges.selectExpr("src.id AS src", "dst.id AS dst").union(same_block_edges)
    )
    labelled = children.join(labels, "id", "left").withColumn(
        "block", F.coalesce("component", "id")
    )
    labelled = materialize(labelled.withColumn("component", F.col("root"))).frame
    levels = labelled.groupBy("block", "depth").agg(
        *map(F.expr, ("min(parent) head", "sum(size) size", "count(*) n"))
    )
    agg_exprs = (
        "min_by(head, depth) AS head",
        "sum(n) AS members",
        "min_by(size, depth) AS below",
    )
    members = labelled.select("id", "block", "component", "total")
    return materialize(
        skew_safe_join(
            members, levels.groupBy("block").agg(*map(F.expr, agg_exprs)), "block"
        )
    ).frame


def component_sizes_after_removal(tree: DataFrame) -> DataFrame:
    """Return the ``size`` of each component left by removing each ``id`` of a :func:`block_tree`, including roots."""
    child_blocks = tree.where("id = block").selectExpr("head AS id", "below AS size")
    descendant_counts = child_blocks.groupBy("id").agg(F.sum("size").alias("hanging"))
    return child_blocks.union(
        tree.join(descendant_counts, "id", "left").selectExpr(
            "id", "total - 1 - coalesce(hanging, 0)"
        )
    )
