"""Impute a numeric vertex attribute from the values of neighbouring vertices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Condition, Graph, as_column, symmetrize_edges
from edgeloom.learning.linear import fit_regression
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def predict_from_neighbours(graph: Graph, known: Column, close: Condition) -> DataFrame:
    """Return the vertices with a ``predicted`` column, training on those where the expression ``known`` is not null.

    The regression features aggregate the known values of close neighbours (connected by an edge matching
    ``close``), other neighbours, and two-hop close neighbours. A vertex's own value never leaks into
    its features. If no nearby value is known, the prediction is close to the global mean.
    """
    snapshot = materialize(
        graph.vertices.select("id", known.cast("double").alias("value")),
        F.expr("avg(value) mean"),
    )
    mean = snapshot.metrics["mean"] or 0.0
    centered_df = snapshot.frame.withColumn("value", F.col("value") - mean)

    edges_df = symmetrize_edges(
        graph.links((F.count_if(as_column(close)) > 0).alias("is_close"))
    )
    for endpoint in ("src", "dst"):
        edges_df = skew_safe_join(
            edges_df, centered_df.toDF(endpoint, f"{endpoint}_value"), endpoint
        )
    edges_df = materialize(edges_df).frame
    close_stats_df = (
        edges_df.where("is_close")
        .groupBy("dst")
        .agg(F.expr("sum(src_value) total"), F.expr("count(src_value) size"))
    )

    value_exprs = {
        "close": "IF(is_close, dst_value, NULL)",
        "other": "IF(is_close, NULL, dst_value)",
        "circle": "IF(is_close, try_divide(total - nvl(src_value, 0), size - int(src_value IS NOT NULL)), NULL)",
    }
    # Shrink each aggregate towards the global mean, more strongly for small samples.
    feature_exprs = {
        f"{name}_{stat}": F.expr(
            f"{agg_expr} * count({value_expr}) / (count({value_expr}) + 0.5)"
        )
        for name, value_expr in value_exprs.items()
        for stat, agg_expr in (
            ("mean", f"avg({value_expr})"),
            ("median", f"approx_percentile({value_expr}, 0.5, 100)"),
        )
    }
    neighbour_stats = skew_safe_join(edges_df, close_stats_df, "dst", "left").groupBy(
        F.col("src").alias("id")
    )
    neighbour_stats = neighbour_stats.agg(
        *(feature.alias(name) for name, feature in feature_exprs.items())
    )
    features_df = materialize(centered_df.join(neighbour_stats, "id", "left")).frame

    deviation = fit_regression(
        features_df.where("value IS NOT NULL"),
        list(map(F.col, feature_exprs)),
        F.col("value"),
    )
    return graph.annotate(
        features_df.select("id", (mean + deviation).alias("predicted"))
    )
