"""Link prediction."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Condition, Graph, as_column, symmetrize_edges
from edgeloom.learning.linear import fit_classifier
from edgeloom.operators.degrees import degrees
from edgeloom.operators.ordering import top_n_per_group
from edgeloom.operators.suggestions import PAIR_KEYS, SharedNeighbours
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def predict_links(
    graph: Graph,
    tie: Condition,
    time: str,
    now: datetime,
    count: int = 10,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict up to ``count`` new ties for each ``id`` that has one, as ``place`` (rank), ``candidate_id`` and ``score``.

    Ties are edges matching ``tie``, treated as undirected. Edges with a null ``time`` predate every cutoff.
    Training features come from the graph as of ``now - horizon``, and the label is whether a tie has formed
    since. Edges at or after ``now`` are excluded. Candidates are pairs that share a tied neighbour or a
    non-tie edge. Vertices without candidates fall back to the highest-degree vertices, with a score of 0.

    Training uses every candidate, including those around hubs, by aggregating identical examples into one weighted row.
    """
    is_tie = as_column(tie)
    is_historical = _is_before_cutoff(time, now - horizon)
    flags = {
        "is_tie": is_tie,
        "was_tie": is_tie & is_historical,
        "was_linked": is_historical,
    }
    observed_graph = graph.filter_edges(_is_before_cutoff(time, now))
    links_df = materialize(
        observed_graph.links(
            *((F.count_if(flag) > 0).alias(name) for name, flag in flags.items())
        )
    ).frame

    pairs_df = symmetrize_edges(links_df).withColumnsRenamed(
        {"src": "id", "dst": "candidate_id"}
    )
    labels_df = pairs_df.where("NOT was_tie").selectExpr(
        *PAIR_KEYS, "was_linked AS is_linked", "is_tie AS formed"
    )
    train_df = SharedNeighbours(
        links_df.where("was_tie").select("src", "dst"), labels_df
    ).tally()
    features = [
        F.log1p("shared"),
        F.col("affinity"),
        F.col("is_linked"),
        F.col("shared") == 0,
    ]
    probability = fit_classifier(
        train_df.where("shared > 0 OR is_linked"),
        features,
        F.col("formed"),
        weight=F.col("pairs"),
    )

    order_by = [F.desc("score"), "candidate_id"]
    degrees_df = degrees(links_df.where("is_tie")).select("id", "degree")
    non_tie_pairs_df = pairs_df.where("NOT is_tie").selectExpr(
        *PAIR_KEYS, "true AS is_linked"
    )
    candidates_df = SharedNeighbours(
        links_df.where("is_tie").select("src", "dst"), non_tie_pairs_df
    ).contenders(count, probability)
    scored_df = candidates_df.select(*PAIR_KEYS, probability.alias("score"))
    ranked_df = materialize(
        top_n_per_group(scored_df, "id", count, order_by).join(
            degrees_df, "id", "left_semi"
        )
    ).frame
    fallback_df = _get_top_degree_candidates(
        degrees_df, degrees_df.join(ranked_df, "id", "left_anti"), links_df, count
    )
    return union_by_name(
        ranked_df, top_n_per_group(fallback_df, "id", count, order_by)
    ).select("id", "place", "candidate_id", "score")


def _is_before_cutoff(time: str, cutoff: datetime) -> Column:
    return F.col(time).isNull() | (F.col(time) < cutoff.isoformat())


def _get_top_degree_candidates(
    degrees_df: DataFrame, vertices_df: DataFrame, links_df: DataFrame, count: int
) -> DataFrame:
    """Pair each of ``vertices_df`` with the top ``count`` vertices by degree, excluding self-pairs and existing links."""
    top_ids = [row.id for row in degrees_df.orderBy(F.desc("degree"), "id").take(count)]
    candidate_id = F.explode(
        F.lit(top_ids).cast(f"array<{degrees_df.schema['id'].dataType.simpleString()}>")
    )
    candidates_df = vertices_df.select(
        "id", candidate_id.alias("candidate_id"), F.lit(0.0).alias("score")
    )
    existing_pairs_df = symmetrize_edges(links_df).selectExpr(
        "src AS id", "dst AS candidate_id"
    )
    return candidates_df.where("id != candidate_id").join(
        existing_pairs_df, ["id", "candidate_id"], "left_anti"
    )
