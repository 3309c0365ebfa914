"""Rank two-hop neighbours by shared neighbours, without enumerating all pairs of a hub's neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.ordering import top, top_n_per_group, with_group_row_number
from edgeloom.operators.tables import union_by_name
from edgeloom.runtime.skew import (
    skew_safe_join,
    balanced_join,
    repeat_rows,
    with_group_size,
)
from edgeloom.runtime.snapshots import materialize, scoped

# The MAX_HUBS highest-degree vertices above HUB_DEGREE are handled as hubs. Both code paths are exact,
# so these thresholds affect performance but never the result.
HUB_DEGREE = 256
MAX_HUBS = 1024

# Affinities are summed as fixed-point integers at this scale, so summation order cannot affect ties.
AFFINITY_SCALE = 2**40
# A hub is encoded as its scaled affinity * HUB_NUMBERS + its rank.
HUB_NUMBERS = 2**16

PAIR_KEYS = ["id", "candidate_id"]


@scoped
def suggest_neighbours(graph: Graph, count: int) -> DataFrame:
    """Return, for each ``id``, the ``count`` non-neighbours with the most shared neighbours, ignoring direction.

    Each row has the rank (``place``), ``candidate_id`` and ``shared`` count. Ties go to the smaller id.
    """
    top_candidates = top_n_per_group(
        two_hop_candidates(graph.links(), count),
        "id",
        count,
        [F.desc("shared"), "candidate_id"],
    )
    return top_candidates.select("id", "place", "candidate_id", "shared")


def two_hop_candidates(links: DataFrame, count: int) -> DataFrame:
    """Return unlinked pairs that include each ``id``'s top ``count`` candidates by number of ``shared`` neighbours."""
    return SharedNeighbours(links).contenders(count, F.col("shared"))


class SharedNeighbours:
    """The ordered pairs (``id``, ``candidate_id``) that are not linked but have a neighbour in common.

    Each pair has a ``shared`` neighbour count and an ``affinity``, the sum of 1 / degree over its shared
    neighbours. ``flagged`` supplies extra pairs with boolean columns, which are false for all other pairs.

    Pairs that share only hubs are never fully enumerated. Vertices adjacent to the same set of hubs
    have the same hub-only candidates, so those are ranked or counted once per hub set.
    """

    def __init__(self, links: DataFrame, flagged: DataFrame | None = None):
        is_high_degree = F.col("degree") > HUB_DEGREE
        neighbours = with_group_size(
            symmetrize_edges(materialize(links).frame).toDF("via", "id"),
            "via",
            "degree",
        )
        weight = F.expr(f"{AFFINITY_SCALE} div degree")
        neighbours = materialize(
            neighbours.withColumn("weight", weight),
            F.count_if(is_high_degree).alias("large"),
        )
        self._flagged = [] if flagged is None else [flagged]
        self._flags = [
            name for df in self._flagged for name in df.columns if name not in PAIR_KEYS
        ]
        self._sets = None
        if not neighbours.metrics["large"]:
            self._listed = self._list(neighbours.frame, neighbours.frame)
            return

        hub_candidates = (
            neighbours.frame.where(is_high_degree)
            .select("via", "degree", "weight")
            .distinct()
        )
        hubs = top(hub_candidates, MAX_HUBS, [F.desc("degree"), "via"]).selectExpr(
            "via", f"weight * {HUB_NUMBERS} + place hub"
        )
        hubs = F.broadcast(materialize(hubs).frame)
        self._members = neighbours.frame.join(hubs, "via").selectExpr(
            "hub", "id AS candidate_id"
        )
        hub_sets = self._members.groupBy("candidate_id").agg(
            F.sort_array(F.collect_list("hub"))
        )
        self._sets = materialize(hub_sets.toDF("id", "hubs")).frame
        enumerated_pairs = self._list(
            neighbours.frame, neighbours.frame.join(hubs, "via", "left_anti")
        )
        self._listed = materialize(self._with_shared_hubs(enumerated_pairs)).frame

    def contenders(self, count: int, score: Column) -> DataFrame:
        """Return a superset of each ``id``'s top ``count`` pairs by ``score``, with ties broken by candidate id.

        ``score`` can be any expression over the pair metrics. Each id reads ``count`` rows of its hub set's
        ranking, plus one for each of its enumerated pairs, since those are filtered out of the ranking.
        """
        enumerated_pairs = self._figures(
            self._listed.where("NOT is_barred"), *PAIR_KEYS
        )
        if self._sets is None:
            return enumerated_pairs
        overlaps = self._figures(self._overlaps(), "hubs", "candidate_id")
        ranking = with_group_row_number(
            overlaps, "hubs", [score.desc(), "candidate_id"]
        )
        pair_counts = self._listed.groupBy("id").count().join(self._sets, "id")
        lookup_ranks = repeat_rows(
            pair_counts, F.col("count") + count, index="place"
        ).withColumn("place", F.col("place") + 1)
        hub_pairs = skew_safe_join(
            lookup_ranks.select("id", _slot_struct()),
            ranking.select("*", _slot_struct()),
            "slot",
        )
        return enumerated_pairs.unionByName(
            hub_pairs.join(self._listed, PAIR_KEYS, "left_anti").select(
                *enumerated_pairs.columns
            )
        )

    def tally(self) -> DataFrame:
        """Count all ``pairs``, including hub-only ones, for each combination of metrics and flags."""
        counts = [self._listed.where("NOT is_barred").withColumn("pairs", F.lit(1))]
        if self._sets is not None:
            set_sizes = self._sets.groupBy("hubs").agg(F.count("*").alias("pairs"))
            # Hub sets cover every pair that shares a hub, so subtract the enumerated pairs to avoid double counting.
            corrections = self._listed.selectExpr(
                "hub_shared shared", "hub_weight weight", "-1 pairs"
            ).where("shared > 0")
            counts += [skew_safe_join(self._overlaps(), set_sizes, "hubs"), corrections]
        grouped = self._figures(union_by_name(*counts), "pairs").groupBy(
            "shared", "affinity", *self._flags
        )
        return grouped.agg(F.sum("pairs").alias("pairs")).where("pairs > 0")

    def _list(self, neighbours: DataFrame, non_hub_neighbours: DataFrame) -> DataFrame:
        """Enumerate pairs that share a non-hub neighbour or are flagged, plus links and self-pairs marked ``is_barred``."""
        paths = balanced_join(
            non_hub_neighbours.drop("degree"),
            non_hub_neighbours.selectExpr("via", "id AS candidate_id"),
            ["via"],
        )
        excluded_pairs = neighbours.selectExpr(
            "id", "explode(array(id, via)) AS candidate_id", "true AS is_barred"
        )
        pairs = union_by_name(
            paths.selectExpr(*PAIR_KEYS, "weight"), excluded_pairs, *self._flagged
        )
        return pairs.groupBy(*PAIR_KEYS).agg(
            F.count("weight").alias("shared"),
            F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"),
            *(
                (F.count_if(name) > 0).alias(name)
                for name in ("is_barred", *self._flags)
            ),
        )

    def _with_shared_hubs(self, pairs: DataFrame) -> DataFrame:
        for key in PAIR_KEYS:
            pairs = skew_safe_join(
                pairs, self._sets.toDF(key, f"{key}_hubs"), key, "left"
            )
        shared_hubs_sql = (
            "coalesce(array_intersect(id_hubs, candidate_id_hubs), array())"
        )
        weight_sql = f"aggregate({shared_hubs_sql}, 0L, (total, hub) -> total + hub div {HUB_NUMBERS})"
        pairs = pairs.withColumns(
            {
                "hub_shared": F.expr(f"size({shared_hubs_sql})"),
                "hub_weight": F.expr(weight_sql),
            }
        )
        totals = {
            name: F.col(name) + F.col(f"hub_{name}") for name in ("shared", "weight")
        }
        return pairs.withColumns(totals).drop("id_hubs", "candidate_id_hubs")

    def _overlaps(self) -> DataFrame:
        """Return the shared hub count and weight for each set of ``hubs`` and each candidate adjacent to one of them."""
        hub_sets = (
            self._sets.select("hubs").distinct().withColumn("hub", F.explode("hubs"))
        )
        overlaps = balanced_join(hub_sets, self._members, ["hub"]).groupBy(
            "hubs", "candidate_id"
        )
        totals = overlaps.agg(
            F.count("*").alias("shared"),
            F.expr(f"sum(hub div {HUB_NUMBERS}) AS weight"),
        )
        return totals.select("*", *(F.lit(False).alias(name) for name in self._flags))

    def _figures(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        flags = (F.coalesce(name, F.lit(False)).alias(name) for name in self._flags)
        return rows.select(
            *extra_columns,
            "shared",
            (F.col("weight") / AFFINITY_SCALE).alias("affinity"),
            *flags,
        )


def _slot_struct() -> Column:
    return F.struct("hubs", "place").alias("slot")
