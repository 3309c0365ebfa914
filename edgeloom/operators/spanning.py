"""Minimum spanning forests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.operators.forest import find_roots
from edgeloom.operators.tables import union_by_name
from edgeloom.operators.weights import weighted
from edgeloom.runtime.snapshots import Snapshot, iterate, materialize, scoped


def minimum_spanning_forest(graph: Graph, weight: str) -> DataFrame:
    """Return the links of the minimum spanning forest as ``low_id``, ``high_id`` and ``cost``.

    Direction is ignored. Ties in cost are broken by endpoint ids, which makes the forest
    unique.
    """
    return cheapest_forest(weighted(graph, weight).links(F.min("cost").alias("cost")))


@scoped
def cheapest_forest(links: DataFrame) -> DataFrame:
    """Compute :func:`minimum_spanning_forest` from distinct ``links`` that have a ``cost`` and ``src`` < ``dst``.

    Uses Boruvka's algorithm. In each phase every tree selects its minimum outgoing link, so the number of trees
    at least halves, and only the minimum link between each pair of trees is kept for the next phase.
    """
    links = links.selectExpr(
        "src", "dst", "(cost, src AS low_id, dst AS high_id) AS link"
    )
    selected_links = [links.select("link").limit(0)]

    def run_phase(remaining_links: Snapshot) -> Snapshot:
        hooks = materialize(_hook_by_min_link(remaining_links.frame)).frame
        selected_links.append(hooks.select("link"))
        roots = find_roots(hooks)
        contracted = materialize(_contract_links(remaining_links.frame, roots.frame))
        roots.discard()
        return contracted

    iterate(
        materialize(links), run_phase, lambda remaining_links: not remaining_links.rows
    ).discard()
    return union_by_name(*selected_links).select(
        "link.low_id", "link.high_id", "link.cost"
    )


def _hook_by_min_link(links: DataFrame) -> DataFrame:
    """Hook each ``id`` to a ``parent`` via its minimum link. If two ids select the same link, the smaller stays a root."""
    min_links = (
        symmetrize_edges(links)
        .groupBy("src")
        .agg(F.min(F.struct("link", "dst")).alias("first"))
        .select("src", "first.*")
    )
    return min_links.groupBy("link").agg(
        F.max("src").alias("id"), F.min("dst").alias("parent")
    )


def _contract_links(links: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        links = links.join(
            roots.selectExpr(f"id AS {endpoint}", "parent"), endpoint, "left"
        )
        links = links.withColumn(endpoint, F.coalesce("parent", endpoint)).drop(
            "parent"
        )
    pairs = links.where("src != dst").groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return pairs.agg(F.min("link").alias("link"))
