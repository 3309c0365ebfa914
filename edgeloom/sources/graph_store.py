"""Store graphs as two Parquet datasets, ``vertices`` and ``edges``, committed together under one location."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph, VertexId
from edgeloom.runtime.snapshots import materialize, scoped
from edgeloom.runtime.storage import list_child_names
from edgeloom.sources.versioned_store import BucketSpec, VersionedStore

TABLES = ("vertices", "edges")

# A source vertex is a hub if its out-degree exceeds both this threshold and the average bucket size.
MIN_HUB_EDGES = 10_000


@dataclass(frozen=True)
class SplitGraph(Graph):
    """A stored graph whose hub edges are kept in unbucketed files that can be read in parallel.

    ``vertices`` and ``edges`` hold the complete graph. ``bucketed`` holds all vertices and the edges from
    non-hub sources, and ``hubs`` holds a copy of the hub vertices with their outgoing edges.
    """

    bucketed: Graph
    hubs: Graph

    def edges_with_sources(self) -> DataFrame:
        """Join edges to their sources without shuffling them, using a bucketed join and a broadcast of the few hubs."""
        return self.bucketed.edges_with_sources().union(self.hubs.edges_with_sources())


def get_graph_store(spark: SparkSession, location: str) -> VersionedStore:
    """Return the store at ``location``, which lists its versions and orphaned data from failed writes."""
    return VersionedStore(spark, location, "graph")


def publish_graph(graph: Graph, location: str, buckets: int | None = None) -> int:
    """Write both tables unchanged as the next version at ``location`` and return the version number.

    Readers see the previous version until both tables are complete, and a failed call is safe to retry.
    With ``buckets``, vertices are bucketed by ``id`` and edges by ``src``, so joins and aggregations on those
    columns need no shuffle. Each bucket is written and read by one task, so the edges of any source that
    would skew a bucket, including a null source, are stored separately (see :class:`SplitGraph`).
    """
    tables = dict(zip(TABLES, (graph.vertices, graph.edges)))
    if buckets and (hub_ids := _hubs(graph.edges, buckets)):
        is_from_hub = F.coalesce(F.col("src").isin(hub_ids), F.col("src").isNull())
        tables["edges"], tables["hub_edges"] = graph.edges.where(
            ~is_from_hub
        ), graph.edges.where(is_from_hub)
        tables["hubs"] = graph.vertices.where(F.col("id").isin(hub_ids))
    bucket_specs = (
        {"vertices": BucketSpec("id", buckets), "edges": BucketSpec("src", buckets)}
        if buckets
        else None
    )
    return get_graph_store(graph.spark, location).publish(tables, bucket_specs)


def save_graph(graph: Graph, location: str, buckets: int | None = None) -> None:
    """Like :func:`publish_graph`, but raise ``FileExistsError`` if ``location`` already contains a graph."""
    if get_graph_store(graph.spark, location).versions() or _has_unversioned_layout(
        graph.spark, location
    ):
        raise FileExistsError(f"{location} already holds a graph")
    publish_graph(graph, location, buckets)


def load_graph(spark: SparkSession, location: str, version: int | None = None) -> Graph:
    """Load the given or latest committed version, validating that it has ``id``, ``src`` and ``dst`` columns.

    Raises ``OSError`` if files were removed, truncated or added since the commit, e.g. by an interrupted copy.
    Also reads unversioned ``vertices`` and ``edges`` directories written by other tools.
    """
    store = get_graph_store(spark, location)
    if (
        version is None
        and not store.versions()
        and _has_unversioned_layout(spark, location)
    ):
        return Graph(*(spark.read.parquet(f"{location}/{name}") for name in TABLES))
    tables = store.load(version)
    graph = Graph(*(tables[name] for name in TABLES))
    if "hubs" not in tables:
        return graph
    hub_graph = Graph(tables["hubs"], tables["hub_edges"])
    return SplitGraph(
        graph.vertices, graph.edges.union(hub_graph.edges), graph, hub_graph
    )


@scoped
def _hubs(edges: DataFrame, buckets: int) -> list[VertexId | None]:
    """Collect the hub vertex IDs. Each has more edges than an average bucket, so there are fewer hubs than buckets."""
    out_degrees = materialize(
        edges.groupBy("src").count(), F.expr("nvl(sum(count), 0) AS edges")
    )
    hub_threshold = max(MIN_HUB_EDGES, out_degrees.metrics["edges"] / buckets)
    return [
        row.src
        for row in out_degrees.frame.where(F.col("count") > hub_threshold).collect()
    ]


def _has_unversioned_layout(spark: SparkSession, location: str) -> bool:
    return set(TABLES) <= set(list_child_names(spark, location))
