"""Property graph backed by vertex and edge DataFrames, and its derived views."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.runtime.skew import skew_safe_join

Condition = Column | str
VertexId = int | str


def as_column(expression: Column | str) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def require_columns(df: DataFrame, label: str, *names: str) -> None:
    """Fail fast with a descriptive ValueError if ``df`` is missing any required column."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The {label} have no column {', '.join(map(repr, missing))}; they have {df.columns}"
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with the same attributes, in a single pass over the input."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    exploded_df = edges.withColumn("_ends", F.explode(directions))
    return exploded_df.withColumns(
        {"src": F.col("_ends.src"), "dst": F.col("_ends.dst")}
    ).drop("_ends")


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into two rows, one per endpoint, in an ``id`` column."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"))


@dataclass(frozen=True)
class Graph:
    """A directed multigraph. Vertices have ``id``, edges ``src`` and ``dst``; other columns are attributes.

    Ids are strings or integers. Parallel edges and self-loops are preserved. A dangling edge (null or
    unknown endpoint) stays in ``edges`` and counts towards degrees, but not connectivity. Operators
    that return one row per vertex expect unique, non-null ids; ``operators.audit.audit_graph`` checks this.
    """

    vertices: DataFrame
    edges: DataFrame

    def __post_init__(self):
        require_columns(self.vertices, "vertices", "id")
        require_columns(self.edges, "edges", "src", "dst")

    @classmethod
    def from_tables(
        cls,
        entities: DataFrame,
        events: DataFrame,
        *,
        key: str,
        source: str,
        target: str,
    ) -> Self:
        """Build a graph with the distinct rows of ``entities`` as vertices and all rows of ``events`` as edges."""
        require_columns(entities, "entities", key)
        require_columns(events, "events", source, target)
        vertices = entities.withColumnRenamed(key, "id").distinct()
        return cls(vertices, events.withColumnsRenamed({source: "src", target: "dst"}))

    @property
    def spark(self) -> SparkSession:
        return self.vertices.sparkSession

    @property
    def is_cached(self) -> bool:
        return self.vertices.is_cached and self.edges.is_cached

    def persist(self) -> Self:
        """Cache the vertices and edges for reuse across queries."""
        self.vertices.persist()
        self.edges.persist()
        return self

    def unpersist(self) -> Self:
        """Remove the vertices and edges from the cache."""
        self.edges.unpersist()
        self.vertices.unpersist()
        return self

    def with_edges(self, edges: DataFrame) -> "Graph":
        """Return a graph with the same vertices and the given edges."""
        return Graph(self.vertices, edges)

    def ids_only(self) -> "Graph":
        """Reduce the vertices to their distinct non-null ids, leaving the edges unchanged.

        Use this when the vertex table has duplicate or null ids.
        """
        return Graph(self.vertices.select("id").dropna().distinct(), self.edges)

    def annotate(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` onto the vertices by ``id``, replacing existing columns of the same name."""
        result_columns = [name for name in results.columns if name != "id"]
        return self.vertices.drop(*result_columns).join(results, "id", "left")

    def filter_vertices(self, condition: Condition) -> "Graph":
        """Return the subgraph induced by the vertices that match ``condition``."""
        subgraph = Graph(self.vertices.where(condition), self.edges)
        return subgraph.with_edges(subgraph.valid_edges())

    def filter_edges(self, condition: Condition) -> "Graph":
        """Filter the edges by ``condition``, keeping all vertices."""
        return self.with_edges(self.edges.where(condition))

    def incident_to(self, vertex: VertexId) -> "Graph":
        """Filter to the edges that start or end at ``vertex``, keeping all vertices."""
        return self.filter_edges((F.col("src") == vertex) | (F.col("dst") == vertex))

    def drop_isolated(self) -> "Graph":
        """Drop vertices that have no incident edges."""
        return Graph(
            self.vertices.join(
                explode_endpoints(self.edges).distinct(), "id", "left_semi"
            ),
            self.edges,
        )

    def reverse(self) -> "Graph":
        """Reverse the direction of every edge, preserving its attributes."""
        return self.with_edges(
            self.edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})
        )

    def undirected(self) -> "Graph":
        """Add the reverse of every edge. Edges are not deduplicated, so the edge count exactly doubles."""
        return self.with_edges(symmetrize_edges(self.edges))

    def valid_edges(self) -> DataFrame:
        """Return the edges whose endpoints both exist in the vertex table."""
        edges = self.edges
        for endpoint in ("src", "dst"):
            edges = skew_safe_join(
                edges,
                self.vertices.select(F.col("id").alias(endpoint)),
                endpoint,
                "left_semi",
            )
        return edges.select(*self.edges.columns)

    def merged_edges(self, *aggregates: Column) -> DataFrame:
        """Merge parallel edges into one row per valid (``src``, ``dst``) pair, computing ``aggregates`` for each.

        Edges are merged before the joins to the vertex table, so those joins never shuffle duplicates.
        """
        grouped = self.edges.groupBy("src", "dst")
        merged_df = (
            grouped.agg(*aggregates)
            if aggregates
            else self.edges.select("src", "dst").distinct()
        )
        return self.with_edges(merged_df).valid_edges()

    def arcs(self, *aggregates: Column) -> DataFrame:
        """Return the edges of the simple directed graph: :meth:`merged_edges` without self-loops."""
        return self.filter_edges("src != dst").merged_edges(*aggregates)

    def links(self, *aggregates: Column) -> DataFrame:
        """Return the edges of the simple undirected graph: one row per adjacent pair, with ``src`` < ``dst``."""
        canonical_edges = self.edges.where("src != dst").withColumns(
            {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
        )
        return self.with_edges(canonical_edges).merged_edges(*aggregates)

    def edges_with_sources(self) -> DataFrame:
        """Inner join each edge to its source vertex, returning the struct columns ``src`` and ``edge``."""
        edges_df = self.edges.select(
            F.struct("*").alias("edge"), F.col("src").alias("_src")
        )
        return edges_df.join(self._records("src"), "_src").select("src", "edge")

    def triplets(self) -> DataFrame:
        """Return one row per valid edge, with the vertex structs ``src`` and ``dst`` and the ``edge`` struct."""
        edges_df = self.edges_with_sources().withColumn("_dst", F.col("edge.dst"))
        return edges_df.join(self._records("dst"), "_dst").select("src", "edge", "dst")

    def as_rows(
        self,
        vertex_columns: Sequence[str] = ("*",),
        edge_columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """Union the vertices and edges, tagged by ``kind`` ('vertex' or 'edge'). Missing columns are filled with null."""
        vertices = self.vertices.select(F.lit("vertex").alias("kind"), *vertex_columns)
        edges = self.edges.select(F.lit("edge").alias("kind"), *edge_columns)
        return vertices.unionByName(edges, allowMissingColumns=True)

    def _records(self, endpoint: str) -> DataFrame:
        return self.vertices.select(
            F.col("id").alias(f"_{endpoint}"), F.struct("*").alias(endpoint)
        )
