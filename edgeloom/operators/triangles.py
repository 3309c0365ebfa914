"""Triangle enumeration, starting from each triangle's lowest-degree vertex.

Only edges towards higher-degree vertices are paired, and a vertex has at most sqrt(2 * edge count)
of those. This avoids enumerating all pairs of a hub's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.degrees import degrees
from edgeloom.runtime.skew import skew_safe_join
from edgeloom.runtime.snapshots import materialize, scoped


@scoped
def directed_triangles(edges: DataFrame) -> DataFrame:
    """Return every closed walk of three edges, as the edge structs ``ab``, ``bc`` and ``ca``.

    A triangle appears in all three rotations, and self-loops may serve as edges, as in
    ``motifs.find``. Callers should merge parallel edges first and keep their count as an attribute.
    """
    oriented = materialize(_with_degree_orientation(edges)).frame
    edge_struct = F.struct(*edges.columns)

    def alias_edge(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.col("src").alias(name[0]),
            F.col("dst").alias(name[1]),
            edge_struct.alias(name),
        )

    def join_triangles(
        ab_edges: DataFrame, bc_edges: DataFrame, ca_edges: DataFrame
    ) -> DataFrame:
        return (
            alias_edge(ab_edges, "ab")
            .join(alias_edge(bc_edges, "bc"), "b")
            .join(alias_edge(ca_edges, "ca"), ["c", "a"])
        )

    # Unless a walk is all self-loops, exactly one rotation enters its lowest-ranked vertex, b, from a higher one.
    canonical_triangles = join_triangles(
        oriented.where("NOT _upward"), oriented.where("_upward"), oriented
    )
    edge_names = ["ab", "bc", "ca"]
    rotations = [
        F.struct(
            *(
                F.col(edge_names[(index + offset) % 3]).alias(name)
                for index, name in enumerate(edge_names)
            )
        )
        for offset in range(3)
    ]
    self_loops = oriented.where("src = dst")
    return canonical_triangles.select(F.inline(F.array(*rotations))).union(
        join_triangles(self_loops, self_loops, self_loops).select(*edge_names)
    )


@scoped
def clustering_coefficients(graph: Graph) -> DataFrame:
    """Return the vertices with ``neighbour_count``, ``triangle_count`` and ``coefficient``, ignoring direction.

    The coefficient is the fraction of neighbour pairs that are linked, or 0 with fewer than two neighbours.
    """
    links = materialize(_with_degree_orientation(graph.links())).frame
    oriented = links.selectExpr(
        "IF(_upward, src, dst) AS low", "IF(_upward, dst, src) AS high"
    )
    wedges = (
        oriented.toDF("low", "src")
        .join(oriented.toDF("low", "dst"), "low")
        .where("src < dst")
    )
    triangles = wedges.join(links, ["src", "dst"], "left_semi")

    triangle_vertices = triangles.select(
        F.explode(F.array("low", "src", "dst")).alias("id"),
        F.lit(True).alias("is_corner"),
    )
    endpoints = links.select(F.explode(F.array("src", "dst")), F.lit(False))
    counts = (
        triangle_vertices.union(endpoints)
        .groupBy("id")
        .agg(
            F.count_if(~F.col("is_corner")).alias("neighbour_count"),
            F.count_if("is_corner").alias("triangle_count"),
        )
    )
    pair_count = F.col("neighbour_count") / 2 * (F.col("neighbour_count") - 1)
    return (
        graph.annotate(counts)
        .withColumn("coefficient", F.try_divide("triangle_count", pair_count))
        .fillna(0, ["neighbour_count", "triangle_count", "coefficient"])
    )


def _with_degree_orientation(edges: DataFrame) -> DataFrame:
    """Add ``_upward``, which is true when ``src`` <= ``dst`` ordered by degree and then id."""
    edges_with_degrees = materialized_edges = materialize(edges).frame
    vertex_degrees = degrees(materialized_edges).select("id", "degree")
    for endpoint in ("src", "dst"):
        edges_with_degrees = skew_safe_join(
            edges_with_degrees,
            vertex_degrees.toDF(endpoint, f"_{endpoint}_degree"),
            endpoint,
        )
    is_upward = F.expr(
        "_src_degree < _dst_degree OR (_src_degree = _dst_degree AND src <= dst)"
    )
    return edges_with_degrees.select(*edges.columns, is_upward.alias("_upward"))
