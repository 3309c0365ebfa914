"""Vertex embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, symmetrize_edges
from edgeloom.runtime.adjacency import Adjacency, receiver_id
from edgeloom.runtime.snapshots import scoped


@scoped
def embed_vertices(
    graph: Graph, dimensions: int = 32, iterations: int = 10, seed: int = 0
) -> DataFrame:
    """Return the vertices with an ``embedding`` column of unit vectors that are similar for nearby vertices.

    Each vector is initialized from a hash of the vertex id, then iteratively averaged with its
    neighbours' vectors. The result is a random projection of the short random-walk distribution, as in
    Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random Projection" (2019).
    A hub's vector averages out to nearly zero, so sharing a hub does not make vertices similar.
    """
    if dimensions < 1:
        raise ValueError("dimensions must be at least 1")
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    init_exprs = [
        (F.xxhash64(F.lit(f"{seed}:{dim_col}"), "id") / 2.0**63).alias(dim_col)
        for dim_col in dim_cols
    ]
    mean_exprs = [
        F.expr(f"sum({dim_col}) / count(*) AS {dim_col}") for dim_col in dim_cols
    ]

    with Adjacency(
        symmetrize_edges(graph.links()), load=max(1, dimensions / 4)
    ) as adjacency:
        if not adjacency.is_light:
            # Each iteration shuffles a full vector per edge, and the shuffle files stay on disk until the next checkpoint.
            adjacency.stride = 1

        def average_neighbours(vectors_df: DataFrame) -> DataFrame:
            return (
                adjacency.send_and_keep(vectors_df)
                .groupBy(receiver_id())
                .agg(*mean_exprs)
            )

        vectors_df = adjacency.run(
            graph.vertices.select("id", *init_exprs),
            average_neighbours,
            iterations=iterations,
        ).frame

    with_norm_df = vectors_df.withColumn(
        "length", F.sqrt(sum(F.col(dim_col) ** 2 for dim_col in dim_cols))
    )
    unit_vector = F.array(
        *((F.col(dim_col) / F.col("length")).cast("float") for dim_col in dim_cols)
    )
    return graph.annotate(with_norm_df.select("id", unit_vector.alias("embedding")))
