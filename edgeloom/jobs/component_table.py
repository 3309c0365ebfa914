"""A persisted connected-components table, updated incrementally from batches of new edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.graph import Graph
from edgeloom.operators.components import connected_components, compute_label_updates
from edgeloom.runtime.snapshots import scoped
from edgeloom.sources.batch_table import BatchTable


class ComponentTable:
    """Stores ``id`` and ``component`` for a fixed vertex set. Writes are idempotent, even after an interruption."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _get_latest_labels)

    @scoped
    def build(self, graph: Graph) -> None:
        """Compute component labels for the full graph and write them as batch 0."""
        if not self._table.has_batch(0):
            self._table.replace(
                connected_components(graph).select("id", "component"), 0
            )

    @scoped
    def update(self, new_edges: DataFrame, batch: int) -> None:
        """Apply the next batch of edges, writing only changed labels and without rereading earlier edges.

        Batch numbers start at 1 and must be consecutive; a batch that leaves a gap is rejected.
        """
        if not self._table.has_batch(batch):
            self._table.add(compute_label_updates(self.labels(), new_edges), batch)

    def labels(self, through: int | None = None) -> DataFrame:
        """Return the current labels, or the labels as of batch ``through``."""
        return self._table.read(through)


def _get_latest_labels(rows: DataFrame) -> DataFrame:
    """Return the latest label per vertex. New edges can only decrease a label, so the minimum is the latest."""
    return rows.groupBy("id").agg(F.min("component").alias("component"))
