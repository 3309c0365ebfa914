"""Shared framework for streaming jobs that apply a file stream to a stored table exactly once."""

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgeloom.runtime.snapshots import bind_to_session, with_settings
from edgeloom.runtime.storage import is_file
from edgeloom.sources.batch_table import BatchTable

# Late data is never dropped, so state grows with the input. RocksDB keeps it off-heap,
# and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet folder or single file as a stream, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if is_file(spark, path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate to one task, whereas an aggregation combines them
    map-side. In a stream, ``current_timestamp`` is the batch timestamp, which is stable across replays.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


class LiveTable(ABC):
    """A table in ``folder`` maintained from a stream. Restarting on the same folder resumes from the checkpoint.

    Subclasses implement ``changes`` to extract updates from the stream and ``merge`` to apply them to the table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/table", self.merge)

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Return the streaming DataFrame of new changes in each micro-batch."""

    def to_rows(self, changes: DataFrame) -> DataFrame:
        """Convert a batch of changes to the table schema. Put joins here, where Spark can split skewed keys."""
        return changes

    @abstractmethod
    def merge(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` into the table's rows. Must be associative and commutative."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the streaming query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The query runs in a cloned session and uses the RocksDB state store unless the session configures
        another provider. A resumed query keeps its original provider.
        """
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        }
        writer = with_settings(self.changes(stream), settings).writeStream.outputMode(
            "update"
        )
        writer = writer.foreachBatch(self._apply).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return [(writer.trigger(**trigger) if trigger else writer).start()]

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the queries, and return the table."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        if self.table.last_batch is None:
            return self.merge(
                self.to_rows(
                    self.spark.createDataFrame([], self.changes(stream).schema)
                )
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.table.read()

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # This batch was written before a restart, but Spark only commits its state if the batch is consumed.
            changes.write.format("noop").mode("append").save()
        else:
            # Rebind because adaptive query execution is disabled in the streaming session.
            self.table.add(self.to_rows(bind_to_session(changes, self.spark)), batch_id)
