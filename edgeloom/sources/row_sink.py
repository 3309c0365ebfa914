"""Row-level sinks that run user-defined Python code on the workers."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.runtime.storage import WorkerFolder, make_new_folder

RowAction = Callable[[dict], object]
# Takes a partition ID and returns a context manager that yields the row action for that partition.
Sink = Callable[[int], AbstractContextManager[RowAction]]


@dataclass(frozen=True)
class SinkResult:
    """The number of rows written to a sink and the total computed in the same pass."""

    rows: int
    total: Decimal


def write_to_sink(
    df: DataFrame, sink: Sink, total_of: str | None = None, start: int = 0
) -> SinkResult:
    """Write each row to the sink as a dict, and sum the integer column ``total_of`` in the same pass.

    A retried task delivers its partition again, so a sink should be idempotent and overwrite its output
    for that partition, as :class:`JsonLinesSink` does. The total is a regular aggregation over the
    written rows; unlike an accumulator, it counts each row exactly once regardless of retries.
    """
    passthrough_columns = [total_of or df.columns[0]]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with sink(TaskContext.get().partitionId()) as action:
            for batch in batches:
                for row in batch.to_pylist():
                    action(row)
                yield batch.select(passthrough_columns)

    written_df = df.mapInArrow(write_partition, df.select(*passthrough_columns).schema)
    amount = F.col(total_of) if total_of else F.lit(0)
    row_count, total = written_df.agg(
        F.count("*"), F.sum(amount.cast("decimal(38,0)"))
    ).first()
    return SinkResult(row_count, Decimal(start + int(total or 0)))


def for_each_row(action: RowAction) -> Sink:
    """Create a sink from a row action that needs no per-partition setup."""
    return lambda partition_id: nullcontext(action)


class JsonLinesSink:
    """A sink that writes rows as JSON Lines to a new directory on shared storage, one file per partition.

    Each file is written under a temporary name and renamed when complete, replacing any earlier attempt's output.
    Fails fast on storage that the workers cannot open, unless a PyArrow ``file_system`` is provided.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_system: FileSystem | None = None
    ):
        self._folder = folder
        self._on_workers = WorkerFolder(spark, folder, file_system)
        make_new_folder(spark, folder)

    @contextmanager
    def __call__(self, partition_id: int) -> Iterator[RowAction]:
        file_system, folder = self._on_workers.open()
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
            yield lambda row: stream.write(f"{json.dumps(row, default=str)}\n".encode())
        file_system.move(temp_path, f"{folder}/part-{partition_id:06d}.json")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the sink's output back as a DataFrame."""
        return spark.read.schema(schema).json(self._folder, mode="FAILFAST")
