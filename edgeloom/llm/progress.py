"""Checkpoint the stages of a long-running job so that a restart skips completed stages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.runtime.snapshots import scoped
from edgeloom.sources.batch_table import BatchTable


class StageCheckpointStore:
    """Stores stage checkpoints for one version of the input data in a dedicated ``folder`` under ``work_dir``.

    The version is a hash of the input files' paths, sizes and modification times, so changed inputs never
    reuse stale checkpoints. Use a new ``work_dir`` when code or parameters change. Each checkpoint is
    committed with a single rename once fully written, and nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, work_dir: str, input_paths: Sequence[str]):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(list(input_paths))
        )
        (version,) = files_df.selectExpr(
            "hex(nvl(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()
        self._spark = spark
        self.folder = f"{work_dir}/inputs-{version.lower()}"

    @scoped
    def result(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the checkpointed result of a stage, calling ``compute`` only if no previous run completed it."""
        table = BatchTable(self._spark, f"{self.folder}/{stage}")
        if not table.has_batch(0):
            table.replace(compute(), 0)
        return table.read()
