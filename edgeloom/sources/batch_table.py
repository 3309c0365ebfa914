"""A Parquet table that is updated incrementally by numbered batches, each applied exactly once."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from edgeloom.runtime.storage import list_child_names, resolve_hadoop_path, scratch_path

PARTS_PER_MERGE = 16
PART_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


class _Part(NamedTuple):
    """A Parquet dataset holding the changes for an inclusive range of batch IDs."""

    first: int
    last: int

    def covers(self, other: "_Part") -> bool:
        return self != other and self.first <= other.first and other.last <= self.last


class BatchTable:
    """A single-writer, merge-on-read table stored as one Parquet dataset per batch.

    A batch writes only its own changes, so its cost does not grow with the table. ``merge`` combines
    rows from any number of batches into the table's rows and must preserve the columns. Compaction
    is tiered: the merged result is stored for every 16 batches, for every 16 of those, and so on.

    Each dataset is staged and then committed with a single rename, so readers never see a partial batch.
    This requires a file system with atomic directory renames, such as HDFS. Nothing is overwritten or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._spark = spark
        self._path = path
        self._merge = merge

    @property
    def last_batch(self) -> int | None:
        """The latest batch ID, or None if the table has not been written yet."""
        return max((part.last for part in self._parts()), default=None)

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` has been applied. Assumes batches arrive in ascending order."""
        last_batch = self.last_batch
        return last_batch is not None and batch <= last_batch

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current table, or its state as of batch ``through``."""
        parts = self._live_parts(through)
        if not parts:
            raise FileNotFoundError(f"No batch has been written to {self._path}")
        return self._read(parts)

    def add(self, changes_df: DataFrame, batch: int) -> None:
        """Apply the next batch of changes. Does nothing if the batch has already been applied.

        Raises ``ValueError`` if a batch was skipped, since it would later be indistinguishable from an applied one.
        """
        if self.has_batch(batch):
            return
        if batch > 0 and not self.has_batch(batch - 1):
            raise ValueError(
                f"Batch {batch} is out of order; the last one in {self._path} is {self.last_batch}"
            )
        self._publish(self._merge(changes_df), _Part(batch, batch))
        compaction_span = 1
        while (batch + 1) % (compaction_span * PARTS_PER_MERGE) == 0:
            compaction_span *= PARTS_PER_MERGE
        if (
            compaction_span > 1
            and len(
                recent_parts := [
                    part
                    for part in self._live_parts()
                    if part.first > batch - compaction_span
                ]
            )
            > 1
        ):
            self._publish(self._read(recent_parts), _Part(recent_parts[0].first, batch))

    def replace(self, rows: DataFrame, batch: int) -> None:
        """Replace the table's contents with ``rows`` as of ``batch``, unless that batch has already been applied."""
        if not self.has_batch(batch):
            self._publish(rows, _Part(0, batch))

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded datasets, which a retention job can delete once no reader uses them."""
        parts = self._parts()
        live_parts = self._live_parts()
        return [self._path_of(part) for part in parts if part not in live_parts]

    def _parts(self) -> list[_Part]:
        matches = map(
            PART_NAME_PATTERN.fullmatch, list_child_names(self._spark, self._path)
        )
        return [_Part(int(match[1]), int(match[2])) for match in matches if match]

    def _live_parts(self, through: int | None = None) -> list[_Part]:
        live_parts = []
        for part in sorted(self._parts(), key=lambda part: (part.first, -part.last)):
            if (through is None or part.last <= through) and not (
                live_parts and live_parts[-1].covers(part)
            ):
                live_parts.append(part)
        return live_parts

    def _read(self, parts: list[_Part]) -> DataFrame:
        df = self._spark.read.parquet(*map(self._path_of, parts))
        return self._merge(df) if len(parts) > 1 else df

    def _path_of(self, part: _Part) -> str:
        return f"{self._path}/batches-{part.first:09d}-{part.last:09d}"

    def _publish(self, rows: DataFrame, part: _Part) -> None:
        if part.last < 0:
            raise ValueError("Batches are numbered from 0")
        staging_path = scratch_path(self._spark, "_staged", self._path)
        rows.write.parquet(staging_path)
        file_system, source = resolve_hadoop_path(self._spark, staging_path)
        _, target = resolve_hadoop_path(self._spark, self._path_of(part))
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(
                f"Could not publish {self._path_of(part)}; is another job writing this table?"
            )
