"""Durable snapshots that truncate lineage for iterative operators.

Both Parquet and checkpoint snapshots are written to shared storage, so they survive executor loss.
Both collect metrics during the write, so checking for convergence needs no second job.
"""

import math
from collections.abc import Callable, Mapping
from contextvars import ContextVar
from dataclasses import dataclass
from functools import lru_cache, wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgeloom.runtime.storage import (
    resolve_hadoop_path,
    scratch_path,
    get_shared_folder,
)

# Below the minimum, task startup overhead dominates; above the maximum, tasks start to spill.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 4_000_000

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark falls back to a sort-based write once a task has this many files open. A `split_by` write opens two.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Snapshots created by the innermost running operator.
_snapshot_scope: ContextVar[list["Snapshot"] | None] = ContextVar(
    "snapshots", default=None
)


class NotConverged(RuntimeError):
    """Raised when an operator reaches its iteration limit before converging."""

    def __init__(self, iterations: int):
        super().__init__(
            f"The result is not final after {iterations} iterations; raise max_iterations"
        )


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    metrics: dict[str, Any]
    _own_path: str

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def discard(self) -> None:
        """Delete this snapshot's files; ``frame`` is unusable afterwards."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.frame.sparkSession, self._own_path
        )
        file_system.delete(hadoop_path, True)


def scoped(operator: Callable) -> Callable:
    """Decorate an operator to delete its intermediate snapshots when it returns or raises.

    Snapshots read by the returned DataFrame are kept. Any other type of result must not depend on a snapshot.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs):
        snapshots, referenced_paths = [], set()
        token = _snapshot_scope.set(snapshots)
        try:
            result = operator(*args, **kwargs)
            referenced_paths = (
                get_input_paths(result)
                if snapshots and isinstance(result, DataFrame)
                else referenced_paths
            )
            return result
        finally:
            _snapshot_scope.reset(token)
            for snapshot in snapshots:
                if snapshot._own_path in referenced_paths:
                    _register(snapshot)
                else:
                    snapshot.discard()

    return wrapper


def get_input_paths(frame: DataFrame) -> set[str]:
    """Return the file source and checkpoint paths read by the leaf nodes of the query plan."""
    paths = set()
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        node_name = leaf.nodeName()
        if node_name == "LogicalRDD" and leaf.rdd().getCheckpointFile().isDefined():
            paths.add(leaf.rdd().getCheckpointFile().get())
        elif (
            node_name == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            paths.update(
                leaf.relation().location().rootPaths().mkString("\n").splitlines()
            )
    return paths


def materialize(
    frame: DataFrame,
    *metrics: Column,
    free_shuffles: bool = False,
    split_by: str | None = None,
) -> Snapshot:
    """Write ``frame`` as Parquet to a new directory and read it back.

    Downstream plans see its actual size, so Spark broadcasts it only while it is small. Use this to
    truncate lineage in loops that self-join their state: a checkpoint inherits the size estimate,
    which such a loop squares on every iteration.

    With ``free_shuffles``, upstream shuffle files are deleted right after the write rather than at
    a later garbage collection, so a chain of large steps needs disk space for only one at a time.

    ``split_by`` names a non-null boolean column to partition the output by, so filters on it benefit
    from partition pruning. It becomes the last column of the result.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, "snapshot")
    if free_shuffles or split_by:
        # Partitioned and unpartitioned writes share one isolated session, since each session compiles its own code.
        frame = with_settings(
            frame,
            CONCURRENT_WRITER_SETTINGS
            | (SHUFFLE_CLEANUP_SETTINGS if free_shuffles else {}),
        )
    observed_df, observation = _observe(frame, metrics)
    observed_df.write.parquet(path, partitionBy=split_by)
    return _register(
        Snapshot(spark.read.schema(frame.schema).parquet(path), observation.get, path)
    )


def pin(frame: DataFrame, num_partitions: int, *metrics: Column) -> Snapshot:
    """Checkpoint ``frame``, preserving its hash partitioning so that later steps can avoid a shuffle.

    Upstream shuffle files are deleted right after the write, so disk usage does not grow across iterations.
    """
    spark = frame.sparkSession
    get_shared_folder(spark)
    observed_df, observation = _observe(
        with_settings(
            frame, _fixed_partition_settings(num_partitions) | SHUFFLE_CLEANUP_SETTINGS
        ),
        metrics,
    )
    checkpoint_df = bind_to_session(observed_df.checkpoint(), spark)
    return _register(
        Snapshot(
            checkpoint_df,
            observation.get,
            checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
    )


def with_fixed_partitions(frame: DataFrame, num_partitions: int) -> DataFrame:
    """Return ``frame`` configured to use exactly ``num_partitions`` shuffle partitions.

    Also disables adaptive query execution, which would hide the partitioning from a checkpoint or cache.
    """
    return with_settings(frame, _fixed_partition_settings(num_partitions))


def with_settings(frame: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``frame`` to a clone of its session with ``settings`` applied, leaving other queries unaffected."""
    spark = frame.sparkSession
    conf_hash = spark._jsparkSession.conf().getAll().hashCode()
    return bind_to_session(
        frame, _get_isolated_session(spark, conf_hash, tuple(settings.items()))
    )


def bind_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the logical plan to another session of the same application, so it runs with that session's settings."""
    dataset_class = getattr(session._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(session._jsparkSession, frame._jdf.logicalPlan()), session
    )


def estimate_partitions(spark: SparkSession, rows: float) -> int:
    """Estimate the partition count for ``rows`` rows: up to one per core, or more if needed to keep tasks small."""
    parallelism = min(
        math.ceil(rows / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(1, parallelism, math.ceil(rows / MAX_ROWS_PER_TASK))


def iterate(
    state: Snapshot,
    step: Callable[[Snapshot], Snapshot],
    until: Callable[[Snapshot], bool],
) -> Snapshot:
    """Apply ``step`` until the state satisfies ``until``, deleting each snapshot once the next one is written."""
    while not until(state):
        previous, state = state, step(state)
        previous.discard()
    return state


def _fixed_partition_settings(num_partitions: int) -> dict[str, str]:
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Let chained steps share one generated class instead of compiling one each.
        "spark.sql.codegen.useIdInClassName": "false",
    }


@lru_cache(maxsize=32)
def _get_isolated_session(
    spark: SparkSession, inherited: int, settings: tuple[tuple[str, str], ...]
) -> SparkSession:
    """Return a cloned session, cached to reuse its compiled code until the parent's config hash changes."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings:
        session.conf.set(name, value)
    return session


def _register(snapshot: Snapshot) -> Snapshot:
    if (snapshots := _snapshot_scope.get()) is not None:
        snapshots.append(snapshot)
    return snapshot


def _observe(
    frame: DataFrame, metrics: tuple[Column, ...]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return frame.observe(observation, F.expr("count(*) AS rows"), *metrics), observation
