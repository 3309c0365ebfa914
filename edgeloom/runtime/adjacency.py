"""Edges partitioned and cached once for reuse across message-passing iterations."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.snapshots import (
    MAX_ROWS_PER_TASK,
    Snapshot,
    materialize,
    estimate_partitions,
    pin,
    with_fixed_partitions,
)

# A vertex is a hub (a hot key) if its edge count exceeds both this minimum and 1/SHARDS_PER_TASK of a task's rows.
MIN_HUB_EDGES = 10_000
SHARDS_PER_TASK = 4

# Up to this many edges per task, processing takes less time than launching a job.
LIGHT_TASK_ROWS = 250_000

# Checkpoint intervals, in steps. A job costs more than a redundant step when tasks are small, and less otherwise.
LONG_STRIDE = 6
SHORT_STRIDE = 3

# Skip shuffling the inactive rows of a large state once it has more than this many rows per active row.
ROWS_PER_ACTIVE_ROW = 20


def receiver_id() -> Column:
    """Return the receiving vertex's ``id``: ``dst`` for a message, ``src`` for a retained state row."""
    return F.expr("coalesce(dst, src) AS id")


class Adjacency:
    """Cached edges, hash-partitioned and sorted by ``src``. Use as a context manager.

    A step shuffles vertex state and pre-aggregated messages, never the edges. To mitigate skew, a hub's
    edges are salted into shards and its state is replicated to each shard.

    ``keys`` are additional join keys between state and edges. ``load`` is the expected number of
    state rows per vertex and scales the partition count. ``senders`` holds each distinct ``id``
    with an outgoing edge, read directly from the cache.
    """

    def __init__(
        self, edges: DataFrame | Snapshot, keys: Sequence[str] = (), load: float = 1
    ):
        self._cleanup = ExitStack()
        snapshot = edges if isinstance(edges, Snapshot) else self._store(edges)
        self.edges = snapshot.frame
        self.partitions = estimate_partitions(
            self.edges.sparkSession, snapshot.rows * load
        )
        self.is_light = snapshot.rows * load <= self.partitions * LIGHT_TASK_ROWS
        self.stride = LONG_STRIDE if self.is_light else SHORT_STRIDE

        self._sender = [*keys, "src"]
        senders, self._hubs = self._find_senders(snapshot)
        # Add a sentinel edge with a null dst for each sender, so that its own state is retained through the join.
        rows = self.edges.unionByName(senders, allowMissingColumns=True)
        partition_cols = self._sender
        if self._hubs is not None:
            shard = F.when(
                F.col("dst").isNotNull(), F.pmod(F.xxhash64(*rows.columns), "_shards")
            )
            rows = self._with_shard(rows, F.coalesce(shard, F.lit(0)))
            partition_cols = [*self._sender, "_shard"]
        partitioned = rows.repartition(
            self.partitions, *partition_cols
        ).sortWithinPartitions(*partition_cols)
        self._cleanup.callback(
            with_fixed_partitions(partitioned, self.partitions).persist().unpersist
        )
        self.senders = partitioned.where("dst IS NULL").selectExpr(*keys, "src AS id")
        self._layout = partitioned.withColumnsRenamed(
            {name: f"_at_{name}" for name in partition_cols}
        ).hint("merge")
        self._is_own_edge = F.expr(
            " AND ".join(f"{name} = _at_{name}" for name in partition_cols)
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cleanup.close()

    def send(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to its vertex's outgoing edges, renaming ``id`` to ``src``."""
        return self._senders(state).join(
            self._layout, self._is_own_edge & F.expr("dst IS NOT NULL")
        )

    def send_and_keep(
        self, state: DataFrame, is_active: Column | bool = True
    ) -> DataFrame:
        """Apply :meth:`send` to rows matching ``is_active``, and also emit every state row once with a null ``dst``.

        A step built on this reads its state only once, so chaining steps does not double the query plan each time.
        """
        joined = self._senders(state).join(
            self._layout, self._is_own_edge & is_active, "left"
        )
        return (
            joined
            if self._hubs is None
            else joined.where("dst IS NOT NULL OR _shard = 0")
        )

    def run(
        self,
        state: DataFrame,
        step: Callable[[DataFrame], DataFrame],
        *metrics: Column,
        until: Callable[[Snapshot], bool] = lambda snapshot: False,
        iterations: int | None = None,
        from_frontier: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> Snapshot:
        """Apply ``step`` until a checkpoint satisfies ``until`` or ``iterations`` steps have run.

        The state is checkpointed only every few steps, so it must be safe to run extra steps after ``until`` holds.

        ``from_frontier`` runs several steps from a checkpoint, shuffling only the affected rows. It is used
        instead of ``step`` while the state is large and the ``active`` metric is a small fraction of its rows.
        """
        remaining = math.inf if iterations is None else iterations
        if remaining < 0:
            raise ValueError("The number of iterations must not be negative")
        previous, num_partitions = None, self.partitions
        while True:
            num_steps = min(self.stride, remaining)
            if from_frontier and previous and _is_mostly_inactive(previous):
                state = from_frontier(state, num_steps)
            else:
                for _ in range(num_steps):
                    state = step(state)
            remaining -= num_steps
            snapshot = pin(state, num_partitions, *metrics)
            if previous:
                previous.discard()
            if until(snapshot) or not remaining:
                return snapshot
            previous, state = snapshot, snapshot.frame
            # Increase the state's partition count when it outgrows the one sized for the edges.
            if snapshot.rows > num_partitions * 2 * MAX_ROWS_PER_TASK:
                num_partitions = estimate_partitions(state.sparkSession, snapshot.rows)

    def _find_senders(self, snapshot: Snapshot) -> tuple[DataFrame, DataFrame | None]:
        """Return the distinct source vertices, and the hubs with their shard counts (None if there are no hubs).

        Each hub has more edges than fit in one shard, so there are fewer than
        SHARDS_PER_TASK hubs per partition, which makes them safe to broadcast.
        """
        shard_size = max(
            MIN_HUB_EDGES,
            math.ceil(snapshot.rows / (self.partitions * SHARDS_PER_TASK)),
        )
        senders = snapshot.frame.groupBy(*self._sender).agg(
            F.ceil(F.count("*") / shard_size).alias("_shards")
        )
        if self.partitions == 1 or snapshot.rows <= LIGHT_TASK_ROWS:
            return senders.drop("_shards"), None
        shard_counts = self._store(senders, F.expr("count_if(_shards > 1) AS hubs"))
        hubs = (
            F.broadcast(shard_counts.frame.where("_shards > 1"))
            if shard_counts.metrics["hubs"]
            else None
        )
        return shard_counts.frame.drop("_shards"), hubs

    def _senders(self, state: DataFrame) -> DataFrame:
        senders = state.withColumnRenamed("id", "src")
        if self._hubs is None:
            return senders
        return self._with_shard(
            senders, F.expr("explode(sequence(0, nvl(_shards, 1) - 1))")
        )

    def _with_shard(self, rows: DataFrame, shard: Column) -> DataFrame:
        return rows.join(self._hubs, self._sender, "left").select(
            *rows.columns, shard.alias("_shard")
        )

    def _store(self, df: DataFrame, *metrics: Column) -> Snapshot:
        snapshot = materialize(df, *metrics)
        self._cleanup.callback(snapshot.discard)
        return snapshot


def _is_mostly_inactive(state: Snapshot) -> bool:
    return state.rows > max(
        LIGHT_TASK_ROWS, state.metrics["active"] * ROWS_PER_ACTIVE_ROW
    )
