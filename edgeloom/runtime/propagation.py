"""The two message-passing loops behind most iterative operators: min-label relaxation and amount propagation."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.runtime.adjacency import Adjacency, receiver_id
from edgeloom.runtime.snapshots import NotConverged, Snapshot, materialize


class Relaxation:
    """Iteratively minimize vertex labels using Bellman-Ford-style edge relaxation.

    ``messages`` maps each label name to the value a vertex sends along an edge, as an expression
    over the sender's label and the edge's columns; null sends no message. A vertex keeps the minimum
    value and resends a label only after it decreases. With ``keys``, a vertex has separate labels
    for each combination of those columns.

    The state columns are ``keys``, ``id``, ``best_<label>`` and ``<label>``, which is null unless it is pending a send.
    """

    def __init__(
        self,
        adjacency: Adjacency,
        messages: Mapping[str, Column],
        keys: Sequence[str] = (),
    ):
        self._adjacency = adjacency
        self._labels = list(messages)
        self._keys = list(keys)
        self._is_active = F.expr(
            " OR ".join(f"{label} IS NOT NULL" for label in messages)
        )
        self._receiver = (*keys, receiver_id())
        self._is_kept_or_offered = reduce(
            or_, map(F.isnotnull, messages.values()), F.col("dst").isNull()
        )
        self._merged = []
        for label, message in messages.items():
            best = F.min(
                F.when(F.col("dst").isNull(), F.col(f"best_{label}")).otherwise(message)
            )
            has_improved = ~best.eqNullSafe(
                F.expr(f"min(IF(dst IS NULL, best_{label}, NULL))")
            )
            self._merged += [
                best.alias(f"best_{label}"),
                F.when(has_improved, best).alias(label),
            ]

    def start(self, seeds: DataFrame) -> DataFrame:
        """Build the initial state with all seed labels active. ``seeds`` must be unique per vertex and keys."""
        return seeds.selectExpr(
            *self._keys,
            "id",
            *self._labels,
            *(f"{name} AS best_{name}" for name in self._labels),
        )

    def step(self, state: DataFrame) -> DataFrame:
        """Run one relaxation step, sending the labels that decreased in the previous step."""
        rows = self._adjacency.send_and_keep(state, self._is_active).where(
            self._is_kept_or_offered
        )
        return rows.groupBy(*self._receiver).agg(*self._merged)

    def from_frontier(self, state: DataFrame, num_steps: int) -> DataFrame:
        """Run ``num_steps`` steps from a checkpoint, shuffling only messages and joining the other rows in place."""
        key_cols = [*self._keys, "id"]
        old_labels = state.selectExpr(
            *key_cols, *(f"best_{name} AS old_{name}" for name in self._labels)
        )
        is_lower = {
            name: f"nvl(best_{name} < old_{name}, best_{name} IS NOT NULL)"
            for name in self._labels
        }
        update_exprs = [
            f"IF({is_lower[name]}, {col}, NULL) {col}"
            for name in is_lower
            for col in (f"best_{name}", name)
        ]
        updates = state.where(self._is_active)
        for _ in range(num_steps):
            candidates = (
                self.step(updates)
                .hint("shuffle_hash")
                .join(old_labels, key_cols, "left")
            )
            updates = candidates.where(" OR ".join(is_lower.values())).selectExpr(
                *key_cols, *update_exprs
            )
        combined = state.drop(*self._labels).unionByName(
            updates, allowMissingColumns=True
        )
        return combined.groupBy(*key_cols).agg(
            *(F.min(name).alias(name) for name in updates.columns[len(key_cols) :])
        )

    def settle(
        self,
        seeds: DataFrame,
        *metrics: Column,
        until: Callable[[Snapshot], bool],
        iterations: int | None = None,
    ) -> Snapshot:
        """Return the state, with an ``active`` row count, once ``until`` holds or after ``iterations`` steps."""
        active_count = F.count_if(self._is_active).alias("active")
        limits = {"until": until, "iterations": iterations}
        state = self.start(seeds)
        return self._adjacency.run(
            state,
            self.step,
            active_count,
            *metrics,
            from_frontier=self.from_frontier,
            **limits,
        )

    def labels(self, state: Snapshot) -> DataFrame:
        """Return the current minimum labels, renaming ``best_<label>`` to ``<label>``."""
        return state.frame.selectExpr(
            *self._keys, "id", *(f"best_{name} AS {name}" for name in self._labels)
        )

    def advance(
        self, seeds: DataFrame, iterations: int | None
    ) -> tuple[DataFrame, bool]:
        """Return the labels after at most ``iterations`` hops, and whether they have converged."""
        state = self.settle(seeds, until=_has_converged, iterations=iterations)
        return self.labels(state), _has_converged(state)

    def run(self, seeds: DataFrame, max_iterations: int | None = None) -> DataFrame:
        """Return the converged labels of every vertex reachable from ``seeds``."""
        labels, converged = self.advance(seeds, max_iterations)
        if not converged:
            raise NotConverged(max_iterations)
        return labels


def propagate_amounts(
    adjacency: Adjacency,
    seeds: DataFrame,
    keys: Sequence[str] = (),
    edge_weight: Column | float = 1.0,
    threshold: float = 0.0,
    max_iterations: int | None = None,
) -> DataFrame:
    """Iteratively send each vertex's last received ``amount`` along its edges, scaled by ``edge_weight``.

    Seeds provide the initial amounts, and amounts at or below ``threshold`` are not propagated.
    The result has the total ``received`` per ``keys`` and ``id``, including seed vertices. Only active
    vertices are carried past a checkpoint, so the state shrinks as the amounts decay.
    """
    is_active = F.col("amount") > threshold
    incoming = F.sum(
        F.when(F.col("dst").isNull(), 0.0).otherwise(F.col("amount") * edge_weight)
    )
    agg_exprs = (
        (F.expr("sum(IF(dst IS NULL, received, 0))") + incoming).alias("received"),
        incoming.alias("amount"),
    )
    group_cols = (*keys, receiver_id())
    active_count = F.count_if(is_active).alias("active")

    def step(state: DataFrame) -> DataFrame:
        return (
            adjacency.send_and_keep(state, is_active)
            .groupBy(*group_cols)
            .agg(*agg_exprs)
        )

    frontier, snapshots = seeds, []
    remaining = math.inf if max_iterations is None else max_iterations
    while not snapshots or not _has_converged(snapshots[-1]):
        if remaining <= 0:
            raise NotConverged(max_iterations)
        initial_state = frontier.selectExpr(
            *keys, "id", "0D AS received", "double(amount) AS amount"
        )
        snapshots.append(
            adjacency.run(
                initial_state,
                step,
                active_count,
                iterations=min(adjacency.stride, remaining),
            )
        )
        frontier = snapshots[-1].frame.where(is_active)
        remaining = remaining - adjacency.stride

    partial_sums = reduce(DataFrame.union, (snapshot.frame for snapshot in snapshots))
    result = materialize(
        partial_sums.groupBy(*keys, "id").agg(F.sum("received").alias("received"))
    )
    for snapshot in snapshots:
        snapshot.discard()
    return result.frame


def count_walks(edges: DataFrame, seeds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count walks from the seeds, weighted by each seed's ``amount``, as ``received`` per ``keys`` and ``id``.

    Each combination of ``keys`` defines a separate graph, which must be acyclic.
    """
    with Adjacency(edges, keys) as adjacency:
        return propagate_amounts(adjacency, seeds, keys)


def _has_converged(state: Snapshot) -> bool:
    return not state.metrics["active"]
