"""Run user-defined message-passing vertex programs until they halt. Based on Malewicz et al., "Pregel", 2010."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.graph import Graph, as_column
from edgeloom.runtime.adjacency import SHORT_STRIDE, Adjacency
from edgeloom.runtime.snapshots import NotConverged, scoped

Expression = Column | str


@dataclass(frozen=True)
class VertexProgram:
    """The computation each vertex runs per iteration. Expressions are Columns or SQL strings.

    - ``start`` defines the state columns and initializes them from the vertex columns.
    - ``to_dst`` is the message sent along each edge, and ``to_src`` the one sent in reverse. Both can reference
      the ``sender`` struct (``id`` and the state) and the ``edge`` struct. Null messages are not sent.
    - ``aggregates`` are computed over the ``message`` column, and are null for a vertex with no messages.
    - ``update`` sets a subset of the state columns simultaneously, from ``id``, the state and the aggregates.
    - A vertex whose ``id`` and state satisfy ``halts`` sends no messages, and is updated only when it receives one.

    Messages and updates can also reference the 1-based ``iteration``. For example, hop counts from vertex 7::

        VertexProgram(
            start={"hops": "IF(id = 7, 0, NULL)", "is_new": "id = 7"},
            to_dst="sender.hops + 1",
            aggregates={"offer": "min(message)"},
            update={"hops": "nvl(hops, offer)", "is_new": "hops IS NULL"},
            halts="NOT is_new",
        )
    """

    start: Mapping[str, Expression]
    aggregates: Mapping[str, Expression]
    update: Mapping[str, Expression]
    to_dst: Expression | None = None
    to_src: Expression | None = None
    halts: Expression | None = None

    def __post_init__(self):
        if self.to_dst is None and self.to_src is None:
            raise ValueError(
                "Give a message for at least one direction: to_src or to_dst"
            )
        if not self.aggregates:
            raise ValueError("Give at least one aggregate over the column 'message'")
        if not self.update.keys() <= self.start.keys():
            raise ValueError("Every column that is updated needs a start value")
        names = [
            name.lower() for name in ("id", "iteration", *self.start, *self.aggregates)
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                "State and aggregates need names of their own, other than 'id' and 'iteration'"
            )


@scoped
def run_program(
    graph: Graph,
    program: VertexProgram,
    iterations: int | None = None,
    until: Expression | None = None,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Run ``program`` and return the vertices with their final state, overwriting columns of the same name.

    The run ends when all vertices halt, when the aggregate condition ``until`` over their state is true (e.g.
    ``"max(change) < 0.01"``), or after a fixed number of ``iterations``. If ``iterations`` is not set, reaching
    ``max_iterations`` raises :class:`NotConverged` rather than returning an unconverged state.

    Every valid edge carries messages, including parallel edges and self-loops. Edges are partitioned once with
    all their columns, so select only the ones you need first. Each iteration shuffles partially aggregated
    messages but not the state. Query plans do not grow across checkpoints; ``until`` forces one per iteration.
    """
    if program.halts is None and until is None and iterations is None:
        raise ValueError(
            "Say when to stop: by the program's halts, by until, or by a number of iterations"
        )
    stop_condition = F.count_if("_is_awake") == 0
    if until is not None:
        stop_condition |= as_column(until)
    initial_state = graph.vertices.select(
        "id", *(as_column(value).alias(name) for name, value in program.start.items())
    )

    with Adjacency(_build_message_edges(graph, program)) as adjacency:
        # Each iteration reads the state twice, so the query plan doubles per iteration until the next checkpoint.
        adjacency.stride = SHORT_STRIDE if until is None else 1
        iteration_counter = count(1)
        final_state = adjacency.run(
            _with_active_flag(initial_state, program),
            lambda state: _run_superstep(
                state, program, adjacency, next(iteration_counter)
            ),
            stop_condition.alias("is_over"),
            until=lambda state: state.metrics["is_over"],
            iterations=max_iterations if iterations is None else iterations,
        )
    if iterations is None and not final_state.metrics["is_over"]:
        raise NotConverged(max_iterations)
    return graph.annotate(final_state.frame.drop("_is_awake"))


def _build_message_edges(graph: Graph, program: VertexProgram) -> DataFrame:
    """Return one row per ``edge`` and direction in which it carries messages."""
    forward = "(src, dst, true AS _is_along)"
    reverse = "(dst AS src, src AS dst, false AS _is_along)"
    directions = [
        direction
        for direction, message in ((forward, program.to_dst), (reverse, program.to_src))
        if message is not None
    ]
    return graph.valid_edges().selectExpr(
        "struct(*) AS edge", f"inline(array({', '.join(directions)}))"
    )


def _with_active_flag(state: DataFrame, program: VertexProgram) -> DataFrame:
    halt_condition = F.lit(False) if program.halts is None else as_column(program.halts)
    return state.withColumn("_is_awake", ~halt_condition.eqNullSafe(True))


def _run_superstep(
    state: DataFrame, program: VertexProgram, adjacency: Adjacency, iteration: int
) -> DataFrame:
    """Run one iteration, shuffling messages to the state's partitions. This is a no-op if no vertex is active."""
    senders = state.where("_is_awake").select(
        "id", F.struct("id", *program.start).alias("sender")
    )
    active_edges = adjacency.send(senders).withColumn("iteration", F.lit(iteration))
    to_dst, to_src = (
        F.lit(None) if expr is None else as_column(expr)
        for expr in (program.to_dst, program.to_src)
    )
    message = F.when(F.col("_is_along"), to_dst).otherwise(to_src).alias("message")
    messages = active_edges.select(F.col("dst").alias("id"), message).dropna(
        subset=["message"]
    )
    aggregates = (
        as_column(value).alias(name) for name, value in program.aggregates.items()
    )
    aggregated_messages = messages.groupBy("id").agg(
        F.struct(*aggregates).alias("_mail")
    )

    joined = (state.dropDuplicates(["id"]) if iteration == 1 else state).join(
        aggregated_messages.hint("merge"), "id", "left"
    )
    update_inputs = joined.select(
        "id",
        *program.start,
        "_mail.*",
        F.expr("_is_awake OR _mail IS NOT NULL AS _is_due"),
    )
    update_exprs = {
        name: F.when(F.col("_is_due"), as_column(value)).otherwise(F.col(name))
        for name, value in program.update.items()
    }
    next_state = update_inputs.withColumn("iteration", F.lit(iteration)).withColumns(
        update_exprs
    )
    return _with_active_flag(next_state.select("id", *program.start), program)
