"""Measure the input and shuffle I/O of Spark jobs from their stage metrics."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class IOMetrics(NamedTuple):
    result: object
    rows: int
    bytes: int
    rows_read: int


def measure_io(spark: SparkSession, func: Callable[[], object]) -> IOMetrics:
    """Run ``func`` and return its result, shuffle write rows and bytes, and the number of rows read from files."""
    context = spark.sparkContext._jsc.sc()
    first_id = context.dagScheduler().numTotalJobs()
    result = func()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_id, context.dagScheduler().numTotalJobs()),
    )
    # Keep only stages that are still tracked: a long-running session evicts skipped stages immediately.
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        {i for j in jobs if j for i in j.stageIds},
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    shuffle_totals = sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )
    return IOMetrics(result, *shuffle_totals, sum(s.inputRecords() for s in stages))
