"""Builds a SparkSession with the recommended settings for this library. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative operators reuse generated code, but Spark caches only 100 classes by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows plan building in loops.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, every cloned session recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every job sends its plan description to the listeners, and the full format is slow for chained steps.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in a task starts by zeroing a memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("edgeloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
