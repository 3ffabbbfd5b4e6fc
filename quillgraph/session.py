"""SparkSession builder with defaults tuned for these jobs.

Every job also runs on an externally created session; these settings do not affect results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Splitting and cleaning text is expensive per byte, so even small shuffles benefit from many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The jobs run many short, similar stages, so reuse generated code and keep initial allocations small.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.buffer.pageSize": "2m",
    # Delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quillgraph").config(
        map={**SPARK_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
