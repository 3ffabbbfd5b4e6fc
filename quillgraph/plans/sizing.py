"""Partition sizing for workloads whose cost Spark cannot estimate from input size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

MIN_ROWS_PER_TASK = 20_000
TARGET_ROWS_PER_TASK = 1_000_000
MAX_ROWS_PER_TASK = 4_000_000
SMALL_BROADCAST_BYTES = 2**19
HASH_JOIN_BYTES = 2**23
LOOP_SETTINGS = {
    # Identical class names let iterations reuse one compiled, JIT-warmed class per stage.
    "spark.sql.codegen.useIdInClassName": "false",
    # On large plans, inferring null constraints and building the explain output take longer than execution.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)))


def compute_num_partitions(
    spark: SparkSession, work: float, work_per_task: float
) -> int:
    """Return a partition count that fully utilizes the cluster with at most ``work_per_task`` per task."""
    return max(get_cluster_parallelism(spark), math.ceil(work / work_per_task))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan or micro-batch across all cores if it has too few partitions.

    Input that already has many splits, such as a single large file, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores / 2 else df
    )


@contextmanager
def sized_to(spark: SparkSession, rows: int) -> Iterator[int]:
    """Temporarily tune the session for many stages of about ``rows`` rows, yielding the shuffle partition count.

    Uses the fewest task waves that keep tasks near their target size. Many small tasks would each write a
    shuffle block per reducer, gain little from map-side aggregation, and add driver overhead.
    """
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = max(1, math.ceil(rows / (num_cores * TARGET_ROWS_PER_TASK)))
    num_partitions = min(
        num_waves * num_cores,
        compute_num_partitions(spark, rows, MAX_ROWS_PER_TASK),
        rows // MIN_ROWS_PER_TASK + 2,
    )
    settings = {**LOOP_SETTINGS, SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
    if rows <= MAX_ROWS_PER_TASK:
        # At this size no skewed key can overload a task, so AQE replanning after each stage is pure overhead.
        settings[AQE_ENABLED_KEY] = "false"
    with applied(spark, settings):
        yield num_partitions


@contextmanager
def small_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict automatic broadcasts to very small tables, for blocks that run dozens of joins.

    Each join broadcasts its own copy through the driver, several times larger than the file-based size estimate.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    with applied(
        spark, {BROADCAST_THRESHOLD_KEY: str(min(threshold, SMALL_BROADCAST_BYTES))}
    ):
        yield


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily let AQE use a shuffled hash join when all partitions on one side are small.

    Spark only does this if the advisory partition size does not exceed the hash join threshold.
    """
    with applied(
        spark,
        dict.fromkeys(
            (HASH_JOIN_THRESHOLD_KEY, ADVISORY_PARTITION_SIZE_KEY), str(HASH_JOIN_BYTES)
        ),
    ):
        yield


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
