"""Fault injection helpers that simulate executor loss in a local Spark session."""

from __future__ import annotations

import random
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, to_tuples


@contextmanager
def losing_work(spark: SparkSession, mean_seconds: float = 1.0) -> Iterator[None]:
    """Repeatedly kill running tasks and drop all shuffle output and cached blocks while the context is active.

    Each job is disrupted at most once, because Spark aborts a stage that keeps failing.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    tracker = spark.sparkContext.statusTracker()
    rng = random.Random(0)

    def simulate_executor_loss() -> None:
        context.env().mapOutputTracker().removeOutputsOnExecutor("driver")
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            context.env().blockManager().master().removeRdd(rdd_id, False)
        for task_id in spark._jvm.java.util.ArrayList(
            context.taskScheduler().taskIdToTaskSetManager().keySet()
        ):
            context.killTaskAttempt(task_id, False, "lost on purpose")

    def inject_failures() -> int:
        failure_count, disrupted_jobs = 0, set()
        while not stop_event.wait(
            rng.uniform(0, 2 * mean_seconds) if failure_count else 0.1
        ):
            active_jobs = set(tracker.getActiveJobsIds())
            if active_jobs and not active_jobs & disrupted_jobs:
                simulate_executor_loss()
                failure_count = failure_count + 1
                disrupted_jobs = active_jobs | set(tracker.getActiveJobsIds())
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        failure_count_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count_future.result() > 0


def assert_fault_tolerant(
    spark: SparkSession, run_job: Callable[[], DataFrame], tolerance: float = 1e-9
) -> None:
    """Assert that ``run_job`` returns the same non-empty result with and without simulated executor loss."""
    expected = to_tuples(run_job())
    assert expected
    with losing_work(spark):
        actual = to_tuples(run_job())
    assert_same_rows(actual, expected, tolerance)
