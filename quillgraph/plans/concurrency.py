"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from quillgraph.plans.workspace import get_shared_root


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently to improve core utilization, and return their results in order.

    Waits for all actions to finish before raising the first failure, if any. Actions inherit the caller's
    job group and ``releasing`` scope. Iterative graph algorithms modify their session's config, so each
    needs its own session from ``create_isolated_session``.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same shared directory and an independent copy of the SQL config."""
    get_shared_root(spark)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
