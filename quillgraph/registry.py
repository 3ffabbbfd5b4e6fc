"""The jobs that can be started by name."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quillgraph.plans.workspace import releasing

JOB_PACKAGES = ("quillgraph.jobs", "quillgraph.streaming", "quillgraph.learning")

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function of ``(spark, data, ...)`` on the command line.

    When it returns or fails, the tables that it has stashed are removed, except those that its result reads.
    """

    @wraps(function)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        with releasing(spark) as keep:
            return keep(function(spark, *arguments, **options))

    _JOBS[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for name in JOB_PACKAGES:
        for module in pkgutil.iter_modules(
            importlib.import_module(name).__path__, f"{name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
