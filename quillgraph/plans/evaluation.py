"""Helpers for controlling how often expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Predicate pushdown inlines projected expressions into the filter. Spark cannot do that with
    generator output, so this uses a generator that yields exactly one row.
    """
    return F.explode(F.array(value))


def with_codegen_barrier(condition: Column) -> Column:
    """Wrap ``condition`` in a higher-order function to force a whole-stage codegen boundary.

    Identical steps with no shuffle between them then reuse one compiled class instead of fusing into a large one.
    """
    return F.exists(F.array(condition), lambda x: x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]
