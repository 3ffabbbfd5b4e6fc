"""Disambiguate rows with duplicate keys, such as null ids or documents sampled more than once in a mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import SortOrder, number_rows, with_unique_ids
from quillgraph.plans.workspace import release, stash


def number_occurrences(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Add ``occurrence``, a zero-based row number within each ``key``, sorted by ``order``.

    Null is treated as a regular key. Only rows with duplicate keys are materialized and sorted. The sort
    is distributed, so even a hot key covering a third of the table never ends up in a single task. Rows
    that tie on ``order`` must be interchangeable, and the input must not have a column named ``id``.
    """
    first_occurrence = F.lit(0).cast("bigint")
    duplicate_keys = stash(df.groupBy(key).count().where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df.withColumn("occurrence", first_occurrence)
    duplicate_rows = with_unique_ids(lookup(df, duplicate_keys, key, "left_semi"))
    numbered = number_rows(duplicate_rows, [*order, "id"], "occurrence", by=[key]).drop(
        "id"
    )
    release(duplicate_rows)
    return (
        lookup(df, duplicate_keys, key, "left_anti")
        .withColumn("occurrence", first_occurrence)
        .unionByName(numbered)
    )


def content_hash(struct_column: str) -> Column:
    """Hash a struct column with fields of any type, including maps."""
    return F.xxhash64(F.col(struct_column).cast("string"))
