"""Name normalization using a manually maintained alias table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.functions.names import (
    normalize_apostrophes,
    fix_mc_capitalization,
    split_names,
    title_case,
)
from quillgraph.functions.text import digest
from quillgraph.operators.joins import lookup
from quillgraph.plans.evaluation import evaluate_once


def trim_aliases(aliases: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from ``alias_name`` and ``author_name``."""
    return aliases.withColumns(
        {name: F.trim(name) for name in ("alias_name", "author_name")}
    )


def get_latest_alias_mapping(aliases: DataFrame) -> DataFrame:
    """Map each trimmed ``alias_name`` to the ``author_name`` of its latest entry."""
    latest_author = F.max_by("author_name", "alias_no").alias("author_name")
    return trim_aliases(aliases).groupBy("alias_name").agg(latest_author)


class NameNormalizer:
    """Normalizes raw names to the canonical names used in the networks.

    A name is trimmed and converted to curly apostrophes and title case. If it matches an alias, it is
    replaced, non-recursively, by the author of that alias's latest entry. Finally, ``Mctarv`` becomes ``McTarv``.
    The alias table is joined rather than serialized with each task, so it can be any size.
    """

    def __init__(self, aliases: DataFrame):
        self._authors = get_latest_alias_mapping(aliases).toDF("_spelling", "_author")

    def resolve(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``clean_name``, which may be empty, and ``via_alias`` for the raw name in ``column``."""
        normalized_df = df.withColumn(
            "_spelling",
            evaluate_once(title_case(normalize_apostrophes(F.trim(column)))),
        )
        return lookup(normalized_df, self._authors, "_spelling").select(
            *df.columns,
            evaluate_once(
                fix_mc_capitalization(F.coalesce("_author", "_spelling"))
            ).alias("clean_name"),
            F.col("_author").isNotNull().alias("via_alias"),
        )

    def clean(self, df: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with the normalized name, and drop rows where it is null or empty."""
        resolved_df = self.resolve(df, column).where("clean_name != ''")
        return resolved_df.withColumn(column, F.col("clean_name")).select(df.columns)

    def mentions(
        self, df: DataFrame, author_list_col: str, also: str | None = None
    ) -> DataFrame:
        """Explode an author list into one row per normalized ``name``, with its position (``place``) and ``list_key``.

        ``also`` is an optional column holding an extra name to append to the list.
        """
        names = split_names(author_list_col)
        if also:
            names = F.array_append(F.coalesce(names, F.array()), F.col(also))
        keyed_df = df.withColumn("list_key", digest(author_list_col))
        exploded_df = keyed_df.select("*", F.posexplode(names).alias("place", "name"))
        return self.clean(exploded_df.drop(author_list_col), "name")
