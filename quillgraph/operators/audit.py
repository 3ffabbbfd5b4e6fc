"""Data quality profiling. Each profile scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.functions.text import (
    MISSING_MARKERS,
    digest,
    paper_key,
    parse_non_negative_int,
)


def missing_values(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Count the values that are null, blank or one of ``markers`` in each column of an all-string DataFrame."""
    cells = df.select(F.posexplode(F.array(*df.columns)).alias("place", "cell"))
    cell = F.col("cell")
    counts = cells.groupBy("place").agg(
        F.count("*").alias("row_count"),
        F.count_if(cell.isNull()).alias("null_count"),
        F.count_if(F.trim(cell) == "").alias("blank_count"),
        F.count_if(cell.isin(*markers)).alias("marker_count"),
    )
    columns_df = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "place", "column_name"
    )
    return (
        columns_df.join(counts, "place", "left")
        .select(
            "column_name", (F.col("place") + 1).alias("column_no"), *counts.columns[1:]
        )
        .fillna(0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its counts of null, distinct and integer values."""
    cells = df.select(
        F.posexplode(F.array(*[F.col(name).cast("string") for name in df.columns]))
    )
    is_string = F.get(F.lit([dtype == "string" for _, dtype in df.dtypes]), "pos")
    is_number = F.when(is_string, parse_non_negative_int("col").isNotNull()).otherwise(
        F.col("col").isNotNull()
    )
    counts = (
        cells.groupBy("pos", "col")
        .count()
        .groupBy("pos")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("col").isNull(), F.col("count"))).alias("null_count"),
            F.count("col").alias("distinct_values"),
            F.sum(F.when(is_number, F.col("count"))).alias("number_count"),
        )
    )
    columns_df = df.sparkSession.tvf.posexplode(
        F.create_map(*[F.lit(part) for pair in df.dtypes for part in pair])
    )
    return (
        columns_df.toDF("pos", "column_name", "data_type")
        .join(counts, "pos", "left")
        .drop("pos")
        .fillna(0)
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` per ``column_name`` and value (``label``), including nulls."""
    cells = df.unpivot([], list(columns), "column_name", "label")
    return cells.groupBy("column_name", "label").agg(F.count("*").alias("row_count"))


def summarize_duplicates(df: DataFrame, title_col: str, owner_col: str) -> DataFrame:
    """Return a one-row summary of duplicate rows, duplicate titles and papers with multiple owners.

    Aggregates in stages: by distinct row, by title, by paper and then globally.
    """
    distinct_df = df.groupBy(digest(*df.columns), title_col, owner_col).count()
    titles = distinct_df.groupBy(title_col).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.min(owner_col).alias("low"),
        F.max(owner_col).alias("high"),
    )
    papers = titles.groupBy(paper_key(title_col).alias("paper")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count("*").alias("distinct_titles"),
        (F.min("low") < F.max("high")).alias("is_shared"),
    )
    is_paper = F.col("paper") != ""
    return papers.agg(
        *[
            F.sum(metric).alias(metric)
            for metric in ("row_count", "distinct_rows", "distinct_titles")
        ],
        (F.sum("row_count") - F.sum("distinct_titles")).alias("surplus_rows"),
        F.count_if(is_paper).alias("papers"),
        F.count_if(is_paper & F.col("is_shared")).alias("shared_papers"),
    ).fillna(0)


def require_empty(invalid_df: DataFrame, message: str) -> None:
    """Raise ``ValueError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(3)
    if examples:
        raise ValueError(f"{message}, for example {[row.asDict() for row in examples]}")


def require_unique(df: DataFrame, column: str) -> None:
    """Raise ``ValueError`` if ``column`` contains duplicate values."""
    require_empty(
        df.groupBy(column).count().where("count > 1"), f"{column} is not unique"
    )
