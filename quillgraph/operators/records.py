"""Parsing of CSV export files into records, using each file's own header."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.functions.delimited import split_fields, split_records
from quillgraph.plans.evaluation import evaluate_once


def parse_csv_records(
    files: DataFrame,
    header_names: Sequence[str] = (),
    normalize_header: Callable[[Column], Column] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Parse the ``content`` column of ``files`` into one row per record, preserving the other columns.

    ``record`` is the raw text, ``record_no`` its position in the content and ``fields`` the output of
    ``split_fields``. ``fits_header`` is true if the field count matches the header. ``named`` holds the value
    under the first occurrence of each of ``header_names``, or null if the file lacks that column.
    """
    metadata_cols = files.drop("content").columns
    header_positions = F.transform(
        F.lit(list(header_names)).cast("array<string>"),
        lambda name: F.array_position("header", name),
    )
    records = (
        files.select(*metadata_cols, split_records("content").alias("records"))
        .withColumn("header", split_fields(F.get("records", 0)))
        .withColumn(
            "header",
            normalize_header(F.col("header")) if normalize_header else F.col("header"),
        )
        .select(
            *metadata_cols,
            "records",
            F.size("header").alias("width"),
            header_positions.alias("places"),
        )
        .select(
            "*",
            F.posexplode(F.slice("records", 2, F.size("records"))).alias(
                "record_no", "record"
            ),
        )
        .drop("records")
        .withColumn("fields", evaluate_once(split_fields("record", keep_empty)))
    )
    return records.select(
        *metadata_cols,
        "record_no",
        "record",
        "fields",
        (F.size("fields") == F.col("width")).alias("fits_header"),
        F.transform(
            "places", lambda position: F.get("fields", position.cast("int") - 1)
        ).alias("named"),
    )


def as_column_names(header: Column) -> Column:
    """Lowercase the header names and replace spaces with underscores."""
    return F.transform(header, lambda name: F.translate(F.lower(name), " ", "_"))


def unpack_array(array_col: str, names: Sequence[str]) -> list[Column]:
    """Return the leading elements of an array column as separate columns with the given ``names``."""
    return [
        F.expr(f"get(`{array_col}`, {index}) AS `{name}`")
        for index, name in enumerate(names)
    ]
