"""Readers and dialect options for CSV files with a header, preserving arbitrary text on a round trip.

Records end with LF or CRLF. Large files are read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from quillgraph.functions.delimited import first_record, split_fields, split_records
from quillgraph.functions.text import MISSING_MARKERS
from quillgraph.operators.ranking import number_rows
from quillgraph.operators.records import (
    as_column_names,
    parse_csv_records,
    unpack_array,
)
from quillgraph.plans.evaluation import evaluate_once
from quillgraph.sources.folders import read_files

# Quotes inside a field are escaped by doubling; backslashes are literal and whitespace is preserved.
DIALECT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Empty fields are read as null. A null marker that never occurs in the data preserves quoted empty strings.
READ_OPTIONS = {**DIALECT_OPTIONS, "nullValue": "\0"}
UNPARSED_COLUMN = "unparsed"
RECORD_ORDER = ("path", "part", "record_no")


def read_by_position(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    required_columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV, applying the schema by position and storing the fields of malformed records in ``unparsed``.

    Integers may be written like ``3.0``. A non-missing field that is not a finite number of its type becomes
    null and marks the record as malformed, as does a missing value in ``required_columns``. A record with the
    wrong field count may be misaligned, so all its values are set to null and ``unparsed`` holds its
    raw text.
    """
    schema = StructType.fromDDL(schema_ddl)
    if any(isinstance(field.dataType, StringType) for field in schema):
        corrupt_record = F.when(F.size("fields") != len(schema), F.col("record")).alias(
            UNPARSED_COLUMN
        )
        raw_df = parse_csv_records(read_files(spark, path), keep_empty=True).select(
            *unpack_array("fields", schema.names), corrupt_record
        )
    else:
        # Only strings can contain line breaks, so Spark's CSV reader can split a numeric file at any line.
        # It only validates the field count when column pruning is disabled.
        reader = spark.read.options(
            **READ_OPTIONS,
            columnNameOfCorruptRecord=UNPARSED_COLUMN,
            columnPruning=False,
        )
        raw_df = reader.schema(
            ", ".join(f"{name} string" for name in [*schema.names, UNPARSED_COLUMN])
        ).csv(path)
    return _cast_fields(raw_df, schema, required_columns)


def read_by_header(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    row_number_column: str | None = None,
) -> DataFrame:
    """Read CSV, matching columns to each file's header case-insensitively and treating spaces as underscores.

    If a header lacks any column, that file is mapped by position instead, skipping an unnamed index column and
    padding with nulls. ``row_number_column`` must come first in the schema; its nulls are filled with the
    zero-based row number across all files in path order. See ``read_by_position`` for ``unparsed``.
    """
    schema = StructType.fromDDL(schema_ddl)
    header_mapping = _HeaderMapping(schema.names, row_number_column)
    files_df = read_files(spark, path)
    header_mapping.require_fit(files_df)
    raw_df = parse_csv_records(
        files_df, schema.names, header_mapping.columns_of, keep_empty=True
    ).select(
        *RECORD_ORDER,
        *unpack_array("named", schema.names),
        F.when(~F.col("fits_header"), F.col("record")).alias(UNPARSED_COLUMN),
    )
    typed_df = _cast_fields(
        raw_df.withColumn("_fits", F.col(UNPARSED_COLUMN).isNull()), schema
    )
    if row_number_column:
        row_number = F.when(F.col("_fits"), F.coalesce(row_number_column, "_place"))
        typed_df = number_rows(typed_df, RECORD_ORDER, "_place").withColumn(
            row_number_column, row_number
        )
    return typed_df.select(*schema.names, UNPARSED_COLUMN)


class _HeaderMapping:
    """Maps a header array to ``column_names``. Each task evaluates the mapping for its own files."""

    def __init__(self, column_names: list[str], row_number_column: str | None):
        self._names = column_names
        self._place_column = row_number_column

    def columns_of(self, header: Column) -> Column:
        """Return the target column name for each field."""
        header_names = as_column_names(header)
        positional_names = F.slice(self._due(header_names), 1, F.size(header_names))
        return F.when(F.size(self._missing(header_names)) == 0, header_names).otherwise(
            positional_names
        )

    def require_fit(self, files_df: DataFrame) -> None:
        """Raise if a header lacks columns and also has too many fields or a known column in the wrong position."""
        header = split_fields(F.get(split_records(first_record("content")), 0))
        headers_df = files_df.select(
            "path", evaluate_once(as_column_names(header)).alias("headings")
        )
        header_names = F.col("headings")
        missing = self._missing(header_names)
        expected = self._due(header_names)
        misplaced = F.zip_with(
            header_names,
            expected,
            lambda actual, name: actual.isin(self._names) & (actual != name),
        )
        is_incompatible = (F.size(missing) > 0) & (
            F.array_contains(misplaced, True)
            | (F.size(header_names) > F.size(expected))
        )
        for path, missing_names in (
            headers_df.where(is_incompatible)
            .select("path", missing)
            .orderBy("path")
            .take(1)
        ):
            raise ValueError(
                f"{path} lacks the headings {', '.join(missing_names)}, and does not fit by position."
            )

    def _missing(self, header_names: Column) -> Column:
        return F.array_except(
            F.lit([name for name in self._names if name != self._place_column]),
            header_names,
        )

    def _due(self, header_names: Column) -> Column:
        """Return the expected column order, with a leading null for an unnamed index column.

        The row number column is included only if it appears in the header.
        """
        names = F.lit(self._names)
        if self._place_column:
            names = F.when(
                F.array_contains(header_names, self._place_column), names
            ).otherwise(F.lit(self._names[1:]))
        return F.when(
            F.get(header_names, 0).isNull(),
            F.array_prepend(names, F.lit(None).cast("string")),
        ).otherwise(names)


def _cast_fields(
    raw_df: DataFrame, schema: StructType, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to ``schema``. On input, ``unparsed`` holds only records with the wrong field count."""
    typed_cols = {
        field.name: _value(field)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    error_conditions = [
        value.isNull()
        & (F.lit(name in required_columns) | ~F.col(name).isin("", *MISSING_MARKERS))
        for name, value in typed_cols.items()
    ]
    values = {
        name: F.when(F.col(UNPARSED_COLUMN).isNull(), typed_cols.get(name, F.col(name)))
        for name in schema.names
    }
    unparsed = F.coalesce(
        UNPARSED_COLUMN,
        F.when(
            reduce(or_, error_conditions, F.lit(False)),
            F.to_json(F.array(*schema.names)),
        ),
    )
    return raw_df.withColumns({**values, UNPARSED_COLUMN: unparsed})


def _value(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType):
        return F.col(field.name).try_cast(field.dataType)
    number = F.regexp_replace(field.name, r"\.0*\z", "").try_cast(field.dataType)
    return F.when(F.abs(number.cast("double")) < float("inf"), number)
