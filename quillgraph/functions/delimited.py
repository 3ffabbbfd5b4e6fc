"""Column expressions for parsing CSV text into records and fields.

Spark's CSV reader applies one header to all files in a directory and pads or truncates records to
match it. Export files have different headers, and records with the wrong number of fields must be
detected, so they are parsed with these expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"
# All quantifiers are possessive, so matching takes linear time and long fields cannot overflow the stack.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = (
    rf"(?:\A{BYTE_ORDER_MARK})?+({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
# A complete record includes its line ending and closes every quoted field. A mid-field quote is a literal.
COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
COMPLETE_RECORD_PATTERN = rf"{COMPLETE_FIELD_PATTERN}(?:,{COMPLETE_FIELD_PATTERN})*+\n"


def first_record(content: Column | str) -> Column:
    """Return the first non-empty record with its line ending, or an empty string if there is none."""
    return F.regexp_extract(content, rf"\A(?:\r?\n)*+({RECORD_PATTERN})", 1)


def split_records(content: Column | str) -> Column:
    """Split file content into records, header first, dropping empty lines and the byte order mark."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1), "")


def split_fields(record: Column | str, keep_empty: bool = False) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields become null unless quoted and ``keep_empty`` is set."""

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"')
        return (
            F.when(field == "" if keep_empty else field.isin("", '""'), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})"), 1
        ),
        unquote,
    )
