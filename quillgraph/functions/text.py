"""Column expressions for building keys and parsing numbers from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that the sources use for missing data. The external job title is misspelled in the source.
UNKNOWN = "Unknown"
EXTERNAL_TITLE = "Unkown"
NO_KEYWORDS = "None"
UNSPECIFIED = "UNSPECIFIED"
MISSING_MARKERS = (UNKNOWN, EXTERNAL_TITLE, NO_KEYWORDS, UNSPECIFIED)

SECONDS_PER_DAY = 86_400


def parse_non_negative_int(text: Column | str, max_digits: int = 9) -> Column:
    """Parse a string of ASCII digits as an integer, returning null for anything else (``12*``, ``-1``, ``3.0``)."""
    return F.regexp_extract(text, rf"\A[0-9]{{1,{max_digits}}}\z", 0).try_cast("bigint")


def parse_count_or_zero(text: Column | str) -> Column:
    """Parse a count with ``parse_non_negative_int``, defaulting to 0 for null or invalid input."""
    return F.coalesce(parse_non_negative_int(text), F.lit(0))


def parse_year(text: Column | str) -> Column:
    """Parse exactly four ASCII digits as a year, returning null for anything else."""
    return F.regexp_extract(text, r"\A[0-9]{4}\z", 0).try_cast("int")


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def squeeze(text: Column | str) -> Column:
    """Trim ``text`` and collapse each run of ASCII whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def paper_key(title: Column | str) -> Column:
    """Build the key that identifies a paper within one source: its trimmed, lowercased title."""
    return F.lower(F.trim(title))


def cross_source_key(title: Column | str) -> Column:
    """Build the join key for matching papers across sources, ignoring the trailing period that some add to titles."""
    return F.rtrim(F.ltrim(F.lower(title)), F.lit(" ."))


def digest(*columns: Column | str) -> Column:
    """Compute a 128-bit hash to replace long values in shuffles and streaming state. Null and empty hash differently."""
    serialized = F.to_json(
        F.struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32))


def set_digest(value: Column | str) -> Column:
    """Aggregate values into an order-independent 128-bit hash. The values must already be distinct."""
    return F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), value)).alias(half)
            for half in ("high", "low")
        ]
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
