"""Column expressions for parsing delimited free-text keywords."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillgraph.functions.text import NO_KEYWORDS, squeeze

KEYWORD_SEPARATOR = ";"


def keyword_list(
    raw_keywords: Column | str, separator: str = KEYWORD_SEPARATOR
) -> Column:
    """Split a string into trimmed, non-empty keywords, preserving their original spelling and order."""
    keywords = F.split(raw_keywords, re.escape(separator))
    return F.array_remove(
        F.transform(keywords, lambda keyword: F.btrim(keyword, F.lit(" \t\n\v\f\r"))),
        "",
    )


def parse_keywords(
    raw_keywords: Column | str, separator: str = KEYWORD_SEPARATOR
) -> Column:
    """Return sorted, distinct keywords with case and whitespace normalized, or null if the value is missing."""
    keywords = F.split(F.nullif(raw_keywords, F.lit(NO_KEYWORDS)), re.escape(separator))
    normalized = F.transform(keywords, lambda keyword: F.lower(squeeze(keyword)))
    return F.sort_array(F.array_distinct(F.array_remove(normalized, "")))
