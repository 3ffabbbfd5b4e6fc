"""Find elements and extract text from HTML pages.

A single pass splits a page into ``tokens``, each a tag plus the text that follows it. Sorting the tags
then matches opening and closing tags, so an *element* is a pair of token offsets: ``start`` (inclusive)
and ``stop`` (exclusive). Searches operate on these offsets and only the requested text is reassembled,
which keeps the cost proportional to the page size regardless of the number of elements.

Tokenizing and searching run in the JVM. Tags are sorted as integer arrays for a whole batch of pages at
once, and only short texts that contain an HTML entity are processed row by row in Python for decoding.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from quillgraph.functions.text import squeeze
from quillgraph.plans.evaluation import bind_once, evaluate_once

TAG_NAME_PATTERN = r"[a-z][^\s/>]*+"
VISIBLE_TAG_PATTERN = rf"(?!script\s|style\s){TAG_NAME_PATTERN}"
QUOTED_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
ATTRIBUTE_PATTERN = rf"[^\s=>]++(?:\s*+=\s*+(?:{QUOTED_VALUE_PATTERN}|[^\s>]*+))?+"
# Unterminated markup extends to the end of the page, so no part of the page is scanned twice.
TAG_TAIL_PATTERN = rf"(?:[^>=]++|=\s*+{QUOTED_VALUE_PATTERN}?+)*+>?"
# Treat each comment, script and style as one tag, since ids and classes inside them are not real attributes.
HIDDEN_CONTENT_PATTERN = (
    r"(?is:!--.*?(?:-->|\z)|(script|style)(?=[\s>]).*?(?:</\1\s*>|\z))"
)
TAG_PATTERN = (
    rf"<(?:{HIDDEN_CONTENT_PATTERN}|/?[A-Za-z]{TAG_TAIL_PATTERN}|[!?][^>]*+>?)"
)
TEXT_PATTERN = r"(?:[^<]++|<(?![!?]|/?[A-Za-z]))*+"
# Uses Arrow's regex syntax (RE2). Comments and declarations have an empty tag name.
TAG_HEAD_PATTERN = r"\A<(?P<head>(?:/?[A-Za-z][^\t-\r />]*)?)"
ELEMENT_SCHEMA = StructType().add("start", IntegerType()).add("stop", IntegerType())


def tokenize_html(pages: DataFrame, html_col: str) -> DataFrame:
    """Replace ``html_col`` with the ``tokens`` and ``elements`` columns that the rest of this module reads."""
    tokens_df = pages.withColumn(
        "tokens",
        evaluate_once(
            F.regexp_extract_all(html_col, F.lit(TAG_PATTERN + TEXT_PATTERN), 0)
        ),
    ).drop(html_col)
    return tokens_df.withColumn("elements", evaluate_once(_parse_elements("tokens")))


def find_by_id(element_id: str) -> Column:
    """Return the elements with the given id, in document order."""
    escaped_id = re.escape(element_id)
    return _find_by_attribute(
        VISIBLE_TAG_PATTERN,
        "id",
        rf""""{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>])""",
        element_id,
    )


def find_by_class(css_class: str, tag: str = VISIBLE_TAG_PATTERN) -> Column:
    """Return the elements whose class list contains ``css_class``, in document order."""
    escaped_class = re.escape(css_class)
    quoted_patterns = [
        rf"{quote}(?:[^{quote}]*\s)?{escaped_class}(?:\s[^{quote}]*+)?{quote}"
        for quote in "\"'"
    ]
    return _find_by_attribute(
        tag,
        "class",
        "|".join([*quoted_patterns, rf"{escaped_class}(?=[\s>])"]),
        css_class,
    )


def find_first_within(outer_elements: Column, inner_elements: Column) -> Column:
    """For each outer element, return the first inner element that starts inside it, or null if there is none.

    Both arrays are merged and sorted by start offset. An outer element's index in the merged array, minus
    its index among the outer elements, is the number of inner elements before it.
    """

    def with_outer_flag(elements: Column, is_outer: bool) -> Column:
        return F.transform(
            elements,
            lambda x: F.struct(
                x["start"], F.lit(is_outer).alias("is_outer"), x["stop"]
            ),
        )

    def match_elements(candidates: Column) -> Column:
        def get_first_inner(outer: Column, outer_index: Column) -> Column:
            inner = F.get(candidates, outer["place"] - outer_index)
            clipped = F.struct(
                inner["start"], F.least(inner["stop"], outer["stop"]).alias("stop")
            )
            return F.when(inner["start"] < outer["stop"], clipped)

        merged = _with_array_index(
            F.sort_array(
                F.concat(
                    with_outer_flag(candidates, False),
                    with_outer_flag(outer_elements, True),
                )
            )
        )
        return F.transform(F.filter(merged, lambda x: x["is_outer"]), get_first_inner)

    return bind_once(inner_elements, match_elements)


def with_element_texts(
    pages: DataFrame, output_col: str, elements: Column
) -> DataFrame:
    """Add an array of element texts with tags stripped, entities decoded and whitespace collapsed. Nulls are preserved."""

    def strip_tags(element: Column) -> Column:
        element_tokens = F.slice(
            "tokens", element["start"] + 1, element["stop"] - element["start"]
        )
        return F.regexp_replace(F.array_join(element_tokens, ""), TAG_PATTERN, "")

    stripped_df = pages.withColumn(
        output_col, evaluate_once(F.transform(elements, strip_tags))
    )
    texts_to_decode = F.when(
        F.exists(output_col, lambda text: text.contains("&")), F.col(output_col)
    )
    return stripped_df.withColumn(
        output_col,
        evaluate_once(
            F.transform(
                F.coalesce(_decode_entities(texts_to_decode), output_col), squeeze
            )
        ),
    )


def _find_by_attribute(
    tag: str, attribute: str, value_pattern: str, required_substring: str
) -> Column:
    """Return the elements whose opening ``tag`` has a first ``attribute`` occurrence matching ``value_pattern``."""
    attribute_prefix = rf"(?i:{attribute})\s*+=\s*+"
    opening_tag_pattern = rf"\A<(?i:{tag})\s(?:\s*+(?!{attribute_prefix}){ATTRIBUTE_PATTERN})*+\s*+{attribute_prefix}(?:{value_pattern})"

    def is_match(element: Column) -> Column:
        token = F.get("tokens", element["start"])
        return token.contains(required_substring) & token.rlike(opening_tag_pattern)

    return F.filter("elements", is_match)


def _with_array_index(structs: Column) -> Column:
    return F.transform(structs, lambda x, index: x.withField("place", index))


def _names(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's dictionary-encoded, case-insensitive tag name and whether it is an opening tag."""
    encoded_heads = (
        pc.extract_regex(tokens, TAG_HEAD_PATTERN).field("head").dictionary_encode()
    )
    heads = encoded_heads.dictionary.to_pylist()
    codes = encoded_heads.indices.to_numpy()
    tag_names = pa.array(
        [head.removeprefix("/").lower() for head in heads], pa.string()
    ).dictionary_encode()
    return (
        tag_names.indices.to_numpy()[codes],
        np.array([not head.startswith("/") for head in heads], bool)[codes],
    )


@F.arrow_udf(ArrayType(ELEMENT_SCHEMA))
def _parse_elements(pages: pa.Array) -> pa.Array:
    """Parse each page's tokens into elements. An unclosed element extends to the end of the page.

    Nesting depth is the running count of opening tags minus closing tags with the same name. After sorting
    by tag name and by the depth inside the element, each closing tag directly follows its opening tag.
    """
    token_counts = pages.value_lengths().fill_null(0).to_numpy()
    page_index = np.repeat(np.arange(len(pages)), token_counts)
    token_index = (
        np.arange(len(page_index))
        - (np.cumsum(token_counts) - token_counts)[page_index]
    )
    name_id, is_opening = _names(pages.flatten())
    group_key = page_index * (name_id.max(initial=0) + 1) + name_id
    name_order = np.argsort(group_key, kind="stable")
    depth = np.empty_like(group_key)
    depth[name_order] = (
        np.cumsum(np.where(is_opening[name_order], 1, -1)) + ~is_opening[name_order]
    )
    depth_order = np.lexsort((depth, group_key))
    tag, next_tag = depth_order[:-1], depth_order[1:]
    is_closed = (group_key[tag] == group_key[next_tag]) & (
        depth[tag] == depth[next_tag]
    )
    stop = token_counts[page_index]
    stop[tag[is_closed]] = token_index[next_tag[is_closed]]
    elements = pa.StructArray.from_arrays(
        [pa.array(bound[is_opening], pa.int32()) for bound in (token_index, stop)],
        ELEMENT_SCHEMA.names,
    )
    offsets = np.searchsorted(page_index[is_opening], np.arange(len(pages) + 1))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), elements, mask=pages.is_null()
    )


def _unescape(text: str | None) -> str | None:
    try:
        return text and html.unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer string conversion limit.
        return text


@F.pandas_udf(ArrayType(StringType()))
def _decode_entities(arrays: pd.Series) -> pd.Series:
    return arrays.map(
        lambda texts: [_unescape(text) for text in texts], na_action="ignore"
    )
