"""Substring matching of names against author lists, using an equi-join instead of a nested loop join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.functions.text import digest
from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import stash

# Longer anchors would be barely more selective, but every segment would have more substrings to look up.
MAX_ANCHOR_LENGTH = 24


def find_containment_candidates(
    lists_df: DataFrame, text_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Pair each row of ``lists_df``, which must be unique on ``text_col``, with the names it may contain.

    There are no false negatives, case-sensitive or not, and few false positives; the caller must verify
    the full name against the full text. A name's *anchor* (its blocking key) is a prefix of its longest
    comma-free segment, so it falls within one comma-separated segment of any text containing the
    name. Only distinct segments are expanded into substrings and joined to the anchors.
    """
    name_segments = F.transform(
        _split_case_folded(name_col),
        lambda segment: F.struct(F.length(segment), segment.alias("piece")),
    )
    anchors = stash(
        names_df.select(
            name_col,
            F.substring(
                F.array_max(name_segments)["piece"], 1, MAX_ANCHOR_LENGTH
            ).alias("anchor"),
        )
    )
    anchor_lengths = anchors.agg(F.collect_set(F.length("anchor"))).first()[0]

    lists_df = stash(lists_df.withColumn("_list", digest(text_col)))
    segments = lists_df.select(
        "_list",
        F.explode(F.array_distinct(_split_case_folded(text_col))).alias("piece"),
    )
    last_start = F.length("piece") - F.col("width") + 1
    substrings = (
        segments.select("piece")
        .distinct()
        .withColumn("width", F.explode(F.lit(anchor_lengths).cast("array<int>")))
        .withColumn(
            "start", F.explode(F.when(last_start > 0, F.sequence(F.lit(1), last_start)))
        )
        .select("piece", F.substr("piece", "start", "width").alias("anchor"))
    )
    segment_matches = lookup(substrings, anchors, "anchor", "inner").select(
        "piece", name_col
    )
    candidates = (
        lookup(segments, segment_matches, "piece", "inner")
        .select("_list", name_col)
        .distinct()
    )
    return candidates.join(lists_df, "_list").drop("_list")


def _split_case_folded(text_col: str) -> Column:
    # Greek sigma has two lowercase forms, depending on what follows it, so normalize them to one.
    folded = F.replace(F.lower(text_col), F.lit("ς"), F.lit("σ"))
    return F.transform(F.split(folded, ","), lambda segment: F.trim(segment))
