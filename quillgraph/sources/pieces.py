"""Split CSV files on record boundaries, with support for multiline quoted fields.

Spark reads a file in parallel by byte range, and the lines of each range are grouped into chunks (*pieces*).
A task cannot know whether its piece starts inside a quoted field, so it computes the final quote state for
both cases. These state transitions compose, so a prefix scan over one small row per piece resolves the
actual state at every boundary. If a piece starts inside a field, the remainder of that record is moved
to the piece where the record began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgraph.functions.delimited import COMPLETE_RECORD_PATTERN, first_record
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import POSITION_BITS
from quillgraph.plans.workspace import materialize_with_metrics, release, stash

# Maximum number of lines per piece. A piece never spans byte ranges.
PIECE_LINES = 2**14

PIECE_KEY = ("path", "piece")


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into rows of ``path``, zero-based ``part`` and ``content`` (the header plus complete records).

    ``lines_df`` must be in its original scan order, with columns ``path``, ``range_start`` (byte offset) and ``line``.
    An unterminated quote does not merge pieces, so it cannot pull the rest of a file into one row.
    """
    pieces_df = stash(_pieces(lines_df))
    boundaries_df, (boundary_count,) = materialize_with_metrics(
        stash, _resolve_piece_boundaries(pieces_df), "count(1)"
    )
    if not boundary_count:
        release(boundaries_df)
        return pieces_df.selectExpr("path", "text AS content", "0L AS part")
    joined_df = lookup(pieces_df, boundaries_df, PIECE_KEY)
    single_part_df = joined_df.where("part IS NULL").selectExpr(
        "path", "text AS content", "0L AS part"
    )
    return single_part_df.union(
        _with_headers(
            stash(_realign_to_record_boundaries(joined_df.dropna(subset="part")))
        )
    )


def _concat_ordered(text: Column, order_by: str) -> Column:
    """Return an aggregate expression that concatenates ``text`` values sorted by ``order_by``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, text.alias("text"))))["text"], ""
    )


def _pieces(lines_df: DataFrame) -> DataFrame:
    """Group lines into pieces, computing each piece's ``text`` and quote state transitions.

    ``from_outside`` and ``from_inside`` indicate whether the piece ends inside a quoted field for each start state.
    For a start inside quotes, ``head`` is the number of characters that complete the open record, or null if
    the record does not end in this piece.
    """
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    complete_pattern = rf"\A(?:{COMPLETE_RECORD_PATTERN})*+\z"
    head_length = (
        F.length(
            F.nullif(
                F.regexp_extract(
                    quote_prefixed_text, rf"\A{COMPLETE_RECORD_PATTERN}", 0
                ),
                F.lit(""),
            )
        )
        - 1
    )
    return (
        lines_df.withColumn(
            "number", F.monotonically_increasing_id().bitwiseAND(2**POSITION_BITS - 1)
        )
        .groupBy(
            "path",
            F.expr(
                f"struct(range_start, number div {PIECE_LINES} AS stretch) AS piece"
            ),
        )
        .agg(_concat_ordered(F.concat("line", F.lit("\n")), "number").alias("text"))
        .withColumns(
            {
                "from_outside": ~F.col("text").rlike(complete_pattern),
                "from_inside": ~quote_prefixed_text.rlike(complete_pattern),
            }
        )
        .withColumn("head", head_length)
    )


def _resolve_piece_boundaries(pieces_df: DataFrame) -> DataFrame:
    """For multi-piece files, compute each piece's ``part`` and the prefix length (``hand_back``) to move to ``owner``.

    A piece either resets the quote state to a fixed value, preserves it or toggles it. The state at a boundary
    is therefore the value at the last reset, combined with the parity of the toggles since then.
    """
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("piece")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(F.expr("from_outside AND NOT from_inside")).over(
        preceding_window
    )
    last_reset_state = F.last(
        F.expr("if(from_outside = from_inside, int(from_outside) + flips, NULL)"), True
    ).over(preceding_window)
    has_record_start = F.expr("NOT starts_inside OR head IS NOT NULL")
    is_terminated = F.col("part") <= F.max(
        F.when(has_record_start, F.col("part"))
    ).over(file_window)
    continuation_length = F.when(
        F.col("starts_inside") & is_terminated, F.col("head")
    ).otherwise(0)
    return (
        pieces_df.withColumns(
            {
                "flips": toggle_count,
                "part": F.count("*").over(preceding_window),
                "parts": F.count("*").over(file_window),
            }
        )
        .where("parts > 1")
        .withColumn(
            "starts_inside",
            (F.coalesce(last_reset_state, F.lit(0)) + F.col("flips")) % 2 == 1,
        )
        .withColumn(
            "owner",
            F.last(F.when(has_record_start, F.col("part")), True).over(
                preceding_window
            ),
        )
        .select(*PIECE_KEY, "part", "owner", continuation_length.alias("hand_back"))
    )


def _realign_to_record_boundaries(pieces_df: DataFrame) -> DataFrame:
    """Move record continuations to the ``part`` where the record began. A null ``hand_back`` moves the whole piece."""
    split_offset = F.coalesce("hand_back", F.length("text"))
    continuations_df = (
        pieces_df.where(split_offset > 0)
        .groupBy("path", "owner")
        .agg(_concat_ordered(F.left("text", split_offset), "part"))
    )
    trimmed_df = pieces_df.dropna(subset="hand_back").select(
        "path", "part", F.substr("text", split_offset + 1).alias("text")
    )
    joined_df = lookup(
        trimmed_df, continuations_df.toDF("path", "part", "ending"), ["path", "part"]
    )
    return joined_df.select(
        "path", "part", F.concat_ws("", "text", "ending").alias("text")
    )


def _with_headers(parts: DataFrame) -> DataFrame:
    """Prepend each file's header (its first record) to its subsequent parts."""
    first_records_df = parts.select(
        "path", "part", first_record("text").alias("record")
    ).where("record != ''")
    headers_df = first_records_df.groupBy("path").agg(
        F.min(F.struct("part", "record")).alias("header")
    )
    content_expr = "if(part > header.part, header.record || text, text) AS content"
    return lookup(parts, headers_df, "path").selectExpr("path", content_expr, "part")
