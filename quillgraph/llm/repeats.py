"""Exact substring deduplication with a distributed suffix array (based on Lee et al., 2022).

A byte window is a duplicate if its suffix matches an earlier suffix over the window's length.
Sorting every suffix would shuffle about 100 times the corpus size, so the work is staged:

1. Bucket suffixes by anchor, shuffling only the anchor hashes. A suffix that is alone in its bucket
   needs no sorting; the rest are candidates.
2. Extract the candidates as segments of adjacent windows. Deduplicate identical segments before
   the shuffle, and split buckets that are still oversized.
3. In each task, build the suffix array of its buckets and emit the first occurrence of each window.
4. Remove all candidate windows from each document, except the first occurrences.

Hashes are used only for bucketing. Duplicates are confirmed by comparing the actual bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgraph.llm import arrays
from quillgraph.llm.anchors import ByteWindows
from quillgraph.llm.batches import (
    BATCH_BYTES,
    Columns,
    TextBatch,
    map_batches,
    iter_text_batches,
    iter_group_batches,
)
from quillgraph.llm.suffix_sort import compute_suffix_ranks
from quillgraph.operators.joins import lookup
from quillgraph.plans.sizing import applied, compute_num_partitions
from quillgraph.plans.workspace import release, stash

MAX_BUCKET_SEGMENTS = 8192
SORT_BATCH_SEGMENTS = 1024
SEGMENTS_PER_TASK = 1_000_000
SPLIT_FACTOR = 4
ANCHOR_BATCH_BYTES = 2**24
LOW_DISK_SETTINGS = {
    # Each step is materialized to a table, after which its shuffle files are not needed, even for recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def remove_repeated_substrings(
    docs_df: DataFrame,
    min_length: int = 100,
    bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte spans and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also starts earlier in the
    input: in a document with a smaller id, or earlier in the same document. Spans are maximal and
    sorted, and ``end`` is exclusive. A span may split a multibyte character, so ``kept`` is binary.

    Null text is treated as empty. Rows with the same id and text count as one document and each get
    its result; different texts with the same id are ordered by checksum. Rows with a null id cannot
    be ordered, so they are neither modified nor matched. Empty input returns an empty result.
    Texts are never truncated, and other columns are ignored regardless of their names.
    ``bucket_segments`` limits per-task memory and does not affect the result.
    """
    windows = ByteWindows(min_length)
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    with applied(docs_df.sparkSession, LOW_DISK_SETTINGS):
        candidates_df = stash(_find_candidate_ranges(texts_df.dropna(), windows))
        segments_df = map_batches(
            texts_df.join(candidates_df, "doc_id"),
            partial(_extract_segments, windows=windows),
            "content binary, anchor int, doc_id bigint, checksum bigint, start int",
        )
        bucketed_df, materialized_dfs = _build_bounded_buckets(
            segments_df, windows, bucket_segments
        )
        first_occurrences_df = stash(_find_first_occurrences(bucketed_df, windows))
        release(*materialized_dfs)
    return map_batches(
        texts_df.join(candidates_df, "doc_id", "left").join(
            first_occurrences_df, "doc_id", "left"
        ),
        partial(_strip_repeats, windows=windows),
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_candidate_ranges(texts_df: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return, per ``doc_id``, the window ranges that share a bucket with another run.

    Ranges are deduplicated because each duplicate input row is later joined to the full list.
    """
    # A batch's output depends on which rows it contains, so sort to keep task retries deterministic.
    runs_df = map_batches(
        texts_df.sortWithinPartitions("doc_id", "text"),
        partial(_list_runs, windows=windows),
        "bucket bigint, doc_id bigint, start int, count int, is_shared boolean",
    )
    bucket_window = Window.partitionBy(
        F.coalesce("bucket", F.xxhash64("doc_id", "start"))
    )
    return (
        runs_df.withColumn(
            "is_shared", F.col("is_shared") | (F.count("*").over(bucket_window) > 1)
        )
        .where("is_shared")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "count")).alias("candidates"))
    )


def _list_runs(
    batches: Iterator[pa.RecordBatch], windows: ByteWindows
) -> Iterator[Columns]:
    """Yield all runs. To avoid hot keys, only a bucket's first run in each batch carries the bucket id."""
    for batch, texts in iter_text_batches(batches, ANCHOR_BATCH_BYTES):
        doc_ids = batch["doc_id"].to_numpy()
        runs = windows.runs(texts)
        _, codes = arrays.dictionary_encode(runs.buckets)
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        # Merge consecutive runs of a text into one row unless they are the first in their bucket.
        offsets = arrays.run_offsets(runs.rows, np.where(is_first, codes, -1))
        leading_runs = runs.where(offsets[:-1])
        is_first = is_first[offsets[:-1]]
        yield (
            pa.array(leading_runs.buckets, mask=~is_first),
            doc_ids[leading_runs.rows],
            leading_runs.starts - texts.bounds[leading_runs.rows],
            runs.stops[offsets[1:] - 1] - leading_runs.starts,
            np.bincount(codes)[codes[offsets[:-1]]] > 1,
        )


def _extract_segments(
    batches: Iterator[pa.RecordBatch], windows: ByteWindows
) -> Iterator[Columns]:
    """Yield the bytes and relative anchor offset of each run that contains a candidate window."""
    for batch, texts in iter_text_batches(batches):
        doc_ids = batch["doc_id"].to_numpy()
        checksums = _compute_checksums(texts)
        starts, stops = arrays.merge_ranges(
            *_flatten_window_ranges(batch["candidates"], texts, windows)[1:]
        )
        runs = windows.runs(texts)
        runs = runs.where(
            np.searchsorted(starts, runs.stops)
            > np.searchsorted(stops, runs.starts, "right")
        )
        sizes = runs.stops - runs.starts + windows.length - 1
        for chunk in arrays.iter_bounded_slices(
            arrays.sizes_to_offsets(sizes), BATCH_BYTES
        ):
            rows, run_starts, _, anchors, _ = runs.where(chunk)
            content = arrays.to_binary_array(
                texts.data[arrays.ranges(run_starts, sizes[chunk])],
                arrays.sizes_to_offsets(sizes[chunk]),
            )
            yield content, anchors - run_starts, doc_ids[rows], checksums[
                rows
            ], run_starts - texts.bounds[rows]


def _build_bounded_buckets(
    segments_df: DataFrame, windows: ByteWindows, bucket_segments: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return each segment's first occurrence in size-bounded buckets, plus the backing materialized tables.

    A segment's windows all start within one band of distances before their anchor, initially
    ``windows.reach`` wide. The bucket key hashes the bytes covered by every window in that band, so
    identical windows share a bucket. Oversized buckets are split using narrower bands, which hash
    more bytes; at width 1, a bucket holds a single string.
    """
    band_width = windows.reach
    bounded_dfs = []
    materialized_dfs = []
    while True:
        first_position = F.min(F.struct("doc_id", "checksum", "start")).alias("place")
        shared_bytes_expr = f"substr(content, anchor % {band_width} + 1, {windows.length - band_width + 1})"
        bucket_expr = (
            f"xxhash64(anchor div {band_width}, {shared_bytes_expr}) AS bucket"
        )
        deduplicated_df = segments_df.groupBy("content", "anchor").agg(first_position)
        bucketed_df = stash(
            deduplicated_df.selectExpr(bucket_expr, "content", "anchor", "place.*")
        )
        oversized_df = stash(
            bucketed_df.groupBy("bucket")
            .count()
            .where(F.col("count") > bucket_segments)
            .select("bucket")
        )
        materialized_dfs += [bucketed_df, oversized_df]
        if band_width == 1 or oversized_df.isEmpty():
            return reduce(DataFrame.union, bounded_dfs, bucketed_df), materialized_dfs
        bounded_dfs.append(lookup(bucketed_df, oversized_df, "bucket", "left_anti"))
        band_width = max(1, band_width // SPLIT_FACTOR)
        segments_df = _split_segments(
            lookup(bucketed_df, oversized_df, "bucket", "left_semi"),
            windows.length,
            band_width,
        )


def _split_segments(
    segments_df: DataFrame, window_length: int, band_width: int
) -> DataFrame:
    """Split segments so that each part's window-to-anchor distances fall in one band of ``band_width``."""
    max_distance = F.col("anchor")
    min_distance = F.col("anchor") - (F.length("content") - window_length)
    band_max = F.least(max_distance, F.col("band") + band_width - 1)
    band_min = F.greatest(min_distance, "band")
    return segments_df.withColumn(
        "band",
        F.explode(
            F.sequence(
                min_distance - min_distance % band_width,
                max_distance,
                F.lit(band_width),
            )
        ),
    ).select(
        F.substring(
            "content", max_distance - band_max + 1, band_max - band_min + window_length
        ).alias("content"),
        band_max.alias("anchor"),
        "doc_id",
        "checksum",
        (F.col("start") + max_distance - band_max).alias("start"),
    )


def _find_first_occurrences(segments_df: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return, per ``doc_id``, the ranges of candidate windows that have no earlier duplicate."""
    num_partitions = compute_num_partitions(
        segments_df.sparkSession, segments_df.count(), SEGMENTS_PER_TASK
    )
    sorted_df = segments_df.repartition(num_partitions, "bucket").sortWithinPartitions(
        "bucket", "doc_id", "checksum", "start"
    )
    first_occurrences_df = map_batches(
        sorted_df,
        partial(_sort_buckets, windows=windows),
        "doc_id bigint, checksum bigint, start int, count int",
    )
    return first_occurrences_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "count", "checksum")).alias("earliest")
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], windows: ByteWindows
) -> Iterator[Columns]:
    for batch in iter_group_batches(batches, "bucket", SORT_BATCH_SEGMENTS):
        data, offsets = arrays.to_bytes_and_offsets(batch["content"])
        window_counts = np.diff(offsets) - windows.length + 1
        segment_ids = arrays.sizes_to_segment_ids(window_counts)
        suffix_starts = arrays.ranges(offsets[:-1], window_counts)
        bucket_sizes = np.add.reduceat(
            window_counts, arrays.run_offsets(batch["bucket"].to_numpy())[:-1]
        )
        ranks = compute_suffix_ranks(data, suffix_starts, bucket_sizes, windows.length)

        # Segments in a bucket are in corpus order, so the first suffix of each rank is the first occurrence.
        first_start_by_rank = np.full(len(suffix_starts), len(data))
        np.minimum.at(first_start_by_rank, ranks, suffix_starts)
        is_first = first_start_by_rank[ranks] == suffix_starts
        run_offsets = arrays.run_offsets(segment_ids, is_first)
        keep_mask = is_first[run_offsets[:-1]]
        run_starts = run_offsets[:-1][keep_mask]
        rows = batch.select(["doc_id", "checksum", "start"]).take(
            segment_ids[run_starts]
        )
        starts = (
            rows["start"].to_numpy()
            + suffix_starts[run_starts]
            - offsets[segment_ids[run_starts]]
        )
        yield rows["doc_id"], rows["checksum"], starts, np.diff(run_offsets)[keep_mask]


def _strip_repeats(
    batches: Iterator[pa.RecordBatch], windows: ByteWindows
) -> Iterator[Columns]:
    for batch, texts in iter_text_batches(batches):
        _, *candidate_ranges = _flatten_window_ranges(
            batch["candidates"], texts, windows
        )
        rows, starts, stops = _flatten_window_ranges(batch["earliest"], texts, windows)
        checksum_matches = (
            batch["earliest"].flatten().field("checksum").to_numpy()
            == _compute_checksums(texts)[rows]
        )
        starts, stops = arrays.merge_ranges(
            *candidate_ranges,
            without=(starts[checksum_matches], stops[checksum_matches]),
        )

        # Pad the offsets by one after each text so that adjacent spans never merge across texts.
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        padded_offsets = texts.bounds + np.arange(len(texts) + 1)
        starts, ends = arrays.merge_ranges(
            starts + rows, stops + windows.length - 1 + rows
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        rows = arrays.sizes_to_segment_ids(np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )

        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([starts - rows, ends - rows]).ravel(),
                [len(texts.data)],
            ]
        )
        kept_bytes = texts.data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        kept_offsets = (
            texts.bounds - arrays.sizes_to_offsets(ends - starts)[span_offsets]
        )
        removed_spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
        yield batch["doc_id"], np.diff(
            texts.bounds
        ), removed_spans, arrays.to_binary_array(kept_bytes, kept_offsets)


def _flatten_window_ranges(
    range_lists: pa.Array, texts: TextBatch, windows: ByteWindows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text ranges into row indices and batch-relative starts and stops, clipped to each text's windows."""
    rows = pc.list_parent_indices(range_lists).to_numpy()
    ranges = range_lists.flatten()
    starts = texts.bounds[rows] + ranges.field("start").to_numpy()
    stops = np.minimum(
        starts + ranges.field("count").to_numpy(),
        texts.bounds[rows + 1] - windows.length + 1,
    )
    return rows, starts, np.maximum(starts, stops)


def _compute_checksums(texts: TextBatch) -> np.ndarray:
    return np.array([zlib.crc32(texts.utf8(row)) for row in range(len(texts))])
