"""Fixed-length feature vectors, with values in [0, 1], that describe the composition of a text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quillgraph.llm.arrays import dictionary_encode
from quillgraph.llm.batches import TextBatch

# One bin per ASCII character, plus one shared bin for all other bytes.
BYTE_KINDS = 129
WORD_LENGTHS = 24
WORD_BUCKETS = 256
# Text size is encoded as the word count on a log2 scale.
SIZE_CLASSES = 12
REPETITIONS = 3
FEATURES = BYTE_KINDS + WORD_LENGTHS + WORD_BUCKETS + SIZE_CLASSES + REPETITIONS
BLOCK_BYTES = 2**20


def extract_text_features(texts: TextBatch) -> np.ndarray:
    """Return one row per text: byte, word-length and hashed-word frequencies, size and duplicate ratios.

    Frequencies are square-root transformed to upweight rare values and stabilize the variance.
    """
    words, row_indices = texts.words()
    vocabulary, codes = dictionary_encode(words.cast(pa.binary()))
    buckets = np.array(
        [zlib.crc32(word) % WORD_BUCKETS for word in vocabulary.to_pylist()], np.int64
    )
    length_bins = np.minimum(pc.binary_length(vocabulary).to_numpy(), WORD_LENGTHS) - 1
    histograms = (
        _count_bytes(texts),
        _counts(row_indices, length_bins[codes], len(texts), WORD_LENGTHS),
        _counts(row_indices, buckets[codes], len(texts), WORD_BUCKETS),
    )
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in histograms
    ]
    size_features = np.log2(1 + np.bincount(row_indices, minlength=len(texts)))[
        :, None
    ] - np.arange(SIZE_CLASSES)

    lines = pc.split_pattern(texts.strings, "\n")
    is_non_empty = pc.not_equal(lines.flatten(), "")
    is_same_text = row_indices[1:] == row_indices[:-1]
    item_groups = (
        (row_indices, codes),
        (
            row_indices[1:][is_same_text],
            dictionary_encode((codes[:-1] * len(vocabulary) + codes[1:])[is_same_text])[
                1
            ],
        ),
        (
            pc.list_parent_indices(lines).filter(is_non_empty).to_numpy(),
            dictionary_encode(lines.flatten().filter(is_non_empty))[1],
        ),
    )
    duplicate_ratios = [
        _compute_duplicate_ratio(*group, len(texts)) for group in item_groups
    ]
    return np.column_stack(
        [*map(np.sqrt, frequencies), size_features.clip(0, 1) / 2, *duplicate_ratios]
    )


def _counts(
    row_indices: np.ndarray, bins: np.ndarray, num_rows: int, width: int
) -> np.ndarray:
    return np.bincount(row_indices * width + bins, minlength=num_rows * width).reshape(
        num_rows, width
    )


def _count_bytes(texts: TextBatch) -> np.ndarray:
    """Build a byte histogram per text, in blocks because intermediate arrays are many times the input size."""
    counts = np.zeros((len(texts), BYTE_KINDS), np.int64)
    for start in range(0, len(texts.data), BLOCK_BYTES):
        block = texts.data[start : start + BLOCK_BYTES]
        row_indices = np.arange(len(texts)).repeat(
            np.diff((texts.bounds - start).clip(0, len(block)))
        )
        counts += _counts(row_indices, np.minimum(block, BYTE_KINDS - 1), *counts.shape)
    return counts


def _compute_duplicate_ratio(
    row_indices: np.ndarray, codes: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return the fraction of items in each text that duplicate an earlier item."""
    total_counts = np.bincount(row_indices, minlength=num_rows)
    distinct_counts = np.bincount(
        pc.unique(pa.array(codes * num_rows + row_indices)).to_numpy() % num_rows,
        minlength=num_rows,
    )
    return (total_counts - distinct_counts) / np.maximum(total_counts, 1)
