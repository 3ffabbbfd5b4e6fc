"""Minimizer anchors that assign identical byte windows to the same bucket (Roberts et al., 2004).

A window's anchor is the position, among its leading positions, whose next eight bytes have the smallest hash.
It depends only on the window's content, so identical windows have the same bytes from their anchors
onward. Adjacent windows usually share an anchor, so they can be shuffled together as one run.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quillgraph.llm.arrays import WORD_BYTES, sliding_word_view
from quillgraph.llm.batches import TextBatch

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_WINDOWS = 2**15
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor. A run's windows start at batch byte offsets in ``[starts, stops)``."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    def where(self, selector: np.ndarray | slice) -> AnchorRuns:
        """Return the runs selected by a boolean mask, index array or slice."""
        return AnchorRuns(*(values[selector] for values in self))


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes that do not cross text boundaries."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 2 * WORD_BYTES:
            raise ValueError(f"Repeats must be at least {2 * WORD_BYTES} bytes long.")

    @property
    def reach(self) -> int:
        """Number of candidate anchor positions: the largest power of two within two thirds of the window length."""
        return 1 << (2 * self.length // 3).bit_length() - 1

    def runs(self, texts: TextBatch) -> AnchorRuns:
        """Group all windows into runs, in order. A bucket hashes the post-anchor bytes that fit in every window."""
        num_windows = len(texts.data) - self.length + 1
        if num_windows <= 0:
            return AnchorRuns(*[np.zeros(0, np.int64)] * len(AnchorRuns._fields))
        words = sliding_word_view(texts.data, "<u8")
        is_run_start = np.zeros(len(texts.data) + 1, bool)
        is_run_start[texts.bounds] = is_run_start[
            np.maximum(texts.bounds - self.length + 1, 0)
        ] = True
        anchors, previous_anchor = [], -1
        for block_start in range(0, num_windows, BLOCK_WINDOWS):
            block = slice(block_start, min(block_start + BLOCK_WINDOWS, num_windows))
            window_anchors = block_start + self._smallest_places(
                words[block_start : block.stop + self.reach - 1]
            )
            is_run_start[block] |= np.diff(window_anchors, prepend=previous_anchor) != 0
            anchors.append(window_anchors[is_run_start[block]])
            previous_anchor = window_anchors[-1]

        starts = np.flatnonzero(is_run_start[:num_windows])
        anchors = np.concatenate(anchors)
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        runs = AnchorRuns(
            rows,
            starts,
            np.append(starts[1:], num_windows),
            anchors,
            self._buckets(words, anchors),
        )
        return runs.where(starts + self.length <= texts.bounds[rows + 1])

    def _smallest_places(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the minimum hash in each sliding window of ``reach`` words, leftmost on ties."""
        packed_minima = (words * HASH_MULTIPLIER & ~POSITION_MASK) | np.arange(
            len(words), dtype=np.uint64
        )
        for level in range(self.reach.bit_length() - 1):
            packed_minima = np.minimum(
                packed_minima[: -(2**level)], packed_minima[2**level :]
            )
        return (packed_minima & POSITION_MASK).view(np.int64)

    def _buckets(self, words: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        last_word_offset = self.length - self.reach + 1 - WORD_BYTES
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in [*range(0, last_word_offset, WORD_BYTES), last_word_offset]:
            hashes = (hashes ^ words[anchors + offset]) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes.view(np.int64)
