"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the buckets of one task.

Multikey quicksort is fast when suffixes differ early but slow on long common prefixes, so it runs
only to a shallow depth. Small groups that are still tied are sorted with blind tries, which read
each suffix only once. Each step is vectorized across all groups in all buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quillgraph.llm.arrays import (
    WORD_BYTES,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_offsets,
    sliding_word_view,
)

SHALLOW_DEPTH = 16
# Quicksort continues on larger groups until they shrink to this size or reach the full depth.
MAX_TRIE_SIZE = 32


def compute_suffix_ranks(
    data: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the inverse suffix array: the number of suffixes before each one, by bucket and first ``depth`` bytes.

    ``starts`` holds the suffix offsets into ``data``, grouped by bucket. Each suffix must have at least
    ``depth`` bytes, and ``depth`` must be at least 8. Suffixes that match to that depth share a rank.
    """
    ranks = np.repeat(sizes_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    _multikey_quicksort(sliding_word_view(data, ">u8"), starts, ranks, depth)
    group_sizes = np.bincount(ranks)[ranks]
    tied_indices = np.flatnonzero((group_sizes > 1) & (group_sizes <= MAX_TRIE_SIZE))
    if len(tied_indices):
        tied_indices = tied_indices[np.argsort(ranks[tied_indices])]
        tries = BlindTries(
            sliding_window_view(data, depth)[starts[tied_indices]],
            run_offsets(ranks[tied_indices]),
        )
        ranks[tied_indices] += tries.smaller_strings()
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, depth: int
) -> None:
    """Refine ``ranks`` in place: partition each group on a pivot's next eight bytes, advancing the depth on ties."""
    # The last member of each group becomes its pivot, so a random order gives random pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    prefix_lengths = np.zeros(len(active), np.int32)
    pivots = np.empty(len(starts), np.uint64)
    while len(active):
        group_ids = ranks[active]
        keys = words[
            starts[active] + np.minimum(prefix_lengths, depth - WORD_BYTES)
        ].astype(np.uint64)
        pivots[group_ids] = keys
        is_equal = keys == pivots[group_ids]
        is_greater = keys > pivots[group_ids]
        partition_ids = 3 * group_ids + is_equal + 2 * is_greater
        counts = np.bincount(partition_ids, minlength=3 * len(starts))
        ranks[active] = (
            group_ids
            + (is_equal | is_greater) * counts[partition_ids - 1]
            + is_greater * counts[partition_ids - 2]
        )
        prefix_lengths += WORD_BYTES * is_equal
        group_sizes = counts[partition_ids]
        unresolved = np.flatnonzero(
            (group_sizes > 1)
            & (
                prefix_lengths
                < np.where(group_sizes > MAX_TRIE_SIZE, depth, SHALLOW_DEPTH)
            )
        )
        active = active[unresolved]
        prefix_lengths = prefix_lengths[unresolved]


class BlindTries:
    """One blind trie per group of rows in the byte matrix ``strings``, with groups delimited by ``offsets``.

    An internal node stores only the bit position at which its two subtries diverge. Leaf ``i`` is string
    ``i``, and inserting that string creates internal node ``count + i``, whose children are stored in
    slots ``2 * i`` and ``2 * i + 1``. The remaining slots hold the roots.
    """

    def __init__(self, strings: np.ndarray, offsets: np.ndarray):
        group_sizes = np.diff(offsets)
        self._strings, self._count = strings, len(strings)
        self._root_slots = 2 * self._count + sizes_to_segment_ids(group_sizes)
        self._slots = np.concatenate(
            [np.zeros(2 * self._count, np.int64), offsets[:-1]]
        )
        self._leaf_depth = 8 * strings.shape[1]
        self._branch_bits = np.full(2 * self._count, self._leaf_depth)
        for position in range(1, group_sizes.max()):
            self._insert(offsets[:-1][group_sizes > position] + position)

    def smaller_strings(self) -> np.ndarray:
        """Return each string's rank in its group by counting the strings that branch left where it branches right."""
        levels = list(
            self._walk(np.arange(self._count), np.full(self._count, self._leaf_depth))
        )
        ranks = np.zeros(self._count, np.int64)
        for active, slots in levels:
            ranks[active] += slots % 2 * np.bincount(slots)[slots - 1]
        return ranks

    def _insert(self, string_ids: np.ndarray) -> None:
        """Insert the given strings, at most one per trie."""
        # A blind descent reaches the leaf that has the longest common prefix with the new string.
        leaves = self._slots[
            self._descend(string_ids, np.full(len(string_ids), self._leaf_depth))
        ]
        mismatch_byte = (self._strings[string_ids] != self._strings[leaves]).argmax(
            axis=1
        )
        diff_bits = (
            self._strings[string_ids, mismatch_byte]
            ^ self._strings[leaves, mismatch_byte]
        )
        mismatch_bit = 8 * mismatch_byte + np.unpackbits(
            diff_bits[:, None], axis=1
        ).argmax(axis=1)
        string_ids = string_ids[diff_bits > 0]
        mismatch_bit = mismatch_bit[diff_bits > 0]

        insert_slots = self._descend(string_ids, mismatch_bit)
        side = self._bit(string_ids, mismatch_bit)
        self._slots[2 * string_ids + side] = string_ids
        self._slots[2 * string_ids + 1 - side] = self._slots[insert_slots]
        self._slots[insert_slots] = self._count + string_ids
        self._branch_bits[self._count + string_ids] = mismatch_bit

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot of the first node on each string's path that branches at or after its bit limit."""
        final_slots = self._root_slots[string_ids]
        for active, slots in self._walk(string_ids, bit_limits):
            final_slots[active] = slots
        return final_slots

    def _walk(
        self, string_ids: np.ndarray, bit_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices into ``string_ids`` that are still descending and the slots they enter."""
        active = np.arange(len(string_ids))
        slots = self._root_slots[string_ids]
        while (
            should_descend := self._branch_bits[self._slots[slots]] < bit_limits[active]
        ).any():
            active = active[should_descend]
            nodes = self._slots[slots[should_descend]]
            slots = 2 * (nodes - self._count) + self._bit(
                string_ids[active], self._branch_bits[nodes]
            )
            yield active, slots

    def _bit(self, string_ids: np.ndarray, bit_positions: np.ndarray) -> np.ndarray:
        return (
            self._strings[string_ids, bit_positions >> 3] >> (7 - (bit_positions & 7))
            & 1
        )
