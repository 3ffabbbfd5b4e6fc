"""Hamming-distance self-join over the binary tries of a single task.

Sorted fingerprints form an implicit trie: a node at depth d is a run of rows sharing a d-bit prefix.
The join traverses pairs of nodes, accumulates the Hamming distance between their prefixes, and prunes
a pair and all its descendants once that distance exceeds the maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

from quillgraph.llm.arrays import run_offsets

FINGERPRINT_BITS = 64
# Node pairs are traversed depth-first in batches of this size to bound memory usage.
PAIRS_PER_STEP = 2**16


def find_near_duplicate_pairs(
    trie_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a trie and are within Hamming distance ``max_distance``.

    Rows must be distinct and sorted by trie id, then by unsigned 64-bit fingerprint.
    """
    level_offsets = [run_offsets(trie_ids)]
    roots = np.arange(len(level_offsets[0]) - 1)
    stack = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while stack:
        depth, left, right, errors = stack.pop()
        node_offsets = level_offsets[depth]
        # If both nodes hold a single row, compare the full fingerprints instead of descending further.
        is_leaf = np.diff(node_offsets) == 1
        is_leaf_pair = is_leaf[left] & is_leaf[right]
        first = node_offsets[left[is_leaf_pair]]
        second = node_offsets[right[is_leaf_pair]]
        is_match = (
            np.bitwise_count(fingerprints[first] ^ fingerprints[second]) <= max_distance
        ) & (first != second)
        yield first[is_match], second[is_match]
        if is_leaf_pair.all():
            continue

        prefixes = fingerprints >> np.uint64(FINGERPRINT_BITS - 1 - depth)
        if depth + 1 == len(level_offsets):
            level_offsets.append(run_offsets(trie_ids, prefixes))
        child_offsets = level_offsets[depth + 1]
        pairs = _expand_child_pairs(
            left[~is_leaf_pair],
            right[~is_leaf_pair],
            errors[~is_leaf_pair],
            first_child=np.searchsorted(child_offsets, node_offsets),
            child_bits=(prefixes[child_offsets[:-1]] & np.uint64(1)).astype(np.uint8),
            budget=max_distance,
        )
        for start in range(0, len(pairs[0]), PAIRS_PER_STEP):
            stack.append(
                (
                    depth + 1,
                    *(values[start : start + PAIRS_PER_STEP] for values in pairs),
                )
            )


def _expand_child_pairs(
    left: np.ndarray,
    right: np.ndarray,
    errors: np.ndarray,
    first_child: np.ndarray,
    child_bits: np.ndarray,
    budget: int,
) -> list[np.ndarray]:
    """Return the left nodes, right nodes and prefix distances of the unordered child pairs within ``budget``."""
    has_two_children = np.diff(first_child) == 2
    child_masks = [
        (np.ones(len(side), bool), has_two_children[side]) for side in (left, right)
    ]
    left, right = first_child[left], first_child[right]
    pairs = []
    for left_offset, right_offset in product((0, 1), repeat=2):
        pair_indices = np.flatnonzero(
            child_masks[0][left_offset] & child_masks[1][right_offset]
        )
        left_nodes = left[pair_indices] + left_offset
        right_nodes = right[pair_indices] + right_offset
        distances = errors[pair_indices] + (
            child_bits[left_nodes] ^ child_bits[right_nodes]
        )
        valid_indices = np.flatnonzero(
            (distances <= budget) & (left_nodes <= right_nodes)
        )
        pairs.append(
            (
                left_nodes[valid_indices],
                right_nodes[valid_indices],
                distances[valid_indices],
            )
        )
    return [np.concatenate(values) for values in zip(*pairs)]
