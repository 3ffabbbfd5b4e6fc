"""NumPy idioms that the operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORD_BYTES = 8


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several things starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For things of these sizes laid end to end, the number of the thing at each place."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, start + 1, ...`` of the given sizes, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def merge_ranges(
    starts: np.ndarray,
    stops: np.ndarray,
    without: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal ranges, in order, that lie in one of the given ranges and in none of those ``without``."""
    edges = np.sort(np.concatenate([starts, stops, *(without or ())]))

    def is_inside(opening: np.ndarray, closing: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.sort(opening), edges, "right") > np.searchsorted(
            np.sort(closing), edges, "right"
        )

    inside = (
        is_inside(starts, stops) & ~is_inside(*without)
        if without
        else is_inside(starts, stops)
    )
    changes = edges[np.diff(inside, prepend=False)]
    return changes[::2], changes[1::2]


def sliding_word_view(data: np.ndarray, kind: str) -> np.ndarray:
    """A view of the eight bytes from each place of ``data`` on, as numbers of a 64-bit ``kind``."""
    return np.ndarray(len(data) - WORD_BYTES + 1, kind, data, strides=(1,))


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in order of first appearance, and for each value its place among them."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def iter_bounded_slices(
    bounds: np.ndarray, max_size: int, max_count: int | None = None
) -> Iterator[slice]:
    """Consecutive slices of things laid end to end, each at most ``max_size`` long or just one thing."""
    first, count = 0, len(bounds) - 1
    while first < count:
        fitting = int(np.searchsorted(bounds, bounds[first] + max_size, "right")) - 1
        last = max(first + 1, min(fitting, first + (max_count or count)))
        yield slice(first, last)
        first = last


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes between consecutive ``bounds`` as an Arrow array that shares their memory."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries without nulls, and the bounds of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class DisjointSets:
    """The numbers below ``size`` in sets that can be united; ``roots`` has the smallest member of each one's set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite the sets of ``left[i]`` and ``right[i]`` for every ``i``."""
        while (apart := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[apart]]
            right = self.roots[right[apart]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((above := self.roots[self.roots]) != self.roots).any():
                self.roots = above

    def parents(self, fan_out: int = 32) -> np.ndarray:
        """Each member's parent in a shallow tree over its set, in which no member is a hub. A root is its own."""
        order = np.argsort(self.roots, kind="stable")
        bounds = run_offsets(self.roots[order])
        firsts = np.repeat(bounds[:-1], np.diff(bounds))
        parents = np.empty_like(order)
        parents[order] = order[
            firsts + np.maximum(np.arange(len(order)) - firsts - 1, 0) // fan_out
        ]
        return parents
