"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a length histogram.

Pieces of equal length are interchangeable, so the plan only records how many sequences use each
pattern of lengths. Its size and cost depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
import logging
from collections import Counter
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

# The LP solver stops once the objective is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
MAX_PIVOTS_PER_SIZE = 50
TOLERANCE = 1e-9


class PackingPattern(NamedTuple):
    """A layout of ``(length, copies)`` pairs shared by ``repeats`` sequences, each with ``room`` tokens unused."""

    room: int
    repeats: int
    content: tuple[tuple[int, int], ...]


def plan_packing(
    histogram: np.ndarray, groups: int, small_share: float
) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n from 1 to the capacity.

    The capacity is the histogram's last index. Pieces longer than ``small_share`` of it are large. They are
    bucketed into ``groups`` groups of equal count and rounded up to the group's maximum length. A linear
    program chooses configurations of these few sizes, whose slots are then filled with actual lengths. The
    small pieces, and the few large ones left over from rounding the LP solution down, are packed by best fit.
    """
    capacity = len(histogram) - 1
    remaining_counts = histogram.copy()
    sizes, demands = _round_up_sizes(
        remaining_counts, groups, int(small_share * capacity)
    )
    configurations, sequence_counts = _solve_cutting_stock_lp(sizes, demands, capacity)
    patterns = []
    for configuration, num_sequences in zip(
        configurations, sequence_counts.astype(np.int64).tolist()
    ):
        patterns += _fill_slots(
            np.repeat(sizes, configuration)[::-1], num_sequences, remaining_counts
        )
    return _best_fit_decreasing(patterns, remaining_counts)


def _round_up_sizes(
    histogram: np.ndarray, groups: int, max_small_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rounded-up sizes of large pieces and their counts. Full-capacity pieces need no planning."""
    cumulative_counts = np.cumsum(histogram[max_small_length + 1 : -1])
    total = int(cumulative_counts[-1]) if len(cumulative_counts) else 0
    group_ends = np.unique(np.arange(groups + 1) * total // groups)
    sizes, size_indices = np.unique(
        max_small_length + 1 + np.searchsorted(cumulative_counts, group_ends[1:]),
        return_inverse=True,
    )
    return sizes, np.bincount(size_indices, np.diff(group_ends))


def _solve_cutting_stock_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation that meets the demands with the fewest sequences.

    Returns the configurations, as rows of counts per size, and a fractional sequence count for each.
    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    # Equal demands make the simplex stall on ties. A fractional perturbation breaks them and vanishes on rounding down.
    demands = demands + np.random.default_rng(0).uniform(0, 0.01, len(sizes))
    lower_bound = 0.0
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        sequence_counts = inverse @ demands
        entering, total_price = _solve_pricing_knapsack(
            sizes, inverse.sum(axis=0), capacity
        )
        lower_bound = max(
            lower_bound, sequence_counts.sum() / total_price, sizes @ demands / capacity
        )
        if sequence_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        direction = inverse @ entering
        candidates = np.flatnonzero(direction > TOLERANCE)
        leaving = candidates[
            np.argmin(sequence_counts[candidates] / direction[candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    if (objective := (inverse @ demands).sum()) > lower_bound * (1 + OPTIMALITY_GAP):
        log.warning(
            "Planning ran out of pivots at %.1f sequences, where %.1f might do.",
            objective,
            lower_bound,
        )
    return basis, (inverse @ demands).clip(min=0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack for one sequence, returning the counts per size and the maximum total price."""
    best_price = np.zeros(capacity + 1)
    for size, price in zip(sizes.tolist(), prices.tolist()):
        # Sizes are ascending, so skip any size that is dominated by a combination of smaller ones.
        if price > best_price[size]:
            for start in range(size, capacity + 1, size):
                segment = best_price[start : start + size]
                np.maximum(
                    segment,
                    best_price[start - size : start - size + len(segment)] + price,
                    out=segment,
                )
    counts = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while best_price[remaining_capacity] > TOLERANCE:
        candidates = np.flatnonzero(sizes <= remaining_capacity)
        chosen = candidates[
            np.argmax(
                best_price[remaining_capacity - sizes[candidates]] + prices[candidates]
            )
        ]
        counts[chosen] += 1
        remaining_capacity -= sizes[chosen]
    return counts, best_price[capacity]


def _fill_slots(
    slot_sizes: np.ndarray, num_sequences: int, remaining_counts: np.ndarray
) -> list[PackingPattern]:
    """Fill each slot of ``num_sequences`` sequences with the longest remaining piece that fits.

    Updates ``remaining_counts`` in place.
    """
    patterns = []
    while num_sequences:
        used_counts = Counter()
        for size in slot_sizes:
            length = int(np.flatnonzero(remaining_counts[: size + 1])[-1])
            remaining_counts[length] -= 1
            used_counts[length] += 1
        extra_repeats = min(
            num_sequences - 1,
            *(
                int(remaining_counts[length]) // copies
                for length, copies in used_counts.items()
            ),
        )
        remaining_counts[list(used_counts)] -= extra_repeats * np.array(
            list(used_counts.values())
        )
        patterns.append(
            PackingPattern(
                len(remaining_counts) - 1 - sum(used_counts.elements()),
                extra_repeats + 1,
                tuple(used_counts.items()),
            )
        )
        num_sequences -= extra_repeats + 1
    return patterns


def _best_fit_decreasing(
    patterns: list[PackingPattern], remaining_counts: np.ndarray
) -> list[PackingPattern]:
    """Pack the remaining pieces by best-fit decreasing, processing equal pieces and equal sequences in bulk."""
    sorted_patterns = sorted(patterns)
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        num_remaining = int(remaining_counts[length])
        while num_remaining:
            index = bisect.bisect_left(sorted_patterns, (length,))
            is_new = index == len(sorted_patterns)
            best_fit = (
                PackingPattern(len(remaining_counts) - 1, num_remaining, ())
                if is_new
                else sorted_patterns.pop(index)
            )
            copies = min(best_fit.room // length, num_remaining)
            num_sequences = min(best_fit.repeats, num_remaining // copies)
            if not is_new and num_sequences < best_fit.repeats:
                bisect.insort(
                    sorted_patterns,
                    best_fit._replace(repeats=best_fit.repeats - num_sequences),
                )
            bisect.insort(
                sorted_patterns,
                PackingPattern(
                    best_fit.room - copies * length,
                    num_sequences,
                    (*best_fit.content, (length, copies)),
                ),
            )
            num_remaining -= num_sequences * copies
    return sorted_patterns
