"""Inner product search over integer points with a Sort-Tile-Recursive R-tree (Leutenegger et al., 1997).

A bounding box bounds each coordinate's contribution to a query's inner product, which gives a lower
and an upper bound on the scores of all its points. The packed tree needs no pointers: the children of
node ``i`` are the ``i``-th group of ``FAN_OUT`` nodes, or ``LEAF_SIZE`` points, in the level below.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from quillgraph.llm.arrays import run_offsets

LEAF_SIZE = 128
FAN_OUT = 8
# Exclusive upper bound on the absolute value of a score.
SCORE_LIMIT = 2**62

# Takes parallel arrays of query and point indices and returns a mask of the allowed pairs.
BoxPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_tile_order(points: np.ndarray) -> np.ndarray:
    """Return point indices in packing order, tiling each node's points among its children from the root down."""

    def split_into_tiles(
        indices: np.ndarray, capacity: int, axes: np.ndarray
    ) -> list[np.ndarray]:
        """Sort by the first axis, split into slabs of whole tiles, and recurse on the remaining axes."""
        num_tiles = math.ceil(len(indices) / capacity)
        if num_tiles == 1:
            return pack_subtree(indices)
        slab_size = capacity * math.ceil(
            num_tiles / math.ceil(num_tiles ** (1 / len(axes)))
        )
        indices = indices[np.argsort(points[indices, axes[0]], kind="stable")]
        slabs = np.split(indices, range(slab_size, len(indices), slab_size))
        return [
            leaf
            for slab in slabs
            for leaf in split_into_tiles(slab, capacity, axes[1:])
        ]

    def pack_subtree(indices: np.ndarray) -> list[np.ndarray]:
        if len(indices) <= LEAF_SIZE:
            return [indices]
        capacity = LEAF_SIZE
        while capacity * FAN_OUT < len(indices):
            capacity *= FAN_OUT
        # In high dimensions only a few axes can be split, so start with those of highest variance.
        return split_into_tiles(
            indices, capacity, np.argsort(-points[indices].std(axis=0), kind="stable")
        )

    return np.concatenate(pack_subtree(np.arange(len(points))))


class TopKResults:
    """The running top-k ``scores`` and ``ids`` per query, limited to scores from ``lowest`` to ``highest`` inclusive."""

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, count: int):
        self.lowest, self.highest = min_scores, max_scores
        self.scores = np.full((len(min_scores), count), -SCORE_LIMIT)
        self.ids = np.zeros_like(self.scores)

    def floors(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score that can enter each query's top k. A tie for last qualifies with a smaller id."""
        return np.maximum(self.lowest[query_indices], self.scores[query_indices, -1])

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge candidates into the top-k results, ordered by descending score and then ascending id."""
        is_better = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        if not is_better.any():
            return
        updated_queries = np.unique(query_indices[is_better])
        k = self.scores.shape[1]
        query_indices = np.concatenate(
            [query_indices[is_better], updated_queries.repeat(k)]
        )
        scores = np.concatenate(
            [scores[is_better], self.scores[updated_queries].ravel()]
        )
        ids = np.concatenate([ids[is_better], self.ids[updated_queries].ravel()])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[run_offsets(query_indices[order])[:-1, None] + np.arange(k)]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


class RTree(NamedTuple):
    """A packed R-tree: ``points`` in tile order, their ``ids``, and bounding box corners by level, leaves first."""

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, points: np.ndarray) -> RTree:
        """Bulk-load a tree from one or more points that are already in tile order."""
        lows = [points]
        highs = [points]
        node_size = LEAF_SIZE
        for _ in _compute_level_sizes(len(points)):
            starts = np.arange(0, len(lows[-1]), node_size)
            node_size = FAN_OUT
            lows.append(np.minimum.reduceat(lows[-1], starts))
            highs.append(np.maximum.reduceat(highs[-1], starts))
        return cls(ids, points, np.vstack(lows[1:]), np.vstack(highs[1:]))

    def search(
        self, vectors: np.ndarray, top_k: TopKResults, predicate: BoxPredicate
    ) -> int:
        """Update ``top_k`` for the query ``vectors`` and return the number of query-point inner products computed.

        All queries share one priority queue, ordered by descending upper bound. A query prunes a box
        whose score interval is outside the query's score range or strictly below its k-th best score.
        """
        dtype = _select_exact_dtype(vectors, self.lows[-1], self.highs[-1])
        vectors, points, lows, highs = (
            values.astype(dtype) for values in (vectors, *self[1:])
        )
        positive_part = np.maximum(vectors, 0)
        negative_part = np.minimum(vectors, 0)
        level_offsets = np.cumsum([0, *_compute_level_sizes(len(points))])
        # Start one level above the root so that the root's bounding box is tested like any other.
        queue = [(0, len(level_offsets) - 1, 0, np.arange(len(vectors)), top_k.highest)]
        num_products = 0
        while queue:
            _, level, node, query_indices, node_bounds = heapq.heappop(queue)
            query_indices = query_indices[node_bounds >= top_k.floors(query_indices)]
            min_scores = top_k.floors(query_indices)[:, None]
            max_scores = top_k.highest[query_indices, None]
            if level:
                first_child = level_offsets[level - 1] + node * FAN_OUT
                low, high = (
                    corners[
                        first_child : min(first_child + FAN_OUT, level_offsets[level])
                    ].T
                    for corners in (lows, highs)
                )
                upper_bounds = np.minimum(
                    positive_part[query_indices] @ high
                    + negative_part[query_indices] @ low,
                    max_scores,
                )
                should_visit = (upper_bounds >= min_scores) & (
                    positive_part[query_indices] @ low
                    + negative_part[query_indices] @ high
                    <= max_scores
                )
                for child in np.flatnonzero(should_visit.any(axis=0)):
                    child_bounds = upper_bounds[should_visit[:, child], child]
                    child_queries = query_indices[should_visit[:, child]]
                    heapq.heappush(
                        queue,
                        (
                            -child_bounds.max(),
                            level - 1,
                            node * FAN_OUT + child,
                            child_queries,
                            child_bounds,
                        ),
                    )
            else:
                scores = (
                    vectors[query_indices]
                    @ points[node * LEAF_SIZE : (node + 1) * LEAF_SIZE].T
                )
                num_products += scores.size
                rows, point_indices = np.nonzero(
                    (scores >= min_scores.astype(dtype))
                    & (scores <= max_scores.astype(dtype))
                )
                scores = scores[rows, point_indices]
                query_indices = query_indices[rows]
                point_indices = node * LEAF_SIZE + point_indices
                is_allowed = predicate(query_indices, point_indices)
                top_k.offer(
                    query_indices[is_allowed],
                    scores[is_allowed].astype(np.int64),
                    self.ids[point_indices[is_allowed]],
                )
        return num_products


def _compute_level_sizes(num_points: int) -> list[int]:
    sizes = [math.ceil(num_points / LEAF_SIZE)]
    while sizes[-1] > 1:
        sizes.append(math.ceil(sizes[-1] / FAN_OUT))
    return sizes


def _select_exact_dtype(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> type:
    """Return the fastest dtype that gives exact inner products between ``vectors`` and any point in the box."""
    max_abs_coords = np.abs(np.array([low, high], float)).max(axis=0)
    max_abs_score = (np.abs(vectors.astype(float)) @ max_abs_coords).max(initial=0)
    return (
        np.float32
        if max_abs_score < 2**23
        else np.float64 if max_abs_score < 2**52 else object
    )
