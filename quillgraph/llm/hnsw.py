"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over the vectors of one shard.

Searches are batched so that they can be vectorized. Input vectors are expected in random order,
and each layer is a prefix of the layer below it; vector 0 is the entry point.
Near-duplicate vectors are merged into an existing node instead of being inserted, since a cluster
of near-duplicates would link only to each other and trap any search that reaches it.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
EF_CONSTRUCTION = 48
BATCH_SIZE = 256
NO_NODE = -1


class HnswIndex:
    """HNSW index of unit ``vectors``, their representative nodes (``hosts``) and per-layer adjacency lists."""

    def __init__(
        self, vectors: np.ndarray, hosts: np.ndarray, layers: list[np.ndarray]
    ):
        self.vectors = vectors.astype(np.float32, copy=False)
        self.hosts = hosts
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, fold_cosine: float) -> HnswIndex:
        """Index one or more vectors, merging those whose cosine similarity to a node is at least ``fold_cosine``."""
        sizes = layer_sizes(len(vectors))
        layers = [np.full((size, 2 * DEGREE), NO_NODE, np.int32) for size in sizes]
        index = cls(vectors, np.arange(len(vectors)), layers)
        start = 1
        for layer, size in reversed(list(enumerate(sizes))):
            while start < size:
                stop = min(size, 2 * start, start + BATCH_SIZE)
                index._insert(np.arange(start, stop), layer, fold_cosine)
                start = stop
        return index

    def search(self, queries: np.ndarray, ef: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``ef`` approximate nearest nodes and cosine similarities (``-inf`` for padding)."""
        return self._descend(queries.astype(np.float32), ef, 0)[0]

    def _descend(
        self, queries: np.ndarray, ef: int, beam_layer: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return per-layer results, using greedy search above ``beam_layer`` and beam search from there down."""
        nodes = np.zeros((len(queries), 1), np.int32)
        cosines = queries @ self.vectors[:1].T
        layer_results = []
        for layer, adjacency in reversed(list(enumerate(self.layers))):
            nodes, cosines = self._search_layer(
                adjacency, queries, nodes, cosines, ef if layer <= beam_layer else 1
            )
            layer_results.insert(0, (nodes, cosines))
        return layer_results

    def _search_layer(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        ef: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search of width ``ef``, expanding each query's nearest unexpanded node until none remain.

        No visited set is needed: a node evicted from the beam scores too low to re-enter it.
        """
        padding = ((0, 0), (0, ef - nodes.shape[1]))
        nodes = np.pad(nodes, padding, constant_values=NO_NODE)
        cosines = np.pad(cosines, padding, constant_values=-np.inf)
        frontier_scores = cosines.copy()
        active = np.arange(len(queries))
        while len(active):
            nearest = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, nearest] = -np.inf
            neighbours = adjacency[nodes[active, nearest]]
            scores = (self.vectors.take(neighbours, axis=0) @ queries[active, :, None])[
                ..., 0
            ]
            is_candidate = (scores > cosines[active].min(axis=1, keepdims=True)) & (
                neighbours != NO_NODE
            )
            rows, cols = np.nonzero(is_candidate)
            is_candidate[rows, cols] = (
                nodes[active[rows]] != neighbours[rows, cols, None]
            ).all(axis=1)

            has_candidates = is_candidate.any(axis=1)
            changed = active[has_candidates]
            scores = np.where(is_candidate, scores, -np.inf)[has_candidates]
            all_scores = np.hstack([cosines[changed], scores])
            top_idx = (
                np.argsort(all_scores, axis=1)[:, -ef:]
                + all_scores.shape[1] * np.arange(len(changed))[:, None]
            )
            nodes[changed] = np.hstack(
                [nodes[changed], neighbours[has_candidates]]
            ).take(top_idx)
            frontier_scores[changed] = np.hstack(
                [frontier_scores[changed], scores]
            ).take(top_idx)
            cosines[changed] = all_scores.take(top_idx)
            active = active[frontier_scores[active].max(axis=1) > -np.inf]
        return np.where(cosines > -np.inf, nodes, NO_NODE), cosines

    def _insert(self, batch: np.ndarray, top_layer: int, fold_cosine: float) -> None:
        layer_results = self._descend(self.vectors[batch], EF_CONSTRUCTION, top_layer)
        self._fold(batch, *layer_results[0], fold_cosine)
        is_node = self.hosts[batch] == batch
        batch = batch[is_node]
        # Nodes in this batch are not yet reachable in the graph, so add earlier ones as neighbour candidates.
        earlier = np.where(np.tri(len(batch), k=-1, dtype=bool), batch, NO_NODE)
        nearest = np.argsort(
            np.where(
                earlier == NO_NODE, np.inf, -self.vectors[batch] @ self.vectors[batch].T
            ),
            axis=1,
        )
        earlier = np.take_along_axis(earlier, nearest[:, :DEGREE], axis=1)
        for adjacency, (nodes, _) in zip(self.layers[: top_layer + 1], layer_results):
            adjacency[batch, :DEGREE] = self._select(
                batch, np.hstack([nodes[is_node], earlier]), DEGREE
            )
            self._link_back(adjacency, batch)

    def _fold(
        self,
        batch: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        fold_cosine: float,
    ) -> None:
        nearest = nodes[np.arange(len(batch)), cosines.argmax(axis=1)]
        self.hosts[batch] = np.where(cosines.max(axis=1) >= fold_cosine, nearest, batch)
        is_near_duplicate = np.tril(
            self.vectors[batch] @ self.vectors[batch].T >= fold_cosine, k=-1
        )
        for i in np.flatnonzero(
            is_near_duplicate.any(axis=1) & (self.hosts[batch] == batch)
        ):
            self.hosts[batch[i]] = next(
                iter(batch[is_near_duplicate[i] & (self.hosts[batch] == batch)]),
                batch[i],
            )

    def _link_back(self, adjacency: np.ndarray, batch: np.ndarray) -> None:
        """Add reverse edges for the new nodes, and prune adjacency lists that exceed the maximum degree."""
        rows, cols = np.nonzero(adjacency[batch] != NO_NODE)
        order = np.argsort(adjacency[batch[rows], cols], kind="stable")
        sources = batch[rows[order]]
        targets = adjacency[batch[rows], cols][order]
        target_ids, first_idx, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        max_degree = adjacency.shape[1]
        for pos in range(0, counts.max(initial=0), DEGREE):
            nodes = target_ids[counts > pos]
            starts = first_idx[counts > pos] + pos
            pending = counts[counts > pos] - pos
            offsets = np.arange(min(DEGREE, pending.max()))
            added = np.where(
                offsets < pending[:, None],
                sources.take(starts[:, None] + offsets, mode="clip"),
                NO_NODE,
            )
            candidates = -np.sort(-np.hstack([adjacency[nodes], added]), axis=1)
            needs_pruning = candidates[:, max_degree] != NO_NODE
            adjacency[nodes] = candidates[:, :max_degree]
            adjacency[nodes[needs_pruning]] = self._select(
                nodes[needs_pruning], candidates[needs_pruning], max_degree
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select the nearest candidates, preferring those closer to the node than to any already selected neighbour."""
        cosines = (self.vectors[candidates] @ self.vectors[nodes, :, None])[..., 0]
        order = np.argsort(np.where(candidates == NO_NODE, np.inf, -cosines), axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_dominated = candidates == NO_NODE
        for i in range(candidates.shape[1]):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_dominated, axis=1, kind="stable")[:, :count], 1
        )


def layer_sizes(count: int) -> list[int]:
    """Return the size of each layer for an index of ``count`` vectors, bottom layer first."""
    sizes = [count]
    while sizes[-1] > 2 * DEGREE:
        sizes.append(sizes[-1] // DEGREE)
    return sizes
