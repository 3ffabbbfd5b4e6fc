"""Cosine similarity range search over the vectors of one shard, with recall validation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quillgraph.llm.arrays import sizes_to_offsets, ranges, run_offsets
from quillgraph.llm.hnsw import BATCH_SIZE, NO_NODE, HnswIndex

MIN_BEAM = 16
# Searches that need a wider beam fall back to a brute-force scan, which is exact and faster at that point.
MAX_BEAM_WIDTH = 512
AUDIT_QUERIES = 512
# The index uses float32, so the candidate threshold is slightly looser than the exact check.
ROUNDING_TOLERANCE = 1e-3
VERIFY_BLOCK_SIZE = 4096


class Matches(NamedTuple):
    """Indices of ``queries`` and indexed ``members``, with a boolean matrix marking the matching pairs."""

    queries: np.ndarray
    members: np.ndarray
    is_link: np.ndarray


class _CandidateHits(NamedTuple):
    """Candidate pairs of ``queries`` and ``nodes``, plus the queries that need a full ``scan``."""

    queries: np.ndarray
    nodes: np.ndarray
    scan: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors in float64. Scaling first avoids overflow and underflow when squaring extreme values."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(float)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def normalize_to_float32(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors to float32, in blocks to avoid holding a full float64 copy in memory."""
    normalized = np.empty(vectors.shape, np.float32)
    for start in range(0, len(vectors), VERIFY_BLOCK_SIZE):
        normalized[start : start + VERIFY_BLOCK_SIZE] = unit(
            vectors[start : start + VERIFY_BLOCK_SIZE]
        )
    return normalized


class RangeSearch:
    """Searches an HNSW ``graph`` for cosine similarities of at least ``threshold``, given its original ``vectors``."""

    def __init__(self, graph: HnswIndex, vectors: np.ndarray, threshold: float):
        self._graph = graph
        self._vectors = vectors
        self._threshold = threshold
        self._by_host = np.argsort(graph.hosts, kind="stable")
        self._hosted = np.bincount(graph.hosts, minlength=len(vectors))
        self._first_hosted = sizes_to_offsets(self._hosted)
        # A query can match a vector merged into a node without matching the node itself, so widen each
        # node's threshold by the largest angle to any of its merged vectors.
        radii = np.zeros(len(vectors))
        for merged in _cut(np.flatnonzero(self._hosted == 0), VERIFY_BLOCK_SIZE):
            cosines = np.einsum(
                "ij,ij->i", unit(vectors[merged]), unit(vectors[graph.hosts[merged]])
            )
            np.maximum.at(radii, graph.hosts[merged], np.arccos(cosines.clip(-1, 1)))
        self._node_thresholds = (
            np.cos((math.acos(threshold) + radii).clip(max=np.pi)) - ROUNDING_TOLERANCE
        )

    def audited_beam(self, min_recall: float) -> tuple[int, float]:
        """Double the beam width until recall against brute force reaches ``min_recall``; return the width and recall.

        Two query sets must pass. The first samples the shard's own vectors, since a shard is a random subset of
        all vectors. These may have few neighbours, so the second rotates each one to just within the threshold.
        """
        rng = np.random.default_rng(0)
        sample_indices = rng.choice(
            len(self._vectors), min(len(self._vectors), AUDIT_QUERIES), replace=False
        )
        sample = unit(self._vectors[sample_indices])
        audits = [
            (sample, sample_indices),
            (self._turned(sample, rng), np.full(len(sample_indices), NO_NODE)),
        ]
        audits = [(*audit, self._counts(*audit, math.inf)) for audit in audits]
        beam = MIN_BEAM
        while (
            recall := min(self._recall(*audit, beam) for audit in audits)
        ) < min_recall:
            beam *= 2
        return beam, recall

    def neighbours(self, queries: np.ndarray, beam: float) -> Iterator[Matches]:
        """Yield matches found by the index and verified by exact cosine similarity, as matrices of bounded size."""
        return self._verified(queries, self._hits(queries, beam))

    def own_links(self, beam: float) -> Iterator[Matches]:
        """Yield ``neighbours`` among the indexed vectors. Each pair appears once, whichever side found it."""
        hits = self._hits(self._vectors, beam)
        num_vectors = len(self._vectors)
        pair_keys = np.append(
            np.sort(hits.queries * num_vectors + hits.nodes), num_vectors**2
        )
        is_full_scan = np.isin(np.arange(num_vectors), hits.scan)
        for queries, members, is_link in self._verified(self._vectors, hits):
            is_link &= queries[:, None] != members
            row_mask = is_link.any(axis=1)
            col_mask = is_link.any(axis=0)
            queries = queries[row_mask]
            members = members[col_mask]
            is_link = is_link[np.ix_(row_mask, col_mask)]
            hosts, host_indices = np.unique(
                self._graph.hosts[queries], return_inverse=True
            )
            reverse_keys = members * num_vectors + hosts[:, None]
            is_mutual = (
                pair_keys[np.searchsorted(pair_keys, reverse_keys)] == reverse_keys
            ) | is_full_scan[members]
            yield Matches(
                queries,
                members,
                is_link & ((queries[:, None] < members) | ~is_mutual[host_indices]),
            )

    def _hits(self, queries: np.ndarray, beam: float) -> _CandidateHits:
        pending = np.arange(len(queries))
        candidates = [np.empty((2, 0), np.int64)]
        while len(pending) and beam <= MAX_BEAM_WIDTH:
            saturated = []
            for rows in _cut(pending, BATCH_SIZE):
                nodes, cosines = self._graph.search(unit(queries[rows]), beam)
                is_candidate = cosines >= self._node_thresholds[nodes]
                # A beam more than half full of neighbours may have evicted others, so retry with a wider one.
                is_saturated = 2 * is_candidate.sum(axis=1) > beam
                is_candidate[is_saturated] = False
                candidates.append(
                    [rows[np.nonzero(is_candidate)[0]], nodes[is_candidate]]
                )
                saturated.append(rows[is_saturated])
            pending = np.concatenate(saturated)
            beam = 4 * beam
        pairs = np.hstack(candidates)
        return _CandidateHits(*pairs[:, np.argsort(pairs[0], kind="stable")], pending)

    def _verified(self, queries: np.ndarray, hits: _CandidateHits) -> Iterator[Matches]:
        def compute_matches(rows: np.ndarray, members: np.ndarray) -> Iterator[Matches]:
            query_vectors = unit(queries[rows])
            for block in _cut(members, VERIFY_BLOCK_SIZE):
                yield Matches(
                    rows,
                    block,
                    query_vectors @ unit(self._vectors[block]).T >= self._threshold,
                )

        for rows in _cut(hits.scan, BATCH_SIZE):
            yield from compute_matches(rows, np.arange(len(self._vectors)))
        for start, stop in pairwise(
            [*run_offsets(hits.queries)[:-1:BATCH_SIZE], len(hits.queries)]
        ):
            (rows, row_indices), (nodes, node_indices) = (
                np.unique(side[start:stop], return_inverse=True) for side in hits[:2]
            )
            is_hit = np.zeros((len(rows), len(nodes)), bool)
            is_hit[row_indices, node_indices] = True
            members = self._by_host[
                ranges(self._first_hosted[nodes], self._hosted[nodes])
            ]
            for _, block, is_match in compute_matches(rows, members):
                yield Matches(
                    rows,
                    block,
                    is_match
                    & is_hit[:, np.searchsorted(nodes, self._graph.hosts[block])],
                )

    def _recall(
        self,
        queries: np.ndarray,
        self_indices: np.ndarray,
        true_counts: np.ndarray,
        beam: int,
    ) -> float:
        """Return recall macro-averaged over queries, so that one large cluster cannot dominate the result."""
        if beam > MAX_BEAM_WIDTH or not true_counts.any():
            return 1.0
        return float(
            np.mean(
                self._counts(
                    queries[true_counts > 0], self_indices[true_counts > 0], beam
                )
                / true_counts[true_counts > 0]
            )
        )

    def _counts(
        self, queries: np.ndarray, self_indices: np.ndarray, beam: float
    ) -> np.ndarray:
        """Count the neighbours found for each query, excluding its self-match in ``self_indices``."""
        counts = np.zeros(len(queries))
        for rows, members, is_link in self.neighbours(queries, beam):
            counts[rows] += (is_link & (self_indices[rows, None] != members)).sum(
                axis=1
            )
        return counts

    def _turned(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        orthogonal = rng.normal(size=vectors.shape)
        orthogonal -= np.einsum("ij,ij->i", orthogonal, vectors)[:, None] * vectors
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-300)
        angle = 0.999 * math.acos(self._threshold)
        return math.cos(angle) * vectors + math.sin(angle) * orthogonal


def _cut(indices: np.ndarray, size: int) -> list[np.ndarray]:
    return [indices[start : start + size] for start in range(0, len(indices), size)]
