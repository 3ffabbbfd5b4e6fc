"""Tests for the array-encoded search frontiers used to compute betweenness centrality."""

import random

import numpy as np
import pytest

from quillgraph.graph import fronts


def generate_random_edges(num_vertices: int, degree: int) -> list[tuple[int, int]]:
    rng = random.Random(num_vertices)
    return [
        (src, dst)
        for src in range(num_vertices)
        for dst in rng.sample(range(num_vertices), degree // 2)
    ]


@pytest.mark.parametrize("most", [1, 255, 256, 2**16, 2**32 - 1, 2**32, 1e300])
def test_frontier_encoding_round_trips_keys_and_path_counts(most):
    partition = fronts._GraphPartition(
        [{"part": 0, "counts": None}], width=19, lanes=5, before=0, hops=1
    )
    for num_visits in range(19 * 5 + 1):
        keys = np.arange(19 * 5 - num_visits, 19 * 5)
        path_counts = np.full(num_visits, float(most))
        unpacked = partition._unpacked(
            partition._packed(keys), fronts._downcast_counts(path_counts).tobytes()
        )
        assert [column.tolist() for column in unpacked] == [
            keys.tolist(),
            path_counts.tolist(),
        ]
