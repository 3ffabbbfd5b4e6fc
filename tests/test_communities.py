"""Tests for community detection quality and the reported labels, sizes and modularity."""

from collections import Counter

import pytest
from pyspark.sql import Row

from tests.brute import graphs


@pytest.mark.parametrize(
    ("name", "scope", "weighted"),
    [
        ("louvain_communities", "internal", False),
        ("louvain_weighted", "internal", True),
        ("louvain_full_network", "full", True),
    ],
)
def test_louvain_modularity_is_within_tolerance_of_sequential_baseline(
    job_result, data, name, scope, weighted
):
    adjacency = graphs.build_adjacency(
        graphs.scopes(*graphs.authors(data))[scope][1], weighted
    )
    rows = [Row(**row) for row in job_result(name, data).to_pylist()]
    community_by_author = {row.author_id: row.community for row in rows}
    assert (
        len(rows) == len(adjacency) and community_by_author.keys() == adjacency.keys()
    )
    modularity = graphs.modularity(adjacency, community_by_author)
    assert (
        modularity
        >= graphs.modularity(adjacency, graphs.sequential_louvain(adjacency)) - 0.03
    )
    components = graphs.find_connected_components(adjacency)
    community_sizes = Counter(community_by_author.values())
    for row in rows:
        assert row.modularity == pytest.approx(modularity)
        assert community_by_author[row.community] == row.community <= row.author_id
        assert components[row.author_id] == components[row.community]
        assert (
            "community_size" not in row
            or row.community_size == community_sizes[row.community]
        )
