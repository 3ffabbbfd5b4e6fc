"""Tests that external author pairs, which make up nearly all network edges, are not shuffled individually."""

import pytest

from quillgraph.jobs import collaborations
from quillgraph.sources.catalog import read_table
from quillgraph.sources.store import Outputs
from tests.support import get_shuffle_write_bytes, write_tables

PAIR_COUNT = 5 * 300 * 299 // 2


@pytest.fixture
def consortia(tmp_path) -> str:
    author_lists = [
        ", ".join(f"Member {position} Of {team}" for position in range(300))
        for team in range(5)
    ]
    listings = [
        ("Ada Brook", f"Paper {index}", names, None, "2")
        for index, names in enumerate(author_lists)
    ]
    return write_tables(
        tmp_path / "in", profile_papers=listings, staff=[(1, "Ada Brook")]
    )


def test_build_network_has_bounded_shuffle_bytes_per_edge(spark, consortia, tmp_path):
    listings_df = read_table(spark, consortia, "profile_papers")
    bytes_before = get_shuffle_write_bytes(spark)
    network = collaborations.build_network(
        listings_df, consortia, Outputs(spark, tmp_path / "out"), "Outsider"
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * PAIR_COUNT
    assert (
        network.edges.where(
            "origin = 'external' AND papers = 1 AND citations = 2"
        ).count()
        == PAIR_COUNT
    )


def test_external_edge_aggregation_has_bounded_shuffle_bytes_per_edge(spark, consortia):
    bytes_before = get_shuffle_write_bytes(spark)
    edges_df = collaborations.external_collaboration_edges(spark, consortia)
    assert edges_df.where("papers = 1 AND citations = 2").count() == PAIR_COUNT
    assert get_shuffle_write_bytes(spark) - bytes_before < 10 * PAIR_COUNT
