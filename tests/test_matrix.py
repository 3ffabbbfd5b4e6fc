"""Tests for matrix-based PageRank, whose iterations shuffle per-vertex sums regardless of the edge count."""

import random

from pyspark.sql import functions as F

from quillgraph.graph import matrix
from quillgraph.graph.model import Graph
from quillgraph.graph.pagerank import converged_pagerank, compressed_pagerank
from quillgraph.plans.sizing import BROADCAST_THRESHOLD_KEY, applied
from quillgraph.plans.workspace import stash
from tests.brute import graphs
from tests.failures import losing_work
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    build_graph,
    get_shuffle_write_bytes,
)


def generate_weighted_edges(
    num_vertices: int, count: int
) -> list[tuple[int, int, float]]:
    rng = random.Random(num_vertices)
    return [
        (*rng.sample(range(num_vertices), 2), rng.uniform(0.5, 9)) for _ in range(count)
    ]


def test_compressed_pagerank_has_bounded_shuffle_bytes_per_edge(spark):
    graph = build_graph(spark, range(5000), generate_weighted_edges(5000, 80_000))
    bytes_before = get_shuffle_write_bytes(spark)
    ranks_df = compressed_pagerank(
        Graph(graph.vertices.withColumn("members", F.lit(2)), graph.edges)
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 150 * 80_000
    assert_same_rows(ranks_df.agg(F.avg("pagerank")), [(1.0,)], tolerance=1e-7)


def test_joining_edges_to_vertex_indices_avoids_sort_merge_join(spark, monkeypatch):
    plans = []

    def capture_plan_and_stash(df):
        plans.append(get_executed_plan(df))
        return stash(df)

    monkeypatch.setattr(matrix, "stash", capture_plan_and_stash)
    graph = build_graph(
        spark, range(100), generate_weighted_edges(100, 500)
    ).without_dangling()
    with applied(spark, {BROADCAST_THRESHOLD_KEY: "-1"}), matrix.as_matrix(
        graph
    ) as tiled_matrix:
        assert tiled_matrix.outflows().agg(F.sum("outflow")).first()[0] == 500
    assert "Join" in plans[-1] and "SortMergeJoin" not in plans[-1]


def test_weighted_pagerank_is_fault_tolerant_with_many_partitions_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr("quillgraph.graph.matrix.MAX_PART_VERTICES", 20)
    monkeypatch.setattr("quillgraph.graph.matrix.TILE_VERTICES", 1)
    edges = [
        *generate_weighted_edges(90, 200),
        *[(0, leaf, 1.0) for leaf in range(1, 95)],
    ]
    graph = build_graph(spark, range(100), edges)
    expected = graphs.pagerank(range(100), graphs.build_adjacency(edges, weighted=True))
    with losing_work(spark):
        ranks = converged_pagerank(graph, F.col("weight")).toArrow()
    assert_same_rows(ranks, expected.items(), tolerance=1e-7)
