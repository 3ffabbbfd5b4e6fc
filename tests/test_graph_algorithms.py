"""Tests for graph algorithms, covering known results and code paths that only large graphs trigger."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from quillgraph.graph.components import connected_components
from quillgraph.graph.labels import propagate_labels
from quillgraph.graph.links import laid_out
from quillgraph.graph.louvain import louvain
from quillgraph.graph.model import Graph, symmetrize_edges
from quillgraph.graph.pagerank import converged_pagerank, incremental_pagerank
from quillgraph.graph.triangles import (
    estimate_clustering,
    local_clustering,
    overall_clustering,
)
from quillgraph.plans import sizing
from quillgraph.plans.workspace import stash
from tests.brute import graphs
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    build_graph,
    build_graph_copies,
    to_tuples,
)

# A triangle with a tail (the tests add an isolated vertex), and two triangles joined by a bridge.
TRIANGLE_WITH_TAIL_EDGES = [(0, 1), (0, 2), (1, 2), (2, 3), (3, 4)]
BRIDGED_TRIANGLES_EDGES = [(0, 1), (0, 2), (1, 2), (2, 3), (3, 4), (3, 5), (4, 5)]


def collect_sorted_by_id(df, column):
    return [value for _, value in sorted(to_tuples(df.select("id", column)))]


def generate_edges_with_hubs(num_vertices: int, seed: int) -> list[tuple[int, int]]:
    """Generate sparse random edges with duplicates, self-loops and four hubs whose neighbourhoods overlap."""
    rng = random.Random(seed)
    sparse_edges = [
        (rng.randrange(num_vertices - 5), rng.randrange(num_vertices - 5))
        for _ in range(num_vertices)
    ]
    return sparse_edges + [
        (hub, rng.randrange(num_vertices - 20))
        for hub in range(4)
        for _ in range(num_vertices // 2)
    ]


def test_pagerank_is_unchanged_by_duplicating_every_edge(spark):
    ranks = collect_sorted_by_id(
        incremental_pagerank(
            build_graph(spark, range(6), TRIANGLE_WITH_TAIL_EDGES * 2)
        ),
        "pagerank",
    )
    assert ranks == pytest.approx(
        [0.459532, 0.654834, 1.211442, 1.489258, 1.725402, 0.459532], abs=1e-6
    )


def test_pagerank_on_symmetrized_edges(spark):
    graph = build_graph(spark, range(6), TRIANGLE_WITH_TAIL_EDGES)
    ranks = collect_sorted_by_id(
        incremental_pagerank(graph.with_edges(symmetrize_edges(graph.edges))),
        "pagerank",
    )
    assert ranks == pytest.approx(
        [1.117463, 1.117463, 1.650782, 1.238339, 0.701068, 0.174885], abs=1e-6
    )


@pytest.mark.parametrize(("steps", "lone_edge"), [(10, [6, 7]), (9, [7, 6])])
def test_label_propagation_converges_but_oscillates_on_isolated_edge(
    spark, steps, lone_edge
):
    labels_df = propagate_labels(
        build_graph(spark, range(9), [*BRIDGED_TRIANGLES_EDGES, (6, 7)]), steps
    )
    assert collect_sorted_by_id(labels_df, "community") == [
        0,
        0,
        0,
        2,
        2,
        2,
        *lone_edge,
        8,
    ]


@pytest.mark.parametrize(
    ("extra", "ways"),
    [
        (BRIDGED_TRIANGLES_EDGES + [(1, 1)], 1),
        ([edge[::-1] for edge in BRIDGED_TRIANGLES_EDGES], 2),
    ],
)
def test_clustering_ignores_duplicates_and_self_loops_but_not_direction(
    spark, extra, ways
):
    graph = build_graph(spark, range(6), BRIDGED_TRIANGLES_EDGES + extra)
    expected = [
        (vertex, 1, lcc * ways / 2, lcc)
        for vertex, lcc in enumerate([1.0, 1.0, 1 / 3, 1 / 3, 1.0, 1.0])
    ]
    assert_same_rows(local_clustering(graph).drop("neighbors"), expected)
    assert_same_rows(overall_clustering(graph), [(6, 2, 7 / 18 * ways, 7 / 9, 0.6)])


def test_finds_all_triangles_when_adjacency_lists_are_chunked(spark, monkeypatch):
    monkeypatch.setattr("quillgraph.graph.triangles.FAN_SIZE", 2)
    edges = {
        *generate_edges_with_hubs(60, seed=2),
        *combinations(range(30, 45), 2),
        *[(44, dst) for dst in range(30, 36)],
    }
    neighbors = graphs.neighbors(range(60), edges)
    expected = []
    for vertex in range(60):
        pair_edge_counts = [
            ((a, b) in edges) + ((b, a) in edges)
            for a, b in combinations(neighbors[vertex], 2)
        ]
        expected.append(
            (
                vertex,
                sum(map(bool, pair_edge_counts)),
                sum(pair_edge_counts) / max(2 * len(pair_edge_counts), 1),
            )
        )
    clustering_df = local_clustering(build_graph(spark, range(60), sorted(edges)))
    assert_same_rows(clustering_df.select("id", "triangles", "lcc_directed"), expected)


def test_clustering_estimate_increases_sample_size_when_triangles_are_rare(spark):
    bipartite = [(left, right) for left in range(20) for right in range(20, 40)]
    [row] = estimate_clustering(
        build_graph(spark, range(40), [*bipartite, (0, 1)]), wedge_budget=500
    ).collect()
    assert row.triangles == 20


def test_connected_components_of_long_chains(spark):
    edges = [
        (vertex, vertex + 1) for vertex in range(2999) if vertex not in (4, 5, 1700)
    ]
    expected = graphs.find_connected_components(graphs.neighbors(range(3000), edges))
    components_df = connected_components(build_graph(spark, range(3000), edges))
    assert_same_rows(
        components_df, [(vertex, *component) for vertex, component in expected.items()]
    )


def test_louvain_finds_two_bridged_triangles(spark):
    expected = [(vertex, vertex // 3 * 3, 3, 5 / 14) for vertex in range(6)]
    assert_same_rows(
        louvain(build_graph(spark, range(7), BRIDGED_TRIANGLES_EDGES)), expected
    )


def test_louvain_finds_planted_communities(spark):
    rng = random.Random(2)
    edges = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if rng.random() < (0.3 if a // 15 == b // 15 else 0.01)
    ]
    adjacency = graphs.build_adjacency(edges, weighted=False)
    communities_df = louvain(build_graph(spark, range(150), edges))
    modularity = graphs.modularity(
        adjacency, dict(to_tuples(communities_df.select("id", "community")))
    )
    assert (
        modularity
        >= graphs.modularity(adjacency, graphs.sequential_louvain(adjacency)) - 0.03
    )


def test_louvain_modularity_is_comparable_to_sequential_on_small_graphs(spark):
    def generate_small_graph(seed: int) -> list[tuple]:
        rng = random.Random(seed)
        num_vertices = rng.randint(4, 24)
        degree = rng.uniform(1.5, 5)
        pairs = [
            pair
            for pair in combinations(range(num_vertices), 2)
            if rng.random() < degree / num_vertices
        ]
        return [(*pair, rng.paretovariate(1) if seed % 2 else 1.0) for pair in pairs]

    edge_lists = list(filter(None, map(generate_small_graph, range(1200))))
    modularity_by_copy = dict(
        to_tuples(
            louvain(build_graph_copies(spark, edge_lists), F.col("weight")).select(
                "copy", "modularity"
            )
        )
    )
    adjacencies = [graphs.build_adjacency(edges, weighted=True) for edges in edge_lists]
    sequential_modularities = [
        graphs.modularity(adjacency, graphs.sequential_louvain(adjacency))
        for adjacency in adjacencies
    ]
    modularity_deltas = [
        modularity_by_copy[copy] - modularity
        for copy, modularity in enumerate(sequential_modularities)
    ]
    assert min(modularity_deltas) >= -0.03
    assert sum(modularity_deltas) > 0


def test_louvain_finds_two_cliques_with_degree_over_1000(spark):
    vertices_df = spark.range(2100)
    edges_df = vertices_df.selectExpr(
        "id AS src", "explode(sequence(id, id div 1050 * 1050 + 1049)) AS dst"
    )
    communities_df = louvain(Graph(vertices_df, edges_df)).drop("id").distinct()
    assert_same_rows(communities_df, [(0, 1050, 0.5), (1050, 1050, 0.5)])


def test_refinement_splits_communities_stuck_in_local_optimum(spark):
    clique_edges = [
        pair
        for offset in range(0, 24, 6)
        for pair in combinations(range(offset, offset + 6), 2)
    ]
    communities_df = louvain(
        build_graph(spark, range(24), [*clique_edges, (5, 6)]),
        start=F.expr("id div 12"),
    )
    assert collect_sorted_by_id(communities_df, "community") == [
        vertex // 6 * 6 for vertex in range(24)
    ]


def test_louvain_converges_on_graphs_where_synchronous_moves_oscillate(spark):
    bipartite = [(a, b) for a in range(12) for b in range(12, 24)]
    grid = [(vertex, vertex + step) for vertex in range(90) for step in (1, 10)]
    result_rows = to_tuples(
        louvain(build_graph_copies(spark, [bipartite, grid]), attempts=2)
    )
    for copy, edges in enumerate([bipartite, grid]):
        adjacency = graphs.build_adjacency(edges, weighted=False)
        membership = {row[1]: row[2] for row in result_rows if row[0] == copy}
        assert (
            graphs.modularity(adjacency, membership)
            >= graphs.modularity(adjacency, graphs.sequential_louvain(adjacency)) - 0.03
        )
        components = graphs.find_connected_components(
            graphs.neighbors(
                adjacency, [(a, b) for a, b in edges if membership[a] == membership[b]]
            )
        )
        assert membership == {
            vertex: min_id for vertex, (min_id, _) in components.items()
        }


def test_hub_edges_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("quillgraph.graph.links.MIN_SLICE_ROWS", 100)
    monkeypatch.setattr(sizing, "MIN_ROWS_PER_TASK", 100)
    star_edges_df = stash(
        symmetrize_edges(spark.range(1, 20_001).selectExpr("0L AS src", "id AS dst"))
    )
    with laid_out(star_edges_df) as partitioned_edges:
        partition_sizes = [
            count
            for _, count in partitioned_edges.rows.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert partitioned_edges.carry(spark.range(20_001)).count() == 40_000
    assert max(partition_sizes) < 40_000 / 3


def test_each_iteration_requires_one_shuffle(spark):
    state_df = spark.range(1000).withColumn("value", F.lit(1))
    with laid_out(
        stash(spark.range(1000).selectExpr("id AS src", "id * 7 % 1000 AS dst"))
    ) as partitioned_edges:
        for _ in range(3):
            state_df = (
                partitioned_edges.carry(state_df)
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum("value").alias("value"))
            )
        # One extra shuffle co-partitions the initial state with the edges.
        assert get_executed_plan(state_df).count("ENSURE_REQUIREMENTS") == 3 + 1


def test_splitting_hubs_preserves_iterative_algorithm_results(spark, monkeypatch):
    monkeypatch.setattr("quillgraph.graph.links.MIN_SLICE_ROWS", 5)
    edges = [(0, leaf) for leaf in range(1, 50)] + [
        (leaf, leaf + 2) for leaf in range(30, 58)
    ]
    graph = build_graph(spark, range(61), edges)
    original_conf = dict(spark.conf.getAll)
    expected_ranks = graphs.pagerank(
        range(61), graphs.build_adjacency(edges, weighted=False)
    )
    assert_same_rows(converged_pagerank(graph), expected_ranks.items(), tolerance=1e-7)
    assert_same_rows(
        propagate_labels(graph),
        graphs.labels(range(61), [(*edge, 1) for edge in edges]).items(),
    )
    assert spark.conf.getAll == original_conf
