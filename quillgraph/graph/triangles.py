"""Exact and approximate triangle counts and clustering coefficients.

Edges are oriented towards the endpoint with the higher degree. This bounds every out-degree by
sqrt(2 x edges), even for large hubs, and each triangle is found once, from its lowest-ranked vertex
(Schank and Wagner, 2005). Out-neighbours are hash-partitioned by id into enough buckets to keep
every adjacency list short, and only lists from the same bucket are intersected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quillgraph.graph.degrees import neighbor_counts
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, symmetrize_edges
from quillgraph.operators.joins import lookup
from quillgraph.operators.pairs import pairs_within
from quillgraph.operators.ranking import top_n_per_group
from quillgraph.plans.workspace import release, stash

# Target number of vertices in the longest adjacency list.
FAN_SIZE = 1024


def local_clustering(graph: Graph) -> DataFrame:
    """Return the vertices with ``neighbors``, ``triangles``, ``lcc_directed`` and ``lcc_undirected``.

    The directed coefficient is the fraction of ordered neighbour pairs that are stored as an edge, so
    it is half the undirected coefficient when each edge is stored in only one direction.
    """
    directed_graph = graph.with_edges(
        graph.edges.withColumn("ascends", F.expr("src < dst"))
    )
    edges = stash(
        directed_graph.simple_edges(
            (F.min("ascends") != F.max("ascends")).alias("two_way")
        )
    )
    oriented_edges = stash(
        _orient_by_degree(graph, edges, neighbor_counts(graph, edges))
    )
    release(edges)
    adjacency = stash(_build_adjacency_lists(graph, oriented_edges))
    dst_adjacency = adjacency.withColumnsRenamed(
        {"src": "dst", "ahead": "dst_ahead", "mutual": "dst_mutual"}
    )
    candidates = lookup(oriented_edges, adjacency, graph.key("src"), "inner").where(
        "size(ahead) > 1 OR ahead[0] != dst"
    )
    triangles = lookup(
        candidates, dst_adjacency, graph.key("dst", "part"), "inner"
    ).withColumn("third", F.explode(F.array_intersect("ahead", "dst_ahead")))
    opposite_is_two_way = {
        "src": F.array_contains("dst_mutual", F.col("third")),
        "dst": F.array_contains("mutual", F.col("third")),
        "third": F.col("two_way"),
    }
    corners = [
        F.struct(F.col(vertex).alias("id"), flag.alias("two_way"))
        for vertex, flag in opposite_is_two_way.items()
    ]
    counts = (
        triangles.select(graph.key(F.inline(F.array(*corners))))
        .groupBy(graph.key("id"))
        .agg(F.count("*").alias("triangles"), F.count_if("two_way").alias("two_ways"))
    )
    degrees = neighbor_counts(graph, oriented_edges)
    vertex_counts = graph.annotate(
        degrees.join(counts, graph.key("id"), "left"),
        neighbors=0,
        triangles=0,
        two_ways=0,
    )
    ordered_pairs = F.greatest(
        F.col("neighbors") * (F.col("neighbors") - 1.0), F.lit(1.0)
    )
    return vertex_counts.withColumns(
        {
            "lcc_directed": (F.col("triangles") + F.col("two_ways")) / ordered_pairs,
            "lcc_undirected": 2 * F.col("triangles") / ordered_pairs,
        }
    ).drop("two_ways")


def overall_clustering(graph: Graph) -> DataFrame:
    """Return each graph's vertex and triangle counts, mean clustering coefficients and transitivity."""
    closed_wedges = F.sum("triangles")
    ordered_pairs = F.sum(F.col("neighbors") * (F.col("neighbors") - 1.0))
    return (
        local_clustering(graph)
        .groupBy(*graph.by)
        .agg(
            F.count("*").alias("vertices"),
            F.expr("sum(triangles) div 3").alias("triangles"),
            F.avg("lcc_directed").alias("mean_directed"),
            F.avg("lcc_undirected").alias("mean_undirected"),
            (2 * closed_wedges / F.greatest(ordered_pairs, F.lit(1.0))).alias(
                "transitivity"
            ),
        )
    )


def estimate_clustering(
    graph: Graph, wedge_budget: int = 250_000, relative_error: float = 0.015
) -> DataFrame:
    """Return one row with a single graph's vertex and wedge counts and its estimated clustering metrics.

    A wedge is a vertex with two of its neighbours. ``mean_clustering`` is estimated from the wedges
    among a hash-based sample of each vertex's neighbours: about ``wedge_budget`` in total, but at least
    one per vertex. ``triangles`` is estimated from a similar sample over the degree-oriented edges,
    because wedges centred on a hub are numerous and nearly all open. That sample grows until its
    relative standard error is at most ``relative_error``, so rare triangles are not missed.
    """
    edges = stash(graph.simple_edges())
    vertex_count = graph.vertices.count()
    width = math.isqrt(2 * wedge_budget // max(vertex_count, 1)) + 2
    undirected_stats = _count_closed_wedges(symmetrize_edges(edges), edges, width)
    oriented_edges = _orient_by_degree(graph, edges, neighbor_counts(graph, edges))
    while (
        oriented_stats := _count_closed_wedges(oriented_edges, edges, width)
    ).max_scale - 1 > relative_error**2 * oriented_stats.closed:
        width *= 2
    return graph.edges.sparkSession.range(1).select(
        F.lit(vertex_count).cast("bigint").alias("vertices"),
        F.lit(undirected_stats.wedges).cast("bigint").alias("wedges"),
        F.lit(undirected_stats.closed_shares / max(vertex_count, 1)).alias(
            "mean_clustering"
        ),
        F.lit(
            min(1.0, 3 * oriented_stats.closed / max(undirected_stats.wedges, 1))
        ).alias("transitivity"),
        F.lit(round(oriented_stats.closed)).cast("bigint").alias("triangles"),
    )


def _orient_by_degree(
    graph: Graph, simple_edges: DataFrame, degrees: DataFrame
) -> DataFrame:
    is_oriented = F.col("src_neighbors") <= F.col("dst_neighbors")
    src, dst = map(F.col, ENDPOINT_COLUMNS)
    endpoints = {
        "src": F.when(is_oriented, src).otherwise(dst),
        "dst": F.when(is_oriented, dst).otherwise(src),
    }
    return (
        graph.at_ends(simple_edges, degrees)
        .withColumns(endpoints)
        .select(simple_edges.columns)
    )


def _build_adjacency_lists(graph: Graph, oriented_edges: DataFrame) -> DataFrame:
    """Collect the out-neighbours (``ahead``) and their reciprocal subset (``mutual``) per ``src`` and ``part``."""
    max_out_degree = (
        oriented_edges.groupBy(graph.key("src")).count().agg(F.max("count")).first()[0]
        or 1
    )
    bucket = F.pmod(F.xxhash64("dst"), math.ceil(max_out_degree / FAN_SIZE)).alias(
        "part"
    )
    return oriented_edges.groupBy(graph.key("src", bucket)).agg(
        F.collect_list("dst").alias("ahead"),
        F.collect_list(F.when(F.col("two_way"), F.col("dst"))).alias("mutual"),
    )


def _count_closed_wedges(
    directed_edges: DataFrame, simple_edges: DataFrame, width: int
) -> Row:
    """Count all wedges and estimate how many are closed by sampling up to ``width`` edges per ``src``."""
    sampled_neighbors = (
        top_n_per_group(directed_edges, ["src"], [F.xxhash64(*ENDPOINT_COLUMNS)], width)
        .groupBy(F.col("src").alias("id"))
        .agg(F.sort_array(F.collect_list("dst")).alias("ends"))
    )
    closed_wedges = lookup(
        pairs_within(sampled_neighbors, "ends", *ENDPOINT_COLUMNS),
        simple_edges,
        ENDPOINT_COLUMNS,
        "left_semi",
    )
    closed_counts = closed_wedges.groupBy("id").agg(F.count("*").alias("hits"))
    centers = (
        directed_edges.groupBy(F.col("src").alias("id"))
        .count()
        .where("count > 1")
        .join(closed_counts, "id", "left")
    )
    wedge_count = F.expr("count * (count - 1) div 2")
    sample_size = F.least(wedge_count, F.lit(math.comb(width, 2)))
    totals = centers.agg(
        F.sum(wedge_count).alias("wedges"),
        F.sum(F.col("hits") / sample_size).alias("closed_shares"),
        F.sum(F.col("hits") * (wedge_count / sample_size)).alias("closed"),
        F.max(wedge_count / sample_size).alias("max_scale"),
    )
    return totals.fillna(0).first()
