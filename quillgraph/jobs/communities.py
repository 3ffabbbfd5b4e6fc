"""Community detection jobs for the researcher and keyword networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE
from quillgraph.graph.labels import propagate_labels
from quillgraph.graph.louvain import DEFAULT_ATTEMPTS, louvain
from quillgraph.graph.model import Graph, symmetrize_edges
from quillgraph.jobs.common import (
    load_author_network,
    select_author_metrics,
    is_internal,
    read_author_graph,
    read_keyword_graph,
)
from quillgraph.operators.ranking import first_by
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource


@job
def keyword_label_propagation(
    spark: SparkSession, data: DataSource, steps: int = 10
) -> DataFrame:
    """Detect topics in the keyword network by label propagation, weighting every edge row equally."""
    labeled_vertices = propagate_labels(
        read_keyword_graph(spark, data).without_dangling(), steps
    )
    return labeled_vertices.withColumnRenamed("id", "keyword_id")


@job
def keyword_communities_weighted(
    spark: SparkSession, data: DataSource, steps: int = 10
) -> DataFrame:
    """Detect topics by label propagation weighted by shared papers, and report their size, weight and top keyword."""
    network = read_keyword_graph(spark, data).without_dangling()
    weight = F.col("shared_papers")
    valid_network = network.with_edges(
        network.edges.where((weight > 0) & (weight < float("inf")))
    )
    network = network.with_edges(
        stash(valid_network.simple_edges(F.sum(weight).alias("shared_papers")))
    )
    labeled_vertices = propagate_labels(network, steps, weight)

    is_intra_community = F.expr("src < dst AND src_community = dst_community")
    vertex_weights = (
        network.at_ends(
            symmetrize_edges(network.edges), labeled_vertices.select("id", "community")
        )
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.sum(weight).alias("strength"),
            F.sum(F.when(is_intra_community, weight)).alias("inner_weight"),
        )
    )
    top_keyword = first_by(F.struct("id", "keyword"), -F.col("strength"), "id")
    return (
        labeled_vertices.join(vertex_weights, "id", "left")
        .fillna(0.0, ["strength", "inner_weight"])
        .groupBy("community")
        .agg(
            F.count("*").alias("members"),
            F.sum("inner_weight").alias("inner_weight"),
            top_keyword["id"].alias("top_keyword_id"),
            top_keyword["keyword"].alias("top_keyword"),
        )
    )


@job
def louvain_communities(
    spark: SparkSession,
    data: DataSource,
    attempts: int = DEFAULT_ATTEMPTS,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Run unweighted Louvain on the internal researchers who have at least one internal collaborator."""
    communities = louvain(
        read_author_graph(spark, data).subgraph(is_internal(outsider)),
        attempts=attempts,
    )
    return select_author_metrics(communities, "author_name", "community", "modularity")


@job
def louvain_weighted(
    spark: SparkSession,
    data: DataSource,
    attempts: int = DEFAULT_ATTEMPTS,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Run Louvain on the internal researchers, weighting edges by joint papers and citations."""
    communities = _weighted_louvain(
        read_author_graph(spark, data).subgraph(is_internal(outsider)),
        attempts=attempts,
    )
    return select_author_metrics(communities, "author_name", "community", "modularity")


@job
def louvain_full_network(
    spark: SparkSession, data: DataSource, attempts: int = DEFAULT_ATTEMPTS
) -> DataFrame:
    """Run Louvain on all authors, including external ones, weighting edges by joint papers and citations."""
    communities = _weighted_louvain(load_author_network(spark, data), attempts=attempts)
    return select_author_metrics(
        communities, "community", "community_size", "modularity"
    )


def _weighted_louvain(network: Graph, attempts: int) -> DataFrame:
    return louvain(
        network.with_edges(network.edges.where("weight > 0")), F.col("weight"), attempts
    )
