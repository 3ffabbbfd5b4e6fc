"""End-to-end pipelines that compute network metrics from stored pages or edge files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE, UNKNOWN
from quillgraph.graph.louvain import louvain
from quillgraph.graph.model import Graph, symmetrize_edges
from quillgraph.graph.pagerank import converged_pagerank, incremental_pagerank
from quillgraph.graph.triangles import local_clustering
from quillgraph.jobs.collaborations import build_network
from quillgraph.jobs.common import (
    select_author_metrics,
    build_scoped_graph,
    rename_endpoints_for_storage,
)
from quillgraph.jobs.exports import reconcile_edge_files
from quillgraph.jobs.pages import articles, latest, profile_id
from quillgraph.operators.joins import lookup
from quillgraph.plans.concurrency import create_isolated_session, run_concurrently
from quillgraph.plans.sizing import spread
from quillgraph.plans.workspace import reopen_in_session, stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.folders import read_folder, require_output_outside_input
from quillgraph.sources.store import Outputs


@job
def pages_to_network_study(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Compute each author's degree, triangle count and PageRank in both scopes from stored staff article pages.

    Writes the ``listings`` table, and the network as the ``vertices`` and ``edges`` CSV files. Skips
    malformed pages and pages from profiles that are not on the staff list.
    """
    out = Outputs(spark, out_dir)
    listings = out["listings"].write(build_listings_from_pages(spark, data))
    network = build_scoped_graph(
        build_network(listings, data, out, outsider), outsider
    ).stashed()
    ranks = incremental_pagerank(
        network.with_edges(symmetrize_edges(network.edges))
    ).select(network.key("id", "pagerank"))
    # The network has one edge per pair, so a vertex's degree equals its neighbor count.
    metric_exprs = ("neighbors AS total_degree", "triangles", "pagerank")
    metrics = local_clustering(network).join(ranks, network.key("id"))
    return metrics.selectExpr(
        "scope", "author_name", "id AS author_id", "job_title", *metric_exprs
    )


@job
def edge_files_weighted_study(
    spark: SparkSession,
    data: DataSource,
    folder: str,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Compute each author's strength, weighted PageRank and community in both scopes from a folder of edge files.

    Reads the files like ``graph_files_reconcile``, so counts may be fractional, and also writes that job's outputs.
    Edges with a missing count are excluded and listed in the ``unweighted`` report. Authors with no
    positive-weight edge have a null community. Writes the result to the ``measures`` table.
    """
    require_output_outside_input(spark, out_dir, folder)
    out = Outputs(spark, out_dir)
    input_graph, _ = reconcile_edge_files(read_folder(spark, folder), data, out)
    out["unweighted"].write_csv(
        rename_endpoints_for_storage(
            input_graph.edges.where("weight IS NULL").drop("weight")
        )
    )
    weighted_edges = input_graph.with_edges(
        input_graph.edges.where("weight > 0")
    ).simple_edges(F.sum("weight").alias("weight"))
    network = build_scoped_graph(
        input_graph.with_edges(weighted_edges), outsider
    ).stashed()
    vertex_key = network.key("id")
    vertex_ids = stash(network.vertices.select(vertex_key))

    def run_isolated(algorithm: Callable[[Graph, Column], DataFrame]) -> DataFrame:
        session = create_isolated_session(spark)
        graph = Graph(
            reopen_in_session(vertex_ids, session),
            reopen_in_session(network.edges, session),
            network.by,
        )
        return reopen_in_session(stash(algorithm(graph, F.col("weight"))), spark)

    ranks, communities = run_concurrently(
        spark, partial(run_isolated, converged_pagerank), partial(run_isolated, louvain)
    )
    strengths = (
        symmetrize_edges(network.edges)
        .groupBy(network.key("src"))
        .sum("weight")
        .toDF(*vertex_key, "strength")
    )
    metrics = (
        network.annotate(strengths, strength=0.0)
        .join(ranks, vertex_key)
        .join(communities, vertex_key, "left")
    )
    return out["measures"].write(
        select_author_metrics(
            metrics, "author_name", "strength", "pagerank", "community", "modularity"
        )
    )


def build_listings_from_pages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build one listing per article on a staff profile, using the article's latest valid fetch."""
    staff_profiles = (
        read_table(spark, data, "staff")
        .groupBy(profile_id("profile_link"))
        .agg(F.max_by("researcher", "staff_no").alias("research_name"))
        .where("profile_id != ''")
    )
    fetches = articles(spread(read_table(spark, data, "stored_pages")))
    latest_fetches = fetches.groupBy("url").agg(
        *map(latest, ("title", "authors", "citation")), profile_id("url")
    )
    return lookup(latest_fetches, staff_profiles, "profile_id", "inner").select(
        "research_name",
        "title",
        F.nullif("authors", F.lit(UNKNOWN)).alias("author_list"),
        F.col("citation").alias("citation_count"),
    )
