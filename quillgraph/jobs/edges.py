"""Jobs that reshape the collaboration edges for storage, analysis and visualization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE
from quillgraph.graph.degrees import neighbor_multiplicities
from quillgraph.graph.model import (
    ENDPOINT_COLUMNS,
    Graph,
    symmetrize_edges,
    canonicalize_edges,
)
from quillgraph.graph.pagerank import incremental_pagerank
from quillgraph.jobs.common import (
    load_author_network,
    select_author_metrics,
    is_internal,
    read_author_graph,
    rename_endpoints_for_storage,
)
from quillgraph.jobs.vertices import encode_job_titles
from quillgraph.operators.joins import lookup
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs


@job
def edge_direction_fix(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Canonicalize edges so the smaller id comes first. Writes ``edges`` as CSV without modifying the input."""
    edges = canonicalize_edges(
        read_table(spark, data, "collaborations"), "src_id", "dst_id"
    )
    Outputs(spark, out_dir)["edges"].write_csv(edges)
    return edges


@job
def parallel_edges_merge(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate parallel edges. They describe one collaboration, so keep the row with most papers, not the sum."""
    merged = read_author_graph(spark, data).simple_edges(
        F.max(F.struct("papers", "citations", "weight")).alias("fullest"),
        F.count("*").alias("merged_rows"),
    )
    return rename_endpoints_for_storage(
        merged.select(*ENDPOINT_COLUMNS, "fullest.*", "merged_rows")
    )


@job
def symmetric_weighted_edges(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every weighted edge in both directions, for tools that only support directed graphs."""
    edges = symmetrize_edges(load_author_network(spark, data).edges, flag="is_reversed")
    return rename_endpoints_for_storage(
        edges.select(*ENDPOINT_COLUMNS, "weight", "is_reversed")
    )


@job
def neighbor_lists(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build each researcher's adjacency list, sorted by id, with the number of edge rows per neighbor.

    A high-degree vertex produces one large row. ``neighbor_multiplicities`` returns the same data in long format.
    """
    network = load_author_network(spark, data)
    adjacency_lists = (
        neighbor_multiplicities(network)
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("dst", "edge_rows"))).alias("entries")
        )
    )
    entries = F.coalesce("entries", F.array())
    return select_author_metrics(
        network.annotate(adjacency_lists),
        F.size(entries).cast("bigint").alias("neighbors"),
        entries["dst"].alias("neighbor_ids"),
        entries["edge_rows"].alias("edge_counts"),
    )


@job
def internal_subgraph(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Drop external authors and their edges, and enrich the remaining edges with both endpoints' attributes.

    Writes the tables ``vertices`` and ``edges``.
    """
    author_graph = read_author_graph(spark, data)
    out = Outputs(spark, out_dir)
    internal_authors = author_graph.vertices.where(is_internal(outsider))
    vertices = out["vertices"].write(
        select_author_metrics(internal_authors, "author_name", "job_title")
    )
    enriched_edges = _described(
        Graph(vertices.toDF("id", "name", "title"), author_graph.edges),
        "papers",
        "citations",
        "weight",
    )
    return out["edges"].write(enriched_edges)


@job
def network_view_export(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Export the internal network for visualization, with PageRank for node size and a job title code for color.

    Writes the tables ``nodes`` and ``edges``.
    """
    internal_graph = (
        read_author_graph(spark, data).subgraph(is_internal(outsider)).stashed()
    )
    ranked = incremental_pagerank(
        internal_graph.with_edges(symmetrize_edges(internal_graph.edges))
    )
    encoded = lookup(
        ranked, encode_job_titles(read_table(spark, data, "author_nodes")), "job_title"
    )
    out = Outputs(spark, out_dir)
    nodes = out["nodes"].write(
        encoded.selectExpr(
            "id", "author_name AS name", "job_title_num AS code", "pagerank"
        )
    )
    return out["edges"].write(_described(Graph(nodes, internal_graph.edges), "weight"))


def _described(graph: Graph, *edge_columns: str) -> DataFrame:
    """Return the non-dangling edges with their source columns, destination columns and ``edge_columns``."""
    vertex_columns = graph.vertices.columns
    triplets = rename_endpoints_for_storage(graph.triplets(*vertex_columns[1:]))
    return triplets.select(
        *[
            f"{endpoint}_{column}"
            for endpoint in ENDPOINT_COLUMNS
            for column in vertex_columns
        ],
        *edge_columns,
    )
