"""Clustering, connectivity and distance metrics for the collaboration network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE
from quillgraph.graph.blocks import weak_points
from quillgraph.graph.components import connected_components
from quillgraph.graph.degrees import neighbor_counts
from quillgraph.graph.distances import estimate_reach, nearest_seed, surroundings
from quillgraph.graph.model import ENDPOINT_COLUMNS
from quillgraph.graph.paths import shortest_paths
from quillgraph.graph.triangles import (
    estimate_clustering,
    local_clustering,
    overall_clustering,
)
from quillgraph.graph.two_hop import Neighborhoods, ball_sizes
from quillgraph.jobs.common import (
    load_author_network,
    select_author_metrics,
    build_scoped_graph,
    is_internal,
    value_by_scope,
    read_author_graph,
    rename_endpoints_for_storage,
)
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource
from quillgraph.sources.store import Outputs


@job
def clustering_report(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Compute each researcher's triangle count and local clustering coefficients in both scopes.

    Writes the mean directed coefficient per scope to the ``global_coefficients`` report.
    """
    metrics = local_clustering(
        build_scoped_graph(read_author_graph(spark, data), outsider)
    )
    report = stash(
        select_author_metrics(
            metrics,
            "author_name",
            "neighbors",
            "triangles",
            "lcc_directed",
            "lcc_undirected",
        )
    )
    mean_coefficients = report.groupBy("scope").agg(
        F.avg("lcc_directed").alias("global_coefficient")
    )
    Outputs(spark, out_dir)["global_coefficients"].write_csv(mean_coefficients)
    return report


@job
def global_clustering(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Compute the triangle count, mean clustering coefficient and transitivity of the full and internal networks."""
    return overall_clustering(
        build_scoped_graph(read_author_graph(spark, data), outsider)
    )


@job
def approx_global_clustering(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the network's clustering and triangle count without enumerating every triangle."""
    return estimate_clustering(load_author_network(spark, data))


@job
def collaboration_islands(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Find the connected components of the full and internal networks, each labeled by its smallest vertex id."""
    components = connected_components(
        build_scoped_graph(read_author_graph(spark, data), outsider)
    )
    return select_author_metrics(
        components,
        F.col("component").alias("island"),
        F.col("component_size").alias("island_size"),
    )


@job
def network_weak_points(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Find articulation points and bridges in the full and internal networks.

    Removing an author splits their component into ``pieces`` components, with ``cut_off`` vertices outside
    the largest. ``bridges`` counts the author's edges whose removal would disconnect their endpoints.
    """
    metrics = weak_points(build_scoped_graph(read_author_graph(spark, data), outsider))
    return select_author_metrics(metrics, "author_name", "pieces", "cut_off", "bridges")


@job
def two_hop_neighborhoods(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the vertices and edges within two hops of each researcher."""
    sizes = ball_sizes(Neighborhoods(load_author_network(spark, data)))
    return select_author_metrics(sizes, "neighbors", "ball_vertices", "ball_edges")


@job
def leading_staff_surroundings(
    spark: SparkSession,
    data: DataSource,
    top: int = 10,
    max_hops: int = 2,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Extract the ego networks of the internal researchers with the most collaborators, for visualization.

    Returns one row per ``centre_id`` and edge in its ego network, with each endpoint's hop count from the center.
    """
    network = load_author_network(spark, data)
    network = network.with_edges(network.simple_edges()).stashed()
    staff = network.vertices.where(is_internal(outsider))
    staff_degrees = neighbor_counts(network, network.edges).join(
        staff, "id", "left_semi"
    )
    ego_networks = surroundings(
        network, staff_degrees.orderBy(F.desc("neighbors"), "id").limit(top), max_hops
    )
    return ego_networks.triplets("hops").selectExpr(
        "centre AS centre_id", "src AS src_id", "src_hops", "dst AS dst_id", "dst_hops"
    )


@job
def chosen_person_paths(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    name: str = "Ilvexa Quorrandel",
    full_hops: int = 200,
    internal_hops: int = 30,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Compute shortest paths from the named author to every vertex within the hop limit, in both scopes.

    Every vertex matching ``name`` is a source. Each reachable vertex gets its distance in ``hops``, the number
    of shortest ``paths``, the last intermediate vertex ``via_id``, and the source's ``dependency`` on it for
    reaching other vertices. Writes the subgraph around each source to the ``edges`` table.
    """
    network = build_scoped_graph(read_author_graph(spark, data), outsider)
    sources = network.vertices.where(F.col("author_name") == name)
    subgraphs = shortest_paths(
        network,
        sources.withColumn("max_hops", value_by_scope(full_hops, internal_hops)),
    )
    source_id = F.col("source").alias("centre_id")
    Outputs(spark, out_dir)["edges"].write(
        rename_endpoints_for_storage(
            subgraphs.edges.select("scope", source_id, *ENDPOINT_COLUMNS)
        )
    )
    metric_columns = ("hops", "paths", "via_id", "dependency")
    return subgraphs.vertices.select(
        "scope",
        source_id,
        F.col("id").alias("author_id"),
        "author_name",
        *metric_columns,
    )


@job
def approx_reach(spark: SparkSession, data: DataSource, max_hops: int = 4) -> DataFrame:
    """Estimate the number of vertices reachable from each researcher at each hop limit up to ``max_hops``."""
    return select_author_metrics(
        estimate_reach(load_author_network(spark, data), max_hops), "hops", "reach"
    )


@job
def nearest_staff_distance(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Find each author's nearest internal researcher and the distance in hops."""
    return select_author_metrics(
        nearest_seed(load_author_network(spark, data), is_internal(outsider)),
        "hops",
        "nearest_id",
    )
