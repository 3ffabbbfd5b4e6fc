"""Collaboration strength, mixing patterns and collaborator recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import EXTERNAL_TITLE
from quillgraph.graph.model import canonicalize_edges
from quillgraph.graph.two_hop import Neighborhoods, best_strangers
from quillgraph.jobs.common import (
    load_author_network,
    select_author_metrics,
    is_internal,
    read_author_graph,
)
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import value_with_max_weight
from quillgraph.plans.workspace import pin
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource

NO_TITLE = "(none)"


@job
def collaboration_strength(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sum papers, citations and weight over each researcher's edges, and find their top partner by weight."""
    network = load_author_network(spark, data)
    metric_columns = ("papers", "citations", "weight")
    adjacency = network.adjacency(
        *[F.sum(column).alias(column) for column in metric_columns]
    ).fillna(0)
    totals = adjacency.groupBy(F.col("src").alias("id")).agg(
        F.sum("papers").alias("total_papers"),
        F.sum("citations").alias("total_citations"),
        F.sum("weight").alias("strength"),
        value_with_max_weight("dst", "weight").alias("top_partner_id"),
        F.max("weight").alias("top_partner_weight"),
    )
    return select_author_metrics(
        network.annotate(totals, total_papers=0, total_citations=0, strength=0.0),
        *totals.columns[1:],
    )


@job
def staff_collaboration_mix(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Break down each internal researcher's partner count and edge weight into internal and external."""
    graph = read_author_graph(spark, data)
    partners = graph.vertices.select(
        F.col("id").alias("dst"), is_internal(outsider).alias("is_colleague")
    )
    is_colleague = F.col("is_colleague")
    weight = F.col("weight")
    breakdown = (
        lookup(graph.adjacency(F.sum(weight).alias("weight")), partners, "dst", "inner")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if(is_colleague).alias("internal_partners"),
            F.count_if(~is_colleague).alias("external_partners"),
            F.sum(F.when(is_colleague, weight)).alias("internal_weight"),
            F.sum(F.when(~is_colleague, weight)).alias("external_weight"),
            (F.count_if(is_colleague) / F.count("*")).alias("internal_share"),
        )
    )
    all_authors = graph.annotate(
        breakdown,
        internal_partners=0,
        external_partners=0,
        internal_weight=0,
        external_weight=0,
    )
    return select_author_metrics(
        all_authors.where(is_internal(outsider)), "author_name", *breakdown.columns[1:]
    )


@job
def job_title_mixing(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare the observed edge count for each pair of job titles with the count expected under random mixing."""
    graph = read_author_graph(spark, data)
    titles = graph.vertices.select(
        "id", F.coalesce("job_title", F.lit(NO_TITLE)).alias("title")
    )
    title_columns = ("title_a", "title_b")
    title_pairs = (
        graph.at_ends(graph.simple_edges(), titles)
        .select("src_title", "dst_title")
        .toDF(*title_columns)
    )
    mixing = pin(
        canonicalize_edges(title_pairs, *title_columns)
        .groupBy(*title_columns)
        .agg(F.count("*").alias("edges"))
    )

    total_edges = mixing.agg(F.sum("edges")).scalar()
    degree_sums = (
        mixing.select(F.explode(F.array(*title_columns)).alias("title"), "edges")
        .groupBy("title")
        .sum("edges")
    )
    for column in title_columns:
        mixing = lookup(mixing, degree_sums.toDF(column, f"{column}_ends"), column)
    divisor = F.when(F.col("title_a") == F.col("title_b"), 4).otherwise(2)
    return mixing.select(
        *title_columns,
        "edges",
        (F.col("edges") / total_edges).alias("share"),
        (F.col("title_a_ends") / (divisor * total_edges) * F.col("title_b_ends")).alias(
            "expected_edges"
        ),
    )


@job
def collaborator_suggestions(
    spark: SparkSession,
    data: DataSource,
    top: int = 5,
    min_common: int = 2,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Recommend new internal co-authors for each internal researcher, ranked by number of common neighbors."""
    network = load_author_network(spark, data)
    staff = network.vertices.where(is_internal(outsider))
    uniform_priors = staff.select("id", F.lit(0).alias("prior"))
    candidates = best_strangers(
        Neighborhoods(network),
        uniform_priors,
        uniform_priors,
        top,
        worth=lambda _size: F.lit(1).cast("bigint"),
    )
    names = staff.select("id", "author_name").toDF("dst", "candidate_name")
    return lookup(
        candidates.where(F.col("score") >= min_common), names, "dst"
    ).selectExpr(
        "src AS author_id",
        "place",
        "dst AS candidate_id",
        "candidate_name",
        "score AS common_neighbors",
    )
