"""Paper-level and citation metrics computed from profile listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgraph.functions.text import (
    parse_count_or_zero,
    parse_year,
    parse_non_negative_int,
)
from quillgraph.jobs.common import with_paper_key
from quillgraph.operators.ranking import value_with_max_weight
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import merge_by_max

PROFILE_PAPER_KEY = ("research_name", "paper")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Keep the latest scrape even if its citation count is lower; break timestamp ties by the higher count.
keep_latest_scrape = merge_by_max("scraped_at", "citations")


def get_latest_citations(listings: DataFrame) -> DataFrame:
    """Return the latest ``scraped_at`` and its ``citations`` per profile and paper. Invalid counts become 0."""
    scrapes = with_paper_key(listings).withColumn(
        "citations", parse_count_or_zero("citation_count")
    )
    return keep_latest_scrape(scrapes.groupBy(*PROFILE_PAPER_KEY))


@job
def distinct_papers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate listings to one record per paper, using its most frequent title and venue."""
    listings = with_paper_key(read_table(spark, data, "profile_papers"))

    def get_most_frequent(column: str) -> DataFrame:
        counts = listings.dropna(subset=column).groupBy("paper", column).count()
        return counts.groupBy("paper").agg(
            value_with_max_weight(column, "count").alias(column)
        )

    paper_stats = listings.groupBy("paper").agg(
        F.min(parse_year("pub_year")).alias("first_year"),
        F.max(parse_non_negative_int("citation_count")).alias("citations"),
        F.count("*").alias("listings"),
        F.sort_array(F.collect_set("research_name")).alias("profiles"),
    )
    return (
        get_most_frequent("title")
        .join(get_most_frequent("venue"), "paper", "left")
        .join(paper_stats, "paper")
    )


@job
def profile_impact(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute each profile's paper count, h-index, and total, mean and maximum citations."""
    papers = get_latest_citations(read_table(spark, data, "profile_papers"))
    histogram = papers.groupBy("research_name", "citations").count()
    # Window partitions stay small: they have one row per distinct citation count, and n distinct counts
    # require at least n * (n - 1) / 2 citations.
    cumulative_papers = F.sum("count").over(
        Window.partitionBy("research_name").orderBy(F.desc("citations"))
    )
    total_citations = F.sum(F.col("citations") * F.col("count"))
    return (
        histogram.withColumn("h", F.least("citations", cumulative_papers))
        .groupBy("research_name")
        .agg(
            F.sum("count").alias("papers"),
            total_citations.alias("total_citations"),
            (total_citations / F.sum("count")).alias("mean_citations"),
            F.max("citations").alias("max_citations"),
            F.max("h").alias("h_index"),
        )
    )


@job
def approx_citation_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate median and upper citation percentiles per year, since skew makes the mean misleading."""
    listings = read_table(spark, data, "profile_papers").select(
        parse_year("pub_year").alias("pub_year"),
        parse_non_negative_int("citation_count").alias("citations"),
    )
    quantiles = F.percentile_approx(
        "citations", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        listings.dropna()
        .groupBy("pub_year")
        .agg(
            F.count("*").alias("listings"),
            F.max("citations").alias("max_citations"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
