"""Data quality reports on the input tables, to review before running downstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.graph.degrees import integrity
from quillgraph.jobs.common import read_author_graph, read_keyword_graph
from quillgraph.operators import audit
from quillgraph.operators.ranking import rank_descending
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table

OWNER_COLUMNS = {
    "scraped_articles": "profile_author",
    "profile_papers": "research_name",
    "repository_records": "research_name",
}
COUNTED_COLUMNS = ("profile_author", "pub_date", "citation", "journal", "publisher")


@job
def missing_value_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the null, blank and placeholder values in each column of the publication tables."""
    tables = ("scraped_articles", "repository_records")
    return _union_reports(
        "table_name",
        {name: audit.missing_values(read_table(spark, data, name)) for name in tables},
    )


@job
def duplicate_title_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count duplicate rows, duplicate titles and papers with multiple owners in each source."""
    reports = {
        name: audit.summarize_duplicates(read_table(spark, data, name), "title", owner)
        for name, owner in OWNER_COLUMNS.items()
    }
    return _union_reports("table_name", reports)


@job
def scraped_value_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank the values in the scraped articles' short columns by frequency to help spot invalid values."""
    counts = audit.value_counts(
        read_table(spark, data, "scraped_articles"), COUNTED_COLUMNS
    )
    return rank_descending(
        stash(counts), {"row_count": "count_rank"}, by=["column_name"]
    )


@job
def graph_integrity_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count self-loops, isolated vertices, and dangling, reversed, parallel and incomplete edges."""
    reports = {
        "authors": integrity(read_author_graph(spark, data), F.col("weight").isNull()),
        "keywords": integrity(
            read_keyword_graph(spark, data), F.col("shared_papers").isNull()
        ),
    }
    return _union_reports("graph", reports)


def _union_reports(label_column: str, reports: Mapping[str, DataFrame]) -> DataFrame:
    labeled_reports = [
        report.select(F.lit(name).alias(label_column), "*")
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labeled_reports)
