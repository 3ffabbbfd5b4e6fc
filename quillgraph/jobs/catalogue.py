"""Build a deduplicated catalogue of works from all publication sources."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.names import normalized_name_set
from quillgraph.functions.text import (
    UNKNOWN,
    cross_source_key,
    digest,
    parse_year,
    parse_non_negative_int,
)
from quillgraph.graph.components import connected_components
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import with_unique_ids
from quillgraph.plans.workspace import release, stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs

# Maps each source to (table, authors column, year column, citation count column or None).
SOURCES = {
    "profile": ("profile_papers", "author_list", "pub_year", "citation_count"),
    "scraped": ("scraped_articles", "authors", "pub_date", "citation"),
    "repository": ("repository_records", "full_names", "pub_year", None),
    "harvested": ("harvested_records", "full_names", "pub_year", None),
}
WORK_KEY = ("paper", "name_key")
ROW_COUNT_COLUMNS = {source: f"{source}_rows" for source in SOURCES}


@job
def publication_catalogue_build(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Merge all sources into one catalogue of works, keeping unrelated works with the same title separate.

    Rows with the same ``paper`` (the title, ignoring case, padding and trailing dots) are one work if they are
    transitively linked by shared author names. A paper's rows with no authors form a separate work. Each work
    is keyed by ``paper`` and ``name_key``, its alphabetically first author name, and has its number of
    ``authors``, earliest year, maximum citation count and row count per source.

    Writes the ``catalogue`` table, the ``source_rows`` table with each row's ``source`` and work, and the
    ``untitled_rows`` report, which counts the rows that belong to no work.
    """
    source_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(partial(_rows, spark, data), SOURCES),
    )
    titled_rows = source_rows.where("paper != ''")
    # Pre-aggregate so that a heavily duplicated paper enters entity resolution only once per author list.
    listings = with_unique_ids(
        titled_rows.groupBy("listing", "paper", "name_list")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("citations").alias("citations"),
            *[
                F.count_if(F.col("source") == source).alias(column)
                for source, column in ROW_COUNT_COLUMNS.items()
            ],
        )
        .withColumn("names", normalized_name_set("name_list"))
        .drop("name_list")
    )
    resolved_listings = stash(
        listings.drop("names").join(_resolve_works(listings), "id")
    )
    catalogue = resolved_listings.groupBy(*WORK_KEY, "authors").agg(
        F.min("first_year").alias("first_year"),
        F.max("citations").alias("citations"),
        *[F.sum(column).alias(column) for column in ROW_COUNT_COLUMNS.values()],
    )
    lineage = lookup(
        titled_rows, resolved_listings.select("listing", "name_key"), "listing"
    )
    untitled_counts = source_rows.groupBy("source").agg(
        F.expr("count_if(nvl(paper, '') = '') AS untitled_rows")
    )
    outputs = Outputs(spark, out_dir)
    outputs.write(
        tables={
            "catalogue": catalogue,
            "source_rows": lineage.drop(
                "listing", "name_list", "first_year", "citations"
            ),
        },
        csv={"untitled_rows": untitled_counts},
    )
    release(listings, resolved_listings)
    return outputs["catalogue"].read()


def _rows(spark: SparkSession, data: DataSource, source: str) -> DataFrame:
    """Read a source and add the columns common to all sources. ``listing`` is a hash of the paper and author list."""
    table, authors_column, year_column, citations_column = SOURCES[source]
    common_columns = {
        "source": F.lit(source),
        "paper": cross_source_key("title"),
        "name_list": F.nullif(authors_column, F.lit(UNKNOWN)),
        "first_year": parse_year(year_column),
        "citations": (
            parse_non_negative_int(citations_column)
            if citations_column
            else F.lit(None).cast("bigint")
        ),
    }
    return (
        read_table(spark, data, table)
        .withColumns(common_columns)
        .withColumn("listing", digest("paper", "name_list"))
    )


def _resolve_works(listings: DataFrame) -> DataFrame:
    """Map each listing ``id`` to its work's ``name_key`` and number of ``authors``.

    To avoid pairwise comparison, each listing is linked to the first listing with the same paper and author
    name, so the cost of a common title is linear in its mentions. A listing with no authors is treated as having
    the empty name. Most papers have the same authors on every listing and skip the connected components step.
    """
    author_sets = listings.select("id", digest("paper").alias("paper"), "names")
    names_hash = digest("names")
    ambiguous_papers = (
        author_sets.groupBy("paper")
        .agg((F.min(names_hash) != F.max(names_hash)).alias("is_varied"))
        .where("is_varied")
    )
    candidates = stash(lookup(author_sets, ambiguous_papers, "paper", "left_semi"))
    mentions = candidates.select(
        "id", "paper", F.explode_outer("names").alias("name")
    ).fillna("")
    first_mentions = stash(
        mentions.groupBy("paper", "name").agg(
            F.min("id").alias("first"), F.count("*").alias("count")
        )
    )
    edges = (
        lookup(mentions, first_mentions.where("count > 1"), ["paper", "name"], "inner")
        .select("id", "first")
        .toDF(*ENDPOINT_COLUMNS)
    )
    components = connected_components(Graph(candidates.select("id"), edges)).drop(
        "component_size"
    )
    works = (
        lookup(first_mentions.selectExpr("first AS id", "name"), components, "id")
        .groupBy("component")
        .agg(
            F.min("name").alias("name_key"),
            F.count_if(F.col("name") != "").alias("authors"),
        )
    )
    defaults = listings.selectExpr(
        "id",
        "nvl(get(names, 0), '') AS own_key",
        "nvl(array_size(names), 0) AS own_authors",
    )
    return defaults.join(
        lookup(components, works, "component"), "id", "left"
    ).selectExpr(
        "id",
        "nvl(name_key, own_key) AS name_key",
        "nvl(authors, own_authors) AS authors",
    )
