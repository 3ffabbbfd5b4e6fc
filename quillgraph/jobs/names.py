"""Jobs that normalize, match and cluster author name variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.names import (
    NAME_SEPARATOR,
    parse_orcid_entries,
    plain_name,
    split_names,
)
from quillgraph.functions.similarity import SAME_SPELLING
from quillgraph.functions.text import digest
from quillgraph.graph.components import connected_components
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph
from quillgraph.jobs.common import (
    load_cleaned_staff,
    load_name_cleaner,
    read_staff_names,
)
from quillgraph.operators.aliases import trim_aliases
from quillgraph.operators.containment import find_containment_candidates
from quillgraph.operators.fuzzy import best_matches, similar_pairs
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import value_with_max_weight, with_unique_ids
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table


@job
def alias_map_build(spark: SparkSession, data: DataSource) -> DataFrame:
    """Deduplicate the alias list to the latest author per alias, and flag suspect entries.

    ``targets`` > 1 indicates a conflict. A chained alias points to another alias; chains are never resolved.
    """
    latest_aliases = (
        trim_aliases(read_table(spark, data, "author_aliases"))
        .groupBy("alias_name")
        .agg(
            F.max_by("author_name", "alias_no").alias("author_name"),
            F.count("*").alias("entries"),
            F.count_distinct("author_name").alias("targets"),
        )
        .withColumn("is_self", F.col("alias_name") == F.col("author_name"))
    )
    chain_flags = latest_aliases.where("NOT is_self").selectExpr(
        "alias_name AS author_name", "true AS is_chained"
    )
    return lookup(latest_aliases, chain_flags, "author_name").fillna(
        False, "is_chained"
    )


@job
def author_names_clean(spark: SparkSession, data: DataSource) -> DataFrame:
    """Map each raw name in the author lists to its normalized name."""
    resolved = load_name_cleaner(spark, data).resolve(
        _count_raw_names(spark, data), "raw_name"
    )
    return resolved.where("clean_name != ''").select(
        "raw_name", "clean_name", "via_alias", "mentions"
    )


@job
def author_lists_rewrite(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rewrite every author list with normalized names, keeping only the first occurrence of each."""
    listings = read_table(spark, data, "profile_papers")
    first_occurrences = (
        load_name_cleaner(spark, data)
        .mentions(listings.select("author_list").distinct(), "author_list")
        .repartition("list_key")
        .groupBy("list_key", F.lower("name"))
        .agg(F.min(F.struct("place", "name")).alias("first"))
        .groupBy("list_key")
        .agg(F.sort_array(F.collect_list("first")).alias("firsts"))
    )
    unique_authors = F.when(
        F.col("author_list").isNotNull(), F.coalesce("firsts", F.array())
    )
    return lookup(
        listings.withColumn("list_key", digest("author_list")),
        first_occurrences,
        "list_key",
    ).select(
        "research_name",
        "title",
        "scraped_at",
        F.array_join(unique_authors["name"], NAME_SEPARATOR).alias("authors"),
        unique_authors["place"].alias("first_places"),
    )


@job
def fuzzy_staff_match(
    spark: SparkSession, data: DataSource, threshold: int = SAME_SPELLING
) -> DataFrame:
    """Fuzzy-match each normalized author name to a staff member, flagging unmatched names as external."""
    names = stash(
        author_names_clean(spark, data)
        .select(F.col("clean_name").alias("name"))
        .distinct()
    )
    matches = best_matches(
        names, stash(load_cleaned_staff(spark, data).select("name")), threshold
    )
    joined = names.join(matches, "name", "left").toDF(
        "author_name", "staff_name", "similarity"
    )
    return joined.withColumn("is_external", F.col("staff_name").isNull())


@job
def name_variant_clusters(
    spark: SparkSession, data: DataSource, threshold: int = SAME_SPELLING
) -> DataFrame:
    """Cluster similar spellings by connected components, as candidates for the alias list."""
    spellings = with_unique_ids(
        _count_raw_names(spark, data)
        .groupBy(plain_name("raw_name").alias("spelling"))
        .agg(F.sum("mentions").alias("mentions"))
        .where("spelling != ''")
    )
    edges = similar_pairs(spellings.select("spelling"), threshold=threshold)
    for text_column, endpoint in zip(("left_text", "right_text"), ENDPOINT_COLUMNS):
        edges = lookup(
            edges,
            spellings.select("spelling", "id").toDF(text_column, endpoint),
            text_column,
        )
    clustered = stash(connected_components(Graph(spellings, edges)))
    canonical = clustered.groupBy("component").agg(
        value_with_max_weight("spelling", "mentions").alias("canonical")
    )
    return lookup(clustered, canonical, "component").select(
        "spelling",
        "mentions",
        "canonical",
        F.col("component_size").alias("cluster_size"),
    )


@job
def orcid_name_variants(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the name variants of each ORCID in the repository, along with the most frequent one."""
    entries = read_table(spark, data, "repository_records").select(
        F.inline(parse_orcid_entries("authors_with_orcid"))
    )
    variants = entries.groupBy("orcid", "spelling").agg(F.count("*").alias("mentions"))
    orcid_stats = variants.groupBy("orcid").agg(
        value_with_max_weight("spelling", "mentions").alias("preferred"),
        F.count("*").alias("spellings"),
    )
    return lookup(variants, orcid_stats, "orcid")


@job
def name_containment_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the listings that match each staff name by exact entry, substring and case-insensitive substring.

    The differences between the three counts show how much a substring search would overcount.
    """
    staff = read_staff_names(spark, data)
    author_lists = (
        read_table(spark, data, "profile_papers")
        .groupBy("author_list")
        .count()
        .withColumn(
            "entries",
            F.transform(split_names("author_list"), lambda entry: F.trim(entry)),
        )
        .withColumn("lowered", F.lower("author_list"))
    )
    name = F.col("researcher")
    match_conditions = {
        "entry_rows": F.array_contains("entries", name),
        "substring_rows": F.contains("author_list", name),
        "any_case_rows": F.contains("lowered", F.lower(name)),
    }
    staff = staff.where(name != "")
    counts = (
        find_containment_candidates(author_lists, "author_list", staff, "researcher")
        .groupBy(name)
        .agg(
            *[
                F.sum(F.when(condition, F.col("count"))).alias(metric)
                for metric, condition in match_conditions.items()
            ]
        )
    )
    return staff.join(counts, "researcher", "left").fillna(0)


def _count_raw_names(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each distinct ``raw_name`` in the author lists with its number of ``mentions``."""
    entry = F.explode(split_names("author_list")).alias("raw_name")
    entries = read_table(spark, data, "profile_papers").select(entry)
    return entries.groupBy("raw_name").agg(F.count("*").alias("mentions"))
