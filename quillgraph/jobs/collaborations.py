"""Jobs that build the collaboration network from author lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.names import normalized_name_set, split_names
from quillgraph.functions.text import (
    EXTERNAL_TITLE,
    parse_count_or_zero,
    digest,
    parse_year,
    set_digest,
)
from quillgraph.graph.model import ENDPOINT_COLUMNS, Graph, canonicalize_edges
from quillgraph.graph.pagerank import compressed_pagerank
from quillgraph.jobs.common import (
    select_author_metrics,
    load_cleaned_staff,
    load_name_cleaner,
    with_paper_key,
    rename_endpoints_for_storage,
)
from quillgraph.operators import audit
from quillgraph.operators.aliases import NameNormalizer
from quillgraph.operators.fuzzy import best_matches, without_similar
from quillgraph.operators.joins import lookup
from quillgraph.operators.pairs import pairs_by_first, pairs_within
from quillgraph.operators.ranking import number_rows, with_unique_ids
from quillgraph.plans.concurrency import run_concurrently
from quillgraph.plans.workspace import release, stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs

PAIR_KEY = ("name_a", "name_b")
# A HyperLogLog sketch with 2 ** 12 registers has a standard error of 1.6% and is nearly exact for small sets.
SKETCH_BITS = 12


def deduplicate_author_lists(listings: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct author lists per hashed ``paper`` key, each with its maximum ``citations``."""
    return (
        with_paper_key(listings)
        .groupBy(*group_columns, "paper", "author_list")
        .agg(F.max(parse_count_or_zero("citation_count")).alias("citations"))
        .withColumn("paper", digest("paper"))
    )


def teams(mentions: DataFrame) -> DataFrame:
    """Group mentions by paper and author list into a sorted array of distinct ``names``."""
    grouped = mentions.groupBy("paper", "list_key").agg(
        _collect_sorted_set("name"), F.max("citations").alias("citations")
    )
    return grouped.drop("list_key")


def get_staff_pairs(
    spark: SparkSession, data: DataSource, staff: DataFrame
) -> DataFrame:
    """Return the ``staff_collaboration_edges`` pairs where both names are in ``staff``, without their counts."""
    mentions = _staff_profile_mentions(
        read_table(spark, data, "profile_papers"), load_name_cleaner(spark, data), staff
    )
    return without_similar(
        _build_owner_pairs(lookup(mentions, staff, "name", "left_semi"))
        .select(*PAIR_KEY)
        .distinct(),
        *PAIR_KEY,
    )


@job
def staff_collaboration_edges(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count joint papers and citations between each staff member and every co-author on their profile."""
    listings = read_table(spark, data, "profile_papers")
    mentions = _staff_profile_mentions(
        listings, load_name_cleaner(spark, data), load_cleaned_staff(spark, data)
    )
    return without_similar(_aggregate_by_pair(_build_owner_pairs(mentions)), *PAIR_KEY)


@job
def external_collaboration_edges(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count joint papers and citations between external authors who appear together on staff profiles."""
    listings = read_table(spark, data, "profile_papers")
    staff = stash(load_cleaned_staff(spark, data))
    author_lists, mentions = _index_author_lists(
        listings, load_name_cleaner(spark, data), staff
    )
    external_mentions = _filter_external_mentions(mentions, staff)
    return _aggregate_team_pairs(
        stash(_build_teams(external_mentions, author_lists, "name")), "names", PAIR_KEY
    )


@job
def collaboration_graph_build(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    outsider: str = EXTERNAL_TITLE,
) -> DataFrame:
    """Build the collaboration network from the listings, the staff list and the aliases.

    Vertex ids are assigned in name order. After validation, ``vertices`` and ``edges`` are written as
    CSV files that the network jobs can read. Returns the edges with their endpoints' names and job titles.
    """
    network = build_network(
        read_table(spark, data, "profile_papers"),
        data,
        Outputs(spark, out_dir),
        outsider,
    )
    triplets = Graph(
        network.vertices.toDF("id", "name", "title"), network.edges
    ).triplets("name", "title")
    endpoint_attributes = [
        f"{endpoint}_{attribute}"
        for attribute in ("id", "name", "title")
        for endpoint in ENDPOINT_COLUMNS
    ]
    return rename_endpoints_for_storage(triplets).select(
        *endpoint_attributes, "origin", "papers", "citations"
    )


def build_network(
    listings: DataFrame, data: DataSource, outputs: Outputs, outsider: str
) -> Graph:
    """Build the ``collaboration_graph_build`` network from any listings, validate it and write it to ``outputs``.

    The vertices depend only on the author teams, so their ids are assigned first. External author pairs,
    which make up nearly all edges, can then be generated and aggregated on integer keys.
    """
    spark = listings.sparkSession
    staff = stash(load_cleaned_staff(spark, data))
    author_lists, mentions = _index_author_lists(
        listings, load_name_cleaner(spark, data), staff
    )
    # Drop pairs that link a profile owner to a misspelling of their own name.
    owner_pairs = stash(
        without_similar(
            _aggregate_by_pair(
                _build_owner_pairs(lookup(mentions, author_lists, "list_key"))
            ),
            *PAIR_KEY,
        )
    )
    external_authors = _filter_external_mentions(mentions, staff)
    external_authors = stash(
        external_authors.groupBy("list_key")
        .agg(_collect_sorted_set("name"))
        .where(F.size("names") > 1)
    )
    members = external_authors.select("list_key", F.explode("names").alias("name"))

    names = (
        members.select("name")
        .union(owner_pairs.select(F.explode(F.array(*PAIR_KEY))))
        .distinct()
    )
    indexed_authors = number_rows(
        names.join(staff, "name", "left").fillna(outsider, "job_title"), ["name"], "id"
    )
    author_ids = indexed_authors.select("name", "id")
    external_teams = stash(
        _build_teams(lookup(members, author_ids, "name"), author_lists, "id")
    )
    external_edges = _aggregate_team_pairs(
        external_teams, "ids", ENDPOINT_COLUMNS
    ).withColumn("origin", F.lit("external"))
    staff_edges = owner_pairs.withColumn("origin", F.lit("staff"))
    for name_column, endpoint in zip(PAIR_KEY, ENDPOINT_COLUMNS):
        staff_edges = lookup(
            staff_edges, author_ids.toDF(name_column, endpoint), name_column
        ).drop(name_column)
    edges = stash(external_edges.unionByName(staff_edges))
    release(mentions, owner_pairs, external_authors, external_teams)

    vertices = indexed_authors.selectExpr("id", "name AS author_name", "job_title")
    run_concurrently(
        spark,
        lambda: audit.require_unique(vertices, "author_name"),
        lambda: audit.require_empty(
            edges.where("src IS NULL OR dst IS NULL"), "Some edge ends are no vertices"
        ),
    )
    csv_outputs = {
        "vertices": select_author_metrics(vertices, "author_name", "job_title"),
        "edges": edges.drop("origin"),
    }
    outputs.write(
        csv={name: rename_endpoints_for_storage(df) for name, df in csv_outputs.items()}
    )
    return Graph(vertices, edges)


@job
def staff_shared_papers(spark: SparkSession, data: DataSource) -> DataFrame:
    """List the papers co-authored by each pair of staff members, counting the profile owner as an author."""
    normalizer = load_name_cleaner(spark, data)
    listings = (
        with_paper_key(read_table(spark, data, "profile_papers"))
        .groupBy("paper", "research_name", "author_list")
        .agg(F.max(parse_count_or_zero("citation_count")).alias("citations"))
    )
    with_owner = (
        normalizer.resolve(listings, "research_name")
        .withColumnRenamed("clean_name", "owner")
        .drop("via_alias")
    )
    mentions = normalizer.mentions(with_owner, "author_list", also="research_name")
    staff_teams = (
        lookup(mentions, load_cleaned_staff(spark, data), "name", "left_semi")
        .groupBy("paper", "research_name", "list_key", "owner", "citations")
        .agg(_collect_sorted_set("name"))
        .drop("research_name", "list_key")
    )
    return (
        pairs_within(staff_teams, "names", *PAIR_KEY)
        .groupBy(*PAIR_KEY, "paper")
        .agg(
            F.max("citations").alias("citations"),
            F.count_distinct("owner").alias("profiles"),
        )
    )


@job
def collaboration_by_year(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count active authors, co-author pairs, first-time pairs and staff pairs per publication year.

    Authors who appear on exactly the same lists form an equivalence class, and only classes are paired.
    The number of author pairs within a class or between two classes is derived from the class sizes.
    """
    listings = read_table(spark, data, "profile_papers")
    author_lists = (
        listings.select(parse_year("pub_year").alias("pub_year"), "author_list")
        .dropna()
        .distinct()
    )
    mentions = load_name_cleaner(spark, data).mentions(author_lists, "author_list")
    mentions = stash(mentions.select("pub_year", "list_key", "name").distinct())
    authors = mentions.groupBy("name").agg(
        set_digest(F.struct("pub_year", "list_key")).alias("lists")
    )
    author_classes = with_unique_ids(
        lookup(
            authors,
            load_cleaned_staff(spark, data).select(
                "name", F.lit(True).alias("is_staff")
            ),
            "name",
        )
        .groupBy("lists")
        .agg(
            F.min("name").alias("name"),
            F.count("*").alias("members"),
            F.count("is_staff").alias("staff"),
        )
    )
    class_mentions = lookup(
        mentions,
        author_classes.select("name", F.struct("id", "members", "staff").alias("twin")),
        "name",
        "inner",
    )
    class_sets = (
        class_mentions.groupBy("pub_year", "list_key")
        .agg(_collect_sorted_set("twin"))
        .drop("list_key")
        .distinct()
    )
    class_pairs = (
        pairs_within(class_sets, "twins", "a", "b")
        .union(class_mentions.select("pub_year", "twin", "twin"))
        .groupBy("a", "b")
        .agg(
            F.collect_set("pub_year").alias("years"),
            F.min("pub_year").alias("first_year"),
        )
    )

    def count_pairs(size_field: str) -> Column:
        return F.expr(
            f"if(a.id = b.id, a.{size_field} * (a.{size_field} - 1) div 2, a.{size_field} * b.{size_field})"
        )

    return (
        class_pairs.withColumn("pub_year", F.explode("years"))
        .groupBy("pub_year")
        .agg(
            F.expr("sum(if(a.id = b.id, a.members, 0)) AS authors"),
            F.sum(count_pairs("members")).alias("pairs"),
            F.sum(
                F.when(
                    F.col("pub_year") == F.col("first_year"), count_pairs("members")
                ).otherwise(0)
            ).alias("new_pairs"),
            F.sum(count_pairs("staff")).alias("staff_pairs"),
        )
    )


@job
def papers_to_pagerank(spark: SparkSession, data: DataSource) -> DataFrame:
    """Normalize the raw author lists, build the co-author network and compute each author's PageRank.

    Authors who appear on exactly the same lists are collapsed into one vertex, so a consortium paper
    with thousands of authors does not generate millions of pairs.
    """
    author_lists = with_unique_ids(
        read_table(spark, data, "profile_papers").select("author_list").distinct()
    )
    mentions = load_name_cleaner(spark, data).mentions(author_lists, "author_list")
    mentions = stash(mentions.selectExpr("id AS list_key", "name").distinct())
    authors = stash(mentions.groupBy("name").agg(set_digest("list_key").alias("lists")))
    author_classes = with_unique_ids(
        authors.groupBy("lists").agg(
            F.count("*").alias("members"), F.min("name").alias("name")
        )
    )
    class_sets = (
        lookup(mentions, author_classes, "name", "inner")
        .groupBy("list_key")
        .agg(_collect_sorted_set("id"))
        .drop("list_key")
    )
    ranked = compressed_pagerank(
        Graph(
            author_classes.drop("name"),
            pairs_within(class_sets.distinct(), "ids", *ENDPOINT_COLUMNS),
        )
    )
    return lookup(authors, ranked.where("neighbors > 0"), "lists", "inner").selectExpr(
        "name AS author_name", "neighbors AS coauthors", "pagerank"
    )


@job
def approx_coauthor_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each author's distinct co-author count by merging per-list HLL sketches, without generating pairs."""
    author_lists = (
        read_table(spark, data, "profile_papers").groupBy("author_list").count()
    )
    sketches = (
        author_lists.select(
            digest("author_list").alias("list_key"), "author_list", "count"
        )
        .select(
            "list_key",
            "count",
            F.explode(normalized_name_set("author_list")).alias("name"),
        )
        .groupBy("list_key", "count")
        .agg(
            F.collect_list("name").alias("names"),
            F.hll_sketch_agg("name", SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        sketches.withColumn("author_name", F.explode("names"))
        .groupBy("author_name")
        .agg(
            F.sum("count").alias("listings"),
            (F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1).alias("coauthors"),
        )
    )


def _collect_sorted_set(column: str) -> Column:
    """Collect distinct values into a sorted array. Used per author list, so the list's length bounds its size."""
    return F.sort_array(F.collect_set(column)).alias(f"{column}s")


def _staff_profile_lists(
    listings: DataFrame, normalizer: NameNormalizer, staff: DataFrame
) -> DataFrame:
    """Return the deduplicated author lists of profiles whose normalized ``owner`` is a staff member."""
    raw_names = listings.select("research_name").distinct()
    owners = normalizer.clean(
        raw_names.withColumn("owner", F.col("research_name")), "owner"
    )
    # Materialize the owners so Spark knows their size and can broadcast a small set before shuffling the lists.
    staff_owners = stash(
        lookup(owners, staff.withColumnRenamed("name", "owner"), "owner", "left_semi")
    )
    return lookup(
        deduplicate_author_lists(listings, "research_name"),
        staff_owners,
        "research_name",
        "inner",
    ).drop("research_name")


def _staff_profile_mentions(
    listings: DataFrame, normalizer: NameNormalizer, staff: DataFrame
) -> DataFrame:
    """Return the normalized author names listed on profiles whose ``owner`` is a staff member."""
    return normalizer.mentions(
        _staff_profile_lists(listings, normalizer, staff), "author_list"
    ).drop("place")


def _index_author_lists(
    listings: DataFrame, normalizer: NameNormalizer, staff: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return staff profile author lists with an integer ``list_key``, and their normalized (``list_key``, ``name``) rows."""
    author_lists = with_unique_ids(
        _staff_profile_lists(listings, normalizer, staff)
    ).withColumnRenamed("id", "list_key")
    raw_mentions = author_lists.select(
        "list_key", F.explode(split_names("author_list")).alias("name")
    )
    return author_lists.drop("author_list"), stash(
        normalizer.clean(raw_mentions, "name")
    )


def _build_owner_pairs(mentions: DataFrame) -> DataFrame:
    pairs = mentions.where("owner != name").withColumnsRenamed(
        dict(zip(("owner", "name"), PAIR_KEY))
    )
    return canonicalize_edges(pairs, *PAIR_KEY).drop("list_key")


def _filter_external_mentions(mentions: DataFrame, staff: DataFrame) -> DataFrame:
    """Return the mentions whose ``name`` does not fuzzy-match any staff name."""
    staff_matches = best_matches(
        stash(mentions.select("name").distinct()), staff.select("name")
    )
    return lookup(mentions, stash(staff_matches.select("name")), "name", "left_anti")


def _build_teams(members: DataFrame, author_lists: DataFrame, column: str) -> DataFrame:
    """Return ``paper``, ``citations`` and the distinct ``column`` values for each list with at least two ``members``."""
    grouped = (
        members.groupBy("list_key")
        .agg(_collect_sorted_set(column))
        .where(F.size(f"{column}s") > 1)
    )
    return grouped.join(
        author_lists.select("list_key", "paper", "citations"), "list_key"
    ).drop("list_key")


def _aggregate_team_pairs(
    author_teams: DataFrame, members_column: str, pair_columns: Sequence[str]
) -> DataFrame:
    """Aggregate papers and citations for every pair in ``members_column``. ``author_teams`` must already be stashed."""
    return _aggregate_by_pair(
        pairs_by_first(author_teams, members_column, *pair_columns),
        ["slice", *pair_columns],
    ).drop("slice")


def _aggregate_by_pair(
    pairs: DataFrame, key_columns: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Aggregate papers and citations per pair, counting each paper once with its maximum citation count."""
    per_paper = pairs.groupBy(*key_columns, "paper").agg(
        F.max("citations").alias("citations")
    )
    return per_paper.groupBy(*key_columns).agg(
        F.count("*").alias("papers"), F.sum("citations").alias("citations")
    )
