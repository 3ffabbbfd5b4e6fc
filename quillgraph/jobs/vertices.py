"""Maintenance jobs for the author vertex table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.names import name_key
from quillgraph.functions.text import EXTERNAL_TITLE
from quillgraph.jobs.common import (
    select_author_metrics,
    build_scoped_graph,
    read_author_graph,
)
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import number_rows
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs


@job
def job_title_codes(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Add a numeric code per job title, for coloring the network. Writes ``vertices`` as CSV."""
    authors = read_table(spark, data, "author_nodes")
    encoded = lookup(authors, encode_job_titles(authors), "job_title")
    Outputs(spark, out_dir)["vertices"].write_csv(encoded)
    return encoded


def encode_job_titles(authors: DataFrame) -> DataFrame:
    """Assign each ``job_title``, including null, a ``job_title_num`` in order of its smallest author id."""
    first_seen = authors.groupBy("job_title").agg(F.min("author_id").alias("first_id"))
    return number_rows(first_seen, ["first_id"], "job_title_num").drop("first_id")


@job
def author_name_conflicts(spark: SparkSession, data: DataSource) -> DataFrame:
    """List potential duplicate authors and flag those that violate the unique name constraint."""
    authors = read_table(spark, data, "author_nodes").dropna(subset="author_name")
    name_variants = (
        authors.groupBy("author_name")
        .agg(F.count("*").alias("bearers"), F.min("author_id").alias("lowest_id"))
        .withColumn("name_key", name_key("author_name"))
    )
    name_groups = name_variants.groupBy("name_key").agg(
        F.sum("bearers").alias("group_size"), F.min("lowest_id").alias("first_id")
    )
    conflicts = lookup(
        name_variants, name_groups.where("group_size > 1"), "name_key", "inner"
    ).selectExpr(
        "author_name",
        "name_key",
        "group_size",
        "first_id",
        "bearers > 1 AS breaks_constraint",
    )
    return lookup(authors, conflicts, "author_name", "inner")


@job
def job_title_upsert(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Upsert the staff list into the stored ``vertices`` table and return each row with its ``outcome``.

    The first run initializes the table from the input authors. The merged table is committed atomically
    as a new version, so an interrupted merge leaves the previous version current.
    """
    table = Outputs(spark, out_dir)["vertices"]
    stored = table.read_or_write(lambda: read_table(spark, data, "author_nodes"))
    merged = stash(upsert_job_titles(stored, read_table(spark, data, "staff")))
    table.write(merged.drop("outcome"))
    return merged


def upsert_job_titles(authors: DataFrame, staff: DataFrame) -> DataFrame:
    """Update job titles in ``authors`` by name key, and insert unmatched staff with new ids in name order."""
    updates = (
        staff.dropna(subset="job_title")
        .groupBy(name_key("researcher").alias("key"))
        .agg(
            F.max_by(F.trim("researcher"), "staff_no").alias("name"),
            F.max_by("job_title", "staff_no").alias("title"),
        )
    )
    keyed_authors = authors.withColumn("key", name_key("author_name"))
    merged_title = F.coalesce("title", "job_title")
    outcome = F.when(
        merged_title.eqNullSafe(F.col("job_title")), "unchanged"
    ).otherwise("updated")
    existing_authors = lookup(keyed_authors, updates, "key").select(
        "author_id",
        "author_name",
        merged_title.alias("job_title"),
        outcome.alias("outcome"),
    )

    next_id = authors.agg(F.coalesce(F.max("author_id") + 1, F.lit(0))).scalar()
    inserts = number_rows(
        updates.join(keyed_authors.select("key").distinct(), "key", "left_anti"),
        ["name"],
        "number",
    )
    return existing_authors.union(
        inserts.select(F.col("number") + next_id, "name", "title", F.lit("inserted"))
    )


@job
def isolated_authors_drop(
    spark: SparkSession, data: DataSource, outsider: str = EXTERNAL_TITLE
) -> DataFrame:
    """Drop authors with no collaborations from the full and internal networks."""
    filtered_graph = build_scoped_graph(
        read_author_graph(spark, data), outsider
    ).without_isolated()
    return select_author_metrics(filtered_graph.vertices, "author_name", "job_title")
