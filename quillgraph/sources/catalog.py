"""Schemas, locations and readers for the input tables."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.plans.workspace import materialize_with_metrics, releasing, stash
from quillgraph.sources import csv

log = logging.getLogger(__name__)

ARTICLE_COLUMNS = (
    "title authors citation conference publisher journal pub_date profile_author"
).split()
LISTING_COLUMNS = (
    "research_name title author_list venue citation_count pub_year".split()
)
REPOSITORY_COLUMNS = (
    "research_name title author_list venue pub_year full_names authors_with_orcid "
    "authors_without_orcid isbn issn item_type event_type refereed award_date supervisors "
    "keywords subjects faculties use_license id_code deposited_on published_in publisher "
    "official_url copyright_info funders additional_info tweets readers"
).split()


def _build_string_schema(columns: list[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


SCHEMAS = {
    "staff": (
        "staff_no bigint, researcher string, profile_link string, repository_link string, "
        "orcid string, job_title string"
    ),
    "author_aliases": "alias_no bigint, alias_name string, author_name string",
    "profile_papers": f"{_build_string_schema(LISTING_COLUMNS)}, scraped_at timestamp_ltz, loaded_on date",
    "scraped_articles": _build_string_schema(ARTICLE_COLUMNS),
    "repository_records": _build_string_schema(REPOSITORY_COLUMNS),
    "harvested_records": (
        "record_id bigint, title string, venue string, pub_year string, full_names string, authors_with_orcid string"
    ),
    "stored_pages": "page_id bigint, url string, fetched_at timestamp_ltz, html string",
    "named_pairs": (
        "pair_no bigint, origin string, name1 string, name2 string, total_papers string, "
        "total_citations string"
    ),
    "author_nodes": "author_id bigint, author_name string, job_title string",
    "collaborations": "src_id bigint, dst_id bigint, papers bigint, citations bigint",
    "keyword_nodes": "keyword_id bigint, keyword string",
    "keyword_links": "keyword_1 bigint, keyword_2 bigint, shared_papers double",
}
# Key columns of the vertex and edge tables.
GRAPH_TABLE_KEYS = {
    "author_nodes": ("author_id",),
    "collaborations": ("src_id", "dst_id"),
    "keyword_nodes": ("keyword_id",),
    "keyword_links": ("keyword_1", "keyword_2"),
}
# Counts in an edge file may be fractional, e.g. when credit for a paper is split among its authors.
FILE_SCHEMAS = {
    **SCHEMAS,
    "collaborations": "src_id bigint, dst_id bigint, papers double, citations double",
}
# In these tables, row order determines precedence.
ROW_NUMBER_COLUMNS = {
    "staff": "staff_no",
    "author_aliases": "alias_no",
    "named_pairs": "pair_no",
}


@dataclass(frozen=True)
class Inputs:
    """Input locations: a directory of ``<table>.parquet``, with per-table CSV file or directory overrides.

    Every job accepts an instance, or just the directory path, as its ``data`` argument::

        Inputs(csv={"author_nodes": "in/vertices.csv", "collaborations": "in/edges.csv"})
    """

    folder: str | None = None
    csv: Mapping[str, str] = field(default_factory=dict)


DataSource = str | os.PathLike | Inputs


def read_table(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    """Read an input table.

    Vertex and edge CSV files are mapped to their schema by position, ignoring the header. Other CSV files are
    mapped by header name where possible. Malformed records trigger a warning and can be listed with
    ``read_malformed_rows``; those with no usable values are dropped.
    """
    if not (isinstance(data, Inputs) and table in data.csv):
        return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data, table))
    # Jobs scan a table many times, so parse the CSV once and materialize the typed columns.
    with releasing(spark) as retain:
        metric_exprs = f"count({csv.UNPARSED_COLUMN})", f"min({csv.UNPARSED_COLUMN})"
        df, (malformed_count, example) = materialize_with_metrics(
            stash, _read_csv(spark, data.csv[table], table), *metric_exprs
        )
        retain(df)
    if malformed_count:
        log.warning(
            "%s: %d records have a wrong length, id or value, such as %s",
            table,
            malformed_count,
            example,
        )
        not_null_conditions = [
            f"{name} IS NOT NULL" for name in df.drop(csv.UNPARSED_COLUMN).columns
        ]
        df = df.where(
            " OR ".join([f"{csv.UNPARSED_COLUMN} IS NULL", *not_null_conditions])
        )
    return df.drop(csv.UNPARSED_COLUMN)


def read_malformed_rows(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    """Return records with an invalid value, wrong field count or missing vertex/edge key in column ``unparsed``."""
    if isinstance(data, Inputs) and table in data.csv:
        return (
            _read_csv(spark, data.csv[table], table)
            .select(csv.UNPARSED_COLUMN)
            .dropna()
        )
    has_null_key = (
        " OR ".join(f"{name} IS NULL" for name in GRAPH_TABLE_KEYS.get(table, ()))
        or "false"
    )
    return (
        read_table(spark, data, table)
        .where(has_null_key)
        .select(F.to_json(F.struct("*")).alias(csv.UNPARSED_COLUMN))
    )


def stream_table(
    spark: SparkSession, data: DataSource, table: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet input table as a stream of existing and newly arriving files."""
    # The braces make the path a glob, which can match either a single file or a directory.
    pattern = f"{_get_input_folder(data, table)}/{{{table}.parquet}}"
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(pattern)


def get_table_path(data: DataSource, table: str) -> str:
    """Return the path of a Parquet input table."""
    return f"{_get_input_folder(data, table)}/{table}.parquet"


def _read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    if table in GRAPH_TABLE_KEYS:
        return csv.read_by_position(
            spark, path, FILE_SCHEMAS[table], GRAPH_TABLE_KEYS[table]
        )
    return csv.read_by_header(
        spark, path, SCHEMAS[table], ROW_NUMBER_COLUMNS.get(table)
    )


def _get_input_folder(data: DataSource, table: str) -> str:
    folder = data.folder if isinstance(data, Inputs) else os.fspath(data)
    if folder is None:
        raise ValueError(f"No input was given for the table {table}.")
    return folder.rstrip("/")
