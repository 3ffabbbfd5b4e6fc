"""Jobs that extract researchers and articles from stored HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions import markup
from quillgraph.functions.text import UNKNOWN, parse_count_or_zero
from quillgraph.operators.aliases import get_latest_alias_mapping
from quillgraph.operators.joins import lookup
from quillgraph.operators.ranking import rank_descending
from quillgraph.operators.records import unpack_array
from quillgraph.plans.evaluation import bind_once, evaluate_once
from quillgraph.plans.sizing import spread
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import DataSource, read_table
from quillgraph.sources.store import Outputs

# HTML ids, CSS classes and field labels used in the profile site's markup.
NAME_ID = "gsc_prf_in"
POSITION_CLASS = "gsc_prf_il"
TITLE_ID = "gsc_oci_title"
TITLE_LINK_CLASS = "gsc_oci_title_link"
ROW_CLASS = "gs_scl"
HEADING_CLASS = "gsc_oci_field"
VALUE_CLASS = "gsc_oci_value"
FIELD_LABELS = {
    "authors": "Authors",
    "citation": "Total citations",
    "conference": "Conference",
    "publisher": "Publisher",
    "journal": "Journal",
    "pub_date": "Publication date",
}
PROFILE_ID_PATTERN = r"\A[^?#]*\?(?:[^#]*?&)??user=([^&#]*)"

PAGE_COLUMNS = ("page_id", "url", "fetched_at")


def parse_profile_headers(pages: DataFrame) -> DataFrame:
    """Extract ``shown_name`` and ``position_text`` from each complete profile page."""
    elements = F.array("element", F.get(markup.find_by_class(POSITION_CLASS), 0))
    decoded = markup.with_element_texts(
        _filter_pages_with_element(pages, NAME_ID), "texts", elements
    )
    return decoded.select(
        *PAGE_COLUMNS, *unpack_array("texts", ["shown_name", "position_text"])
    )


def articles(pages: DataFrame) -> DataFrame:
    """Extract the title and six fields from each complete article page. Missing fields default to ``Unknown``."""
    headings = markup.find_first_within(
        F.col("rows"), markup.find_by_class(HEADING_CLASS)
    )
    values = markup.find_first_within(F.col("rows"), markup.find_by_class(VALUE_CLASS))
    title = F.coalesce(
        F.get(markup.find_by_class(TITLE_LINK_CLASS, tag="a"), 0), "element"
    )
    row_indices = F.array(
        *[
            F.array_position("headings", label).cast("int") - 1
            for label in FIELD_LABELS.values()
        ]
    )
    field_elements = bind_once(
        values,
        lambda elements: F.transform(
            "places", lambda row_index: F.get(elements, row_index)
        ),
    )
    with_rows = _filter_pages_with_element(pages, TITLE_ID).withColumn(
        "rows", evaluate_once(markup.find_by_class(ROW_CLASS))
    )
    with_indices = markup.with_element_texts(
        with_rows, "headings", headings
    ).withColumn("places", evaluate_once(row_indices))
    decoded = markup.with_element_texts(
        with_indices, "texts", F.array_append(field_elements, title)
    )
    fields = {
        name: F.when(
            F.get("places", index) >= 0, F.coalesce(F.get("texts", index), F.lit(""))
        )
        for index, name in enumerate(FIELD_LABELS)
    }
    # The raw values look like "Cited by 12 ..." and "2019/3/5".
    fields["citation"] = F.get(F.split(fields["citation"], " ", 4), 2)
    fields["pub_date"] = F.substring(fields["pub_date"], 1, 4)
    return decoded.select(
        *PAGE_COLUMNS,
        F.element_at("texts", -1).alias("title"),
        *[
            F.coalesce(field, F.lit(UNKNOWN)).alias(name)
            for name, field in fields.items()
        ],
    )


def profile_id(url_column: str) -> Column:
    """Extract the ``profile_id`` from a URL, or an empty string if it has none."""
    return F.regexp_extract(url_column, PROFILE_ID_PATTERN, 1).alias("profile_id")


def latest(column: str) -> Column:
    """Return an aggregate expression that takes ``column`` from the most recently fetched page."""
    return F.max_by(column, F.struct("fetched_at", "page_id")).alias(column)


@job
def profile_header_extract(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Extract the researcher and position from every profile page, correcting known misspellings.

    Writes ``researchers`` as CSV.
    """
    headers = parse_profile_headers(spread(read_table(spark, data, "stored_pages")))
    corrections = get_latest_alias_mapping(
        read_table(spark, data, "author_aliases")
    ).toDF("shown_name", "corrected")
    researchers = stash(
        lookup(headers, corrections, "shown_name").select(
            "page_id",
            "shown_name",
            F.coalesce("corrected", "shown_name").alias("researcher"),
            "position_text",
        )
    )
    Outputs(spark, out_dir)["researchers"].write_csv(
        researchers.select(
            F.col("researcher").alias("Researcher"),
            F.col("position_text").alias("Position"),
        )
    )
    return researchers


@job
def article_page_extract(
    spark: SparkSession, data: DataSource, out_dir: str | None = None
) -> DataFrame:
    """Parse each article page into one row, skipping malformed and truncated pages.

    Writes ``articles`` as CSV.
    """
    parsed_articles = stash(
        articles(spread(read_table(spark, data, "stored_pages"))).drop(
            "url", "fetched_at"
        )
    )
    Outputs(spark, out_dir)["articles"].write_csv(parsed_articles)
    return parsed_articles


@job
def pages_to_citation_ranking(spark: SparkSession, data: DataSource) -> DataFrame:
    """Rank profiles by total citations, using the latest valid fetch of each article."""
    pages = spread(read_table(spark, data, "stored_pages"))
    totals = (
        articles(pages)
        .groupBy("url")
        .agg(latest("citation"))
        .groupBy(profile_id("url"))
        .agg(
            F.count("*").alias("articles"),
            F.sum(parse_count_or_zero("citation")).alias("total_citations"),
        )
        .where("profile_id != ''")
    )
    names = (
        parse_profile_headers(pages)
        .groupBy(profile_id("url"))
        .agg(latest("shown_name"))
    )
    return rank_descending(
        stash(names.join(totals, "profile_id", "right")),
        {"total_citations": "citation_rank"},
    )


def _filter_pages_with_element(pages: DataFrame, element_id: str) -> DataFrame:
    """Tokenize the complete pages that contain ``element_id``, adding the first match as ``element``."""
    candidates = pages.where(
        F.col("html").contains("</html>") & F.col("html").contains(element_id)
    )
    first_match = F.explode(F.slice(markup.find_by_id(element_id), 1, 1))
    return markup.tokenize_html(
        candidates.select(*PAGE_COLUMNS, "html"), "html"
    ).withColumn("element", first_match)
