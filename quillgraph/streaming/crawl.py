"""Streaming jobs for the crawl's pages, export files and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from quillgraph.functions.text import (
    parse_count_or_zero,
    digest,
    is_blank,
    to_utc_date,
    parse_non_negative_int,
)
from quillgraph.jobs.common import with_paper_key
from quillgraph.jobs.pages import articles
from quillgraph.jobs.papers import PROFILE_PAPER_KEY
from quillgraph.operators.records import parse_csv_records, unpack_array
from quillgraph.plans.sizing import spread
from quillgraph.plans.workspace import stash
from quillgraph.registry import job
from quillgraph.sources.catalog import LISTING_COLUMNS, DataSource, stream_table
from quillgraph.sources.folders import (
    assemble_batch_files,
    list_hidden_csv_files,
    require_output_outside_input,
    stream_folder,
)
from quillgraph.sources.store import KeyedTable, Outputs, merge_by_sum, merge_by_max
from quillgraph.streaming.runner import (
    FILES_PER_BATCH,
    process_available_batches,
    upsert_stream,
    build_source_options,
)
from quillgraph.streaming.state import first_seen, track_revisions

ARTICLE_FIELDS = ("title", "authors", "citation", "pub_date")
ARTICLES_SCHEMA = (
    "url string, fetched_at timestamp_ltz, page_id bigint, "
    "title string, authors string, citation string, pub_date string"
)
TOTALS_SCHEMA = "research_name string, papers bigint, total_citations bigint, last_scraped_at timestamp_ltz"
ACTIVITY_METRICS = ("row_count", "distinct_rows", "profiles", "late_rows", "bad_rows")
LATE_AFTER_DAYS = 3


@job
def stream_article_pages(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest valid fetch of each article into the ``articles`` table, regardless of arrival order."""
    outputs = Outputs(spark, out_dir)
    keep_latest_fetch = merge_by_max("fetched_at", "page_id", *ARTICLE_FIELDS)
    table = KeyedTable(outputs["articles"], ARTICLES_SCHEMA, ["url"], keep_latest_fetch)

    def write_batch(pages: DataFrame, batch_label: str) -> None:
        table.upsert(
            keep_latest_fetch(articles(spread(pages)).groupBy("url")), batch_label
        )

    process_available_batches(
        stream_table(
            spark, data, "stored_pages", build_source_options(files_per_batch)
        ),
        outputs,
        write_batch,
    )
    return table.read().select("url", "page_id", "fetched_at", *ARTICLE_FIELDS)


@job
def stream_profile_files(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the records of profile export files to one table as the files land in a folder.

    Records with six fields go to the ``records`` table, and all others to ``quarantine``.
    A CSV file whose name starts with ``_`` or ``.`` is treated as still being written. It is ingested once
    it has been renamed, and until then is listed in the ``waiting_files`` report.
    """
    require_output_outside_input(spark, out_dir, folder)
    outputs = Outputs(spark, out_dir)
    pending_files = F.lit(list_hidden_csv_files(spark, folder)).cast("array<string>")
    outputs["waiting_files"].write_csv(spark.tvf.explode(pending_files).toDF("path"))
    rejected_text = F.when(
        F.size("fields") != len(LISTING_COLUMNS), F.col("record")
    ).alias("record")

    def write_batch(lines: DataFrame, batch_label: str) -> None:
        records = parse_csv_records(assemble_batch_files(lines, folder))
        parsed = stash(
            records.select(
                "file_name", *unpack_array("fields", LISTING_COLUMNS), rejected_text
            )
        )
        tables = {
            "records": parsed.where("record IS NULL").drop("record"),
            "quarantine": parsed.select("file_name", "record").dropna(),
        }
        for table_name, df in tables.items():
            if not outputs[table_name].has(batch_label):
                outputs[table_name].write(df, batch_label)

    process_available_batches(
        stream_folder(spark, folder, build_source_options(files_per_batch)),
        outputs,
        write_batch,
    )
    return outputs["records"].read_all(
        ", ".join(f"{column} string" for column in ["file_name", *LISTING_COLUMNS])
    )


@job
def stream_citation_totals(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each profile's paper and citation counts in the ``totals`` table as new scrapes revise them.

    The streaming state tracks the latest scrape of each paper. Each batch adds the delta between the
    new and previous latest scrapes to the totals.
    """
    outputs = Outputs(spark, out_dir)
    totals = KeyedTable(
        outputs["totals"], TOTALS_SCHEMA, ["research_name"], _merge_totals
    )
    listings = stream_table(
        spark, data, "profile_papers", build_source_options(files_per_batch)
    )
    scrapes = with_paper_key(listings).withColumns(
        {"paper": digest("paper"), "citations": parse_count_or_zero("citation_count")}
    )
    deltas = track_revisions(
        scrapes, PROFILE_PAPER_KEY, ["scraped_at", "citations"]
    ).selectExpr(
        "research_name",
        "bigint(old IS NULL) AS papers",
        "new.citations - nvl(old.citations, 0) AS total_citations",
        "new.scraped_at AS last_scraped_at",
    )
    return upsert_stream(
        deltas,
        outputs,
        totals,
        lambda batch_df: _merge_totals(batch_df.groupBy("research_name")),
    )


@job
def stream_crawl_activity(
    spark: SparkSession,
    data: DataSource,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily crawl metrics on volume, duplicates, late arrivals and invalid rows in the ``activity`` table."""
    outputs = Outputs(spark, out_dir)
    schema = ", ".join(
        ["visit_day date", *[f"{metric} bigint" for metric in ACTIVITY_METRICS]]
    )
    activity = KeyedTable(
        outputs["activity"], schema, ["visit_day"], merge_by_sum(*ACTIVITY_METRICS)
    )
    listings = stream_table(
        spark, data, "profile_papers", build_source_options(files_per_batch)
    )
    dated_listings = listings.withColumn("visit_day", to_utc_date("scraped_at"))
    digests = dated_listings.select(
        "visit_day",
        digest(*listings.columns).alias("row"),
        digest("research_name").alias("profile"),
    )
    arrivals = dated_listings.select(
        "visit_day",
        F.lit("arrival").alias("kind"),
        (F.datediff("loaded_on", "visit_day") >= LATE_AFTER_DAYS).alias("is_late"),
        (
            is_blank("title")
            | is_blank("author_list")
            | parse_non_negative_int("citation_count").isNull()
        ).alias("is_bad"),
    )
    first_occurrences = first_seen(
        digests.unpivot("visit_day", None, "kind", "digest")
    ).drop("digest")
    return upsert_stream(
        arrivals.unionByName(first_occurrences, allowMissingColumns=True),
        outputs,
        activity,
        _aggregate_daily_activity,
    )


def _aggregate_daily_activity(events: DataFrame) -> DataFrame:
    """Compute a batch's daily metric deltas from its arrivals and each day's first-seen rows and profiles."""
    kind = F.col("kind")
    return events.groupBy("visit_day").agg(
        F.count_if(kind == "arrival").alias("row_count"),
        F.count_if(kind == "row").alias("distinct_rows"),
        F.count_if(kind == "profile").alias("profiles"),
        F.count_if("is_late").alias("late_rows"),
        F.count_if("is_bad").alias("bad_rows"),
    )


def _merge_totals(totals: GroupedData) -> DataFrame:
    return totals.agg(
        F.sum("papers").alias("papers"),
        F.sum("total_citations").alias("total_citations"),
        F.max("last_scraped_at").alias("last_scraped_at"),
    )
