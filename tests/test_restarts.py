"""Tests that restarted jobs produce the same results as an uninterrupted run."""

from __future__ import annotations

import os
import random
from contextlib import contextmanager
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from quillgraph import plain_sql
from quillgraph.jobs import deliveries, vertices
from quillgraph.jobs.common import load_name_cleaner
from quillgraph.registry import get_all_jobs
from quillgraph.sources.catalog import read_table
from quillgraph.sources.store import Outputs, VersionedFolder
from quillgraph.streaming import crawl
from tests.brute.exports import parse_listing_rows
from tests.brute.jobs import EXPECTED
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    run_sql,
    get_shuffle_write_bytes,
    read_table_rows,
    to_tuples,
    write_tables,
)


def get_expected_rows(job_name: str, data_dir: str) -> list[tuple]:
    return (
        list(EXPECTED[job_name](data_dir))
        if job_name in EXPECTED
        else to_tuples(run_sql(plain_sql.load_statements()[job_name], data_dir))
    )


@contextmanager
def stopped_after(writes: int):
    """Interrupt the enclosed job right after it completes `writes` Parquet writes, and assert that it raises."""
    original_write = VersionedFolder.write
    write_results = []

    def write_then_interrupt(folder, *args):
        write_results.append(original_write(folder, *args))
        if len(write_results) == writes:
            raise InterruptedError("stopped on purpose")
        return write_results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(VersionedFolder, "write", write_then_interrupt)
        yield


def test_monthly_upsert_resumes_from_first_incomplete_batch(spark, awkward, tmp_path):
    with stopped_after(writes=2):
        deliveries.profile_papers_upsert(spark, awkward, tmp_path)
    assert len(os.listdir(tmp_path / "papers")) == 1
    for _ in range(2):
        merged_df = deliveries.profile_papers_upsert(spark, awkward, tmp_path)
        assert_same_rows(merged_df, get_expected_rows("profile_papers_upsert", awkward))
        assert len(os.listdir(tmp_path / "papers")) == 3
    untitled_rows = [
        row
        for row in read_table_rows(awkward, "profile_papers")
        if not (row[1] or "").strip(" ")
    ]
    assert_same_rows(Outputs(spark, tmp_path)["quarantine"].read(), untitled_rows)


def test_incremental_edges_recover_after_restart_and_ignore_replayed_batch(
    spark, awkward, tmp_path
):
    with stopped_after(writes=3):
        deliveries.collaboration_edges_incremental(spark, awkward, tmp_path)
    expected = get_expected_rows("collaboration_edges_incremental", awkward)
    assert_same_rows(
        deliveries.collaboration_edges_incremental(spark, awkward, tmp_path), expected
    )
    edge_store = deliveries.CoauthorEdges(
        Outputs(spark, tmp_path), load_name_cleaner(spark, awkward)
    )
    edge_store.merge(read_table(spark, awkward, "profile_papers"), "all-again")
    assert_same_rows(edge_store.read(), [row[:4] for row in expected])


def test_merge_skips_pair_generation_for_same_title_history_and_unchanged_teams(
    spark, small, tmp_path
):
    def build_editorials(team_ids: range, citations: int):
        names_expr = "array_join(transform(sequence(1, 20), place -> concat('Member ', place, ' Of ', id)), ', ')"
        columns = (
            "'Editorial' AS title",
            f"{names_expr} AS author_list",
            f"'{citations}' AS citation_count",
        )
        return spark.range(team_ids.start, team_ids.stop).selectExpr(*columns)

    def merge_and_measure_shuffle(listings_df, batch_id: str) -> int:
        bytes_before = get_shuffle_write_bytes(spark)
        edge_store.merge(listings_df, batch_id)
        return get_shuffle_write_bytes(spark) - bytes_before

    incremental_bytes = []
    for history_size in (20, 2000):
        edge_store = deliveries.CoauthorEdges(
            Outputs(spark, tmp_path / str(history_size)),
            load_name_cleaner(spark, small),
        )
        initial_bytes = merge_and_measure_shuffle(
            build_editorials(range(history_size), 1), "first"
        )
        incremental_bytes.append(
            merge_and_measure_shuffle(build_editorials(range(-10, 10), 3), "second")
        )
        counts_df = edge_store.read().groupBy("papers", "citations").count()
        assert_same_rows(
            counts_df, [(1, 1, 190 * (history_size - 10)), (1, 3, 190 * 20)]
        )
    assert incremental_bytes[1] < 1.2 * incremental_bytes[0]
    assert (
        merge_and_measure_shuffle(build_editorials(range(2000), 1), "first-again")
        < initial_bytes / 2
    )


def test_merges_changed_batch_of_same_size_and_skips_duplicate_batch(spark, tmp_path):
    def run_merge_jobs(title: str) -> tuple[int, int, int]:
        listing = (
            "Ada",
            title,
            "Ada, Ben",
            None,
            "2",
            "2020",
            datetime(2021, 11, 1),
            date(2021, 11, 2),
        )
        data_dir = write_tables(tmp_path / title, profile_papers=[listing])
        paper_count = deliveries.profile_papers_upsert(
            spark, data_dir, tmp_path / "out"
        ).count()
        (edge,) = deliveries.collaboration_edges_incremental(
            spark, data_dir, tmp_path / "out"
        ).collect()
        return (
            paper_count,
            edge.papers,
            sum(
                len(os.listdir(tmp_path / "out" / table))
                for table in ("papers", "edges")
            ),
        )

    assert [run_merge_jobs(title) for title in ("Rivers", "Slates", "Rivers")] == [
        (1, 1, 3),
        (2, 2, 5),
        (2, 2, 5),
    ]


@pytest.mark.parametrize(
    "merge",
    [deliveries.profile_papers_upsert, deliveries.collaboration_edges_incremental],
)
def test_rejects_listings_without_load_date(spark, tmp_path, merge):
    with pytest.raises(ValueError, match="no loaded_on"):
        merge(
            spark,
            write_tables(tmp_path, profile_papers=[("Ada", "Rivers", "Ada, Ben")]),
        )


def test_job_title_upsert_is_idempotent(spark, awkward, tmp_path):
    with stopped_after(writes=1):
        vertices.job_title_upsert(spark, awkward, tmp_path)
    table = Outputs(spark, tmp_path)["vertices"]
    assert_same_rows(table.read(), read_table_rows(awkward, "author_nodes"))
    first_run_rows = to_tuples(vertices.job_title_upsert(spark, awkward, tmp_path))
    assert_same_rows(
        vertices.job_title_upsert(spark, awkward, tmp_path),
        [(*row[:3], "unchanged") for row in first_run_rows],
    )
    assert_same_rows(table.read(), [row[:3] for row in first_run_rows])


@pytest.mark.parametrize(
    ("name", "table", "writes"),
    [
        ("stream_article_pages", "stored_pages", 2),
        ("stream_citation_totals", "profile_papers", 1),
        ("stream_citation_totals", "profile_papers", 2),
        ("stream_crawl_activity", "profile_papers", 2),
        ("stream_author_degrees", "collaborations", 2),
        ("stream_keyword_pairs", "repository_records", 1),
        ("stream_keyword_pairs", "repository_records", 2),
    ],
)
def test_stream_recovers_after_restart_with_out_of_order_rows(
    spark, awkward, tmp_path, name, table, writes
):
    rows = read_table_rows(awkward, table)
    random.Random(0).shuffle(rows)
    (tmp_path / f"{table}.parquet").mkdir()
    pq.write_table(
        pq.read_table(f"{awkward}/author_nodes.parquet"),
        tmp_path / "author_nodes.parquet",
    )

    def write_batch(index: int) -> None:
        pq.write_table(
            build_arrow_table(table, rows[index::3]),
            tmp_path / f"{table}.parquet" / f"{index}.parquet",
        )

    write_batch(0)
    write_batch(1)
    with stopped_after(writes):
        get_all_jobs()[name](spark, tmp_path, tmp_path / "out", files_per_batch=1)
    write_batch(2)
    result_df = get_all_jobs()[name](
        spark, tmp_path, tmp_path / "out", files_per_batch=1
    )
    assert_same_rows(result_df, get_expected_rows(name, awkward))


def test_landing_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    # Each synthetic file has one record with too few fields.
    files = [
        (f"P_{index}.csv", f'h\nP,"T\n{index}",L,,3,2020\nP,T,L,V,3,2020\nshort\n')
        for index in range(3)
    ]
    folder = tmp_path / "in"
    output_dir = tmp_path / "out"
    folder.mkdir()
    for name, content in files[:2]:
        (folder / name).write_text(content)
    with stopped_after(writes=3):
        crawl.stream_profile_files(spark, str(folder), output_dir, files_per_batch=1)
    (folder / files[2][0]).write_text(files[2][1])
    os.utime(folder / files[2][0], (1, 1))
    assert_same_rows(
        crawl.stream_profile_files(spark, str(folder), output_dir, files_per_batch=1),
        parse_listing_rows(files),
    )
    rejected_df = Outputs(spark, output_dir)["quarantine"].read_all(
        "file_name string, record string"
    )
    assert_same_rows(rejected_df, [(name, "short") for name, _ in files])
