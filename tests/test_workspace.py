"""Tests for the lifecycle of intermediate tables in the shared scratch directory."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from quillgraph.jobs.structure import two_hop_neighborhoods
from quillgraph.plans.concurrency import run_concurrently
from quillgraph.plans.workspace import (
    SHUFFLE_CLEANUP_KEY,
    release,
    releasing,
    new_scratch_path,
    stash,
)
from quillgraph.sources import filesystem
from tests.support import assert_same_rows


def test_scope_deletes_only_its_own_tables_across_threads(spark):
    preexisting_df = stash(spark.range(1))
    with releasing(spark):
        tables = [
            preexisting_df,
            stash(spark.range(2)),
            *run_concurrently(spark, *[lambda: stash(spark.range(3))] * 2),
        ]
        files = [table.inputFiles()[0] for table in tables]
        release(tables[-1])
    assert [filesystem.exists(spark, file) for file in files] == [
        True,
        False,
        False,
        False,
    ]


def test_retained_result_inputs_move_to_outer_scope_including_subquery_inputs(spark):
    with releasing(spark):
        with releasing(spark) as retain:
            tables = stash(
                spark.range(3).selectExpr("id", "id % 2 AS part"), "part"
            ), *map(stash, [spark.range(5)] * 2)
            files = [table.inputFiles()[0] for table in tables]
            result = retain(
                tables[0].select(F.col("id") + tables[1].agg(F.max("id")).scalar())
            )
        assert [filesystem.exists(spark, file) for file in files] == [True, True, False]
        assert_same_rows(result, [(4,), (5,), (6,)])
    assert not any(filesystem.exists(spark, file) for file in files)


def test_job_retains_only_tables_read_by_its_result(spark, small):
    scratch_dir = Path(new_scratch_path(spark, "probe").removeprefix("file:")).parent
    dirs_before = set(scratch_dir.iterdir())
    result = two_hop_neighborhoods(spark, small)
    remaining_dir_names = {
        table_dir.name for table_dir in set(scratch_dir.iterdir()) - dirs_before
    }
    assert remaining_dir_names == {
        Path(file).parent.name
        for file in result.inputFiles()
        if scratch_dir.name in file
    }
    assert result.collect()


def test_stash_removes_shuffle_files_and_restores_config(spark):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    files_before = list_shuffle_files()
    tables = run_concurrently(
        spark,
        *[lambda: stash(spark.range(1000).groupBy(F.expr("id % 10 AS key")).count())]
        * 3
    )
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - files_before
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    assert [table.count() for table in tables] == [10] * 3
