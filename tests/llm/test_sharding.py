"""Tests for uniformly shuffling rows into shards."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quillgraph.llm import queries, sharding
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.support import get_executed_plan


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_sharding_preserves_sample_rows_without_python_workers(spark, sample):
    result_df = queries.shuffled_shards(spark, sample)
    rows = result_df.collect()
    input_rows = spark.read.parquet(f"{sample}/documents.parquet").collect()
    expected = [
        (row.doc_id, len(row.text.encode()) + 1, zlib.crc32(row.text.encode()))
        for row in input_rows
    ]
    assert_shards_balanced_and_contiguous(rows, 8)
    assert sort_rows(row[:3] for row in rows) == sort_rows(expected)
    assert not re.search("Python|Arrow|RDD", get_executed_plan(result_df))


def test_documents_are_shuffled_once(spark, sample):
    sharded_df = sharding.shuffle_into_shards(
        spark.read.parquet(f"{sample}/documents.parquet"), 8
    )
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(sharded_df)
    ) == ["shard"]


@pytest.mark.parametrize("shards", [3, 20])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rows = sharding.shuffle_into_shards(df, shards).collect()
    assert_shards_balanced_and_contiguous(rows, shards)
    assert sort_rows(row[:-2] for row in rows) == sort_rows(
        df.drop("shard", "slot").collect()
    )


def test_assignments_are_random_but_depend_only_on_key_and_seed(spark):
    def get_assignments(num_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(4000, numPartitions=num_partitions).toDF("doc_id")
        return np.array(sorted(sharding.shuffle_into_shards(df, 4, seed).collect()))

    baseline = get_assignments(2, seed=1)
    assert (baseline == get_assignments(7, seed=1)).all()
    assert np.mean(baseline[:, 1] == get_assignments(2, seed=2)[:, 1]) == pytest.approx(
        0.25, abs=0.04
    )
    assert np.mean(baseline[1:, 1] == baseline[:-1, 1]) == pytest.approx(0.25, abs=0.04)
    assert np.abs(np.corrcoef(baseline.T) - np.eye(3)).max() < 0.06


def test_rows_with_duplicate_keys_are_uniformly_distributed(spark):
    def collect_sharded_rows(num_partitions: int) -> list:
        columns = ["if(id % 3 = 0, NULL, id) AS doc_id", "map('kind', id % 2) AS tags"]
        return sharding.shuffle_into_shards(
            spark.range(0, 6000, 1, num_partitions).selectExpr(*columns), 4
        ).collect()

    rows = collect_sharded_rows(2)
    assert_shards_balanced_and_contiguous(rows, 4)
    assert sort_rows(rows) == sort_rows(collect_sharded_rows(5))
    has_null_id = np.array(
        [
            row.doc_id is None
            for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]
    )
    assert has_null_id.reshape(4, -1).mean(axis=1) == pytest.approx(
        [1 / 3] * 4, abs=0.05
    )
    assert np.mean(has_null_id[1:] & has_null_id[:-1]) == pytest.approx(1 / 9, abs=0.02)


def test_communication_matrix_follows_hypergeometric_distribution():
    observed_counts = Counter(
        sharding.sample_communication_matrix([3, 5, 4], 2, seed)[1, 0]
        for seed in range(3000)
    )
    expected_pmf = [
        math.comb(6, count) * math.comb(6, 5 - count) / math.comb(12, 5)
        for count in range(6)
    ]
    assert [observed_counts[count] / 3000 for count in range(6)] == pytest.approx(
        expected_pmf, abs=0.025
    )


def test_communication_matrix_has_exact_marginals_above_one_billion_rows():
    sizes = [10**10, 0, 3, 2 * 10**10]
    matrix = sharding.sample_communication_matrix(sizes, 4, seed=0)
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [7_500_000_001] * 3 + [7_500_000_000]


def test_shard_files_are_complete_and_sorted_by_slot(spark, tmp_path):
    sharding.write_shards(
        sharding.shuffle_into_shards(spark.range(100).toDF("doc_id"), 2),
        f"{tmp_path}/shards",
    )
    for shard in range(2):
        slots_per_file = [
            pq.read_table(file)["slot"].to_pylist()
            for file in tmp_path.glob(f"shards/shard={shard}/*.parquet")
        ]
        assert all(slots == sorted(slots) for slots in slots_per_file)
        assert sorted(slot for slots in slots_per_file for slot in slots) == list(
            range(50)
        )


def test_empty_input_returns_no_rows(spark):
    assert sharding.shuffle_into_shards(documents(spark, []), 8).collect() == []
