"""Tests for keyed streaming state and its cost per micro-batch."""

from __future__ import annotations

import random
import uuid

import pyarrow as pa
import pyarrow.parquet as pq

from quillgraph.sources.store import Outputs
from quillgraph.streaming.runner import process_available_batches
from quillgraph.streaming.state import first_seen, track_revisions


def run_micro_batch(spark, base_dir, operator, keys, values=None) -> tuple[list, dict]:
    """Write and process one input file. Return the new output rows and the first stateful operator's metrics."""
    (base_dir / "in").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table({"key": keys, "value": values or [0] * len(keys)}),
        base_dir / "in" / uuid.uuid4().hex,
    )
    stream = spark.readStream.schema("key bigint, value bigint").parquet(
        f"{base_dir}/in"
    )
    rows = []
    query = process_available_batches(
        operator(stream),
        Outputs(spark, base_dir),
        lambda batch_df, _: rows.extend(batch_df.collect()),
    )
    return sorted(rows), query.lastProgress["stateOperators"][-1]


def test_batch_cost_is_independent_of_state_size(spark, tmp_path):
    costs = []
    for state_size in (2000, 200_000):
        base_dir = tmp_path / str(state_size)
        run_micro_batch(spark, base_dir, first_seen, list(range(state_size)))
        keys = [*random.Random(0).sample(range(state_size), 900), *range(-100, 0)]
        rows, state_metrics = run_micro_batch(spark, base_dir, first_seen, keys)
        assert [row.key for row in rows] == list(range(-100, 0))
        assert state_metrics["numRowsTotal"] == state_size + 100
        costs.append(
            (
                state_metrics["numRowsUpdated"],
                state_metrics["customMetrics"]["rocksdbTotalBytesRead"],
            )
        )
    assert costs[0] == costs[1] and costs[0][0] == 1000


def test_hot_key_is_looked_up_in_state_store_once_per_task(spark, tmp_path):
    rows, state_metrics = run_micro_batch(spark, tmp_path, first_seen, [7] * 50_000)
    assert rows == [(7, 0)]
    assert state_metrics["customMetrics"]["rocksdbGetCount"] < 10


def test_track_revisions_emits_new_and_previous_values(spark, tmp_path):
    def collect_revisions(keys: list[int], values: list[int]) -> list[tuple]:
        rows, _ = run_micro_batch(
            spark,
            tmp_path,
            lambda stream: track_revisions(stream, ["key"], ["value"]),
            keys,
            values,
        )
        return [(row.key, row.new.value, row.old and row.old.value) for row in rows]

    assert collect_revisions([1, 1, 2, 3], [4, 5, 5, 5]) == [
        (1, 5, None),
        (2, 5, None),
        (3, 5, None),
    ]
    assert collect_revisions([1, 1, 2, 3], [6, 7, 5, 1]) == [(1, 7, 5)]
    assert collect_revisions([1, 3], [8, 6]) == [(1, 8, 7), (3, 6, 5)]
