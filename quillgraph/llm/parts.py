"""Block nested-loop search over the partition pairs of two materialized tables, with no extra shuffle.

Each task keeps one build-side partition in memory and reads stream-side partitions directly from shared
storage. Each row is shuffled and written once regardless of the partition count, and a retried task
rereads only its own inputs.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.llm.batches import Columns, map_batches
from quillgraph.plans.concurrency import run_concurrently
from quillgraph.plans.sizing import applied
from quillgraph.plans.workspace import release, stash

# Maximum partitions streamed per task, which limits the work lost when an executor fails.
PARTITIONS_PER_TASK = 64
# Each task adds a branch to the query plan, so large clusters are saturated with concurrent jobs of this size.
TASKS_PER_JOB = 64
# Prevent Spark from merging a union's single-partition inputs into one partition.
SEPARATE_TASKS_CONF = {"spark.sql.unionOutputPartitioning": "false"}

SearchFn = Callable[[pa.RecordBatch, Iterator[pa.RecordBatch]], Iterable[Columns]]


class PartitionStore:
    """A materialized DataFrame partitioned by its integer ``part`` column, so partitions can be read independently."""

    def __init__(self, df: DataFrame):
        self.rows = stash(df, "part")
        #: Row count of each non-empty partition.
        self.sizes = dict(sorted(self.rows.groupBy("part").count().collect()))

    def only(self, *columns: str) -> PartitionStore:
        """Return a view of the same partitions that reads only ``part`` and the given columns."""
        view = copy.copy(self)
        view.rows = self.rows.select("part", *columns)
        return view

    def packed(self, parts: Sequence[int], struct_column: str) -> DataFrame:
        """Read the given partitions, wrapping each row in a single struct column."""
        return self.rows.where(F.col("part").isin(*parts)).select(
            F.struct("*").alias(struct_column)
        )

    def release(self) -> None:
        """Delete the materialized data."""
        release(self.rows)


def search_partition_pairs(
    build_side: PartitionStore,
    stream_side: PartitionStore,
    search_fn: SearchFn,
    schema: str,
    pair_filter: Callable[[int, int], bool] = lambda *_: True,
) -> DataFrame:
    """Run ``search_fn`` on each ``build_side`` partition and return the materialized results.

    Each call also receives batches from the ``stream_side`` partitions that ``pair_filter`` accepts for it.
    """
    spark = build_side.rows.sparkSession

    def read_task_input(build_part: int, stream_parts: Sequence[int]) -> DataFrame:
        combined = build_side.packed([build_part], "held").unionByName(
            stream_side.packed(stream_parts, "passing"), True
        )
        return combined.withColumn(
            "held_rows", F.lit(build_side.sizes[build_part])
        ).coalesce(1)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        batches, buffered = iter(batches), []
        for batch in batches:
            buffered.append(batch)
            if (
                sum(len(rows) - rows["held"].null_count for rows in buffered)
                == batch["held_rows"][0].as_py()
            ):
                break
        return search_fn(
            pa.concat_batches(_unpacked(buffered, "held")),
            _unpacked(chain(buffered, batches), "passing"),
        )

    def run_job(tasks: list[tuple]) -> DataFrame:
        return stash(
            map_batches(
                reduce(DataFrame.union, [read_task_input(*task) for task in tasks]),
                run_task,
                schema,
            )
        )

    tasks = [
        (build_part, stream_parts)
        for build_part in build_side.sizes
        for stream_parts in _cut(
            [
                stream_part
                for stream_part in stream_side.sizes
                if pair_filter(build_part, stream_part)
            ],
            PARTITIONS_PER_TASK,
        )
    ]
    max_concurrent_jobs = math.ceil(
        2 * spark.sparkContext.defaultParallelism / TASKS_PER_JOB
    )
    results = [spark.createDataFrame([], schema).limit(0)]
    with applied(spark, SEPARATE_TASKS_CONF):
        for job_batch in _cut(_cut(tasks, TASKS_PER_JOB), max_concurrent_jobs):
            results += run_concurrently(
                spark, *[partial(run_job, job_tasks) for job_tasks in job_batch]
            )
    return reduce(DataFrame.union, results)


def _unpacked(
    batches: Iterable[pa.RecordBatch], struct_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(rows := batch[struct_column].drop_null()):
            yield pa.RecordBatch.from_struct_array(rows)


def _cut(items: list, chunk_size: int) -> list[list]:
    return [
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    ]
