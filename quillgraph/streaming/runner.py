"""Helpers that run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quillgraph.plans import sizing
from quillgraph.plans.workspace import releasing, stash
from quillgraph.sources.store import KeyedTable, Outputs
from quillgraph.streaming.state import STATE_SETTINGS

FILES_PER_BATCH = 10_000
# Unless this is set, Spark starts one task per file just to list the files of a batch.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_source_options(files_per_batch: int) -> dict[str, str]:
    """Return file source options. By default, Spark would ignore files a week older than the newest."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "365000d"}


def process_available_batches(
    stream: DataFrame, outputs: Outputs, write_batch: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its unique label until all available input is processed.

    Offsets and state are checkpointed in ``progress``. On restart, an unfinished batch is replayed with the same
    label and rows, so ``write_batch`` must be idempotent. Anything it stashes is released after the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with releasing(batch_df.sparkSession):
            write_batch(batch_df, f"batch-{batch_id}")

    spark = stream.sparkSession
    parallelism_settings = dict.fromkeys(
        [LISTING_PARALLELISM_KEY, sizing.SHUFFLE_PARTITIONS_KEY],
        str(sizing.get_cluster_parallelism(spark)),
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with sizing.applied(spark, {**STATE_SETTINGS, **parallelism_settings}):
        query = writer.start(checkpointLocation=outputs["progress"].path)
        query.awaitTermination()
    return query


def upsert_stream(
    stream: DataFrame,
    outputs: Outputs,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert the changes computed from each batch of a stateful stream exactly once, and return the table."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        # State only advances when the batch is read, so materialize it once even if its changes are already committed.
        batch_df = stash(batch_df)
        if not table.has(batch_label):
            # Spark disables AQE for stateful queries, but the downstream joins may be skewed.
            with sizing.applied(
                batch_df.sparkSession, {sizing.AQE_ENABLED_KEY: "true"}
            ):
                table.upsert(compute_changes(batch_df), batch_label)

    process_available_batches(stream, outputs, write_batch)
    return table.read()
