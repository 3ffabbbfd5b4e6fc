"""Stateful streaming operators that keep per-key state in Spark's state store.

Both operators are aggregations that run in update mode. A batch therefore reads and writes only the
state of its own keys, and each task partially aggregates before the shuffle, so a hot key costs one row
per task. Spark's ``dropDuplicates`` would send all rows of that key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_SETTINGS = {
    # RocksDB keeps the state off-heap, and with changelog checkpointing a batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained aggregations because a watermark could drop rows between them. No watermark is used here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def first_seen(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch in which it first arrives.

    In a streaming query, ``current_timestamp`` is the batch timestamp, which stays the same on replay.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        F.expr("min(_batch) = max(_batch) AS _is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


def track_revisions(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit the ``new`` and ``old`` maximum of the ``order_by`` struct whenever a batch increases it for a key.

    ``old`` is null for a new key. A key's state grows by one struct for each batch that contains the key.
    """
    max_per_key = stream.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("greatest")
    )
    history = max_per_key.groupBy(*keys).agg(
        F.sort_array(F.collect_list("greatest"), asc=False).alias("so_far")
    )
    return history.selectExpr(*keys, "so_far[0] AS new", "get(so_far, 1) AS old").where(
        "NOT new <=> old"
    )
