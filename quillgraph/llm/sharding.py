"""Uniform random shuffle into exact-size shards, using only DataFrame operations (Gustedt, 2003).

In a uniform shuffle, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution. This communication matrix is sampled first, from the sizes alone. Each
partition then permutes its rows and splits them into slices according to its matrix row. The slices
are exchanged, and each shard permutes the rows it receives. No global sort is needed. The first
permutation runs on the keys only, so the texts cross the network once, during the exchange.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillgraph.llm.batches import column
from quillgraph.llm.occurrences import content_hash, number_occurrences
from quillgraph.plans.workspace import stash

# Upper bound on partitions times shards, which also limits everything this module collects or broadcasts.
MAX_MATRIX_CELLS = 2**20


def shuffle_into_shards(
    docs_df: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign every row a random ``shard`` and a ``slot`` within it, both zero-based and contiguous.

    Shard sizes differ by at most one row. Partitions and permutations are derived from hashes of
    ``key_cols`` and ``seed``, so the assignment is deterministic across task retries and clusters.
    Texts are passed through unchanged. Null keys are hashed like any other value, and rows with
    duplicate keys are assigned independently. Empty input returns an empty result. Existing ``shard``
    or ``slot`` columns are replaced, and all other columns are preserved regardless of their names.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must lie between 1 and {MAX_MATRIX_CELLS}.")
    num_partitions = min(
        math.isqrt(docs_df.count()) + 1, MAX_MATRIX_CELLS // num_shards
    )
    payload = F.struct(*map(column, docs_df.drop("shard", "slot").columns))
    keyed_df = docs_df.select(payload.alias("row"), F.xxhash64(*key_cols).alias("key"))
    partition_hash, first_order_hash, lane_hash, second_order_hash = (
        F.xxhash64(F.lit(f"{seed}:{salt}"), "key", "occurrence") for salt in range(4)
    )
    hashed_df = number_occurrences(keyed_df, "key", [content_hash("row")]).select(
        "row",
        F.pmod(partition_hash, num_partitions).cast("int").alias("partition"),
        # For a fixed occurrence number the hash is one-to-one on keys, so this sort key is unique.
        F.struct(first_order_hash.alias("hash"), "occurrence").alias("first_order"),
        # A shard is too large for one task, so split it into random sub-partitions (lanes) and permute each one.
        F.pmod(lane_hash, math.ceil(num_partitions / num_shards)).alias("lane"),
        second_order_hash.alias("second_order"),
    )
    partition_sizes = dict(hashed_df.groupBy("partition").count().collect())
    matrix = sample_communication_matrix(
        [
            partition_sizes.get(partition_id, 0)
            for partition_id in range(num_partitions)
        ],
        num_shards,
        seed,
    )

    matching_slice = F.get(
        F.filter(
            "pieces", lambda shard_slice: shard_slice["last"] >= F.col("first_order")
        ),
        0,
    )
    assigned_df = hashed_df.join(
        F.broadcast(_pieces(hashed_df, matrix)), "partition"
    ).withColumn("shard", matching_slice["shard"])
    position_in_lane = (
        F.row_number().over(Window.partitionBy("shard", "lane").orderBy("second_order"))
        - 1
    )
    return (
        assigned_df.withColumn("place", position_in_lane)
        .join(F.broadcast(_compute_lane_offsets(assigned_df)), ["shard", "lane"])
        .select("row.*", "shard", (F.col("lane_start") + F.col("place")).alias("slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``shuffle_into_shards`` to a new directory as Parquet, partitioned by shard.

    Each file is sorted by ``slot``. The existing partitioning is reused to avoid another shuffle.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: Sequence[int], num_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each partition sends to each shard under a uniform shuffle."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(partition_sizes), num_shards)
    remaining_capacity = base_size + (np.arange(num_shards) < remainder)
    matrix = np.zeros((len(partition_sizes), num_shards), np.int64)
    for partition_id, size in enumerate(partition_sizes):
        matrix[partition_id] = _draw_without_replacement(rng, remaining_capacity, size)
        remaining_capacity -= matrix[partition_id]
    return matrix


def _draw_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample without NumPy's population limit of one billion.

    Items are independently added or removed until the sample has the requested size. Every step treats
    all items equally, so all subsets of that size are equally likely.
    """
    sample_counts = np.zeros_like(population)
    while deficit := sample_size - sample_counts.sum():
        eligible_counts = population - sample_counts if deficit > 0 else sample_counts
        sample_counts += np.sign(deficit) * rng.binomial(
            eligible_counts, abs(deficit) / eligible_counts.sum()
        )
    return sample_counts


def _compute_shard_boundaries(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Return, per partition, the cumulative row count at which each shard's slice ends."""
    boundaries = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    return spark.range(1, numPartitions=1).select(
        F.posexplode(boundaries).alias("partition", "cuts")
    )


def _pieces(hashed_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Return each partition's ordered slices as ``pieces``, each with its ``shard`` and its ``last`` row's sort key.

    There is at most one entry per matrix cell. Only the key columns are read.
    """
    position = F.row_number().over(
        Window.partitionBy("partition").orderBy("first_order")
    )
    ranked_df = hashed_df.select(
        "partition",
        F.col("first_order").alias("last"),
        position.cast("bigint").alias("place"),
    )
    # Empty slices repeat the previous boundary, so the first match is the slice that actually ends at this row.
    shard = F.expr("int(array_position(cuts, place)) - 1")
    slice_ends_df = ranked_df.join(
        F.broadcast(_compute_shard_boundaries(hashed_df.sparkSession, matrix)),
        "partition",
    ).withColumn("shard", shard)
    sorted_slices = F.sort_array(F.collect_list(F.struct("last", "shard"))).alias(
        "pieces"
    )
    return stash(
        slice_ends_df.where("shard >= 0").groupBy("partition").agg(sorted_slices)
    )


def _compute_lane_offsets(assigned_df: DataFrame) -> DataFrame:
    """Return the first slot of each lane. Only the key columns are read."""
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_counts_df = assigned_df.groupBy("shard", "lane").count()
    return stash(
        lane_counts_df.select(
            "shard", "lane", (running_total - F.col("count")).alias("lane_start")
        )
    )
