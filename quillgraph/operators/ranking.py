"""Row numbering, ranking and top-N selection without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillgraph.operators.joins import lookup
from quillgraph.plans.workspace import stash

# monotonically_increasing_id stores the position within the partition in this many low bits.
POSITION_BITS = 33
BANDS_PER_DOUBLING = 256
BUCKETS_PER_GROUP = 4096

SortOrder = Sequence[Column | str]


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive zero-based row numbers, globally or within each ``by`` group.

    After a distributed sort, each partition is offset by the total size of the preceding partitions.
    Only the partition sizes are collected to the driver. ``order_by`` must have no ties within a group.
    """
    sorted_df = stash(
        df.orderBy(*by, *order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0))
            ),
        ]
    )
    position = F.col(output_col).bitwiseAND(2**POSITION_BITS - 1)
    numbered_df = sorted_df.withColumn(
        output_col, F.get(F.lit(offsets), partition_id) + position
    )
    if not by:
        return numbered_df
    group_starts = numbered_df.groupBy(*by).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered_df, group_starts, by)
        .withColumn(output_col, F.col(output_col) - F.col("_start"))
        .drop("_start")
    )


def with_offsets(
    df: DataFrame, group_col: str, item_col: str, size_col: str, output_col: str
) -> DataFrame:
    """Add each item's start offset in its group: an exclusive prefix sum of sizes, in an arbitrary but fixed order.

    Each group is split into hash buckets, and only the bucket totals go to a single task. ``df`` is read twice.
    """

    def sum_preceding(partition_cols: list[str], order_col: str) -> Column:
        return F.sum(size_col).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col(size_col)

    bucket_keys = [group_col, "_stretch"]
    bucketed_df = df.withColumn(
        "_stretch", F.pmod(F.xxhash64(item_col), BUCKETS_PER_GROUP)
    )
    bucket_starts = (
        bucketed_df.groupBy(bucket_keys)
        .agg(F.sum(size_col).alias(size_col))
        .select(*bucket_keys, sum_preceding([group_col], "_stretch").alias(output_col))
    )
    offsets_df = lookup(
        bucketed_df.withColumn("_within", sum_preceding(bucket_keys, item_col)),
        bucket_starts,
        bucket_keys,
    )
    return offsets_df.select(
        *df.columns, (F.col(output_col) + F.col("_within")).alias(output_col)
    )


def rank_descending(
    df: DataFrame, rank_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a rank column for each ``measure_col: rank_col`` entry: 1 + the number of rows with a larger measure.

    Measures must be non-negative; a null measure gets a null rank. Rows are first counted per value, and
    the distinct values are ranked within narrow logarithmic bands. Only the band totals, a few
    thousand at most, go to a single task. ``df`` is read twice.
    """
    group_cols = [*by, "_measure"]
    counts = (
        df.unpivot(list(by), list(rank_cols), "_measure", "_value")
        .dropna(subset="_value")
        .groupBy(*group_cols, "_value")
        .count()
        .withColumn(
            "_band", F.floor(F.log2(F.col("_value") + 1.0) * BANDS_PER_DOUBLING)
        )
    )

    def count_rows_above(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_cols).orderBy(F.desc(order_col))
        ) - F.col("count")

    bands = (
        counts.groupBy(*group_cols, "_band")
        .agg(F.sum("count").alias("count"))
        .select(
            *group_cols, "_band", count_rows_above(group_cols, "_band").alias("_above")
        )
    )
    ranked_df = lookup(counts, bands, [*group_cols, "_band"]).withColumn(
        "_rank",
        F.col("_above") + count_rows_above([*group_cols, "_band"], "_value") + 1,
    )
    # Without materializing, Spark would push down each measure's filter and count and rank once per measure.
    ranked_df = stash(ranked_df) if len(rank_cols) > 1 else ranked_df
    for measure_col, rank_col in rank_cols.items():
        measure_ranks = ranked_df.where(F.col("_measure") == measure_col).select(
            *by, "_value", "_rank"
        )
        df = lookup(
            df, measure_ranks.toDF(*by, measure_col, rank_col), [*by, measure_col]
        )
    return df


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their one-based row number in ``place``.

    For limits up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def first_by(value: Column | str, *order_by: Column | str) -> Column:
    """Aggregate to the ``value`` of the first row when sorted by ``order_by``, nulls first."""
    return F.min_by(value, F.struct(*order_by))


def value_with_max_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the value with the largest weight, breaking ties by the smallest value."""
    return first_by(value_col, -F.col(weight_col), value_col)


def with_unique_ids(df: DataFrame) -> DataFrame:
    """Add a unique integer ``id`` without a shuffle and materialize the result. Ids are unordered and have gaps."""
    return stash(df.withColumn("id", F.monotonically_increasing_id()))
