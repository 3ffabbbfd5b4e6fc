"""Mergeable quantile sketches with a relative error bound, stored as DataFrames (DDSketch; Masson et al., 2019).

A sketch counts values in logarithmically spaced buckets. Sketches merge by summing their counts,
so each task pre-aggregates its own rows before the shuffle, and the result does not depend on
partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillgraph.operators.joins import lookup

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values are treated as zero. The range from here to one billion takes about 3,500 buckets.
MIN_INDEXABLE_VALUE = 1e-6
ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, BUCKET_GROWTH_FACTOR))


def sketch(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Build a sketch of non-negative values for each group, as ``bucket`` and ``count`` rows."""
    bucket = F.when(
        F.col(value_column) > MIN_INDEXABLE_VALUE,
        F.ceil(F.log(BUCKET_GROWTH_FACTOR, value_column)),
    ).otherwise(ZERO_BUCKET)
    return df.groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up into coarser groups, equivalent to sketching those groups from the raw rows."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def merge_with_prior(
    sketches: DataFrame, keys: Sequence[str], parent_sketches: DataFrame, weight: float
) -> DataFrame:
    """Merge each group's sketch with a prior: the rest of its parent sketch, scaled down to at most ``weight``.

    The prior excludes the group's own values, so that a small group is not double-counted.
    """
    parent_keys = parent_sketches.drop("bucket", "count").columns
    group_totals = sketches.groupBy(*keys).agg(F.sum("count").alias("own"))
    parent_totals = parent_sketches.groupBy(*parent_keys).agg(
        F.sum("count").alias("total")
    )
    scale = F.least(
        F.try_divide(F.lit(float(weight)), F.col("total") - F.col("own")), F.lit(1)
    )
    scales = lookup(group_totals, parent_totals, parent_keys).select(
        *keys, scale.alias("scale")
    )
    group_counts = lookup(sketches, scales, keys).withColumn(
        "count", F.expr("count * (1 - scale)")
    )
    parent_counts = lookup(scales, parent_sketches, parent_keys).withColumn(
        "count", F.expr("count * scale")
    )
    # Cast to decimal so the result does not depend on summation order.
    return merge(
        group_counts.unionByName(parent_counts).withColumn(
            "count", F.col("count").cast("decimal(27, 9)")
        ),
        keys,
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one estimate column per ``name: probability`` entry in ``quantiles``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")).cast("double") / F.sum(
        "count"
    ).over(window)
    bucket_value = F.when(
        F.col("bucket") > ZERO_BUCKET,
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1),
    ).otherwise(0.0)
    estimates = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *estimates)
    )
