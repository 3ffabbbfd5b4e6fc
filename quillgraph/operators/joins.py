"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillgraph.plans.workspace import pin

# Approximate number of rows from each side of a join in one tile (salt bucket).
TILE_ROWS = 1024
MAX_BROADCAST_ROWS = 100_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table on columns of the same name.

    The join is null-safe. Adaptive query execution (AQE) broadcasts the lookup table if it is small, and
    otherwise splits the skewed partitions of ``df``. It can only do so if the join has its own shuffles
    and no downstream step relies on its partitioning. A plain equality join would share both with
    adjacent aggregations on the key; a null-safe join is hashed differently and never does.
    """
    renamed_keys = {
        key: f"_table_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{lookup_key}`" for key, lookup_key in renamed_keys.items()
        )
    )
    return df.join(
        lookup_df.withColumnsRenamed(renamed_keys), join_condition, how
    ).drop(*renamed_keys.values())


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if ``row_count``, an upper bound on its rows, is small."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def with_hash_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Like ``broadcast_if_small``, but fall back to a shuffle hash join hint, which sorts neither side.

    The join keys of ``df`` must be unique, and shuffle partitions must be sized appropriately.
    """
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("shuffle_hash")
    )


def pin_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Apply ``pin`` and ``broadcast_if_small`` to a narrow numeric DataFrame, and return it with its row count."""
    df = pin(df)
    row_count = df.count()
    return broadcast_if_small(df, row_count), row_count


def tiles(
    own_count: Column,
    other_count: Column,
    row_key: Column,
    is_left: bool,
    size: int | None = None,
) -> Column:
    """Return the tile ids (salts) that a row is replicated to when a many-to-many key is split into a grid.

    ``own_count`` and ``other_count`` are the key's row counts on this side and the other (null if small).
    Each pair of left and right rows shares exactly one tile. The tile ``size`` defaults to ``TILE_ROWS``.
    """
    own_buckets, other_buckets = (
        F.coalesce(F.ceil(count / (size or TILE_ROWS)), F.lit(1))
        for count in (own_count, other_count)
    )
    bucket = F.pmod(F.xxhash64(row_key), own_buckets)
    if is_left:
        return F.sequence(bucket * other_buckets, (bucket + 1) * other_buckets - 1)
    return F.sequence(bucket, own_buckets * other_buckets - 1, own_buckets)


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner join two DataFrames, salting skewed many-to-many keys to spread them across tasks.

    Both inputs are read more than once, so they should be cheap to recompute or materialized with ``stash``.
    """
    tagged_keys = left.select(on, F.lit(True).alias("is_left")).union(
        right.select(on, F.lit(False))
    )
    skewed_keys = (
        tagged_keys.groupBy(on)
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        .where(
            (F.greatest("lefts", "rights") > TILE_ROWS)
            & (F.least("lefts", "rights") > 0)
        )
    )

    def add_salt(df: DataFrame, own_count_col: str, other_count_col: str) -> DataFrame:
        tile_ids = tiles(
            F.col(own_count_col),
            F.col(other_count_col),
            F.struct(*df.columns),
            is_left=own_count_col == "lefts",
        )
        return lookup(df, skewed_keys, on).select(
            *df.columns, F.explode(tile_ids).alias("_tile")
        )

    salted_right = add_salt(right, "rights", "lefts").hint("merge")
    return (
        add_salt(left, "lefts", "rights")
        .join(salted_right, [on, "_tile"])
        .drop("_tile")
    )
