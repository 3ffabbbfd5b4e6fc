"""Links partitioned and cached once for iterative message-passing algorithms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillgraph.operators.joins import pin_and_count
from quillgraph.plans import sizing

MIN_SLICE_ROWS = 100_000


@dataclass(frozen=True)
class PartitionedLinks:
    """Cached links partitioned by source ``id``, with skewed sources (``hubs``) salted into slices."""

    rows: DataFrame
    count: int
    key: list[str]
    hubs: DataFrame | None

    def carry(self, state: DataFrame) -> DataFrame:
        """Join each row of ``state`` to the outgoing links of its ``id``, keeping the columns of both.

        The links are never reshuffled. Grouping the result by ``dst`` leaves the next state
        co-partitioned with them, so each step needs only one shuffle, of partially aggregated values.
        """
        if self.hubs is None:
            return self.rows.join(state.hint("shuffle_hash"), self.key)
        salt = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
        salted_state = state.join(self.hubs, self.key, "left").withColumn(
            "_slice", salt
        )
        return self.rows.join(
            salted_state.hint("shuffle_hash"), [*self.key, "_slice"]
        ).drop("_slice", "_slices")


@contextmanager
def laid_out(
    links: DataFrame,
    by: Sequence[str] = (),
    states_per_vertex: int = 1,
    count: int | None = None,
) -> Iterator[PartitionedLinks]:
    """Partition and cache the stashed ``links`` (``src`` to ``dst``) for a ``with`` block. Pass ``count`` if known.

    Shuffles inside the block are sized to the links, so pin any result that must outlive it. The cache
    is only a copy of the stored links, so partitions on a lost executor are re-read from storage.
    """
    spark = links.sparkSession
    key = [*by, "id"]
    count = links.count() if count is None else count
    with sizing.sized_to(spark, count * states_per_vertex) as num_partitions:
        df = links.withColumnRenamed("src", "id")
        hubs = _find_skewed_sources(
            df,
            key,
            count,
            slice_rows=max(MIN_SLICE_ROWS, count // (2 * num_partitions)),
        )
        partition_cols = key
        if hubs is not None:
            salt = F.pmod(F.xxhash64("dst"), F.coalesce("_slices", F.lit(1)))
            df = df.join(hubs, key, "left").withColumn("_slice", salt).drop("_slices")
            partition_cols = [*key, "_slice"]
        df = df.repartition(num_partitions, *partition_cols).persist()
        try:
            # AQE only uses a cache's partitioning once the cache is materialized.
            if spark.conf.get(sizing.AQE_ENABLED_KEY) == "true":
                df.count()
            yield PartitionedLinks(df, count, key, hubs)
        finally:
            df.unpersist()


def _find_skewed_sources(
    df: DataFrame, key: list[str], count: int, slice_rows: int
) -> DataFrame | None:
    """Return the sources that fill over half a partition, or None. There are at most two per partition."""
    if count <= slice_rows:
        return None
    slice_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / slice_rows).alias("_slices")
    )
    hubs, num_hubs = pin_and_count(slice_counts.where("_slices > 1"))
    return F.broadcast(hubs) if num_hubs else None
