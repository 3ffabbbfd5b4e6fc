"""Tests for shuffle partition sizing in iterative algorithms."""

from quillgraph.plans.sizing import SHUFFLE_PARTITIONS_KEY, applied, sized_to


def test_partition_count_uses_fewest_task_waves_for_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    with applied(spark, {SHUFFLE_PARTITIONS_KEY: str(20 * cores)}):
        for rows_per_core in (500_000, 2_500_000, 400_000_000):
            with sized_to(spark, rows_per_core * cores) as num_partitions:
                partition_counts.append(num_partitions)
    assert partition_counts == [cores, 3 * cores, 100 * cores]
