"""Tests for numbering rows that share a key."""

from collections import Counter

from pyspark.sql import functions as F

from quillgraph.llm.occurrences import number_occurrences
from quillgraph.plans.sizing import applied
from tests.llm.corpus import sort_rows


def test_numbers_rows_in_sort_order_within_each_key(spark):
    rows = [(1, "b"), (1, "a"), (1, "a"), (2, "z"), (None, "y"), (None, None)]
    numbered_df = number_occurrences(
        spark.createDataFrame(rows, "key bigint, text string"), "key", ["text"]
    )
    expected = [
        (1, "a", 0),
        (1, "a", 1),
        (1, "b", 2),
        (2, "z", 0),
        (None, None, 0),
        (None, "y", 1),
    ]
    assert sort_rows(numbered_df.collect()) == sort_rows(expected)


def test_hot_key_is_numbered_across_multiple_partitions(spark):
    with applied(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_occurrences(
            spark.range(8000).selectExpr("7 AS key"), "key", []
        )
        rows = numbered_df.select(
            "occurrence", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.occurrence for row in rows) == list(range(8000))
    assert max(Counter(row.task for row in rows).values()) < 5000


def test_rows_with_unique_keys_stay_in_their_input_partition(spark):
    input_df = spark.range(100, numPartitions=4).selectExpr(
        "id AS key", "spark_partition_id() AS task"
    )
    same_partition_df = number_occurrences(input_df, "key", []).where(
        "occurrence = 0 AND task = spark_partition_id()"
    )
    assert same_partition_df.count() == 100
