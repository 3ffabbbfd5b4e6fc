"""Tests that pairs are generated in the partition that aggregates them."""

import pytest
from pyspark.sql import functions as F

from quillgraph.jobs import deliveries
from tests.support import assert_same_rows, get_shuffle_write_bytes


def test_edge_deltas_have_bounded_shuffle_bytes_per_added_pair(spark):
    names_expr = "transform(sequence(100, 199), place -> concat('Member ', place, ' Of ', id)) AS names"
    teams_df = spark.range(20).selectExpr(
        "unhex(md5(string(id))) AS paper", names_expr, "id AS citations"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_same_rows(
        deliveries._compute_edge_deltas(teams_df.limit(0), teams_df).agg(
            F.sum("papers")
        ),
        [(20 * 4950,)],
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 15 * 20 * 4950
