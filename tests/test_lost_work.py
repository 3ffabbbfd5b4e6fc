"""Tests that iterative and merge jobs return the same results after losing tasks, shuffle output and cached data."""

import pytest

from quillgraph.jobs import communities, deliveries
from tests.failures import assert_fault_tolerant


@pytest.mark.parametrize(
    "job", [communities.louvain_weighted, deliveries.collaboration_edges_incremental]
)
def test_job_is_fault_tolerant(spark, sample, job):
    assert_fault_tolerant(spark, lambda: job(spark, sample))
