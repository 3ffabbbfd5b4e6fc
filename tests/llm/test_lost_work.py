"""Tests that operators return the same result after task failures and loss of shuffle output or cached data."""

import pytest

from quillgraph.llm import queries
from tests.failures import assert_fault_tolerant


@pytest.mark.parametrize(
    "query", [queries.hard_negatives, queries.shared_prefixes, queries.shuffled_shards]
)
def test_results_are_identical_after_failures(spark, sample, query):
    assert_fault_tolerant(spark, lambda: query(spark, sample))


def test_quality_scores_match_within_weight_rounding_after_failures(spark, sample):
    assert_fault_tolerant(
        spark, lambda: queries.quality_scores(spark, sample), tolerance=1e-4
    )
