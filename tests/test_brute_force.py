"""Tests that exact jobs with no SQL equivalent match brute-force Python implementations."""

import pytest

from tests.brute.jobs import EXPECTED
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(job_result, data, name):
    assert_same_rows(job_result(name, data), EXPECTED[name](data), tolerance=1e-7)
