"""Tests that every job with an equivalent SQL statement returns the same result as that statement."""

import pytest

from quillgraph import plain_sql
from tests.support import assert_same_rows, run_sql, to_tuples

STATEMENTS = plain_sql.load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_equivalent_sql(job_result, data, name):
    expected = run_sql(STATEMENTS[name], data)
    result = job_result(name, data)
    assert result.column_names == expected.column_names
    assert_same_rows(result, to_tuples(expected))
