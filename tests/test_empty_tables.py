"""Tests that every job handles empty input tables."""

import pytest

from quillgraph.registry import get_all_jobs
from tests.support import write_tables

# Row counts for reports that produce rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "approx_global_clustering": 1,
    "article_rules_apply": 6,
    "article_schema_report": 18,
    "duplicate_title_audit": 3,
    "graph_integrity_report": 2,
    "graph_suite_run": 7,
    "missing_value_audit": 37,
}


@pytest.fixture(scope="module")
def nothing(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    (folder / "files").mkdir()
    return write_tables(folder)


@pytest.mark.parametrize("name", get_all_jobs())
def test_job_on_empty_input(job_result, nothing, name):
    assert job_result(name, nothing).num_rows == FIXED_ROW_COUNTS.get(name, 0)
