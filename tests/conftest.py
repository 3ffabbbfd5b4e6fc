"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from quillgraph.plans.concurrency import create_isolated_session
from quillgraph.registry import get_all_jobs
from quillgraph.session import build_session
from tests import awkward_tables, small_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the realistic sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def small(tmp_path_factory) -> str:
    """Return a directory of tables small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("small"), **small_tables.TABLES)


@pytest.fixture(params=["sample", "awkward"])
def data(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def job_result(spark, request):
    """Provide a function that takes a job name and a data directory and returns the job's result as an Arrow table.

    A small job leaves most cores idle, so the jobs selected for the test module run concurrently.
    """
    jobs = get_all_jobs()
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, data: str):
        inputs = {"data": data, "folder": f"{data}/files"}
        accepted_params = inputs.keys() & inspect.signature(jobs[name]).parameters
        return jobs[name](
            create_isolated_session(spark),
            **{key: inputs[key] for key in accepted_params},
        ).toArrow()

    @cache
    def submit_jobs(data: str) -> dict:
        return {
            name: pool.submit(run_job, name, data)
            for name in dict.fromkeys(selected_jobs)
        }

    pool = ThreadPoolExecutor(5)
    yield lambda name, data: submit_jobs(data)[name].result()
    pool.shutdown(cancel_futures=True)
