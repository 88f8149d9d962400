"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_rows
from tests.helpers import write_tables
from velocensus.catalog import JOBS
from velocensus.session import start_session

Result = namedtuple("Result", "folder columns rows")


@pytest.fixture(scope="session")
def spark():
    session = start_session(local_cores=4, memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    # DST starts in this time zone during the week the logs cover, which must not affect results.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def result(request, spark):
    """Yield a function that returns a job's result, for tests parametrized by ``name`` and ``data``.

    Query planning dominates the runtime of small jobs, so the module's selected jobs run
    concurrently.
    """

    def run_job(name, input_dir):
        df = JOBS[name](spark, input_dir)
        return Result(input_dir, df.columns, df.collect())

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [test.callspec.params for test in tests if "result" in test.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
            for name, data in ((case["name"], case["data"]) for case in cases)
        }
        yield lambda name, data: futures[name, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
