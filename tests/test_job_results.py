"""Compare every deterministic job with its brute-force reference implementation."""

import pytest

from tests.brute_force import facts, feeds, history, pages, places, reports
from tests.brute_force.common import load
from tests.helpers import assert_same_rows
from velocensus.catalog import JOBS

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (pages, feeds, facts, reports, places, history)
    for name in JOBS
    if hasattr(module, name)
}
# These columns have more than one valid value and are tested separately.
EXCLUDED_COLUMNS = {
    "snapshot_write": "body",
    "state_report": "line",
    "stream_city_load": "id",
}
APPROXIMATE_JOBS = {
    "approx_state_quantiles",
    "approx_station_counts",
    "availability_forecast",
    "bike_share_propensity",
    "capacity_regression",
    "city_segments",
    "live_collection",
    "scatter_sample",
}


def assert_matches_reference(job_name, rows, input_dir):
    excluded_column = EXCLUDED_COLUMNS.get(job_name)
    actual = [
        [value for column, value in row.asDict().items() if column != excluded_column]
        for row in rows
    ]
    assert_same_rows(actual, REFERENCE_IMPLEMENTATIONS[job_name](load(input_dir)))


def test_every_job_has_reference_or_is_approximate():
    assert JOBS.keys() == REFERENCE_IMPLEMENTATIONS.keys() | APPROXIMATE_JOBS


def test_edge_case_data_produces_rows_for_every_reference(odd_dir):
    assert [
        name
        for name, reference in REFERENCE_IMPLEMENTATIONS.items()
        if not list(reference(load(odd_dir)))
    ] == []


@pytest.mark.parametrize("data", ["odd_dir", "small_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(result, name, data):
    job_run = result(name, data)
    assert_matches_reference(name, job_run.rows, job_run.folder)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(APPROXIMATE_JOBS))
def test_approximate_jobs_accept_empty_tables(result, name, data):
    assert result(name, data).rows == []
