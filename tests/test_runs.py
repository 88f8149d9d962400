"""End-to-end tests for job outputs, idempotency and failure recovery."""

import json
from pathlib import Path

import pytest

from tests import builders as make
from tests.brute_force import facts as expected
from tests.brute_force import feeds
from tests.brute_force.common import load
from tests.helpers import (
    assert_same_rows,
    at,
    collect_rows,
    stored_rows,
    read_text_output,
    write_tables,
)
from tests.stops import InjectedFailure, stopping
from velocensus import schemas
from velocensus.catalog import JOBS
from velocensus.errors import DataQualityError
from velocensus.jobs import history, loading, refresh, reports, runs, scans
from velocensus.plans.loading import with_state_id

# City, state, population and temperature, in page order.
CITIES = [
    ("Alder", "AA", "1,000", 50.5),
    ("Birch City", "AA", "2,000", 60),
    ("Cedar", "BB", "300", 40.25),
    ("St. Elm's", "CC", "400", -3.5),
    ("Alder", "BB", "500", 70.5),
    ("Birch City", "AA", "2,500", 60),
    ("Fir", "AA", "50", 30),
]
# Label, country and station counts, in directory order.
NETWORKS = [
    ("Alder, AA", "US", [(1, 2)]),
    ("Alder", "US", [(4, None), (None, 6)]),
    ("Alder, AA", "US", [(50, 49)]),
    ("Birch, AA", "US", [(10, 6), (-1, 0)]),
    ("Cedar, BB", "US", []),
    ("Fir, AA", "CA", [(7, 7)]),
    ("Oak Bay Area, CC", "US", [(8, 0)]),
]
DIRECTORY = make.directory(
    *(make.network(f"n{n}", *row[:2]) for n, row in enumerate(NETWORKS))
)


def write_example_input(input_dir, directory=DIRECTORY):
    rows = [
        make.city_row(*city[:3], lat=index, lon=0) for index, city in enumerate(CITIES)
    ]
    return write_tables(
        input_dir,
        city_pages=[(1, "https://pages.example/1", at(), make.page(*rows))],
        weather_responses=[
            (index, index, 0, at(), 200, make.weather(city[3]))
            for index, city in enumerate(CITIES)
        ],
        directory_responses=[(1, 1, at(), 200, directory)],
        detail_responses=[
            (n, 1, f"n{n}", at(), 200, make.detail(*row[2]))
            for n, row in enumerate(NETWORKS)
        ],
        capacity_snapshots=[(1, at(-60), '{"Fir, AA": 3}')],
        label_aliases=[("Birch, AA", "Birch City, AA")],
    )


def test_full_run_loads_incrementally_and_writes_all_outputs(
    spark, tmp_path, output_dir
):
    input_dir = write_example_input(tmp_path / "input")
    original_files = {path: path.read_bytes() for path in Path(input_dir).iterdir()}
    for expected_count in (4, 6, 6):
        summary_df = runs.full_run(spark, input_dir, output_dir, batch_size=4)
        assert len(stored_rows(output_dir, "city_facts")) == expected_count

    assert read_text_output(output_dir, "report") == (
        "State, Average Weather, Average Bikes, Total Population\n"
        "AA,53.5,12.50,3550\n"
        "BB,55.375,5.00,800\n"
        "CC,-3.5,None,400\n"
    )
    assert list(
        json.loads(read_text_output(output_dir, "weather_snapshot")).items()
    ) == list(
        {
            f"{city}, {state}": temperature for city, state, _, temperature in CITIES
        }.items()
    )
    (snapshot,) = stored_rows(output_dir, "capacity_snapshots")
    assert snapshot["body"] == (
        '{"Alder, AA":99,"Alder":10,"Birch City, AA":15,"Cedar, BB":0,"Oak Bay Area, CC":8}'
    )
    expected_charts = {
        "capacity_bars": [
            ("AA", 1, 12.5, 12.5),
            ("BB", 2, 5.0, 5.0),
            ("CC", 3, None, 0.0),
        ],
        "population_bars": [("AA", 1, 3500), ("BB", 2, 800)],
        "population_scatter": [("AA", 3550, 12.5), ("BB", 800, 5.0), ("CC", 400, None)],
        "weather_scatter": [
            ("AA", 53.5, 12.5),
            ("BB", 55.375, 5.0),
            ("CC", -3.5, None),
        ],
    }
    for name, points in expected_charts.items():
        actual = [
            tuple(row.values()) for row in stored_rows(output_dir, f"charts/{name}")
        ]
        assert (actual if name.endswith("bars") else sorted(actual)) == points
    assert_same_rows(
        collect_rows(reports.state_summary(spark, output_dir)), collect_rows(summary_df)
    )
    assert {
        path: path.read_bytes() for path in Path(input_dir).iterdir()
    } == original_files


def test_match_state_disambiguates_cities_with_same_name(spark, tmp_path):
    result_df = runs.rebuild_from_empty(
        spark, write_example_input(tmp_path), match_state=True
    )
    alder_df = result_df.filter("city = 'Alder'").select("state", "bikes", "weather")
    assert_same_rows(collect_rows(alder_df), [("AA", 99, 50.5), ("BB", None, 70.5)])


@pytest.mark.parametrize(
    ("directory", "outcome", "bikes", "snapshot"),
    [
        (make.THROTTLED_BODY, "throttled", 1, '{"Fir, AA": 3}'),
        ("<html>", "error", 3, '{"Fir, AA": 3}'),
        (
            make.directory(make.network("unanswered", "Fir")),
            "error",
            3,
            '{"Fir, AA": 3}',
        ),
        (make.directory(), "ok", 1, "{}"),
    ],
)
def test_falls_back_to_snapshot_only_on_error(
    spark, tmp_path, output_dir, directory, outcome, bikes, snapshot
):
    input_dir = write_tables(
        tmp_path / "input",
        city_facts=[(1, "Fir", 1, 0.0, 0.0, 1, 50, None)],
        directory_responses=[(1, 1, at(), 200, directory)],
        capacity_snapshots=[(1, at(-60), '{"Fir, AA": 3}')],
    )
    assert refresh.capacity_refresh(spark, input_dir, output_dir).first().bikes == bikes
    assert [row["outcome"] for row in stored_rows(output_dir, "feed_status")] == [
        outcome
    ]
    assert [row["body"] for row in stored_rows(output_dir, "capacity_snapshots")] == [
        snapshot
    ]


@pytest.mark.parametrize(
    "name",
    [
        *(
            "dimension_upsert",
            "dimension_positional",
            "resume_load",
            "full_refresh",
            "city_merge",
        ),
        *("weather_refresh", "capacity_refresh", "snapshot_restore", "capacity_replay"),
        *(
            "enrich_by_city_and_state",
            "fact_dedup",
            "daily_state_weather",
            "rebuild_from_empty",
        ),
    ],
)
def test_job_is_idempotent(spark, odd_dir, output_dir, name):
    first, second = (
        collect_rows(
            JOBS[name](spark, odd_dir, output_dir).drop("is_new", "action", "copies")
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_interrupted_load_resumes_without_loss_or_duplicates(
    spark, odd_dir, output_dir, writes
):
    with stopping("city_facts", after=writes), pytest.raises(InjectedFailure):
        loading.resume_load(spark, odd_dir, output_dir, batch_size=3)
    result_df = loading.resume_load(spark, odd_dir, output_dir, batch_size=7)
    assert_same_rows(collect_rows(result_df), expected.resume_load(load(odd_dir)))


def test_rerun_recovers_from_failure_before_enrichment(spark, tmp_path, output_dir):
    input_dir = write_example_input(tmp_path / "input")
    with stopping("city_facts", after=2), pytest.raises(InjectedFailure):
        runs.full_run(spark, input_dir, output_dir, batch_size=2)
    assert [row["weather"] for row in stored_rows(output_dir, "city_facts")] == [
        None,
        None,
    ]
    runs.full_run(spark, input_dir, output_dir, batch_size=2)
    weather_by_id = {
        row["id"]: row["weather"] for row in stored_rows(output_dir, "city_facts")
    }
    assert weather_by_id == {1: 70.5, 2: 60.0, 3: 40.25, 4: -3.5}


def test_full_run_quarantines_invalid_records(spark, odd_dir, output_dir):
    runs.full_run(spark, odd_dir, output_dir)
    rejects = stored_rows(output_dir, "quarantine/page_rows")
    assert ["x", "AA", "", "12"] in [row["cell_texts"] for row in rejects]

    def read_quarantined(name, column):
        return {row[column] for row in stored_rows(output_dir, f"quarantine/{name}")}

    tables = load(odd_dir)
    latest_polls = {
        poll.poll_id: poll
        for poll in {poll.feed_id: poll for poll in tables.polls}.values()
    }
    assert read_quarantined("directory_responses", "body") == {
        poll.body
        for poll in latest_polls.values()
        if feeds.parse_networks(poll) is None
    }
    assert read_quarantined("detail_responses", "response_id") == {
        row[0]
        for row in feeds.network_capacity(tables)
        if row.poll_id in latest_polls and not row.valid
    }
    assert read_quarantined("weather_responses", "response_id") == {
        row[0] for row in feeds.weather_scan(tables) if row.problem
    }
    assert read_quarantined("capacity_snapshots", "feed_id") == {
        row[0]
        for row in tables.snapshots
        if row[0] not in feeds.readable_snapshots(tables)
    }
    assert read_quarantined("cities_without_temperature", "city_key") == {
        row[0] for row in expected.city_temperatures(tables) if row[2] is None
    }


@pytest.mark.parametrize(
    "html", [None, "<p>", make.page(make.city_row("Oak", pop="many"))]
)
def test_strict_scrape_fails_on_any_reject(spark, tmp_path, html):
    input_dir = write_tables(
        tmp_path, city_pages=[(1, "https://pages.example/1", at(), html)]
    )
    with pytest.raises(DataQualityError, match="Page 1"):
        scans.city_records(spark, input_dir, strict=True)


def test_strict_refresh_fails_before_any_update(spark, odd_dir, output_dir):
    with pytest.raises(DataQualityError, match="no temperature"):
        refresh.weather_refresh(spark, odd_dir, output_dir, strict=True)
    assert [path.name for path in Path(output_dir).iterdir()] == ["quarantine"]


def test_unmatched_state_is_dropped_or_raises_in_strict_mode(spark):
    cities_df = spark.createDataFrame([("AA",), ("XX",)], "state string")
    states_df = spark.createDataFrame([(5, "AA"), (6, "AA")], "id long, state string")
    assert collect_rows(with_state_id(cities_df, states_df)) == [("AA", 5)]
    with pytest.raises(Exception, match="No id for the state XX"):
        with_state_id(cities_df, states_df, strict=True).collect()


def test_daily_table_preserves_dates_from_earlier_runs(spark, tmp_path, output_dir):
    for day, temperature in [(0, 10), (1, 20), (0, 30)]:
        input_dir = write_tables(
            tmp_path / f"input-{temperature}",
            state_dim=[(1, "AA")],
            city_facts=[(1, "Fir", 1, 0.0, 0.0, None, 50, None)],
            weather_responses=[
                (1, 0.0, 0.0, at(1440 * day), 200, make.weather(temperature))
            ],
        )
        daily_df = reports.daily_state_weather(spark, input_dir, output_dir)
    averages_df = daily_df.select("avg_weather", "previous_avg")
    assert_same_rows(collect_rows(averages_df), [(30.0, None), (20.0, 30.0)])


def test_missing_input_dir_is_not_treated_as_empty_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        loading.fact_dedup(spark, tmp_path / "absent")


@pytest.mark.parametrize("table", ["state_dim", "city_facts"])
def test_interrupted_full_refresh_preserves_existing_tables(
    spark, odd_dir, output_dir, table
):
    loading.incremental_load(spark, odd_dir, output_dir)
    before = collect_rows(reports.state_summary(spark, output_dir))
    with stopping(table, after=0), pytest.raises(InjectedFailure):
        loading.full_refresh(spark, odd_dir, output_dir)
    assert_same_rows(collect_rows(reports.state_summary(spark, output_dir)), before)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("dimension_upsert", "state_dim"),
        ("fact_dedup", "city_facts"),
        ("snapshot_write", "capacity_snapshots"),
    ],
)
def test_output_columns_match_declared_schema(spark, odd_dir, output_dir, name, table):
    JOBS[name](spark, odd_dir, output_dir)
    assert list(stored_rows(output_dir, table)[0]) == schemas.column_names(table)


def test_interrupted_archive_resumes_without_loss_or_duplicates(
    spark, small_dir, output_dir
):
    with stopping("weather_responses", after=0), pytest.raises(InjectedFailure):
        history.response_archive(spark, small_dir, output_dir)
    history.response_archive(spark, small_dir, output_dir)
    rerun_df = history.response_archive(spark, output_dir, output_dir)
    assert rerun_df.filter("verdict = 'archived'").isEmpty()
    for service, log in load(small_dir).logs.items():
        active_and_archived = [
            stored_rows(output_dir, f"{prefix}{service}_responses")
            for prefix in ("", "archived_")
        ]
        assert all(active_and_archived)
        assert_same_rows(
            [row.values() for rows in active_and_archived for row in rows], set(log)
        )
