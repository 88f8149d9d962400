"""Test that task count, not task size, grows with the station log. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from tests.brute_force.common import load
from tests.helpers import (
    assert_same_rows,
    at,
    executed_plan,
    collect_rows,
    settings,
    write_tables,
)
from tests.test_job_results import assert_matches_reference
from velocensus.catalog import JOBS
from velocensus.operators import costly, keyed, proximity, sequences
from velocensus.sources.inputs import Inputs
from velocensus.sources.readings import with_previous_reading

ROWS_PER_TASK = 200
STATION_COUNT = 600
READINGS_PER_STATION = 6
HOT_KEY_READINGS = 3600

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(costly, "_MOST_PER_TASK", ROWS_PER_TASK)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    """Write a log with one station per network that moves and is empty or full at each reading."""
    readings = [
        (
            n * READINGS_PER_STATION + i,
            f"n{n}",
            "s",
            at(i),
            at(i),
            i / 10,
            0.0,
            i % 2,
            1 - i % 2,
        )
        for n in range(STATION_COUNT)
        for i in range(READINGS_PER_STATION)
    ]
    return write_tables(tmp_path_factory.mktemp("log"), station_readings=readings)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a long log for a single station, in which every reading is a move and an outage."""
    readings = [
        (i, "n", "s", at(i / 3), at(i / 3), i % 2 / 10, 0.0, i % 2, 1 - i % 2)
        for i in range(HOT_KEY_READINGS)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), station_readings=readings)


def assert_small_tasks(df, expected_count):
    partition_sizes = df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == expected_count
    assert max(partition_sizes) <= 2 * ROWS_PER_TASK


def test_with_previous_reading_bounds_task_size(spark, log_dir):
    paired_df = with_previous_reading(
        Inputs(spark, log_dir).readings(), ["free_bikes"], F.lit(True)
    )
    assert_small_tasks(paired_df, STATION_COUNT * READINGS_PER_STATION)


def test_forecast_profile_join_bounds_task_size(spark, log_dir):
    with settings(spark, NO_BROADCAST_CONF):
        forecast_df = JOBS["availability_forecast"](spark, log_dir)
        assert_small_tasks(forecast_df, STATION_COUNT * (READINGS_PER_STATION - 1))


def test_skew_aware_lookup_join_preserves_hot_null_and_unmatched_keys(spark):
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS k"
    df = spark.range(6000).selectExpr("id", key_expr)
    lookup_df = spark.range(4000).selectExpr("nullif(id DIV 2, 7) AS k", "id AS v")
    skew_stats = sequences.measure_key_skew(df, ["k"])
    assert skew_stats.hot >= 3000 and skew_stats.hot + skew_stats.ordinary == 6000
    assert_same_rows(
        collect_rows(keyed.skew_aware_lookup_join(df, lookup_df, ["k"], skew_stats)),
        collect_rows(keyed.lookup_join(df, lookup_df, ["k"])),
    )


@pytest.mark.parametrize("name", ["usage_by_temperature", "readings_with_weather"])
def test_weather_join_shuffle_partitions_scale_with_reading_count(spark, log_dir, name):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan = executed_plan(JOBS[name](spark, log_dir))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", re.sub(r"#\d+L?", "", plan)
    )
    reading_shuffles = {
        (keys, int(n)) for keys, n in shuffles if re.search("network_id|lane", keys)
    }
    assert reading_shuffles == {
        (keys, STATION_COUNT * READINGS_PER_STATION // ROWS_PER_TASK)
        for keys in ("network_id, station_id", "network_id", "city_id, lane, _slice")
    }


def test_find_nearest_site_does_not_broadcast_probed_cells(spark):
    sites_df = spark.range(2000).selectExpr(
        "id / 100 AS lat", "0D AS lon", "struct(id) AS choice"
    )
    probes_df = spark.range(20).selectExpr("double(id) AS lat", "0D AS lon")
    plan = executed_plan(
        proximity.find_nearest_site(probes_df, sites_df, radius_km=1.0)
    )
    assert "Join" in plan and "BroadcastExchange" not in plan


def test_station_moves_bounds_task_size(spark, log_dir):
    assert_small_tasks(
        JOBS["station_moves"](spark, log_dir),
        STATION_COUNT * (READINGS_PER_STATION - 1),
    )


def test_station_moves_is_correct_and_bounds_task_size_with_hot_key(
    spark, log_dir, tmp_path
):
    hot_readings = [
        (-i, "busy", "s", at(i), at(i), float(i // 100), 0.0, 1, 1)
        for i in range(1, 1500)
    ]
    input_dir = write_tables(
        tmp_path, station_readings=[*load(log_dir).readings, *hot_readings]
    )
    moves_df = JOBS["station_moves"](spark, input_dir)
    assert_matches_reference("station_moves", moves_df.collect(), input_dir)
    assert_small_tasks(moves_df, STATION_COUNT * (READINGS_PER_STATION - 1) + 14)


def test_station_outages_bounds_task_size(spark, log_dir):
    assert_small_tasks(
        JOBS["station_outages"](spark, log_dir), STATION_COUNT * READINGS_PER_STATION
    )


def test_skew_split_bounds_task_size_for_non_hot_keys(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, -1, id) AS k")
    non_hot_df = sequences.apply_with_skew_split(
        df, ["k"], lambda subset_df, is_hot: subset_df.filter(F.lit(not is_hot))
    )
    partition_sizes = non_hot_df.rdd.glom().map(len).collect()
    assert (
        3900 < sum(partition_sizes) <= 4000
        and max(partition_sizes) <= 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    "name",
    [
        "station_moves",
        "station_outages",
        "usage_by_temperature",
        "readings_with_weather",
    ],
)
def test_hot_key_shuffle_partitions_scale_with_reading_count(spark, busy_dir, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = JOBS[name](spark, busy_dir)
        plan = executed_plan(result_df)
        assert_matches_reference(name, result_df.collect(), busy_dir)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*station_id.*, (\d+)\)", plan
    )
    assert set(map(int, partition_counts)) == {HOT_KEY_READINGS // ROWS_PER_TASK}


@pytest.mark.parametrize("name", ["station_moves", "station_outages"])
def test_duplicate_timestamps_are_pre_aggregated_before_shuffle(
    spark, busy_dir, tmp_path, name
):
    duplicates = [
        (HOT_KEY_READINGS + i, "n", "s", at(7), at(i), i / 100, 0.0, i, 1)
        for i in range(2000)
    ]
    input_dir = write_tables(
        tmp_path, station_readings=[*load(busy_dir).readings, *duplicates]
    )
    result_df = JOBS[name](spark, input_dir)
    partial_agg_pattern = (
        r"Exchange hashpartitioning\(.*observed_at.*\n.*partial_max_by"
    )
    assert re.search(partial_agg_pattern, executed_plan(result_df))
    assert_matches_reference(name, result_df.collect(), input_dir)
