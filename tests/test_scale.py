"""Test scale-critical query plans and code paths that only run on large or skewed input."""

import json
import re

import pytest

from tests.brute_force.common import load
from tests.helpers import executed_plan, settings, read_text_output
from tests.test_job_results import REFERENCE_IMPLEMENTATIONS, assert_matches_reference
from velocensus.catalog import JOBS
from velocensus.operators import proximity, sequences
from velocensus.plans import stations

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    "name",
    [
        *("rebuild_from_empty", "city_merge", "capacity_replay", "state_report"),
        *(
            "readings_with_weather",
            "usage_by_temperature",
            "station_outages",
            "station_moves",
        ),
        *("capacity_by_nearest_city", "service_areas", "weather_gap_fill"),
    ],
)
def test_large_input_code_paths_match_reference(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(proximity, "CELL_LIMIT", 2)
    monkeypatch.setattr(sequences, "SMALLEST_HOT_BUCKET", 0)
    monkeypatch.setattr(stations, "READINGS_PER_LANE", 10)
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_reference(name, JOBS[name](spark, odd_dir).collect(), odd_dir)


def test_weather_snapshot_part_files_form_one_ordered_json_object(
    spark, odd_dir, output_dir
):
    with settings(spark, LARGE_INPUT_CONF):
        assert (
            len(JOBS["weather_snapshot"](spark, odd_dir, output_dir).inputFiles()) > 1
        )
    snapshot = json.loads(read_text_output(output_dir, "weather_snapshot"))
    assert list(snapshot.items()) == [
        row[::2] for row in REFERENCE_IMPLEMENTATIONS["weather_snapshot"](load(odd_dir))
    ]


@pytest.mark.parametrize(
    ("name", "parses"),
    [
        ("weather_scan", 1),
        ("network_capacity", 1),
        ("source_fallback", 2),
        ("source_health", 3),
    ],
)
def test_each_body_is_parsed_once_in_the_jvm(spark, small_dir, name, parses):
    plan = executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("parseJson") == parses
    python_nodes = [
        line for line in plan.splitlines() if re.search("Python|Arrow|Pandas", line)
    ]
    fallback_pattern = r"read_without_limits\(if \(+isnull\((document|pairs)"
    assert all(re.search(fallback_pattern, line) for line in python_nodes)


def test_state_summary_reads_four_columns_and_shuffles_once(spark, small_dir):
    plan = executed_plan(JOBS["state_summary"](spark, small_dir))
    assert "struct<state_id:bigint,bikes:bigint,pop:bigint,weather:double>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan = executed_plan(JOBS["top_cities_per_state"](spark, small_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
