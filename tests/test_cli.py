"""Tests for the command-line interface."""

import inspect

import pytest

from tests.brute_force.common import load
from tests.helpers import stored_rows
from velocensus.catalog import JOBS
from velocensus.cli import build_parser, job_arguments, main
from velocensus.sources.live import ApiKey
from velocensus.streaming.runner import TriggerConfig


def parse_job_arguments(command_line):
    options = build_parser().parse_args(command_line.split())
    return job_arguments(JOBS[options.job], options)


def test_cli_defaults_match_job_signatures():
    for name, job in JOBS.items():
        parameters = list(inspect.signature(job).parameters.values())[2:]
        defaults = {parameter.name: parameter.default for parameter in parameters}
        output_args = {"output_dir": "out"} if "output_dir" in defaults else {}
        assert (
            parse_job_arguments(" ".join([name, "in", *output_args.values()]))
            == defaults | output_args
        )


def test_parses_grouped_options():
    assert parse_job_arguments("stream_city_load in out --batches 7")[
        "pace"
    ] == TriggerConfig(batches=7)
    assert parse_job_arguments("resume_load in out --batch-size 9")["batch_size"] == 9
    source = parse_job_arguments(
        "live_collection in out --live --api-key weather key WEATHER_KEY"
    )["source"]
    assert source.api_keys == {"weather": ApiKey("key", "WEATHER_KEY")}


def test_main_runs_job_then_saves_and_prints_result(
    spark, odd_dir, tmp_path, output_dir, capsys
):
    result_path = str(tmp_path / "result")
    main(
        [
            "incremental_load",
            odd_dir,
            output_dir,
            "--batch-size",
            "2",
            "--save",
            result_path,
        ]
    )
    expected_count = len(load(odd_dir).facts) + 2
    assert len(stored_rows(output_dir, "city_facts")) == expected_count
    assert spark.read.parquet(result_path).count() == expected_count
    assert "state_id" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_clear_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["state_summary", str(tmp_path)])
    assert "There is no table city_facts" in capsys.readouterr().err
