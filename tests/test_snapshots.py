"""Test snapshot file export and import. The malformed snapshots are synthetic."""

import pytest

from tests.brute_force import feeds
from tests.brute_force.common import parse_json_object, load
from tests.helpers import assert_same_rows, collect_rows, list_committed_folders
from velocensus.errors import DataQualityError
from velocensus.jobs import capacity
from velocensus.sources.snapshots import read_weather_snapshot


@pytest.mark.parametrize(
    "text",
    [
        '{"Oak, AA": 9, "Fir, AA": 2, "Oak, AA": 1.5}',
        '{\r\n "Oak, AA": 1.5,\r\n "Fir, AA": 2\r\n}',
    ],
)
def test_weather_snapshot_preserves_key_order_regardless_of_formatting(
    spark, tmp_path, text
):
    (file := tmp_path / "saved.json").write_text(text)
    cities = collect_rows(read_weather_snapshot(spark, str(file)).orderBy("pos"))
    assert cities == [("Oak, AA", 0, 1.5), ("Fir, AA", 1, 2.0)]


@pytest.mark.parametrize(
    "text", ['{\n "Oak": 1,\n "Fir": 2\n', '{\n "Oak": 1\n "Fir": 2\n}', ""]
)
def test_malformed_weather_snapshot_raises(spark, tmp_path, text):
    (file := tmp_path / "saved.json").write_text(text)
    with pytest.raises(DataQualityError, match="not one whole"):
        read_weather_snapshot(spark, str(file))


def test_exported_snapshots_round_trip(spark, odd_dir, output_dir):
    capacity.snapshot_export(spark, odd_dir, output_dir)
    expected = list(feeds.snapshot_export(load(odd_dir)))
    (export_dir,) = list_committed_folders(output_dir, "snapshot_files")
    assert {file.name: file.read_text() for file in export_dir.glob("*.json")} == {
        name: body for _, name, body in expected
    }
    expected_labels = [
        (feed_id, label, pos, value)
        for feed_id, _, body in expected
        for pos, (label, value) in enumerate(parse_json_object(body).items())
    ]
    assert_same_rows(
        collect_rows(capacity.snapshot_read(spark, output_dir)), expected_labels
    )
