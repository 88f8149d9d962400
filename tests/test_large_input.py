"""Tests for JSON bodies and HTML pages that exceed standard parser limits. All inputs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.helpers import at, collect_rows, write_tables
from velocensus.jobs import capacity, scans
from velocensus.sources import html_tables

OVERSIZED_FIELDS = [
    f'"x": "{"a" * 21_000_000}"',
    f'"{"k" * 60_000}": 1',
    f'"x": {"[" * 30_000}"]"{"]" * 30_000}',
    f'"x": {"9" * 6000}',
]
MALFORMED_FIELDS = [
    f'"x": {"[" * 1100}{inner}{"]" * 1100}'
    for inner in ("1,", "NaN", "[", "]", '"', "{]")
]


def prepend_json_field(body, field):
    return f"{{{field}, {body[1:]}"


def test_weather_scan_handles_oversized_and_malformed_bodies(spark, tmp_path):
    bodies = [
        prepend_json_field(make.weather(5), field)
        for field in OVERSIZED_FIELDS + MALFORMED_FIELDS
    ]
    bodies.append(prepend_json_field(make.weather("5"), OVERSIZED_FIELDS[1]))
    rows = [(n, 0.0, 0.0, at(), 200, body) for n, body in enumerate(bodies)]
    weather_df = scans.weather_scan(
        spark, write_tables(tmp_path, weather_responses=rows)
    )
    assert [row[-2:] for row in sorted(weather_df.collect())] == (
        [(5.0, None)] * len(OVERSIZED_FIELDS)
        + [(None, "malformed")] * len(MALFORMED_FIELDS)
        + [(None, "no_temperature")]
    )


def test_source_fallback_handles_oversized_bodies(spark, tmp_path):
    directory_body = make.directory(make.network("n", "Oak"))
    input_dir = write_tables(
        tmp_path,
        directory_responses=[
            (n, n, at(), 200, prepend_json_field(body, OVERSIZED_FIELDS[1]))
            for n, body in enumerate(
                [directory_body, make.THROTTLED_BODY, directory_body]
            )
        ],
        detail_responses=[
            (
                1,
                0,
                "n",
                at(),
                200,
                prepend_json_field(make.detail((3, None), (1, 2)), OVERSIZED_FIELDS[2]),
            )
        ],
        capacity_snapshots=[
            (n, at(), prepend_json_field('{"Fir": null}', OVERSIZED_FIELDS[1]))
            for n in range(3)
        ],
    )
    assert sorted(collect_rows(capacity.source_fallback(spark, input_dir))) == [
        (0, "Oak", 0, 6, "live"),
        (2, "Fir", 1, None, "snapshot"),
        (2, "k" * 60_000, 0, 1, "snapshot"),
    ]


@pytest.fixture
def page_without_end_tags(tmp_path):
    def write_page(num_rows):
        html = make.page(*(make.city_row(f"City {n}") for n in range(num_rows)))
        header, body = html.split("</tr>", 1)
        html = f"{header}</tr>{body.replace('</td>', '').replace('</tr>', '')}"
        return write_tables(tmp_path, city_pages=[(1, "u", at(), html)])

    return write_page


def test_city_row_rejects_handles_deeply_nested_rows(spark, page_without_end_tags):
    rejects = scans.city_row_rejects(spark, page_without_end_tags(400)).collect()
    assert sorted(row.cells for row in rejects) == list(range(10, 4001, 10))


def test_html_table_scan_returns_all_cells_of_nested_rows(spark, page_without_end_tags):
    cells_df = scans.html_table_scan(spark, page_without_end_tags(40))
    assert cells_df.agg(F.count("*"), F.max("cell_idx")).first() == (
        10 * sum(range(41)),
        399,
    )


def test_record_batch_size_is_bounded():
    rows = ((1, "u", n, 1, 0, ["x" * (1 << 20)], [None], None) for n in range(40))
    batch_sizes = [batch.nbytes for batch in html_tables._to_record_batches(rows)]
    assert max(batch_sizes) < 10 << 20 and sum(batch_sizes) > 40 << 20
