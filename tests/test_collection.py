"""Tests for data collection against mocked services. No test opens a network connection."""

import io
from email.message import Message
from pathlib import Path
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pandas as pd
import pytest

from tests import builders as make
from tests.brute_force import feeds
from tests.brute_force.common import load
from tests.helpers import assert_same_rows, at, collect_rows, stored_rows, write_tables
from tests.stops import InjectedFailure, stopping
from velocensus.jobs import collection
from velocensus.jobs.collection import fetch_payloads, live_collection
from velocensus.jobs.runs import rebuild_from_empty
from velocensus.sources import live
from velocensus.sources.live import ApiKey, LiveResponseSource, HttpResponse

OAK_WEATHER_URL = "https://weather.example/weather?lat=1.0&lon=0.00002&units=imperial"
MOCK_RESPONSES = {
    "https://pages.example/1": HttpResponse(
        200, make.page(make.city_row("Oak", lat="1", lon="0.00002"))
    ),
    "https://pages.example/2": HttpResponse(
        503, make.page(make.city_row("Error Page"))
    ),
    "https://bikes.example/feeds/1": HttpResponse(
        200, make.directory(make.network("n", "Oak, AA"))
    ),
    "https://bikes.example/feeds/2": HttpResponse(200, make.THROTTLED_BODY),
    "https://bikes.example/feeds/3": HttpResponse(429, make.THROTTLED_BODY),
    "https://bikes.example/networks/n": HttpResponse(200, make.detail((3, 4))),
    OAK_WEATHER_URL: HttpResponse(200, make.weather(9)),
}


def logging_source(log_path, responses):
    def transport(url):
        with open(log_path, "a") as request_log:
            request_log.write(f"{url}\n")
        return responses.get(url, HttpResponse())

    return LiveResponseSource(connections=2, attempts=1, transport=transport)


def fetch_responses(source, *requests):
    return (
        pd.concat(source.answer([pd.DataFrame(requests)]))
        .iloc[:, [0, 3, 4]]
        .values.tolist()
    )


def test_restart_fetches_only_missing_responses(spark, odd_dir, tmp_path, output_dir):
    with stopping("responses", after=1), pytest.raises(InjectedFailure):
        fetch_payloads(spark, odd_dir, output_dir, waves=2)
    stored_urls = [row["url"] for row in stored_rows(output_dir, "responses")]
    result_df = fetch_payloads(
        spark, odd_dir, output_dir, logging_source(tmp_path / "asked", {})
    )

    planned_urls = sorted(url for url, *_ in feeds.request_plan(load(odd_dir)))
    assert (
        stored_urls and sorted(row.url for row in result_df.collect()) == planned_urls
    )
    assert (
        sorted(stored_urls + (tmp_path / "asked").read_text().splitlines())
        == planned_urls
    )


def test_restart_refetches_one_small_batch_by_default(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    planned_urls = sorted(url for url, *_ in feeds.request_plan(load(odd_dir)))
    monkeypatch.setattr(collection, "REQUESTS_PER_WAVE", len(planned_urls) // 4 + 1)
    source = logging_source(tmp_path / "asked", {})
    with stopping("responses", after=3), pytest.raises(InjectedFailure):
        fetch_payloads(spark, odd_dir, output_dir, source)
    responses = fetch_payloads(spark, odd_dir, output_dir, source).collect()
    assert sorted(row.url for row in responses) == planned_urls
    assert (
        len(planned_urls)
        < len((tmp_path / "asked").read_text().splitlines())
        < 1.5 * len(planned_urls)
    )


def test_dry_run_preserves_logged_timestamps(spark, tmp_path, output_dir):
    input_dir = write_tables(
        tmp_path / "input", directory_responses=[(1, 1, at(7), 200, "{}")]
    )
    live_collection(spark, input_dir, output_dir)
    assert [
        row["fetched_at"] for row in stored_rows(output_dir, "directory_responses")
    ] == [at(7)]


def test_collection_populates_raw_tables_for_downstream_jobs(
    spark, tmp_path, output_dir
):
    input_dir = write_tables(
        tmp_path / "input",
        city_pages=[
            (n, f"https://pages.example/{n % 2 + 1}", at(), None) for n in range(3)
        ],
        directory_responses=[(n, n, at(), None, None) for n in range(1, 5)],
    )
    source = logging_source(tmp_path / "asked", MOCK_RESPONSES)
    with stopping("detail_responses", after=0), pytest.raises(InjectedFailure):
        live_collection(spark, input_dir, output_dir, source)
    expected_outcomes = [
        (1, "page", 2, 1, 0, 1),
        (1, "directory", 4, 1, 2, 1),
        (1, "detail", 1, 1, 0, 0),
        (1, "weather", 1, 1, 0, 0),
    ]
    assert_same_rows(
        collect_rows(live_collection(spark, input_dir, output_dir, source)),
        expected_outcomes,
    )
    assert len(Path(tmp_path, "asked").read_text().splitlines()) == 8

    assert live_collection(spark, input_dir, output_dir, source).first().collection == 2
    assert (
        len({row["poll_id"] for row in stored_rows(output_dir, "directory_responses")})
        == 8
    )
    rebuilt_df = rebuild_from_empty(spark, output_dir)
    assert collect_rows(rebuilt_df) == [(1, "Oak", 1, "AA", 0.00002, 1.0, 7, 1000, 9.0)]


def test_initial_collection_requires_no_input_tables(spark, tmp_path):
    source = logging_source(tmp_path / "asked", MOCK_RESPONSES)
    urls = ["https://pages.example/1"]
    outcomes_df = live_collection(
        spark, tmp_path, source=source, page_urls=urls, feed_ids=[1]
    )
    assert [row.succeeded for row in outcomes_df.collect()] == [1, 1, 1, 1]


def test_api_key_is_sent_but_redacted_from_responses(monkeypatch):
    # Dummy API key, not a real credential.
    monkeypatch.setenv("WEATHER_KEY", "made up/key")
    requested_urls = []

    def echo_transport(url):
        requested_urls.append(url)
        return HttpResponse(401, f"{url} made up/key" if "key=" in url else "")

    source = LiveResponseSource(
        api_keys={"weather": ApiKey("key", "WEATHER_KEY")}, transport=echo_transport
    )
    responses = fetch_responses(source, ("u?a=1", "weather"), ("v", "detail"))
    assert requested_urls == ["u?a=1&key=made%20up%2Fkey", "v"]
    assert responses == [["u?a=1", 401, "u?a=1&key=[key] [key]"], ["v", 401, ""]]

    monkeypatch.delenv("WEATHER_KEY")
    with pytest.raises(RuntimeError, match="WEATHER_KEY"):
        fetch_responses(source, ("u", "weather"))


def test_failed_requests_are_retried_with_capped_backoff(monkeypatch):
    delays = []
    responses = iter(
        [HttpResponse(429, "", 600), HttpResponse(), HttpResponse(200, "ok")]
        + [HttpResponse(429, "")] * 3
    )
    monkeypatch.setattr(live.time, "sleep", delays.append)
    source = LiveResponseSource(pause=0.5, transport=lambda _: next(responses))
    assert fetch_responses(source, ("u", "page"), ("v", "page")) == [
        ["u", 200, "ok"],
        ["v", 429, ""],
    ]
    assert delays == [60, 2, 0.5, 1, 2, 0.5]


def test_http_get_handles_success_and_errors(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "7"

    def fake_urlopen(request, timeout):
        if request.selector == "/busy":
            raise HTTPError(
                request.full_url, 429, "busy", headers, io.BytesIO(b"later")
            )
        if request.selector == "/down":
            raise URLError("down")
        return addinfourl(
            io.BytesIO(request.selector.encode()), Message(), request.full_url, 200
        )

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    assert live.http_get("https://host.example/a b?c=%20") == HttpResponse(
        200, "/a%20b?c=%20"
    )
    assert live.http_get("https://host.example/busy") == HttpResponse(429, "later", 7.0)
    assert live.http_get("https://host.example/down") == HttpResponse()
    assert live.http_get("file:///etc/hostname") == HttpResponse()
