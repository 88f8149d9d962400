"""Reference implementations of the API response, poll and snapshot jobs."""

import json
from collections import Counter, namedtuple
from datetime import timedelta
from functools import cache
from itertools import groupby

from numpy import format_float_positional

from tests.brute_force.common import get_field, group_by, parse_json_object, drop_nulls
from tests.brute_force.pages import city_records

Entry = namedtuple(
    "Entry", "poll_id entry_idx feed_id fetched_at network_id city country lat lon"
)
Detail = namedtuple(
    "Detail", "response_id poll_id network_id fetched_at valid stations capacity"
)
Station = namedtuple(
    "Station", "response_id idx network_id id name lat lon free empty capacity"
)
Weather = namedtuple("Weather", "response_id lat lon fetched_at temperature problem")
Poll = namedtuple("Poll", "poll_id feed_id fetched_at outcome us_entries bad_details")

COUNT_FIELDS = ("free_bikes", "empty_slots")
TEN_MINUTES = timedelta(minutes=10)


def parse_networks(poll):
    return get_field(parse_json_object(poll.body), "networks", list)


def _parse_valid_stations(response):
    stations = get_field(parse_json_object(response.body), "network.stations", list)
    for station in stations or []:
        if not isinstance(station, dict):
            return None
        if any(
            type(value) is not int
            for value in drop_nulls(map(station.get, COUNT_FIELDS))
        ):
            return None
    return stations


def _capacity(station):
    return sum(drop_nulls(map(station.get, COUNT_FIELDS)))


@cache
def network_directory_scan(t):
    return [
        Entry(
            *(poll.poll_id, entry_idx, poll.feed_id, poll.fetched_at),
            *(
                get_field(entry, path, str)
                for path in ("id", "location.city", "location.country")
            ),
            *(
                get_field(entry, f"location.{axis}", float)
                for axis in ("latitude", "longitude")
            ),
        )
        for poll in t.polls
        for entry_idx, entry in enumerate(parse_networks(poll) or [])
    ]


def home_country_entries(t):
    return [entry for entry in network_directory_scan(t) if entry.country == "US"]


@cache
def _home_country_entries_by_poll(t):
    return group_by(home_country_entries(t), lambda entry: entry.poll_id)


@cache
def network_capacity(t):
    def aggregate(stations):
        if stations is None:
            return False, None, None
        return True, len(stations), sum(map(_capacity, stations))

    return [
        Detail(*response[:4], *aggregate(_parse_valid_stations(response)))
        for response in t.details
    ]


def station_scan(t):
    return [
        Station(
            *(response.response_id, station_idx, response.network_id),
            *(get_field(station, name, str) for name in ("id", "name")),
            *(get_field(station, name, float) for name in ("latitude", "longitude")),
            *map(station.get, COUNT_FIELDS),
            _capacity(station),
        )
        for response in t.details
        for station_idx, station in enumerate(_parse_valid_stations(response) or [])
    ]


@cache
def weather_scan(t):
    def parse_temperature(body):
        if parse_json_object(body) is None:
            return None, "no_body" if body is None else "malformed"
        temperature = get_field(parse_json_object(body), "main.temp", float)
        return temperature, "no_temperature" if temperature is None else None

    return [
        Weather(*response[:4], *parse_temperature(response.body))
        for response in t.weather
    ]


@cache
def temperatures_by_point(t):
    valid_rows = [row for row in weather_scan(t) if row.temperature is not None]
    return group_by(valid_rows, lambda row: (row.lat, row.lon))


@cache
def _capacity_by_poll_and_network(t):
    return {(row.poll_id, row.network_id): row.capacity for row in network_capacity(t)}


@cache
def poll_status(t):
    def classify_poll(poll):
        entries = _home_country_entries_by_poll(t)[poll.poll_id]
        networks = parse_networks(poll)
        bad_details = [
            _capacity_by_poll_and_network(t).get((poll.poll_id, e.network_id))
            for e in entries
        ].count(None)
        required = [
            get_field(entry, "location.country", str) for entry in networks or []
        ]
        required += [entry.city for entry in entries]
        document = parse_json_object(poll.body)
        if document is not None and "networks" not in document:
            return "throttled", 0, 0
        return (
            "error" if networks is None or None in required or bad_details else "ok",
            len(entries),
            bad_details,
        )

    return [Poll(*poll[:3], *classify_poll(poll)) for poll in t.polls]


def _label_entries(t, poll):
    for entry in _home_country_entries_by_poll(t)[poll.poll_id]:
        capacity = _capacity_by_poll_and_network(t)[poll.poll_id, entry.network_id]
        yield t.aliases.get(entry.city, entry.city), entry.network_id, capacity


def capacity_by_label(t, poll):
    return {label: capacity for label, _, capacity in _label_entries(t, poll)}


@cache
def readable_snapshots(t):
    documents = {row.feed_id: parse_json_object(row.body) for row in t.snapshots}
    return {
        feed_id: labels
        for feed_id, labels in documents.items()
        if labels is not None
        and all(type(value) is int for value in drop_nulls(labels.values()))
    }


def _ok_polls(t):
    return [poll for poll in poll_status(t) if poll.outcome == "ok"]


def _latest_capacities_by_feed(t):
    return {poll.feed_id: capacity_by_label(t, poll) for poll in _ok_polls(t)}


def city_capacity(t):
    for poll in _ok_polls(t):
        for pos, (label, capacity) in enumerate(capacity_by_label(t, poll).items()):
            yield poll.poll_id, label, poll.feed_id, pos, capacity


def snapshot_read(t):
    for feed_id, labels in readable_snapshots(t).items():
        for pos, (label, capacity) in enumerate(labels.items()):
            yield feed_id, label, pos, capacity


def snapshot_write(t):
    """Yield a summary of each snapshot, omitting the body because its whitespace may vary."""
    live = _latest_capacities_by_feed(t)
    snapshots = {row.feed_id: {} for row in t.snapshots} | readable_snapshots(t) | live
    for feed_id, labels in snapshots.items():
        label_order = list(labels) or [None]
        stats = (
            len(labels),
            sum(drop_nulls(labels.values())),
            label_order[0],
            label_order[-1],
        )
        yield feed_id, feed_id in live, *stats


def snapshot_export(t):
    for feed_id, labels in (
        readable_snapshots(t) | _latest_capacities_by_feed(t)
    ).items():
        lines = [
            f"    {json.dumps(label)}: {json.dumps(value)}"
            for label, value in labels.items()
        ]
        yield feed_id, f"{feed_id}.json", (
            "{\n" + ",\n".join(lines) + "\n}" if lines else "{}"
        )


def source_fallback(t):
    for feed_id, poll in sorted(
        {poll.feed_id: poll for poll in poll_status(t)}.items()
    ):
        if poll.outcome == "throttled":
            continue
        is_live = poll.outcome == "ok"
        labels = (
            capacity_by_label(t, poll)
            if is_live
            else readable_snapshots(t).get(feed_id, {})
        )
        for pos, (label, capacity) in enumerate(labels.items()):
            yield feed_id, label, pos, capacity, "live" if is_live else "snapshot"


def snapshot_drift(t):
    for feed_id, live in _latest_capacities_by_feed(t).items():
        snapshot = readable_snapshots(t).get(feed_id, {})
        for label in snapshot | live:
            if label in snapshot and label in live:
                drift = "same" if snapshot[label] == live[label] else "changed"
            else:
                drift = "added" if label in live else "removed"
            yield feed_id, label, snapshot.get(label), live.get(label), drift


def shadowed_networks(t):
    for poll in _ok_polls(t):
        for label, entries in group_by(
            _label_entries(t, poll), lambda entry: entry[0]
        ).items():
            networks = dict(entry[1:] for entry in entries)
            retained = entries[-1][2]
            total = sum(networks.values())
            if len(networks) > 1:
                yield poll.poll_id, label, len(
                    networks
                ), retained, total, total - retained


def consecutive_runs(values_by_time):
    """Run-length encode a timestamp-to-value dict as (start, end, value, length) tuples."""
    runs = [list(run) for _, run in groupby(sorted(values_by_time), values_by_time.get)]
    ends = [run[0] for run in runs[1:]] + [None]
    return [
        (run[0], end, values_by_time[run[0]], len(run)) for run, end in zip(runs, ends)
    ]


def capacity_history(t):
    valid_rows = [row for row in network_capacity(t) if row.valid]
    for network_id, rows in group_by(valid_rows, lambda row: row.network_id).items():
        for run in consecutive_runs({row.fetched_at: row.capacity for row in rows}):
            yield network_id, *run


def feed_freshness(t):
    saved_at = {
        row.feed_id: row.saved_at
        for row in t.snapshots
        if row[0] in readable_snapshots(t)
    }
    refreshed_at = saved_at | {poll.feed_id: poll.fetched_at for poll in _ok_polls(t)}
    for feed_id, polls in group_by(poll_status(t), lambda poll: poll.feed_id).items():
        outcomes = [p.outcome for p in polls]
        last_poll_at = polls[-1].fetched_at
        as_of = refreshed_at.get(feed_id)
        counts = map(outcomes.count, ("ok", "throttled", "error"))
        stale_hours = as_of and (last_poll_at - as_of).total_seconds() / 3600
        yield feed_id, *counts, outcomes[-1], last_poll_at, as_of, stale_hours


def network_turnover(t):
    previous_ids = {}
    for poll in (poll for poll in t.polls if parse_networks(poll) is not None):
        current_ids = set(
            drop_nulls(get_field(entry, "id", str) for entry in parse_networks(poll))
        )
        for network_id in current_ids ^ previous_ids.get(poll.feed_id, current_ids):
            change = "appeared" if network_id in current_ids else "vanished"
            yield poll.poll_id, network_id, poll.feed_id, poll.fetched_at, change
        previous_ids[poll.feed_id] = current_ids


def source_health(t):
    invalid_ids = {
        "directory": {poll.poll_id for poll in t.polls if parse_networks(poll) is None},
        "detail": {row.response_id for row in network_capacity(t) if not row.valid},
        "weather": {row.response_id for row in weather_scan(t) if row.problem},
    }
    for service, log in t.logs.items():
        hours = group_by(
            log, lambda row: row.fetched_at.replace(minute=0, second=0, microsecond=0)
        )
        for hour, rows in hours.items():
            statuses = [row.status for row in set(rows)]
            yield (
                *(service, hour, len(statuses), len(rows) - len(statuses)),
                *(statuses.count(429), statuses.count(None)),
                len({row[0] for row in rows} & invalid_ids[service]),
            )


def _weather_url(row):
    lat, lon = (
        format_float_positional(value, trim="0") for value in (row.lat, row.lon)
    )
    return f"https://weather.example/weather?lat={lat}&lon={lon}&units=imperial"


def _detail_url(row):
    return f"https://bikes.example/networks/{row.network_id}"


def request_plan(t):
    latest_ids = set({poll.feed_id: poll.poll_id for poll in t.polls}.values())
    entries = [
        e
        for e in home_country_entries(t)
        if e.poll_id in latest_ids and e.network_id is not None
    ]
    request_counts = Counter(
        (_weather_url(record), "weather") for record in city_records(t)
    )
    request_counts.update((_detail_url(entry), "detail") for entry in entries)
    return [(*request, count) for request, count in request_counts.items()]


def fetch_payloads(t):
    responses_by_url = {_weather_url(row): row[-2:] for row in t.weather}
    responses_by_url |= {_detail_url(row): row[-2:] for row in t.details}
    for url, kind, _ in request_plan(t):
        status, body = responses_by_url.get(url, (None, None))
        error = (
            "no_answer"
            if status is None
            else None if 200 <= status < 300 else "http_error"
        )
        yield url, kind, status, body, error


def stream_poll_completeness(t):
    details = group_by(
        (row for row in network_capacity(t) if row.valid), lambda row: row[1:3]
    )
    poll_times = {
        (e.poll_id, e.network_id): e.fetched_at for e in home_country_entries(t)
    }
    for join_key, polled_at in poll_times.items():
        matches = [
            (row.response_id, row.fetched_at)
            for row in details[join_key]
            if polled_at <= row.fetched_at <= polled_at + TEN_MINUTES
        ]
        if join_key[1] is not None:
            yield *join_key, polled_at, *(matches[0] if matches else (None, None))


def stream_throttle_episodes(t):
    for service, log in t.logs.items():
        episodes = []
        for fetched_at in sorted(
            row.fetched_at for row in set(log) if row.status == 429
        ):
            if not episodes or fetched_at - episodes[-1][-1] >= TEN_MINUTES:
                episodes.append([])
            episodes[-1].append(fetched_at)
        yield from (
            (service, episode[0], episode[-1], len(episode)) for episode in episodes
        )


def alias_resolution(t):
    for alias in t.aliases:
        label, seen = alias, set()
        while label in t.aliases and label not in seen:
            seen.add(label)
            label = t.aliases[label]
        yield (
            (alias, None, None, True)
            if label in seen
            else (alias, label, len(seen), False)
        )
