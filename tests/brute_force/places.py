"""Reference implementations of the geospatial and station feed jobs, using pairwise distances."""

import math
from datetime import timedelta
from functools import cache
from itertools import pairwise

from tests.brute_force import feeds
from tests.brute_force.common import band, group_by, drop_nulls, mean

SIX_HOURS = timedelta(hours=6)


def usable(row):
    return None not in (row.lat, row.lon) and abs(row.lat) <= 90 and abs(row.lon) <= 180


def distance(start, end):
    delta_lat = math.radians(end.lat - start.lat)
    delta_lon = math.radians(end.lon - start.lon)
    cos_product = math.cos(math.radians(start.lat)) * math.cos(math.radians(end.lat))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def within_radius(row, candidates, radius_km):
    if not usable(row):
        return []
    return [
        other
        for other in candidates
        if usable(other) and distance(row, other) <= radius_km
    ]


def cluster_by_distance(rows, radius_km):
    """Yield connected components, linking rows that are within ``radius_km`` of each other."""
    unvisited = set(rows)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = within_radius(member, unvisited, radius_km)
            unvisited.difference_update(neighbours)
            component.extend(neighbours)
        yield component


def _nearest_city(t, row):
    return min(
        within_radius(row, t.facts, 10),
        key=lambda f: (distance(row, f), f.id),
        default=None,
    )


@cache
def network_cities(t):
    def match_city(entry):
        city = _nearest_city(t, entry)
        return (
            (city.id, city.city, distance(entry, city)) if city else (None, None, None)
        )

    entries = {
        e.network_id: e
        for e in feeds.home_country_entries(t)
        if e.network_id is not None
    }
    return [(network_id, *match_city(entry)) for network_id, entry in entries.items()]


def capacity_by_nearest_city(t):
    latest_ids = {
        row.network_id: row.response_id
        for row in feeds.network_capacity(t)
        if row.valid
    }
    stations = [
        s for s in feeds.station_scan(t) if latest_ids[s.network_id] == s.response_id
    ]
    for city, group in group_by(
        stations, lambda station: _nearest_city(t, station)
    ).items():
        if city:
            networks = {s.network_id for s in group}
            capacity = sum(s.capacity for s in group)
            yield city.id, city.city, len(group), len(networks), capacity, city.bikes


def weather_gap_fill(t):
    values = {
        fact.id: (fact.weather, 0) for fact in t.facts if fact.weather is not None
    }
    for step in range(1, 6):
        with_weather = [fact for fact in t.facts if fact.id in values]
        for fact in t.facts:
            if fact.id not in values and (
                neighbours := within_radius(fact, with_weather, 10)
            ):
                values[fact.id] = (
                    mean(values[other.id][0] for other in neighbours),
                    step,
                )
    return [(fact.id, *values.get(fact.id, (None, None))) for fact in t.facts]


def _readings_with_keys(t):
    rows = [
        r for r in t.readings if r.station_id is not None and r.observed_at is not None
    ]
    return sorted(rows, key=lambda reading: (reading.observed_at, reading.reading_id))


def deduplicated_readings(t):
    """Return the reading with the highest id per network, station and timestamp, in time order."""
    return list({reading[1:4]: reading for reading in _readings_with_keys(t)}.values())


def group_by_station(readings):
    return group_by(readings, lambda reading: reading[1:3])


def _capacity(*readings):
    return sum(
        drop_nulls(count for r in readings for count in (r.free_bikes, r.empty_slots))
    )


def service_areas(t):
    stations = {
        reading[1:3]: reading for reading in _readings_with_keys(t) if usable(reading)
    }
    for area in cluster_by_distance(stations.values(), 0.5):
        area_summary = (
            *min(station[1:3] for station in area),
            len(area),
            _capacity(*area),
        )
        yield from ((*station[1:3], *area_summary) for station in area)


def readings_with_weather(t):
    facts = {fact.id: fact for fact in t.facts}
    cities = {
        network_id: facts.get(city_id) for network_id, city_id, *_ in network_cities(t)
    }
    for reading in deduplicated_readings(t):
        city = cities.get(reading.network_id)
        recent_weather = [(None, None)] + [
            (row.temperature, row.fetched_at)
            for row in (
                feeds.temperatures_by_point(t)[city.lat, city.lon] if city else []
            )
            if reading.observed_at - SIX_HOURS <= row.fetched_at <= reading.observed_at
        ]
        yield *reading[:4], reading.free_bikes, city and city.id, *recent_weather[-1]


def usage_by_temperature(t):
    states = {fact.id: t.states.get(fact.state_id) for fact in t.facts}
    valid_rows = [
        row for row in readings_with_weather(t) if row[4] is not None and row[4] >= 0
    ]
    deltas = {}
    for rows in group_by_station(valid_rows).values():
        for (start, before, *_), (end, after, city_id, temp, _) in pairwise(
            r[3:] for r in rows
        ):
            if (
                end - start <= SIX_HOURS
                and temp is not None
                and states[city_id] is not None
            ):
                delta = abs(after - before), (end - start).total_seconds() / 3600
                deltas.setdefault((states[city_id], band(temp)), []).append(delta)
    for key, pairs in deltas.items():
        bikes_moved, hours = map(sum, zip(*pairs))
        yield *key, len(pairs), bikes_moved, bikes_moved / hours


def station_outages(t):
    def classify(reading):
        return (
            "empty"
            if reading.free_bikes == 0
            else "full" if reading.empty_slots == 0 else None
        )

    for station, readings in group_by_station(deduplicated_readings(t)).items():
        runs = feeds.consecutive_runs(
            {reading.observed_at: classify(reading) for reading in readings}
        )
        yield from ((*station, *run) for run in runs if run[2])


def station_moves(t):
    for readings in group_by_station(filter(usable, deduplicated_readings(t))).values():
        for before, after in pairwise(readings):
            if (distance_km := distance(before, after)) >= 0.05:
                yield *after[
                    1:4
                ], before.lat, before.lon, after.lat, after.lon, distance_km


def stream_reading_ingest(t):
    return [
        (*r[1:4], r.reading_id, *r[-2:], _capacity(r)) for r in deduplicated_readings(t)
    ]


def stream_hourly_capacity(t):
    def get_hourly_key(reading):
        return reading.network_id, reading.observed_at.replace(
            minute=0, second=0, microsecond=0
        )

    for key, readings in group_by(_readings_with_keys(t), get_hourly_key).items():
        latest = {reading.station_id: reading for reading in readings}.values()
        yield *key, len(latest), sum(
            drop_nulls(r.free_bikes for r in latest)
        ), _capacity(*latest)
