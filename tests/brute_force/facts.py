"""Reference implementations of the fact table load, enrichment and audit jobs."""

import math
import unicodedata
from collections import Counter, namedtuple

from tests.brute_force import feeds
from tests.brute_force.common import group_by, parse_json_object, drop_nulls
from tests.brute_force.pages import split_city_and_state, city_records
from tests.brute_force.places import usable
from tests.brute_force.reports import summarise

Fact = namedtuple("Fact", "id city state_id lon lat bikes pop weather")


def _city_from_label(label):
    return label.partition(",")[0]


def _scraped_states(t):
    return list(dict.fromkeys(record.state for record in city_records(t)))


def _extend_states(t, states):
    new_states = [state for state in _scraped_states(t) if state not in states.values()]
    return states | dict(enumerate(new_states, max(states, default=0) + 1))


def _append_facts(facts, records, states):
    ids = {state: state_id for state_id, state in states.items()}
    numbered = enumerate(records, max((fact.id for fact in facts), default=0) + 1)
    inserts = [
        Fact(n, r.city, ids[r.state], r.lon, r.lat, None, r.pop, None)
        for n, r in numbered
    ]
    return facts + inserts


def _load_next_batch(t, size):
    return _append_facts(
        t.facts, city_records(t)[len(t.facts) :][:size], _extend_states(t, t.states)
    )


def _with_states(facts, states):
    return [(*fact[:3], states[fact.state_id], *fact[3:]) for fact in facts]


def _build_updates(t):
    weather = [(row[0], row[2]) for row in city_temperatures(t) if row[2] is not None]
    return {
        "weather": weather,
        "bikes": [(row[1], row[3]) for row in feeds.source_fallback(t)],
    }


def _apply_updates(facts, updates, states=None):
    for column, pairs in updates.items():
        if states is None:
            lookup = {_city_from_label(label): value for label, value in pairs}
            join_keys = [fact.city for fact in facts]
        else:
            lookup = {
                split_city_and_state(label): value
                for label, value in pairs
                if "," in label
            }
            join_keys = [(fact.city, states.get(fact.state_id)) for fact in facts]
        facts = [
            fact._replace(**{column: lookup[key]}) if key in lookup else fact
            for fact, key in zip(facts, join_keys)
        ]
    return facts


def dimension_upsert(t):
    return [
        (*row, row[0] not in t.states) for row in _extend_states(t, t.states).items()
    ]


def dimension_positional(t):
    states = dict(enumerate(_scraped_states(t))) | t.states
    return [(*row, row[0] not in t.states) for row in states.items()]


def incremental_load(t):
    return _load_next_batch(t, 25)


def resume_load(t):
    return _load_next_batch(t, None)


def full_refresh(t):
    states = dict(enumerate(_scraped_states(t)))
    return _with_states(_append_facts([], city_records(t), states), states)


def full_run(t):
    return summarise(
        _apply_updates(incremental_load(t), _build_updates(t)),
        _extend_states(t, t.states),
    )


def rebuild_from_empty(t):
    states = _extend_states(t, {})
    return _with_states(
        _apply_updates(_append_facts([], city_records(t), states), _build_updates(t)),
        states,
    )


def city_temperatures(t):
    for record in city_records(t):
        rows = feeds.temperatures_by_point(t)[record.lat, record.lon]
        yield *record[:2], *(
            (rows[-1].temperature, rows[-1].fetched_at) if rows else (None, None)
        )


def weather_snapshot(t):
    return [
        (key, pos, value)
        for pos, (key, value) in enumerate(_build_updates(t)["weather"])
    ]


def weather_restore(t):
    updates = []
    for snapshot in sorted(
        t.weather_snapshots, key=lambda row: (row.saved_at, row.snapshot_id)
    ):
        payload = parse_json_object(snapshot.body) or {}
        if all(
            type(v) in (int, float) and math.isfinite(v)
            for v in drop_nulls(payload.values())
        ):
            updates += [
                (key, None if v is None else float(v)) for key, v in payload.items()
            ]
    return _apply_updates(t.facts, {"weather": updates})


def weather_refresh(t):
    return _apply_updates(t.facts, {"weather": _build_updates(t)["weather"]})


def capacity_refresh(t):
    return _apply_updates(t.facts, {"bikes": _build_updates(t)["bikes"]})


def snapshot_restore(t):
    return _apply_updates(
        t.facts, {"bikes": [(row[1], row[3]) for row in feeds.snapshot_read(t)]}
    )


def enrich_by_city_and_state(t):
    return _apply_updates(t.facts, _build_updates(t), t.states)


def name_collision_audit(t):
    for by_city, by_city_state in zip(
        _apply_updates(t.facts, _build_updates(t)), enrich_by_city_and_state(t)
    ):
        for measure in ("weather", "bikes"):
            values = [getattr(fact, measure) for fact in (by_city, by_city_state)]
            if values[0] != values[1]:
                as_floats = [
                    None if value is None else float(value) for value in values
                ]
                yield by_city.id, measure, by_city.city, t.states.get(
                    by_city.state_id
                ), *as_floats


def capacity_replay(t):
    snapshots = dict(feeds.readable_snapshots(t))
    updates = {}
    for poll in feeds.poll_status(t):
        if poll.outcome == "ok":
            snapshots[poll.feed_id] = feeds.capacity_by_label(t, poll)
        if poll.outcome != "throttled":
            for label, capacity in snapshots.get(poll.feed_id, {}).items():
                updates[_city_from_label(label)] = capacity, poll.poll_id
    return [
        (fact.id, fact.city, *updates.get(fact.city, (fact.bikes, None)))
        for fact in t.facts
    ]


def city_merge(t):
    states = _extend_states(t, t.states)
    records = {(record.city, record.state): record for record in city_records(t)}
    keys = [(fact.city, states.get(fact.state_id)) for fact in t.facts]
    for fact, record in zip(t.facts, map(records.get, keys)):
        if record is None:
            yield *fact, "unlisted"
        else:
            merged = fact._replace(lon=record.lon, lat=record.lat, pop=record.pop)
            yield *merged, "unchanged" if merged == fact else "updated"
    inserts = sorted(
        map(records.get, records.keys() - set(keys)), key=lambda record: record.pos
    )
    yield from (
        (*fact, "inserted")
        for fact in _append_facts(t.facts, inserts, states)[len(t.facts) :]
    )


def fact_dedup(t):
    for versions in group_by(t.facts, lambda fact: fact[1:3]).values():
        point = [
            (None, None),
            *(fact[3:5] for fact in versions if None not in fact[3:5]),
        ][-1]
        values = [
            [None, *drop_nulls(column)][-1] for column in list(zip(*versions))[5:]
        ]
        yield *versions[0][:3], *point, *values, len(versions)


def fact_validation(t):
    first_ids = {fact[1:3]: fact.id for fact in reversed(t.facts)}
    for fact in t.facts:
        rules = {
            "unknown_state": fact.state_id not in t.states,
            "repeated_city": first_ids[fact[1:3]] != fact.id,
            "bad_point": not usable(fact),
            "bad_pop": (fact.pop or 0) <= 0,
            "negative_bikes": (fact.bikes or 0) < 0,
        }
        yield from (
            (fact.id, rule, *fact[1:3]) for rule, violated in rules.items() if violated
        )


def load_reconciliation(t):
    fact_counts = Counter(
        (f.city, t.states[f.state_id]) for f in t.facts if f.state_id in t.states
    )
    source_positions = {
        (record.city, record.state): record.pos for record in city_records(t)
    }
    for key in fact_counts.keys() | source_positions.keys():
        if key not in source_positions:
            status = "unlisted"
        elif source_positions[key] < len(t.facts):
            status = "loaded" if fact_counts[key] else "missed"
        else:
            status = "will_repeat" if fact_counts[key] else "pending"
        yield *key, fact_counts[key], source_positions.get(key), status


def coordinate_repairs(t):
    points = {
        (record.city, record.state): (record.lat, record.lon)
        for record in city_records(t)
    }
    for fact in t.facts:
        key = (fact.city, t.states.get(fact.state_id))
        stored = (fact.lat, fact.lon)
        if (scraped := points.get(key, stored)) != stored:
            problem = "swapped" if stored == scraped[::-1] else "moved"
            yield fact.id, *key, *stored, *scraped, (
                "missing" if None in stored else problem
            )


def unmatched_labels(t):
    stored, scraped = (
        {row.city for row in rows} for rows in (t.facts, city_records(t))
    )
    for feed_id, label, _, capacity, _ in feeds.source_fallback(t):
        if (name := _city_from_label(label)) not in stored:
            yield feed_id, label, name, capacity, (
                "not_loaded" if name in scraped else "unknown"
            )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(costs[-1], prev[j + 1], prev[j] - (source_char == target_char)) + 1
            )
    return costs[-1]


def alias_suggestions(t):
    def normalize(name):
        return unicodedata.normalize("NFC", name.strip()).lower()

    cities = drop_nulls(entry.city for entry in feeds.home_country_entries(t))
    names = {_city_from_label(t.aliases.get(city, city)) for city in cities}
    for name in names - {fact.city for fact in t.facts}:
        ranked = sorted(
            (edits, fact.pop is None, -(fact.pop or 0), fact.id, fact.city)
            for fact in t.facts
            if (edits := edit_distance(normalize(name), normalize(fact.city))) <= 1
        )
        yield (
            (name, *ranked[0][3:], ranked[0][0]) if ranked else (name, None, None, None)
        )


def stream_city_load(t):
    """Return the loaded cities, omitting the id because it depends on arrival order."""
    ids = {state: state_id for state_id, state in t.states.items()}
    loaded = [record for record in city_records(t) if record.state in ids]
    return [(r.city_key, r.city, ids[r.state], r.lon, r.lat, r.pop) for r in loaded]


def stream_weather_refresh(t):
    for fact in t.facts:
        rows = feeds.temperatures_by_point(t)[fact.lat, fact.lon]
        latest = (
            (rows[-1].temperature, rows[-1].fetched_at)
            if rows
            else (fact.weather, None)
        )
        yield fact.id, fact.city, *latest


def stream_capacity_refresh(t):
    city_names = {
        (entry.poll_id, entry.network_id): _city_from_label(
            t.aliases.get(entry.city, entry.city)
        )
        for entry in feeds.home_country_entries(t)
        if entry.city is not None
    }
    latest = {
        city_names.get((row.poll_id, row.network_id)): (row.capacity, row.response_id)
        for row in feeds.network_capacity(t)
        if row.valid
    }
    return [
        (fact.id, fact.city, *latest.get(fact.city, (fact.bikes, None)))
        for fact in t.facts
    ]


def stream_state_summary(t):
    measures = zip(t.facts, stream_weather_refresh(t), stream_capacity_refresh(t))
    return summarise(
        [f._replace(weather=w[2], bikes=b[2]) for f, w, b in measures], t.states
    )
