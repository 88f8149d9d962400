"""A small input dataset dense with ties, duplicates, boundary values and malformed records.

All of the data, including the corrupted markup and JSON, is synthetic.
"""

import json
import random

from tests.builders import THROTTLED_BODY, city_row, directory, network, page, weather
from tests.helpers import at
from velocensus.sources.html_tables import CITY_TABLE_CLASS

NFC_NAME = "Ren\N{LATIN SMALL LETTER E WITH ACUTE}"
NFD_NAME = "Rene\N{COMBINING ACUTE ACCENT}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

CITY_NAMES = [
    "Alder",
    "Birch City",
    "Cedar",
    "St. Elm's",
    "Fir",
    NFC_NAME,
    "Oak",
    "Oaks",
    "Yew",
    "ash",
]
STATES = [(1, "AA"), (2, "BB"), (4, "CC"), (7, "aa"), (8, "YY"), (9, "ZZ")]
LABELS = [
    *(f"{name}, {state}" for name in CITY_NAMES[:7] for state in ("AA", "BB")),
    *(
        "Alder",
        "Birch, AA",
        "Old Birch, AA",
        " Cedar, BB",
        "Cedar , BB",
        f"Fir,{NO_BREAK_SPACE}AA",
    ),
    *(
        "OAK, AA",
        "Oakz, AA",
        "Ok",
        "Adler",
        f"{NFD_NAME}, AA",
        "",
        "Late Town, AA",
        "Yew, CC, x",
    ),
]
# Cluster centres: at mid-latitude, on the antimeridian, near a pole and at (0, 0).
CENTRES = [
    (40.0, -100.0),
    (40.05, -100.1),
    (-16.0, 179.999),
    (89.995, 30.0),
    (0.0, 0.0),
]
INVALID_POINTS = [(None, 1.0), (1.0, None), (999.0, 1.0), (-100.0, 40.0)]
# Offsets that put timestamps on and around the 10-minute, 1-hour, 6-hour and 1-day boundaries.
MINUTE_OFFSETS = [
    -2880,
    -1440,
    -361,
    -360,
    -0.01,
    0,
    0.01,
    9.99,
    10,
    20,
    60,
    130,
    150,
    360,
    370,
    720,
]

INVALID_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>502</html>",
    THROTTLED_BODY,
    '{"a": 1} {',
    "{'a': 1}",
]
EDGE_CASE_DIRECTORIES = [
    '{"networks": null}',
    '{"networks": {}}',
    '{"networks": []}',
    '{"Networks": []}',
    '{"error": {"networks": "used up"}}',
    '{"networks": 1, "networks": []}',
    '{"networks": []} trailing',
    '[{"networks": []}]',
    '{"networks": [5, null, {"id": 7, "location": "here"}]}',
    '{"networks": [{"id": "n1", "location": {"country": "US"}}]}',
    '{"networks": [{"location": {"country": "US", "city": "Fir", "latitude": "40"}}]}',
]
EDGE_CASE_DETAILS = [
    '{"network": {"stations": null}}',
    '{"network": {"stations": [null]}}',
    '{"network": {"stations": [[]]}}',
    '{"network": {"stations": [{"free_bikes": "3"}]}}',
    '{"network": {"stations": [{"free_bikes": 3.0}]}}',
    '{"network": {"stations": [{"empty_slots": true}]}}',
    '{"network": {"stations": [{"free_bikes": "x", "free_bikes": 3, "id": 5, "latitude": "1"}]}}',
    '{"network": {"stations": [{"extra": {"free_bikes": "9"}}, {}]}}',
    '{"network": {"stations": [{"free_bikes": 1}]}',
]
EDGE_CASE_WEATHER = [
    '{"main": {"temp": "50"}}',
    '{"main": {"temp": null}}',
    '{"main": {"temp": true}}',
    '{"main": {"temp": NaN}}',
    '{"main": {"temp": 5e1}}',
    '{"main": {"temp": 1, "temp": 2}}',
    '{"main": {"temp": 1}, "main": 3}',
    '{"main": {"Temp": 1}}',
    '{"main": {"temp": 12.5}, "co',
]
EDGE_CASE_SNAPSHOTS = [
    "{}",
    '{"Alder, AA": 1, "Fir": null, "Alder": 2, "Alder, AA": 3, "Ren\\u00e9, BB": 4}',
    '{"Cedar": 1.5}',
    '{"Cedar": "1"}',
    '{"Cedar": {"a": 1}, "Oak": 2}',
    '{"Cedar": 1}]',
    '[{"Cedar": 1}]',
    '{"Cedar": 1, "O',
]
EDGE_CASE_TABLE_ROWS = [
    "<tr><th>Continued</th></tr>",
    "<tr><td>Subtotal</td><td></td><td>n/a</td></tr>",
    "<tr><td><a title='Short'>x</a></td><td>AA</td><td></td><td>12</td></tr>",
    city_row("No Title").replace("title=", "alt="),
    city_row("Second Link").replace("<a ", "<a name=first></a><a "),
    city_row("Noted", pop="12<sup>[a]</sup>"),
    city_row("Huge", pop="9" * 20),
    city_row("Signed", pop=f"{NO_BREAK_SPACE}-1,2", lat="+.5", lon="-0.00004"),
    city_row("Lost", lat="nan"),
    city_row("Suffixed", lon="1d"),
    city_row("Alder ", state="AA, annex"),
    city_row("Marked", state="AA<sup>[b]</sup>"),
    city_row("A &amp; B", state="<b><i>BB</b><!-- <td> --><img alt='a > b'><br/>"),
    city_row("Loud").replace("<td>", "<TD ALIGN=right>").replace("title=", "TITLE = "),
    city_row("Nesting", pop="<table><tr><td>7</td></tr></table>"),
    city_row("Unclosed").replace("</td>", "", 1),
]

EDGE_CASE_FACTS = [
    # Duplicates whose newer rows are each missing one coordinate.
    (201, "Halves", 1, 5.0, 6.0, 1, 10, None),
    (202, "Halves", 1, 7.0, None, None, 20, None),
    (203, "Halves", 1, None, 8.0, None, None, None),
    # Cities in a line, 9 km apart. The middle temperature is imputed from a duplicate pair and one other city.
    (204, "Cold End", 8, 50.0, 30.0, None, 10, 10.0),
    (205, "Twin", 8, 50.0, 30.081, None, 10, None),
    (206, "Twin", 8, 50.0, 30.081, None, 10, None),
    (207, "Middle", 8, 50.0, 30.162, None, 10, None),
    (208, "Single", 8, 50.0, 30.243, None, 10, None),
    (209, "Warm End", 8, 50.0, 30.324, None, 10, 70.0),
]
# The only responses for state YY, separated by a day with no data.
SPARSE_WEATHER = [
    (901 + day, 30.0, 50.0, at(-1440 * day), 200, weather(day)) for day in (0, 2)
]
# Three stations in a line, 499 and then 501 metres apart.
BOUNDARY_READINGS = [
    (901 + i, "edge", str(i), at(), at(), 60 + metres / 111_194.93, 5.0, 1, 2)
    for i, metres in enumerate([0, 499, 1000])
]
WEATHER_SNAPSHOTS = [
    (
        1,
        at(5),
        '{"Alder, AA": 1, "Alder, BB": 2.5, "Alder, AA": 3, "Cedar": 4, "Fir ": 5}',
    ),
    (2, at(5), '{\r\n  "Cedar, BB": null,\r\n  "Ren\\u00e9, AA": -1e1\r\n}'),
    (3, at(1), '{"Alder": 7, "Fir, AA": 8, "OAK": 9}'),
    (4, at(9), '{"Oak": 1, "Fir": "2"}'),
    (5, at(9), '{"Oak": 1, "Fir": 1e999}'),
    (6, at(9), '{"Oak": 1, "Fir": "NaN"}'),
    (7, at(9), '{"Oak": 1}{"Oak": 1}'),
    (8, at(9), '{"Oak": 1, "Fi'),
    (9, at(9), '[{"Oak": 1}]'),
    (10, at(9), "{}"),
    (11, at(9), ""),
]


def generate_tables(seed):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    points = [
        _random_point_near(rng, centre, 0.12) for centre in CENTRES for _ in range(5)
    ]
    directories, details = _generate_polls(rng)
    return {
        "city_pages": _generate_pages(rng, points),
        "state_dim": STATES,
        "city_facts": _generate_facts(rng, points) + EDGE_CASE_FACTS,
        "directory_responses": _with_duplicates(rng, directories),
        "detail_responses": _with_duplicates(rng, details),
        "weather_responses": _with_duplicates(rng, _generate_weather(rng, points))
        + SPARSE_WEATHER,
        "capacity_snapshots": _generate_snapshots(rng),
        "weather_snapshots": WEATHER_SNAPSHOTS,
        "label_aliases": _generate_aliases(),
        "station_readings": _with_duplicates(rng, _generate_readings(rng))
        + BOUNDARY_READINGS,
    }


def _random_point_near(rng, centre, jitter_degrees):
    lat, lon = (
        coord + rng.uniform(-jitter_degrees, jitter_degrees) for coord in centre
    )
    return round(min(lat, 90.0 - rng.random() / 1000), 5), round(
        (lon + 180) % 360 - 180, 5
    )


def _random_timestamp(rng):
    return at(rng.choice(MINUTE_OFFSETS))


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _generate_pages(rng, points):
    def random_city_row():
        state = rng.choice(["AA", "BB", "CC", "aa", "DD", "EE"])
        return city_row(
            rng.choice(CITY_NAMES),
            state,
            f"{rng.randrange(10**6):,}",
            *rng.choice(points),
        )

    decoy_page = page(city_row("Decoy"))
    pages = [page(*(random_city_row() for _ in range(14))) for _ in range(7)]
    pages += [
        page(*EDGE_CASE_TABLE_ROWS),
        None,
        "",
        f"<!-- {decoy_page} --><script>'{decoy_page}'</script>{page(random_city_row())}{decoy_page}",
        decoy_page.replace(CITY_TABLE_CLASS, f"{CITY_TABLE_CLASS} legend"),
        page(random_city_row()).replace("</table>", "") + city_row("Outside"),
        page(random_city_row(), city_row("Cut")).split("(name)\n</td></tr></table>")[0],
        pages[0],
    ]
    rng.shuffle(pages)
    pages.append(page(city_row("Late Town")))
    page_ids = sorted(rng.sample(range(-50, 50), len(pages) - 1)) + [2**62]
    return [
        (i, f"https://pages.example/{i % 9}", at(), html)
        for i, html in zip(page_ids, pages)
    ]


def _generate_facts(rng, points):
    # A chain of cities 9 km apart, so a temperature has to propagate one hop at a time.
    city_chain = [(20.0 + 0.081 * hop, 20.0, None if hop else 55.5) for hop in range(8)]
    locations = [
        (
            *rng.choice(points + INVALID_POINTS),
            rng.choice([None, None, -0.5, 0.0, 30.0, 61.25]),
        )
        for _ in range(32)
    ]
    return [
        (
            3 * i + 2,
            rng.choice(CITY_NAMES),
            rng.choice([1, 1, 2, 4, 7, 99]),
            lon,
            lat,
            rng.choice([None, None, -1, 0, 5, 5, 120]),
            rng.choice([None, 0, 999, 1000, 1000, 250_000]),
            temperature,
        )
        for i, (lat, lon, temperature) in enumerate(locations + city_chain)
    ]


def _generate_polls(rng):
    directories, details = [], []
    response_ids = iter(rng.sample(range(1, 5000), 1000))
    for poll_id in range(1, 91):
        minutes = rng.choice(MINUTE_OFFSETS)
        entries = [_random_directory_entry(rng) for _ in range(rng.randrange(6))]
        body = (
            rng.choice(INVALID_BODIES + EDGE_CASE_DIRECTORIES)
            if poll_id % 3 == 0
            else None
        )
        body = directory(*entries) if poll_id % 3 else body
        directories.append(
            (poll_id, rng.randrange(20), at(minutes), _random_status(rng), body)
        )
        for network_id in [entry["id"] for entry in entries] + ["unlisted"]:
            for _ in range(rng.choices([0, 1, 2], [1, 25, 8])[0]):
                fetched_at = at(minutes + rng.choice([-1, 0, 0, 5, 10, 10.01]))
                response = (fetched_at, _random_status(rng), _random_detail_body(rng))
                details.append((next(response_ids), poll_id, network_id, *response))
    return directories, details


def _random_directory_entry(rng):
    point = (
        rng.choice(INVALID_POINTS)
        if rng.random() < 0.1
        else _random_point_near(rng, rng.choice(CENTRES), 0.1)
    )
    label = rng.choice(LABELS[:2] if rng.random() < 0.3 else LABELS)
    return network(
        f"n{rng.randrange(9)}", label, rng.choice(["US"] * 6 + ["us", "CA"]), *point
    )


def _random_status(rng):
    return rng.choice([200, 200, 200, 299, 300, 429, 429, None])


def _random_detail_body(rng):
    if rng.random() < 0.12:
        return rng.choice(INVALID_BODIES + EDGE_CASE_DETAILS)
    stations = []
    for i in range(rng.randrange(5)):
        lat, lon = _random_point_near(rng, rng.choice(CENTRES), 0.2)
        counts = {
            "free_bikes": rng.choice([None, -1, 0, 7]),
            "empty_slots": rng.choice([None, 7]),
        }
        stations.append({"id": f"s{i}", "latitude": lat, "longitude": lon} | counts)
    return json.dumps({"network": {"stations": stations}})


def _generate_weather(rng, points):
    def random_body():
        if rng.random() < 0.3:
            return rng.choice(INVALID_BODIES + EDGE_CASE_WEATHER)
        return weather(rng.choice([-10, -0.25, 9.99, 10, 47.5, 71.03]))

    return [
        (
            response_id,
            *rng.choice(points[2:]),
            _random_timestamp(rng),
            _random_status(rng),
            random_body(),
        )
        for response_id in range(260)
    ]


def _generate_snapshots(rng):
    valid_bodies = [
        json.dumps(
            {label: rng.choice([None, 0, 7, 14]) for label in rng.sample(LABELS, 5)}
        )
        for _ in range(10)
    ]
    bodies = EDGE_CASE_SNAPSHOTS + valid_bodies
    return [
        (feed_id, at(-9999), body)
        for feed_id, body in zip(rng.sample(range(22), 18), bodies)
    ]


def _generate_aliases():
    chain = [(f"Link {i}", f"Link {i + 1}") for i in range(11)]
    cycles = [
        ("Self", "Self"),
        ("Ping", "Pong"),
        ("Pong", "Pang"),
        ("Pang", "Ping"),
        ("In", "Ping"),
    ]
    return [
        ("Old Birch, AA", "Birch, AA"),
        ("Birch, AA", "Birch City, AA"),
        *chain,
        *cycles,
    ]


def _generate_readings(rng):
    rows = []
    for reading_id in range(700):
        point = _random_point_near(rng, rng.choice(CENTRES), 0.006)
        lat, lon = rng.choice(INVALID_POINTS) if rng.random() < 0.1 else point
        station_key = (
            f"n{rng.randrange(10)}",
            rng.choice(["a", "a", "A", "b", "c", "d", None]),
        )
        observed_at = None if rng.random() < 0.03 else _random_timestamp(rng)
        counts = [rng.choice([None, -1, 0, 0, 0, 3, 12]) for _ in range(2)]
        rows.append((reading_id, *station_key, observed_at, at(999), lat, lon, *counts))
    return rows
