"""Input table loading and shared helpers for lists of rows."""

import json
import math
from collections import defaultdict, namedtuple
from functools import cache

import pyarrow.parquet as pq


class Tables:
    """The tables in an input directory, loaded as lists of named tuples."""

    def __init__(self, input_dir):
        def read(name):
            table = pq.read_table(f"{input_dir}/{name}.parquet")
            row_cls = namedtuple(name, table.column_names)
            return sorted(
                (row_cls(**values) for values in table.to_pylist()), key=lambda r: r[0]
            )

        self.pages = read("city_pages")
        self.states = dict(read("state_dim"))
        self.facts = read("city_facts")
        self.snapshots = read("capacity_snapshots")
        self.weather_snapshots = read("weather_snapshots")
        self.aliases = dict(read("label_aliases"))
        self.readings = read("station_readings")
        self.logs = {
            kind: read(f"{kind}_responses")
            for kind in ("directory", "detail", "weather")
        }
        self.polls, self.details, self.weather = map(
            _deduplicate_and_sort, self.logs.values()
        )


load = cache(Tables)


def _deduplicate_and_sort(responses):
    return sorted(
        set(responses), key=lambda response: (response.fetched_at, response[0])
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def drop_nulls(values):
    return [value for value in values if value is not None]


def total(values):
    values = drop_nulls(values)
    return sum(values) if values else None


def mean(values):
    values = drop_nulls(values)
    return math.fsum(values) / len(values) if values else None


def band(temperature):
    return math.floor(temperature) // 10 * 10


def parse_json_object(body):
    """Parse the body into a dict, or return None if it is not a strictly valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def get_field(document, path, expected_type):
    """Return the value at a dotted path, or None if it is missing or has the wrong type.

    Integers are cast to float when a float is expected.
    """
    for key in path.split("."):
        document = document.get(key) if isinstance(document, dict) else None
    if expected_type is float and type(document) is int:
        return float(document)
    return document if type(document) is expected_type else None
