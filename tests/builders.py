"""Builders for the synthetic HTML pages and API response bodies used in tests."""

import json

from velocensus.sources.html_tables import CITY_TABLE_CLASS

THROTTLED_BODY = '{"error": "slow down"}'


def city_row(city, state="AA", pop="1,000", lat="10.5", lon="-20.25"):
    """Build an HTML data row for the city table."""
    cells = [f'<a href="/x" title="{city}, Somewhere">short name</a>', state, "0", pop]
    cells += ["0"] * 5 + [f"10&deg;N 20&deg;W / {lat}; {lon}&#xfeff; (name)"]
    return "<tr>" + "".join(f"<td>{cell}\n</td>" for cell in cells) + "</tr>"


def page(*rows):
    """Build an HTML page containing a city table with a header and the given rows."""
    table = f'<table class="{CITY_TABLE_CLASS}"><tr><th>Place</th></tr>{"".join(rows)}</table>'
    return f"<html><body><div>{table}</div></body></html>"


def network(network_id, city, country="US", lat=10.5, lon=-20.25):
    """Build a network entry for a directory response."""
    location = {"city": city, "country": country, "latitude": lat, "longitude": lon}
    return {"id": network_id, "location": location}


def directory(*entries):
    return json.dumps({"networks": list(entries)})


def detail(*counts):
    """Build a detail response body with one station per (free_bikes, empty_slots) pair."""
    stations = [{"free_bikes": free, "empty_slots": empty} for free, empty in counts]
    return json.dumps({"network": {"stations": stations}})


def weather(temperature):
    return json.dumps({"main": {"temp": temperature}})
