"""Declared schemas of the input tables. Timestamps are UTC, stored without a time zone."""

TABLES = {
    "city_pages": "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "state_dim": "id BIGINT, state STRING",
    "city_facts": (
        "id BIGINT, city STRING, state_id BIGINT, lon DOUBLE, lat DOUBLE, "
        "bikes BIGINT, pop BIGINT, weather DOUBLE"
    ),
    "directory_responses": (
        "poll_id BIGINT, feed_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT, body STRING"
    ),
    "detail_responses": (
        "response_id BIGINT, poll_id BIGINT, network_id STRING, fetched_at TIMESTAMP_NTZ, "
        "status INT, body STRING"
    ),
    "weather_responses": (
        "response_id BIGINT, lat DOUBLE, lon DOUBLE, fetched_at TIMESTAMP_NTZ, "
        "status INT, body STRING"
    ),
    "capacity_snapshots": "feed_id BIGINT, saved_at TIMESTAMP_NTZ, body STRING",
    "weather_snapshots": "snapshot_id BIGINT, saved_at TIMESTAMP_NTZ, body STRING",
    "label_aliases": "label STRING, new_label STRING",
    "station_readings": (
        "reading_id BIGINT, network_id STRING, station_id STRING, observed_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, lat DOUBLE, lon DOUBLE, free_bikes BIGINT, empty_slots BIGINT"
    ),
}


def column_names(table: str) -> list[str]:
    """Return the column names of an input table, in schema order."""
    return [field.split()[0] for field in TABLES[table].split(",")]


FACT_COLUMNS = column_names("city_facts")

SERVICES = ("directory", "detail", "weather")

POINT_COLUMNS = ["lat", "lon"]
CITY_STATE_KEYS = ["city", "state_id"]
POLL_NETWORK_KEYS = ["poll_id", "network_id"]
STATION_KEYS = ["network_id", "station_id"]

# IDs are not ordered by event time, so they are only used as tiebreakers.
POLL_ORDER = ["fetched_at", "poll_id"]
RESPONSE_ORDER = ["fetched_at", "response_id"]
