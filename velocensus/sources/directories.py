"""Parsing of bike-share directories, which list the networks that a feed publishes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.functions.json_values import json_number, json_string
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.schemas import POLL_ORDER
from velocensus.sources.json_bodies import document_keys, with_document

HOME_COUNTRY = "US"

# SQL predicate matching parsed responses that have no network list.
UNREADABLE = "entries IS NULL"


def parse_directories(responses: DataFrame, points: bool = False) -> DataFrame:
    """Add typed ``entries`` (null if there is no network list) and a ``throttled`` flag.

    Each entry has ``network_id``, ``city`` and ``country``, plus ``lat`` and ``lon`` if ``points``
    is true. A directory signals rate limiting by returning an object without a ``networks`` key,
    regardless of the HTTP status.
    """
    fields = ["city", "country", *(["latitude", "longitude"] if points else [])]
    location_ddl = ", ".join(f"{field}: VARIANT" for field in fields)
    schema = f"STRUCT<networks: ARRAY<STRUCT<id: VARIANT, location: STRUCT<{location_ddl}>>>>"
    has_null_networks = F.expr("document IS NOT NULL AND document.networks IS NULL")
    is_throttled = has_null_networks & ~F.array_contains(document_keys(), "networks")
    return with_document(responses, schema).select(
        *responses.columns,
        F.transform("document.networks", lambda e: _parse_entry(e, points)).alias(
            "entries"
        ),
        is_throttled.alias("throttled"),
    )


def parse_distinct_polls(responses: DataFrame) -> DataFrame:
    """Parse polls and deduplicate by ``poll_id``, dropping bodies before the shuffle."""
    return parse_directories(responses).drop("body").dropDuplicates(["poll_id"])


def filter_to_latest_polls(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """Filter directory or detail responses to each feed's latest poll, even if it is unparseable.

    Apply this before parsing, since shuffling a body is much cheaper than parsing it.
    """
    latest_polls = get_latest_by_key(
        polls.select("feed_id", *POLL_ORDER), ["feed_id"], POLL_ORDER
    )
    return lookup_join(
        responses, latest_polls.select("poll_id"), ["poll_id"], "left_semi"
    )


def explode_directory_entries(polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per listed network, with its index in the list."""
    poll_columns = ["poll_id", "feed_id", "fetched_at"]
    # With an inner explode, Spark would infer a filter that evaluates the entries two more times.
    exploded = polls.selectExpr(
        *poll_columns, "posexplode_outer(entries) AS (entry_idx, entry)"
    )
    return exploded.filter("entry_idx IS NOT NULL").select(
        "poll_id", "entry_idx", "feed_id", "fetched_at", "entry.*"
    )


def get_country_entries(polls: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return the rows of ``explode_directory_entries`` that match ``country`` exactly."""
    return explode_directory_entries(polls).filter(F.col("country") == country)


def _parse_entry(entry: Column, points: bool) -> Column:
    location = entry["location"]
    fields = [
        json_string(entry["id"]).alias("network_id"),
        json_string(location["city"]).alias("city"),
        json_string(location["country"]).alias("country"),
    ]
    if points:
        fields.append(json_number(location["latitude"]).alias("lat"))
        fields.append(json_number(location["longitude"]).alias("lon"))
    return F.struct(*fields)
