"""Parsing of detail responses, which list the stations of one bike-share network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.functions.json_values import (
    json_integer,
    json_missing,
    json_number,
    json_string,
)
from velocensus.functions.numbers import station_capacity
from velocensus.operators.costly import with_column_computed_once
from velocensus.sources.json_bodies import with_document

# SQL predicate matching parsed responses with a null capacity.
INVALID = "NOT valid"

_COUNT_FIELDS = "free_bikes: VARIANT, empty_slots: VARIANT"
_LOCATION_FIELDS = "id: VARIANT, name: VARIANT, latitude: VARIANT, longitude: VARIANT"


def parse_details(responses: DataFrame) -> DataFrame:
    """Add a ``valid`` flag, a ``stations`` count and the total ``capacity`` to each response.

    A response is valid if it has a station list in which both counts of every station are integers,
    null or missing. Invalid responses get null totals.
    """
    return _with_capacity(responses, _COUNT_FIELDS).selectExpr(
        *responses.columns,
        "capacity IS NOT NULL AS valid",
        "if(capacity IS NULL, NULL, size(document.network.stations)) AS stations",
        "capacity",
    )


def parse_stations(responses: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and a typed ``station_list``, which is null for invalid responses."""
    is_valid = F.col("capacity").isNotNull()
    stations = F.transform("document.network.stations", _parse_station)
    return _with_capacity(responses, f"{_LOCATION_FIELDS}, {_COUNT_FIELDS}").select(
        *responses.columns,
        is_valid.alias("valid"),
        F.when(is_valid, stations).alias("station_list"),
    )


def explode_stations(parsed: DataFrame) -> DataFrame:
    """Explode the output of ``parse_stations`` into one row per station, with its capacity."""
    exploded = parsed.selectExpr(
        "response_id",
        "network_id",
        "posexplode(station_list) AS (station_idx, station)",
    )
    return exploded.select(
        "response_id", "station_idx", "network_id", "station.*"
    ).withColumn("capacity", station_capacity("free_bikes", "empty_slots"))


def _with_capacity(responses: DataFrame, station_fields: str) -> DataFrame:
    schema = f"STRUCT<network: STRUCT<stations: ARRAY<STRUCT<{station_fields}>>>>"
    capacity = F.aggregate(
        "document.network.stations", F.expr("0L"), _add_station_capacity
    )
    return with_column_computed_once(
        with_document(responses, schema), "capacity", capacity
    )


def _add_station_capacity(total: Column, station: Column) -> Column:
    """Add a station's capacity to the running total. Any invalid station makes the total null."""
    capacity = F.try_add(
        _parse_count(station["free_bikes"]), _parse_count(station["empty_slots"])
    )
    return F.when(station.isNotNull(), F.try_add(total, capacity))


def _parse_count(value: Column) -> Column:
    return F.coalesce(json_integer(value), F.when(json_missing(value), 0))


def _parse_station(station: Column) -> Column:
    return F.struct(
        json_string(station["id"]).alias("station_id"),
        json_string(station["name"]).alias("name"),
        json_number(station["latitude"]).alias("lat"),
        json_number(station["longitude"]).alias("lon"),
        station["free_bikes"].try_cast("long").alias("free_bikes"),
        station["empty_slots"].try_cast("long").alias("empty_slots"),
    )
