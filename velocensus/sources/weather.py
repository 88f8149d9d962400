"""Parse weather responses into the current temperature at a location, in degrees Fahrenheit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.json_values import json_number
from velocensus.sources.json_bodies import with_document

# Predicate matching parsed responses that have no temperature.
MISSING_TEMPERATURE = "problem IS NOT NULL"

_BODY_SCHEMA = "STRUCT<main: STRUCT<temp: VARIANT>>"


def parse_weather(responses_df: DataFrame) -> DataFrame:
    """Add ``temperature`` to each response, with an error code in ``problem`` if it is missing."""
    problem = """CASE WHEN body IS NULL THEN 'no_body'
                      WHEN document IS NULL THEN 'malformed'
                      WHEN temperature IS NULL THEN 'no_temperature' END AS problem"""
    return (
        with_document(responses_df, _BODY_SCHEMA)
        .withColumn("temperature", json_number(F.col("document.main.temp")))
        .selectExpr(*responses_df.columns, "temperature", problem)
    )


def select_valid_temperatures(parsed_df: DataFrame) -> DataFrame:
    """Return responses that have a temperature, without their bodies. Duplicates are kept."""
    return parsed_df.filter("temperature IS NOT NULL").select(
        "response_id", "lat", "lon", "fetched_at", "temperature"
    )
