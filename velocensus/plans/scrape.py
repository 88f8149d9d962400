"""Parse scraped list pages into typed, keyed and ordered city records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions import numbers, text
from velocensus.operators.costly import with_column_computed_once
from velocensus.operators.keyed import deduplicate_keeping_first_position
from velocensus.operators.numbering import with_position
from velocensus.sources.html_tables import extract_table_rows

# Zero-based indices of the td cells in a city table row.
CITY_CELL = 0
STATE_CELL = 1
POPULATION_CELL = 3
COORDINATES_CELL = 9


def validate_rows(pages: DataFrame) -> DataFrame:
    """Parse data rows into typed columns, adding a rejection ``reason`` to invalid rows and pages.

    A table's first row and rows with no population cell are headers or subtotals, and are
    silently skipped.
    """
    city = text.bare_name(text.strip_whitespace(F.get("titles", CITY_CELL)))
    state = text.strip_whitespace(F.get("texts", STATE_CELL))
    tokens = numbers.coordinate_tokens(F.get("texts", COORDINATES_CELL))
    parsed_fields = F.struct(
        text.compose_key(city, state).alias("city_key"),
        numbers.parse_grouped_int(F.get("texts", POPULATION_CELL)).alias("pop"),
        numbers.parse_longitude(tokens).alias("lon"),
        numbers.parse_latitude(tokens).alias("lat"),
    )
    rejection_reason = F.expr(f"""CASE WHEN page_problem IS NOT NULL THEN page_problem
                 WHEN city_key IS NULL THEN 'no_title'
                 WHEN pop IS NULL THEN 'bad_population'
                 WHEN cells <= {COORDINATES_CELL} THEN 'short_row'
                 WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates' END""")
    row_filter = (
        f"page_problem IS NOT NULL OR (row_idx > 0 AND cells > {POPULATION_CELL})"
    )
    rows = extract_table_rows(pages, leading=COORDINATES_CELL + 1).filter(row_filter)
    parsed_rows = with_column_computed_once(rows, "typed", parsed_fields).select(
        "*", "typed.*"
    )
    rejected_cell_texts = F.expr("if(reason IS NULL, NULL, texts) AS cell_texts")
    return parsed_rows.withColumn("reason", rejection_reason).select(
        "page_id",
        "row_idx",
        "url",
        "city_key",
        "pop",
        "lon",
        "lat",
        "cells",
        "reason",
        rejected_cell_texts,
    )


def get_rejected_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the rejected rows and pages with their rejection reason and raw cell text."""
    return validated_rows.filter("reason IS NOT NULL").selectExpr(
        "page_id", "row_idx", "url", "cells", "reason", "cell_texts"
    )


def deduplicate_listed_cities(validated_rows: DataFrame) -> DataFrame:
    """Deduplicate accepted rows by city key, keeping the last values and the first ``place``."""
    accepted_rows = validated_rows.filter("reason IS NULL").selectExpr(
        "city_key", "struct(page_id, row_idx) AS place", "pop", "lon", "lat"
    )
    return deduplicate_keeping_first_position(
        accepted_rows, ["city_key"], "place"
    ).withColumns(
        {"city": text.city_part("city_key"), "state": text.state_part("city_key")}
    )


def build_city_records(validated_rows: DataFrame) -> DataFrame:
    """Build deduplicated city records with a contiguous, zero-based ``pos`` in source order."""
    indexed_cities = with_position(
        deduplicate_listed_cities(validated_rows), ["place.page_id", "place.row_idx"]
    )
    return indexed_cities.select(
        "city_key", "pos", "city", "state", "pop", "lon", "lat"
    )
