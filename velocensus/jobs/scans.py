"""Jobs that parse raw pages and responses into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs import steps
from velocensus.plans import scrape
from velocensus.sources import details, html_tables
from velocensus.sources.directories import (
    UNREADABLE,
    explode_directory_entries,
    parse_directories,
)
from velocensus.sources.inputs import Inputs
from velocensus.sources.weather import parse_weather


def html_table_scan(
    spark: SparkSession, input_dir: str, table_class: str = html_tables.CITY_TABLE_CLASS
) -> DataFrame:
    """Extract the text and link title of every cell in each page's first ``table_class`` table.

    Row and cell indexes are zero-based, and header cells are not counted. Cell text has its HTML
    entities decoded and is not trimmed. Malformed markup never fails the job.
    """
    return html_tables.extract_table_cells(
        Inputs(spark, input_dir).pages(), table_class
    )


def city_records(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Scrape the list pages into one typed record per city, numbered in page order.

    Cities are deduplicated, keeping the last values and the first position. Invalid rows and pages
    are quarantined with a reason or, if ``strict``, fail the job.
    """
    return steps.scrape_records(
        *steps.open_folders(spark, input_dir, output_dir), strict
    )


def city_row_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the pages and table rows that fail validation, each with its rejection reason.

    A row's reason is the first match among ``no_title``, ``bad_population``, ``short_row`` and
    ``bad_coordinates``. A rejected page has reason ``no_page`` or ``no_table`` and row index -1.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    rejected = scrape.get_rejected_rows(scrape.validate_rows(inputs.pages()))
    return warehouse.set_aside("page_rows", rejected).drop("cell_texts")


def network_directory_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the networks in each directory poll, and quarantine polls without a network list.

    Entries keep their list position. Missing or wrongly typed fields are null.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    parsed = parse_directories(inputs.directories(), points=True)
    parsed = steps.materialise_parsed_responses(parsed, UNREADABLE)
    warehouse.set_aside("directory_responses", parsed.filter(UNREADABLE))
    return explode_directory_entries(parsed.dropDuplicates(["poll_id"]))


def station_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stations in each valid detail response, and quarantine the invalid responses.

    A station's capacity is its free bikes plus its empty slots, treating a missing count as 0.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    parsed = steps.materialise_parsed_responses(
        details.parse_stations(inputs.details()), details.INVALID
    )
    warehouse.set_aside(
        "detail_responses", parsed.filter(details.INVALID).drop("station_list")
    )
    return details.explode_stations(
        parsed.filter("valid").dropDuplicates(["response_id"])
    )


def network_capacity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each detail response and sum its stations' free bikes and empty slots.

    A response is valid if it lists stations whose counts are integers, null or absent, regardless
    of HTTP status. Invalid responses have null totals.
    """
    parsed = details.parse_details(Inputs(spark, input_dir).details())
    return parsed.drop("status", "body").distinct()


def weather_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the temperature from each weather response, or report why it is missing.

    The reason is ``no_body``, ``malformed`` or ``no_temperature``. HTTP status is ignored.
    """
    return (
        parse_weather(Inputs(spark, input_dir).weather())
        .drop("status", "body")
        .distinct()
    )
