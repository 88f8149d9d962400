"""Data quality audit jobs for the tables, labels and upstream services."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs import steps
from velocensus.plans import aliases, audits, scrape
from velocensus.session import run_concurrently
from velocensus.sources.details import parse_details
from velocensus.sources.directories import get_country_entries, parse_directories
from velocensus.sources.inputs import Inputs
from velocensus.sources.weather import parse_weather


def fact_validation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List fact rows that have an unknown state, duplicate an earlier row or hold invalid values.

    These checks substitute for constraints, which Parquet does not enforce. A row appears once per
    violated rule.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    return warehouse.publish(
        "violations", audits.violations(inputs.facts(), inputs.states())
    )


def load_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which cities a load will skip or duplicate when using the row count as its offset.

    A city before the resume offset is ``loaded`` or ``missed``, and one after it is ``pending`` or
    ``will_repeat``. A stored city that no longer appears on any page is ``unlisted``.
    """
    inputs = Inputs(spark, input_dir)
    records = scrape.build_city_records(scrape.validate_rows(inputs.pages()))
    return audits.reconcile_load(records, inputs.facts(), inputs.states())


def coordinate_repairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """List stored cities with missing, swapped or changed coordinates, with the scraped values.

    Weather is requested for the scraped coordinates and joined on an exact match, so these cities
    are missed by both the daily table and the weather stream.
    """
    inputs = Inputs(spark, input_dir)
    cities = scrape.deduplicate_listed_cities(scrape.validate_rows(inputs.pages()))
    return audits.find_coordinate_repairs(inputs.facts(), inputs.states(), cities)


def unmatched_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the capacities that a refresh drops because their labels match no stored city.

    The reason is ``not_loaded`` if the city appears on the scraped pages, otherwise ``unknown``.
    """
    inputs = Inputs(spark, input_dir)
    cities = scrape.deduplicate_listed_cities(scrape.validate_rows(inputs.pages()))
    return audits.find_unmatched_labels(
        steps.current_capacities(inputs), inputs.facts(), cities
    )


def source_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each service's answered, refused and unusable responses per hour.

    Responses are deduplicated before counting, and the duplicates are reported as ``repeats``.
    """
    inputs = Inputs(spark, input_dir)
    return audits.summarize_service_health(
        parse_directories(inputs.directories()),
        parse_details(inputs.details()),
        parse_weather(inputs.weather()),
    )


def alias_suggestions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest aliases by fuzzy matching unmatched directory names to stored cities.

    Candidates may differ by case, form or one edit, and are ranked by similarity, then city size.
    Names without a candidate are returned with nulls. Suggestions are for the alias table's
    maintainer to review and are not applied.
    """
    inputs = Inputs(spark, input_dir)
    entries = get_country_entries(parse_directories(inputs.directories()))
    return aliases.suggest_aliases(entries, inputs.aliases(), inputs.facts())


def alias_resolution(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten alias chains into direct mappings and quarantine cyclic rules.

    The flattened rules are written to ``label_aliases``, a drop-in replacement for the input table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    rules = inputs.aliases()
    resolved = aliases.flatten_aliases(rules)
    flattened_rules = resolved.filter("NOT loops").selectExpr(
        "label", "last_label AS new_label"
    )
    cyclic_rules = rules.join(resolved.filter("loops"), "label", "left_semi")
    run_concurrently(
        spark,
        lambda: warehouse.publish("label_aliases", flattened_rules),
        lambda: warehouse.set_aside("label_aliases", cyclic_rules),
    )
    return resolved
