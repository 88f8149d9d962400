"""Shared job steps that persist their results. Each table is updated atomically."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.errors import DataQualityError
from velocensus.operators.keyed import Updates
from velocensus.plans import enrichment, loading, polls, reports, scrape
from velocensus.session import run_concurrently
from velocensus.sources import snapshots
from velocensus.sources.details import INVALID, parse_details
from velocensus.sources.directories import (
    UNREADABLE,
    parse_distinct_polls,
    parse_directories,
)
from velocensus.sources.inputs import Inputs
from velocensus.sources.report_text import format_report_lines
from velocensus.sources.weather import (
    MISSING_TEMPERATURE,
    parse_weather,
    select_valid_temperatures,
)
from velocensus.storage.files import Location
from velocensus.storage.scratch import materialize, materialize_with_metrics
from velocensus.storage.tables import StoredTable
from velocensus.storage.warehouse import Warehouse

BATCH_SIZE = 25


class Extent(NamedTuple):
    """A table's row count and maximum id (0 if the table is empty)."""

    rows: int
    highest_id: int


def open_folders(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> tuple[Inputs, Warehouse]:
    """Open a job's inputs and warehouse. Missing output tables are seeded from the input."""
    if not Location(spark, str(input_dir)).exists():
        raise FileNotFoundError(f"There is no folder {input_dir}.")
    inputs = Inputs(spark, input_dir)
    seeds = {
        name: partial(inputs.table_or_empty, name)
        for name in ("state_dim", "city_facts")
    }
    return inputs, Warehouse(
        spark, output_dir, seeds | {"capacity_snapshots": inputs.snapshots}
    )


def extent(table: StoredTable) -> Extent:
    """Return the row count and maximum id of a stored table."""
    return Extent(*table.read().selectExpr("count(*)", "coalesce(max(id), 0L)").first())


def scrape_records(
    inputs: Inputs, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Scrape the city records and quarantine rejected rows or, if strict, fail on the first one."""
    validated = materialize(scrape.validate_rows(inputs.pages()))
    rejected = scrape.get_rejected_rows(validated)
    if strict and (first := rejected.orderBy("page_id", "row_idx").first()):
        raise DataQualityError(
            f"Page {first.page_id}, row {first.row_idx}: {first.reason}."
        )
    records, _ = run_concurrently(
        inputs.spark,
        lambda: scrape.build_city_records(validated),
        lambda: warehouse.set_aside("page_rows", rejected),
    )
    return records


def materialise_parsed_responses(
    parsed: DataFrame, failure_condition: str
) -> DataFrame:
    """Materialise parsed responses to avoid reparsing, keeping the body only for failures."""
    return materialize(
        parsed.withColumn("body", F.expr(f"if({failure_condition}, body, NULL)"))
    )


def extend_states(warehouse: Warehouse, records: DataFrame) -> None:
    """Insert new states from the records into the state dimension."""
    warehouse.states.replace(
        loading.upsert_states(warehouse.states.read(), records, "pos")
    )


def overwrite_and_return(table: StoredTable, df: DataFrame) -> DataFrame:
    """Overwrite a table with ``df`` and return the rows, including columns the table omits."""
    materialized = materialize(df)
    table.replace(materialized)
    return materialized


def prepare_load(warehouse: Warehouse, records: DataFrame) -> None:
    """Store the records' states, and create the fact table if it does not exist."""
    run_concurrently(
        warehouse.spark,
        lambda: extend_states(warehouse, records),
        warehouse.facts.ensure,
    )


def load_batches(
    warehouse: Warehouse,
    records: DataFrame,
    batch_size: int,
    batches: int | None = None,
) -> None:
    """Append ``batches`` batches, or all that remain. The fact table is the only checkpoint."""
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    record_count, stats = run_concurrently(
        warehouse.spark, records.count, lambda: extent(warehouse.facts)
    )
    states = warehouse.states.read()
    offsets = range(stats.rows, record_count, batch_size)[:batches]
    if len(offsets) > 2:
        # Materialise the positions so each batch reads only its own files instead of all of them.
        records = materialize(records.filter(F.col("pos") >= stats.rows))
    for offset in offsets:
        max_id = stats.highest_id + offset - stats.rows
        warehouse.facts.append(
            loading.build_next_batch(records, states, offset, max_id, batch_size)
        )


def read_temperatures(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Parse the weather responses and quarantine those without a temperature."""
    parsed = materialise_parsed_responses(
        parse_weather(inputs.weather()), MISSING_TEMPERATURE
    )
    warehouse.set_aside("weather_responses", parsed.filter(MISSING_TEMPERATURE))
    return select_valid_temperatures(parsed)


def save_weather_snapshot(warehouse: Warehouse, cities: DataFrame) -> str:
    """Overwrite the weather snapshot with cities that have a temperature; return its directory."""
    return warehouse.publish_text(
        "weather_snapshot", snapshots.format_weather_snapshot_lines(cities)
    )


def stage_weather(
    warehouse: Warehouse,
    records: DataFrame,
    temperatures: DataFrame,
    strict: bool = False,
) -> Updates:
    """Look up each city's temperature, save the weather snapshot and return the updates."""
    cities, metrics = materialize_with_metrics(
        enrichment.city_temperatures(records, temperatures),
        missing=F.count_if(F.isnull("temperature")),
    )
    if strict and metrics["missing"]:
        raise DataQualityError(f"{metrics['missing']} cities have no temperature.")
    unmatched_cities = cities.filter("temperature IS NULL").select("city_key", "pos")
    run_concurrently(
        warehouse.spark,
        lambda: save_weather_snapshot(warehouse, cities),
        lambda: warehouse.set_aside("cities_without_temperature", unmatched_cities),
    )
    return enrichment.weather_updates(cities)


def assess_all_polls(inputs: Inputs) -> DataFrame:
    """Assess every logged poll and return it with its labelled entries."""
    all_polls = parse_distinct_polls(inputs.directories())
    return polls.assess_polls(
        all_polls, parse_details(inputs.details()), inputs.aliases()
    )


def current_capacities(inputs: Inputs) -> DataFrame:
    """Return each feed's labels from the source selected by its latest poll. Writes nothing."""
    latest_polls = parse_distinct_polls(inputs.current_directories())
    details = parse_details(inputs.current_details())
    assessed_polls = polls.assess_polls(latest_polls, details, inputs.aliases())
    return polls.select_capacity_sources(
        assessed_polls, snapshots.parse_snapshots(inputs.snapshots())
    )


def quarantine_unreadable_snapshots(
    warehouse: Warehouse, parsed_snapshots: DataFrame
) -> None:
    """Quarantine the snapshots that failed to parse."""
    warehouse.set_aside(
        "capacity_snapshots", parsed_snapshots.filter("entries IS NULL").drop("entries")
    )


def save_snapshots(warehouse: Warehouse, assessed_polls: DataFrame) -> DataFrame:
    """Upsert each feed's snapshot from its latest ok poll, if any, leaving the others unchanged."""
    return warehouse.snapshots.replace(
        polls.build_current_snapshots(assessed_polls, warehouse.snapshots.read())
    )


def stage_capacity(inputs: Inputs, warehouse: Warehouse) -> Updates:
    """Assess each feed's latest poll, save snapshots for the ok polls and return the updates."""
    latest_polls, details = run_concurrently(
        inputs.spark,
        lambda: materialise_parsed_responses(
            parse_directories(inputs.current_directories()), UNREADABLE
        ),
        lambda: materialise_parsed_responses(
            parse_details(inputs.current_details()), INVALID
        ),
    )
    latest_polls = latest_polls.dropDuplicates(["poll_id"])
    assessed_polls = materialize(
        polls.assess_polls(latest_polls, details, inputs.aliases())
    )
    parsed_snapshots = snapshots.parse_snapshots(warehouse.snapshots.read())
    capacities, *_ = run_concurrently(
        inputs.spark,
        lambda: materialize(
            polls.select_capacity_sources(assessed_polls, parsed_snapshots)
        ),
        lambda: save_snapshots(warehouse, assessed_polls),
        lambda: warehouse.publish("feed_status", assessed_polls.drop("entries")),
        lambda: warehouse.set_aside(
            "directory_responses", latest_polls.filter(UNREADABLE)
        ),
        lambda: warehouse.set_aside("detail_responses", details.filter(INVALID)),
        lambda: quarantine_unreadable_snapshots(warehouse, parsed_snapshots),
    )
    return enrichment.capacity_updates(capacities)


def update_facts(
    warehouse: Warehouse, *updates: Updates, match_state: bool = False
) -> DataFrame:
    """Apply the updates in a single rewrite of the fact table and return the stored result."""
    states = warehouse.states.read() if match_state else None
    facts = enrichment.apply_updates(warehouse.facts.read(), *updates, states=states)
    return warehouse.facts.replace(facts)


def publish_reports(warehouse: Warehouse) -> DataFrame:
    """Write the four chart datasets and the text report, and return the per-state summary."""
    state_metrics = materialize(
        reports.aggregate_state_metrics(warehouse.facts.read(), warehouse.states.read())
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish_text("report", format_report_lines(state_metrics)),
        *(
            partial(warehouse.publish, f"charts/{chart.__name__}", chart(state_metrics))
            for chart in reports.CHARTS
        ),
    )
    return reports.summary(state_metrics)
