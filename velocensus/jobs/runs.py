"""End-to-end pipeline runs, from raw pages and responses to the report."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs import steps
from velocensus.jobs.loading import facts_with_states
from velocensus.operators.keyed import Updates
from velocensus.session import run_concurrently
from velocensus.sources.inputs import Inputs
from velocensus.storage.scratch import short_lived_scratch
from velocensus.storage.warehouse import Warehouse

_UNLIMITED_BATCH_SIZE = 1 << 62


def full_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_size: int = steps.BATCH_SIZE,
    strict: bool = False,
    match_state: bool = False,
) -> DataFrame:
    """Scrape, load the next batch of cities, refresh temperature and capacity, and publish reports.

    Returns the per-state summary. Each run on the same ``output_dir`` resumes from the stored row
    count, even if the previous run did not finish. ``strict`` fails on an invalid page row or a
    city without a temperature. ``match_state`` distinguishes same-named cities by state.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    return _run(inputs, warehouse, batch_size, strict, match_state)


def rebuild_from_empty(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    match_state: bool = False,
) -> DataFrame:
    """Build the full enriched city table using only the raw pages and feeds.

    The input dimension and fact tables are ignored. Returns every fact row with its state.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, {"capacity_snapshots": inputs.snapshots})
    _run(inputs, warehouse, _UNLIMITED_BATCH_SIZE, strict, match_state)
    return facts_with_states(warehouse)


def _run(
    inputs: Inputs,
    warehouse: Warehouse,
    batch_size: int,
    strict: bool,
    match_state: bool,
) -> DataFrame:
    """Run independent steps concurrently, rewrite the fact table once and publish the reports."""
    spark = inputs.spark

    def load_cities(records: DataFrame) -> None:
        steps.prepare_load(warehouse, records)
        steps.load_batches(warehouse, records, batch_size, batches=1)

    def load_cities_and_stage_weather() -> Updates:
        records, temperatures = run_concurrently(
            spark,
            lambda: steps.scrape_records(inputs, warehouse, strict),
            lambda: steps.read_temperatures(inputs, warehouse),
        )
        weather_updates, _ = run_concurrently(
            spark,
            lambda: steps.stage_weather(warehouse, records, temperatures, strict),
            lambda: load_cities(records),
        )
        return weather_updates

    def stage_capacity_updates() -> Updates:
        return steps.stage_capacity(inputs, warehouse)

    with short_lived_scratch():
        updates = run_concurrently(
            spark, load_cities_and_stage_weather, stage_capacity_updates
        )
        steps.update_facts(warehouse, *updates, match_state=match_state)
    return steps.publish_reports(warehouse)
