"""Jobs that load and maintain the state dimension and the city fact table."""

import math

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs import steps
from velocensus.plans import loading, scrape
from velocensus.plans.reports import with_state
from velocensus.storage.scratch import short_lived_scratch
from velocensus.storage.tables import Commit
from velocensus.storage.warehouse import Warehouse

# Number of batches to split the backlog into when no batch size is given.
_BACKLOG_BATCHES = 3


def dimension_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert newly scraped states into the dimension, preserving existing ids.

    Returns the full dimension, with inserted rows flagged by ``is_new``.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    cities = scrape.deduplicate_listed_cities(scrape.validate_rows(inputs.pages()))
    updated_states = loading.upsert_states(
        warehouse.states.read(), cities, order="place"
    )
    return steps.overwrite_and_return(warehouse.states, updated_states)


def dimension_positional(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert states using their first-seen position as the id, skipping ids that already exist.

    The id is the only conflict key, so a state can end up with two ids or none. Returns the full
    dimension, with inserted rows flagged by ``is_new``.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    cities = scrape.deduplicate_listed_cities(scrape.validate_rows(inputs.pages()))
    updated_states = loading.insert_states_by_position(
        warehouse.states.read(), cities, order="place"
    )
    return steps.overwrite_and_return(warehouse.states, updated_states)


@short_lived_scratch()
def incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_size: int = steps.BATCH_SIZE,
) -> DataFrame:
    """Append the next batch of scraped cities, using the fact table's row count as the offset.

    Returns the full fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    records = steps.scrape_records(inputs, warehouse)
    steps.prepare_load(warehouse, records)
    steps.load_batches(warehouse, records, batch_size, batches=1)
    return warehouse.facts.read()


@short_lived_scratch()
def resume_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Load all remaining cities in batches. Safe to interrupt at any point and rerun.

    After the first batch, the load reopens the warehouse and resumes from the stored tables, as it
    would after a failure. Returns the full fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    records = steps.scrape_records(inputs, warehouse)
    steps.prepare_load(warehouse, records)
    if batch_size is None:
        backlog_size = records.count() - steps.extent(warehouse.facts).rows
        batch_size = max(1, math.ceil(backlog_size / _BACKLOG_BATCHES))
    steps.load_batches(warehouse, records, batch_size, batches=1)

    reopened_warehouse = Warehouse(spark, warehouse.folder)
    steps.load_batches(reopened_warehouse, records, batch_size)
    return reopened_warehouse.facts.read()


@short_lived_scratch()
def full_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild both tables from a fresh scrape, with state ids starting at 0 and no enrichment.

    Both tables are replaced in one atomic commit, so an interruption cannot leave them out of sync.
    Returns every fact row with its state.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    records = steps.scrape_records(inputs, warehouse)
    with Commit(spark, warehouse.folder) as commit:
        states = warehouse.states.replace(
            loading.assign_state_ids(records, order="pos"), commit
        )
        keyed_records = loading.with_state_id(records, states, strict=True)
        warehouse.facts.replace(
            loading.build_fact_rows(keyed_records, id_of_first=1), commit
        )
    return facts_with_states(warehouse)


def city_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a fresh scrape into the fact table on city and state, preserving ids and enrichment.

    Returns the full table, with each row marked ``inserted``, ``updated``, ``unchanged`` or
    ``unlisted``.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    records = steps.scrape_records(inputs, warehouse)
    steps.extend_states(warehouse, records)
    max_id = steps.extent(warehouse.facts).highest_id
    facts = warehouse.facts.read()
    states = warehouse.states.read()
    merged = loading.merge_cities(facts, records, states, max_id)
    return steps.overwrite_and_return(warehouse.facts, merged)


def fact_dedup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table so that state totals count each city once.

    Each city keeps its first id and the latest non-null value of each column. Returns the
    deduplicated table, with each city's original row count in ``copies``.
    """
    _, warehouse = steps.open_folders(spark, input_dir, output_dir)
    return steps.overwrite_and_return(
        warehouse.facts, loading.deduplicate_facts(warehouse.facts.read())
    )


def facts_with_states(warehouse: Warehouse) -> DataFrame:
    """Return the stored fact table joined to the state dimension."""
    return with_state(warehouse.facts.read(), warehouse.states.read()).select(
        "id", "city", "state_id", "state", "lon", "lat", "bikes", "pop", "weather"
    )
