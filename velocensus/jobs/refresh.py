"""Jobs that refresh the fact table's temperatures and capacities."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs import steps
from velocensus.operators.keyed import Updates
from velocensus.plans import enrichment, polls, scrape
from velocensus.session import run_concurrently
from velocensus.sources.inputs import Inputs
from velocensus.sources.snapshots import (
    explode_label_capacities,
    parse_snapshots,
    parse_weather_snapshots,
    read_weather_snapshot,
)
from velocensus.sources.weather import parse_weather, select_valid_temperatures
from velocensus.storage.scratch import materialize, short_lived_scratch


def city_temperatures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest temperature at the coordinates of every scraped city, loaded or not.

    Coordinates must match exactly. A failed response does not override an earlier valid one.
    """
    inputs = Inputs(spark, input_dir)
    records = scrape.build_city_records(scrape.validate_rows(inputs.pages()))
    return enrichment.city_temperatures(
        records, select_valid_temperatures(parse_weather(inputs.weather()))
    )


def weather_snapshot(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the scraped cities' temperatures as the JSON weather snapshot, and read it back."""
    _, warehouse = steps.open_folders(spark, input_dir, output_dir)
    cities = materialize(city_temperatures(spark, input_dir))
    return read_weather_snapshot(spark, steps.save_weather_snapshot(warehouse, cities))


@short_lived_scratch()
def weather_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Save the weather snapshot and update the fact table's temperatures by city name.

    Cities without a temperature are quarantined or, if ``strict``, fail the job before any update.
    Returns the full fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    records, temperatures = run_concurrently(
        spark,
        lambda: steps.scrape_records(inputs, warehouse),
        lambda: steps.read_temperatures(inputs, warehouse),
    )
    return steps.update_facts(
        warehouse, steps.stage_weather(warehouse, records, temperatures, strict)
    )


@short_lived_scratch()
def weather_restore(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the fact table's temperatures from saved snapshots without calling the service.

    When keys share a city name, the last by save time, snapshot and position takes precedence, even
    if its value is null. Malformed snapshots are quarantined in full. Returns the full fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    is_malformed = "pairs IS NULL"
    snapshots = steps.materialise_parsed_responses(
        parse_weather_snapshots(inputs.weather_snapshots()), is_malformed
    )
    facts, _ = run_concurrently(
        spark,
        lambda: steps.update_facts(
            warehouse, enrichment.weather_snapshot_updates(snapshots)
        ),
        lambda: warehouse.set_aside(
            "weather_snapshots", snapshots.filter(is_malformed).drop("pairs")
        ),
    )
    return facts


@short_lived_scratch()
def capacity_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the fact table's capacities by city name, falling back to snapshots for failed feeds.

    Also reports each feed's status and saves snapshots for the successful feeds. Returns the full
    fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    return steps.update_facts(warehouse, steps.stage_capacity(inputs, warehouse))


def snapshot_restore(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the fact table's capacities from saved snapshots without using the live feeds.

    When labels share a city name, the last by feed and then file order takes precedence. Malformed
    snapshots are quarantined. Returns the full fact table.
    """
    _, warehouse = steps.open_folders(spark, input_dir, output_dir)
    snapshots = parse_snapshots(warehouse.snapshots.read())
    updates = enrichment.capacity_updates(
        explode_label_capacities(snapshots, ["feed_id"])
    )
    facts, _ = run_concurrently(
        spark,
        lambda: steps.update_facts(warehouse, updates),
        lambda: steps.quarantine_unreadable_snapshots(warehouse, snapshots),
    )
    return facts


@short_lived_scratch()
def enrich_by_city_and_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh temperatures and capacities using city and state as the join key.

    Cities that share a name keep their own values, but labels without a state never match. Returns
    the full fact table.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    return steps.update_facts(warehouse, *_current_updates(inputs), match_state=True)


def name_collision_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List stored cities whose values differ when joined on name versus on name and state.

    Returns one row per differing city and measure, with both values. Nothing is written.
    """
    inputs = Inputs(spark, input_dir)
    facts, states = inputs.facts(), inputs.states()
    weather_collisions, capacity_collisions = (
        enrichment.find_name_collisions(facts, states, updates)
        for updates in _current_updates(inputs)
    )
    return weather_collisions.unionByName(capacity_collisions)


def capacity_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all logged polls in order to catch up after downtime.

    Writes the fact table and each feed's latest snapshot. Returns each city's capacity with the
    last poll that set it.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    assessed_polls = materialize(steps.assess_all_polls(inputs))
    # Replay starts at the beginning of the log, so use the snapshots that predate it.
    replayed_updates = polls.replay_capacity_updates(
        assessed_polls, parse_snapshots(inputs.snapshots())
    )
    updated_facts = enrichment.apply_replay(warehouse.facts.read(), replayed_updates)
    facts, _ = run_concurrently(
        spark,
        lambda: steps.overwrite_and_return(warehouse.facts, updated_facts),
        lambda: steps.save_snapshots(warehouse, assessed_polls),
    )
    return facts.select("id", "city", "bikes", "poll_id")


def _current_updates(inputs: Inputs) -> list[Updates]:
    """Return the weather and capacity updates that a refresh would currently apply."""
    temperatures, capacities = run_concurrently(
        inputs.spark,
        lambda: materialize(city_temperatures(inputs.spark, inputs.folder)),
        lambda: materialize(steps.current_capacities(inputs)),
    )
    return [
        enrichment.weather_updates(temperatures),
        enrichment.capacity_updates(capacities),
    ]
