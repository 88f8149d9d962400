"""Streaming updates to the fact table and the per-state summary."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.functions.text import bare_name
from velocensus.jobs.steps import materialise_parsed_responses
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.plans import reports
from velocensus.plans.aliases import with_label
from velocensus.schemas import POINT_COLUMNS, POLL_NETWORK_KEYS, RESPONSE_ORDER
from velocensus.session import run_concurrently
from velocensus.sources.details import INVALID, parse_details
from velocensus.sources.directories import get_country_entries, parse_directories
from velocensus.sources.inputs import Inputs
from velocensus.sources.weather import (
    MISSING_TEMPERATURE,
    parse_weather,
    select_valid_temperatures,
)
from velocensus.storage.live_facts import (
    LIVE_FACTS,
    prune_facts_for_batch,
    with_lineage_columns,
)
from velocensus.storage.scratch import materialize
from velocensus.storage.tables import MergedTable, StoredTable
from velocensus.streaming.runner import TriggerConfig, StreamRun

_TOTALS_SCHEMA = (
    "part BIGINT, state_id BIGINT, weather DOUBLE, n_weather BIGINT, bikes DOUBLE, n_bikes BIGINT, "
    "pop BIGINT, until_version INT"
)


class _BatchResult(NamedTuple):
    """Updated fact rows and responses to quarantine from one micro-batch of a response log."""

    log: str
    changed: DataFrame
    unused: DataFrame


def stream_weather_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each stored city with the latest temperature reported for its exact coordinates.

    Responses without a temperature are quarantined. An older response never overwrites a newer one.
    """
    run = StreamRun(spark, input_dir, output_dir, "weather_refresh", trigger)
    facts = _open_live_facts(run)

    def process_batch(batch: DataFrame) -> None:
        _write_batch_results(run, facts, _process_weather_batch(batch, facts))

    run.process(*run.follow("weather_responses"), process_batch)
    return facts.read().select("id", "city", "weather", "weather_source.fetched_at")


def stream_capacity_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each stored city with the latest reported network capacity, matched by city name.

    Directories and aliases are read once, at startup. Responses are quarantined if they are invalid
    or their poll does not list the network in the home country.
    """
    run = StreamRun(spark, input_dir, output_dir, "capacity_refresh", trigger)
    facts, city_names = run_concurrently(
        spark,
        lambda: _open_live_facts(run),
        lambda: _get_network_city_names(run.inputs),
    )

    def process_batch(batch: DataFrame) -> None:
        _write_batch_results(
            run, facts, _process_capacity_batch(batch, city_names, facts)
        )

    run.process(*run.follow("detail_responses"), process_batch)
    return facts.read().select("id", "city", "bikes", "bikes_source.response_id")


def stream_state_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Apply weather and detail responses as they arrive; publish the summary after each batch."""
    run = StreamRun(spark, input_dir, output_dir, "state_summary", trigger)
    facts, city_names = run_concurrently(
        spark,
        lambda: _open_live_facts(run),
        lambda: _get_network_city_names(run.inputs),
    )
    weather, details = run.follow("weather_responses", "detail_responses")
    states = run.inputs.states()

    def build_summary() -> DataFrame:
        return reports.summary(reports.aggregate_state_metrics(facts.read(), states))

    summary = run.warehouse.table(
        "state_summary", build_summary().schema, initial=build_summary
    )
    totals = run.warehouse.table("streams/state_summary/totals", _TOTALS_SCHEMA)

    def process_batch(batch: DataFrame) -> None:
        weather_batch = batch.filter("is_weather").select(*weather.columns)
        details_batch = batch.filter("NOT is_weather").select(*details.columns)
        results = run_concurrently(
            spark,
            lambda: _process_weather_batch(weather_batch, facts),
            lambda: _process_capacity_batch(details_batch, city_names, facts),
        )
        _write_batch_results(run, facts, *results)
        summary.replace(_summarize_totals(_refresh_totals(totals, facts), states))

    combined_stream = weather.withColumn("is_weather", F.lit(True)).unionByName(
        details.withColumn("is_weather", F.lit(False)), allowMissingColumns=True
    )
    run.process(combined_stream, process_batch)
    return summary.read()


def _refresh_totals(totals: StoredTable, facts: MergedTable) -> DataFrame:
    """Recompute per-state totals for only the fact partitions written since the last refresh."""
    stored_totals = totals.read()
    changed_partitions = facts.parts_since(
        stored_totals.selectExpr("zeroifnull(max(until_version))").first()[0]
    )
    updated_totals = (
        facts.read(parts=changed_partitions)
        .groupBy(LIVE_FACTS.part().alias("part"), "state_id")
        .agg(
            *(
                F.expr(f"sum(double({measure})) AS {measure}")
                for measure in ("weather", "bikes")
            ),
            *(
                F.expr(f"count({measure}) AS n_{measure}")
                for measure in ("weather", "bikes")
            ),
            F.expr("sum(pop) AS pop"),
        )
        .withColumn("until_version", F.lit(facts.next_version()))
    )
    unchanged_totals = stored_totals.filter(
        F.col("part").isin(sorted(facts.parts_since() - changed_partitions))
    )
    return totals.replace(unchanged_totals.unionByName(updated_totals))


def _summarize_totals(totals: DataFrame, states: DataFrame) -> DataFrame:
    return (
        reports.with_state(totals, states)
        .groupBy("state")
        .agg(
            F.expr("try_divide(sum(weather), sum(n_weather)) AS avg_weather"),
            F.expr("try_divide(sum(bikes), sum(n_bikes)) AS avg_bikes"),
            F.expr("sum(pop) AS total_pop"),
        )
    )


def _open_live_facts(run: StreamRun) -> MergedTable:
    return run.output(
        LIVE_FACTS, initial=lambda: with_lineage_columns(run.inputs.facts())
    )


def _get_network_city_names(inputs: Inputs) -> DataFrame:
    """Return the city name from the last directory entry for each poll and home-country network."""
    entries = get_country_entries(parse_directories(inputs.directories()))
    entries = entries.select(*POLL_NETWORK_KEYS, "entry_idx", "city").dropna()
    labeled_entries = with_label(
        get_latest_by_key(entries, POLL_NETWORK_KEYS, ["entry_idx"]), inputs.aliases()
    )
    city_names = labeled_entries.select(
        *POLL_NETWORK_KEYS, bare_name("label").alias("city")
    )
    return materialize(materialize(city_names).orderBy("poll_id"))


def _process_weather_batch(responses: DataFrame, facts: MergedTable) -> _BatchResult:
    parsed = materialise_parsed_responses(parse_weather(responses), MISSING_TEMPERATURE)
    updates = select_valid_temperatures(parsed).withColumnRenamed(
        "temperature", "weather"
    )
    updated_rows = _build_updated_rows(facts, updates, POINT_COLUMNS, "weather")
    return _BatchResult(
        "weather_responses", updated_rows, parsed.filter(MISSING_TEMPERATURE)
    )


def _process_capacity_batch(
    responses: DataFrame, city_names: DataFrame, facts: MergedTable
) -> _BatchResult:
    parsed = materialise_parsed_responses(parse_details(responses), INVALID)
    min_poll_id, max_poll_id = parsed.agg(F.min("poll_id"), F.max("poll_id")).first()
    city_lookup = city_names.filter(
        F.col("poll_id").between(min_poll_id, max_poll_id)
    ).join(parsed, POLL_NETWORK_KEYS, "semi")
    enriched = materialize(lookup_join(parsed, city_lookup, POLL_NETWORK_KEYS))
    updates = enriched.filter("valid").withColumnRenamed("capacity", "bikes")
    updated_rows = _build_updated_rows(facts, updates, ["city"], "bikes")
    return _BatchResult(
        "detail_responses", updated_rows, enriched.filter(f"{INVALID} OR city IS NULL")
    )


def _build_updated_rows(
    facts: MergedTable, updates: DataFrame, join_keys: list[str], measure: str
) -> DataFrame:
    lineage_col = f"{measure}_source"
    updates_with_lineage = updates.select(
        *join_keys, measure, F.struct(*RESPONSE_ORDER).alias(lineage_col)
    )
    # Uncompacted batches can be skipped: they come from this stream, which never inserts or moves rows.
    candidate_rows = prune_facts_for_batch(
        facts.read_compacted(), updates, join_keys[0]
    ).drop(measure, lineage_col)
    return lookup_join(
        candidate_rows,
        get_latest_by_key(updates_with_lineage, join_keys, [lineage_col]),
        join_keys,
        "inner",
    )


def _write_batch_results(
    run: StreamRun, facts: MergedTable, *results: _BatchResult
) -> None:
    updated_rows = reduce(DataFrame.unionByName, (result.changed for result in results))
    run_concurrently(
        run.spark,
        lambda: facts.merge(updated_rows),
        *(partial(run.set_aside, result.log, result.unused) for result in results),
    )
