"""Enrich the fact table with temperatures and capacities.

An update identifies its city by a label such as ``City, ST``. By default only the name before the
comma is the join key, so labels without a state still match. As a result, cities with the same name
receive each other's values. Pass the state dimension to match on the state as well.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.text import bare_name, city_part, state_part
from velocensus.operators.keyed import (
    Updates,
    deduplicate_keeping_first_position,
    get_latest_by_key,
    lookup_join,
    update_join,
)
from velocensus.plans.reports import with_state
from velocensus.schemas import (
    CITY_STATE_KEYS,
    POINT_COLUMNS,
    POLL_ORDER,
    RESPONSE_ORDER,
)


def city_temperatures(records: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Return the latest temperature at each record's exact coordinates, or null if there is none."""
    latest_df = get_latest_by_key(temperatures, POINT_COLUMNS, RESPONSE_ORDER)
    return lookup_join(records, latest_df, POINT_COLUMNS).select(
        "city_key", "pos", "temperature", "fetched_at"
    )


def weather_updates(city_temperatures_df: DataFrame) -> Updates:
    """Build updates from the non-null ``city_temperatures``, in page order."""
    updates_df = city_temperatures_df.filter("temperature IS NOT NULL").selectExpr(
        "city_key AS label", "pos", "temperature AS weather"
    )
    return Updates(updates_df, "weather", ["pos"])


def weather_snapshot_updates(snapshots: DataFrame) -> Updates:
    """Build updates from parsed weather snapshots, in save order. Null values also overwrite."""
    snapshot_order = ["saved_at", "snapshot_id"]
    entries = snapshots.selectExpr(
        *snapshot_order, "posexplode(pairs) AS (place, pair)"
    ).selectExpr(*snapshot_order, "place", "pair.key AS label", "pair.value AS weather")
    updates_df = deduplicate_keeping_first_position(
        entries, [*snapshot_order, "label"], "place"
    )
    return Updates(updates_df, "weather", [*snapshot_order, "place"])


def capacity_updates(feed_labels: DataFrame) -> Updates:
    """Build updates from feed labels, ordered by feed and position. Null capacities also overwrite."""
    return Updates(
        feed_labels.withColumnRenamed("capacity", "bikes"), "bikes", ["feed_id", "pos"]
    )


def apply_updates(
    facts: DataFrame, *updates: Updates, states: DataFrame | None = None
) -> DataFrame:
    """Apply updates, matching ``label`` by city name or, given ``states``, by city and state."""

    def with_join_keys(df: DataFrame) -> DataFrame:
        if states is None:
            return df.withColumn("city", bare_name("label"))
        parsed_df = df.withColumns(
            {"city": city_part("label"), "state": state_part("label")}
        )
        return parsed_df.join(states.withColumnRenamed("id", "state_id"), "state")

    keyed_updates = [
        update._replace(rows=with_join_keys(update.rows)) for update in updates
    ]
    return update_join(
        facts, ["city"] if states is None else CITY_STATE_KEYS, *keyed_updates
    )


def apply_replay(facts: DataFrame, replayed_df: DataFrame) -> DataFrame:
    """Update ``bikes`` by city name from replayed polls, adding the ``poll_id`` that set it."""
    updates_df = replayed_df.withColumn(
        "change", F.expr("struct(capacity AS bikes, poll_id)")
    )
    target_df = facts.withColumn(
        "change", F.expr("struct(bikes, bigint(NULL) AS poll_id)")
    )
    updated_df = apply_updates(
        target_df, Updates(updates_df, "change", [*POLL_ORDER, "pos"])
    )
    unpacked_cols = {name: F.col(f"change.{name}") for name in ("bikes", "poll_id")}
    return updated_df.withColumns(unpacked_cols).drop("change")


def find_name_collisions(
    facts: DataFrame, states: DataFrame, updates: Updates
) -> DataFrame:
    """Find fact rows where matching updates by name and by name and state gives different values."""
    column = updates.column
    by_name_df = apply_updates(facts.withColumn("stored", F.col(column)), updates)
    restored_df = by_name_df.withColumnRenamed(column, "by_name").withColumnRenamed(
        "stored", column
    )
    mismatched_df = apply_updates(restored_df, updates, states=states).filter(
        f"NOT by_name <=> {column}"
    )
    return with_state(mismatched_df, states, "left").selectExpr(
        "id",
        f"'{column}' AS measure",
        "city",
        "state",
        "double(by_name) AS by_name",
        f"double({column}) AS by_name_and_state",
    )
