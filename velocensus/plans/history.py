"""Historical daily state summaries and retention classification for logged responses."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.functions.clock import HOUR, duration
from velocensus.functions.text import bare_name
from velocensus.operators.keyed import (
    Updates,
    get_latest_by_key,
    lookup_join,
    update_join,
)
from velocensus.plans.polls import ok_polls
from velocensus.plans.reports import aggregate_state_metrics
from velocensus.schemas import (
    POINT_COLUMNS,
    POLL_ORDER,
    POLL_NETWORK_KEYS,
    RESPONSE_ORDER,
)
from velocensus.storage.scratch import materialize


def get_logged_days(*logs: DataFrame) -> list[date]:
    """Return the sorted, distinct response dates across all logs."""
    days = reduce(DataFrame.union, (log.selectExpr("date(fetched_at)") for log in logs))
    return sorted(day for (day,) in days.distinct().collect())


def daily_weather_updates(
    records: DataFrame, temperatures: DataFrame, days: list[date]
) -> Updates:
    """Return end-of-day temperature updates per city name.

    When cities share a name, the latest temperature of the last listed city that has one is used.
    """
    dated_temperatures = temperatures.withColumn("day", F.expr("date(fetched_at)"))
    matched = lookup_join(
        records,
        get_latest_by_key(dated_temperatures, [*POINT_COLUMNS, "day"], RESPONSE_ORDER),
        POINT_COLUMNS,
        "inner",
    )
    updates = matched.withColumnsRenamed(
        {"city_key": "label", "temperature": "weather"}
    )
    return _forward_fill_updates(updates, "weather", ["pos", *RESPONSE_ORDER], days)


def daily_capacity_updates(capacity_updates: DataFrame, days: list[date]) -> Updates:
    """Return the last capacity applied by a poll as of the end of each day, per city name."""
    updates = capacity_updates.withColumnRenamed("capacity", "bikes")
    return _forward_fill_updates(updates, "bikes", [*POLL_ORDER, "pos"], days)


def daily_summaries(
    facts: DataFrame, states: DataFrame, days: list[date], *updates: Updates
) -> DataFrame:
    """Summarise the fact table by state as of each day, in a single pass."""
    daily_facts = facts.withColumn("report_day", F.explode(_date_array(days)))
    updated_facts = update_join(daily_facts, ["city", "report_day"], *updates)
    return aggregate_state_metrics(updated_facts, states, "report_day").drop(
        "served_pop"
    )


def classify_response_retention(
    logs: Mapping[str, DataFrame],
    temperatures: DataFrame,
    assessed_polls: DataFrame,
    retention_hours: int,
) -> dict[str, DataFrame]:
    """Return each distinct response's ``id``, ``fetched_at`` and ``verdict``, per service.

    A refresh needs the latest temperature per point, the latest poll and latest ok poll per feed,
    and the latest detail response per network in each retained poll.
    """
    fetch_times = reduce(
        DataFrame.union, (log.select("fetched_at") for log in logs.values())
    )
    max_fetched_at = fetch_times.selectExpr("string(max(fetched_at))").first()[0]
    cutoff = F.lit(max_fetched_at).cast("timestamp_ntz") - duration(
        retention_hours * HOUR
    )

    def classify_responses(service: str, required_responses: DataFrame) -> DataFrame:
        id_column = logs[service].columns[0]
        required_ids = required_responses.selectExpr(
            f"{id_column} AS id", "'needed' AS use"
        ).distinct()
        responses = (
            logs[service].selectExpr(f"{id_column} AS id", "fetched_at").distinct()
        )
        recent_verdict = F.when(F.col("fetched_at") >= cutoff, "recent")
        verdict = F.coalesce(recent_verdict, "use", F.lit("archived")).alias("verdict")
        return responses.join(required_ids, "id", "left").select(
            "id", "fetched_at", verdict
        )

    latest_polls, latest_ok_polls = (
        get_latest_by_key(polls.select("feed_id", *POLL_ORDER), ["feed_id"], POLL_ORDER)
        for polls in (logs["directory"], ok_polls(assessed_polls))
    )
    polls = materialize(
        classify_responses("directory", latest_polls.union(latest_ok_polls))
    )
    retained_poll_ids = polls.filter("verdict != 'archived'").selectExpr(
        "id AS poll_id"
    )
    details = logs["detail"].select(*POLL_NETWORK_KEYS, *RESPONSE_ORDER)
    details = get_latest_by_key(
        lookup_join(details, retained_poll_ids, ["poll_id"], "semi"),
        POLL_NETWORK_KEYS,
        RESPONSE_ORDER,
    )
    return {
        "directory": polls,
        "detail": classify_responses("detail", details),
        "weather": classify_responses(
            "weather", get_latest_by_key(temperatures, POINT_COLUMNS, RESPONSE_ORDER)
        ),
    }


def _date_array(days: list[date]) -> Column:
    return F.lit(days).cast("array<date>")


def _forward_fill_updates(
    updates: DataFrame, column: str, order_by: Sequence[str], days: list[date]
) -> Updates:
    """Return the last update by ``order_by`` fetched on or before each day, per city name."""
    daily_updates = updates.groupBy(
        bare_name("label").alias("city"), F.expr("date(fetched_at) AS day")
    ).agg(F.max(F.struct(*order_by, column)).alias("best"))
    city_window = Window.partitionBy("city").orderBy("day")
    validity_periods = daily_updates.select(
        "city",
        "day",
        F.max("best").over(city_window)[column].alias(column),
        F.lead("day").over(city_window).alias("until"),
    )
    days_in_period = F.filter(
        _date_array(days),
        lambda day: (day >= F.col("day"))
        & (F.isnull("until") | (day < F.col("until"))),
    )
    return Updates(
        validity_periods.withColumn("report_day", F.explode(days_in_period)),
        column,
        ["day"],
    )
