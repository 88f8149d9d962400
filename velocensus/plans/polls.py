"""Derive bike-share capacity per label from directory polls and network details."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocensus.functions.clock import HOUR, seconds_between
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.operators.sequences import compute_runs, with_adjacent_rows
from velocensus.plans.aliases import with_label
from velocensus.schemas import POLL_ORDER, POLL_NETWORK_KEYS, RESPONSE_ORDER
from velocensus.sources.directories import HOME_COUNTRY
from velocensus.sources.snapshots import capacity_snapshots, explode_label_capacities


def assess_polls(
    polls: DataFrame,
    details: DataFrame,
    aliases: DataFrame | None = None,
    country: str = HOME_COUNTRY,
) -> DataFrame:
    """Return each parsed poll's ``outcome`` and its home-country ``entries`` with capacities.

    A poll is ``throttled`` if the directory rate-limited it, and ``ok`` if its list is complete
    and every home-country entry's latest detail response is valid. Anything else is an ``error``:
    one invalid detail fails the whole poll, because partial totals would overwrite valid ones.
    """
    is_complete = F.forall(
        "entries",
        lambda e: e["country"].isNotNull()
        & ((e["country"] != country) | e["city"].isNotNull()),
    )
    domestic_entries = F.filter("entries", lambda entry: entry["country"] == country)
    poll_metadata = F.struct(
        "feed_id", "fetched_at", "throttled", is_complete.alias("complete")
    )
    entries = (
        polls.select(
            "poll_id", poll_metadata.alias("poll"), domestic_entries.alias("entries")
        )
        .selectExpr("poll_id", "poll", "posexplode_outer(entries) AS (place, entry)")
        .select("poll_id", "poll", "place", "entry.network_id", "entry.city")
    )
    capacities = details.select(*POLL_NETWORK_KEYS, *RESPONSE_ORDER, "capacity")
    capacities = get_latest_by_key(capacities, POLL_NETWORK_KEYS, RESPONSE_ORDER).drop(
        *RESPONSE_ORDER
    )
    enriched_entries = lookup_join(
        with_label(entries, aliases), capacities, POLL_NETWORK_KEYS
    )

    # A poll's entries come from one response body, so they are safe to collect into one row.
    per_poll = enriched_entries.groupBy("poll_id").agg(
        F.expr("first(poll) AS poll"),
        F.expr("int(count_if(place IS NOT NULL AND capacity IS NULL)) AS bad_details"),
        F.expr("""sort_array(collect_list(struct(place, network_id, label, capacity))
                          FILTER (WHERE place IS NOT NULL)) AS entries"""),
    )
    return per_poll.selectExpr(
        "poll_id",
        "poll.feed_id",
        "poll.fetched_at",
        """CASE WHEN poll.throttled THEN 'throttled'
                WHEN poll.complete AND bad_details = 0 THEN 'ok'
                ELSE 'error' END AS outcome""",
        "size(entries) AS us_entries",
        "bad_details",
        "entries",
    )


def ok_polls(assessed_polls: DataFrame) -> DataFrame:
    """Return the assessed polls with an ``ok`` outcome, whose capacities are usable."""
    return assessed_polls.filter("outcome = 'ok'")


def get_latest_ok_polls(assessed_polls: DataFrame) -> DataFrame:
    """Return the latest ok poll for each feed that has one."""
    valid_polls = ok_polls(assessed_polls).select("feed_id", *POLL_ORDER, "entries")
    return get_latest_by_key(valid_polls, ["feed_id"], POLL_ORDER)


def capacity_per_label(assessed_polls: DataFrame) -> DataFrame:
    """Return capacity per label and ok poll, using the last network when several share a label."""
    labels = explode_label_capacities(ok_polls(assessed_polls), ["poll_id", "feed_id"])
    return labels.select("poll_id", "label", "feed_id", "pos", "capacity")


def build_current_snapshots(
    assessed_polls: DataFrame, saved_snapshots: DataFrame
) -> DataFrame:
    """Build each feed's snapshot from its latest ok poll, falling back to its saved snapshot."""
    new_snapshots = capacity_snapshots(get_latest_ok_polls(assessed_polls))
    new_snapshots = new_snapshots.selectExpr(
        "feed_id", "struct(saved_at, body) AS fresh"
    )
    return saved_snapshots.join(new_snapshots, "feed_id", "full").selectExpr(
        "feed_id",
        "coalesce(fresh.saved_at, saved_at) AS saved_at",
        "coalesce(fresh.body, body) AS body",
    )


def select_capacity_sources(
    current_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Select each feed's capacities for a run from its current assessed poll or parsed snapshot.

    An ok poll uses its own labels, and an error falls back to the full snapshot. A throttled feed
    returns no rows: rate limiting is not a failure, so its earlier values remain valid.
    """
    live_entries_expr = "transform(entries, e -> named_struct('label', e.label, 'capacity', e.capacity))"
    selected_sources = _with_saved_entries(current_polls, snapshots).selectExpr(
        "feed_id",
        "if(outcome = 'ok', 'live', 'snapshot') AS origin",
        f"CASE outcome WHEN 'ok' THEN {live_entries_expr} WHEN 'error' THEN saved END AS entries",
    )
    labels = explode_label_capacities(selected_sources, ["feed_id", "origin"])
    return labels.select("feed_id", "label", "pos", "capacity", "origin")


def replay_capacity_updates(
    assessed_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the label updates that determine the final state after replaying all polls in order.

    An error poll applies its feed's snapshot as of that time: the labels of the preceding ok poll,
    or the saved labels if there is none. Reapplying a list supersedes its earlier application, so
    only the last of an ok poll and its subsequent errors matters. This avoids looping over polls.
    """
    return _expand_label_updates(
        _select_effective_polls(assessed_polls), assessed_polls, snapshots
    )


def replay_daily_capacity_updates(
    assessed_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Extend ``replay_capacity_updates`` with the updates that determine each end-of-day state.

    This adds each feed's last poll per day, which the next day's errors would otherwise supersede.
    """
    poll_sort_key = F.struct(*POLL_ORDER)
    daily_polls = (
        assessed_polls.filter("outcome <> 'throttled'")
        .groupBy("feed_id", F.expr("date(fetched_at) AS day"))
        .agg(
            F.max(poll_sort_key).alias("last"),
            F.max(F.when(F.col("outcome") == "ok", poll_sort_key)).alias("ok"),
        )
    )
    source_poll_id = F.max("ok").over(Window.partitionBy("feed_id").orderBy("day"))[
        "poll_id"
    ]
    end_of_day_polls = daily_polls.select(
        "feed_id", "last.*", source_poll_id.alias("source")
    )
    return _expand_label_updates(
        _select_effective_polls(assessed_polls).unionByName(end_of_day_polls),
        assessed_polls,
        snapshots,
    )


def _select_effective_polls(assessed_polls: DataFrame) -> DataFrame:
    """Return unthrottled polls not followed by an error, with their ``source`` ok poll, if any."""

    def with_adjacent_polls(polls: DataFrame) -> DataFrame:
        outcomes = polls.select("feed_id", *POLL_ORDER, "outcome")
        return with_adjacent_rows(
            outcomes, ["feed_id"], POLL_ORDER, ["poll_id", "outcome"]
        )

    next_is_error = "following.outcome <=> 'error'"
    unthrottled_polls = with_adjacent_polls(
        assessed_polls.filter("outcome <> 'throttled'")
    )
    return (
        with_adjacent_polls(
            unthrottled_polls.filter(f"outcome = 'ok' OR NOT {next_is_error}")
        )
        .filter(f"NOT {next_is_error}")
        .withColumn("source", F.expr("if(outcome = 'ok', poll_id, previous.poll_id)"))
        .select("feed_id", *POLL_ORDER, "source")
    )


def _expand_label_updates(
    effective_polls: DataFrame, assessed_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    live_capacities = explode_label_capacities(
        ok_polls(assessed_polls), ["feed_id", "poll_id"]
    )
    capacities = live_capacities.unionByName(
        explode_label_capacities(snapshots, ["feed_id"]), allowMissingColumns=True
    )
    capacities = capacities.withColumnsRenamed(
        {"feed_id": "list_feed", "poll_id": "list_poll"}
    )
    return effective_polls.join(
        capacities, F.expr("feed_id = list_feed AND source <=> list_poll")
    ).select(*POLL_ORDER, "label", "pos", "capacity")


def find_shadowed_capacity(assessed_polls: DataFrame) -> DataFrame:
    """Find labels shared by several networks in an ok poll, and the capacity lost to collisions."""
    per_network = (
        ok_polls(assessed_polls)
        .selectExpr("poll_id", "inline(entries)")
        .groupBy("poll_id", "label", "network_id", "capacity")
        .agg(F.max("place").alias("place"))
    )
    per_label = per_network.groupBy("poll_id", "label").agg(
        F.count("*").cast("int").alias("networks"),
        F.max_by("capacity", "place").alias("kept_capacity"),
        F.sum("capacity").alias("total_capacity"),
    )
    return per_label.filter("networks > 1").selectExpr(
        "*", "total_capacity - kept_capacity AS hidden_capacity"
    )


def compute_snapshot_drift(
    assessed_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare each feed's parsed snapshot with its latest ok poll, by label."""
    entries = (
        _with_saved_entries(get_latest_ok_polls(assessed_polls), snapshots)
        .selectExpr(
            "feed_id",
            """stack(2, true, entries.label, entries.capacity, false, saved.label, saved.capacity)
               AS (live, labels, capacities)""",
        )
        .selectExpr(
            "feed_id",
            "live",
            "posexplode(arrays_zip(labels, capacities)) AS (place, e)",
        )
        .selectExpr(
            "feed_id", "live", "place", "e.labels AS label", "e.capacities AS capacity"
        )
    )
    comparison = entries.groupBy("feed_id", "label").agg(
        F.expr("max_by(capacity, place) FILTER (WHERE NOT live) AS saved_capacity"),
        F.expr("max_by(capacity, place) FILTER (WHERE live) AS live_capacity"),
        F.expr("bool_and(live) AS only_live"),
    )
    drift = F.expr("""CASE WHEN only_live THEN 'added'
                WHEN live_capacity IS NULL THEN 'removed'
                WHEN live_capacity = saved_capacity THEN 'same'
                ELSE 'changed' END""")
    return comparison.withColumn("drift", drift).drop("only_live")


def build_capacity_history(details: DataFrame) -> DataFrame:
    """Build a type 2 SCD history of each network's capacity from its parsed detail responses."""
    valid_details = details.filter("valid").select(
        "network_id", *RESPONSE_ORDER, "capacity"
    )
    observations = get_latest_by_key(
        valid_details, ["network_id", "fetched_at"], ["response_id"]
    )
    return compute_runs(
        observations, ["network_id"], "fetched_at", "capacity"
    ).selectExpr(
        "network_id",
        "started_at AS valid_from",
        "ended_at AS valid_to",
        "capacity",
        "length AS responses",
    )


def compute_feed_freshness(
    assessed_polls: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute each feed's poll counts by outcome and its data staleness as of its last poll."""
    feed_stats = assessed_polls.groupBy("feed_id").agg(
        F.expr("count_if(outcome = 'ok') AS ok_polls"),
        F.expr("count_if(outcome = 'throttled') AS throttled_polls"),
        F.expr("count_if(outcome = 'error') AS error_polls"),
        F.max_by("outcome", F.struct(*POLL_ORDER)).alias("last_outcome"),
        F.expr("max(fetched_at) AS last_polled_at"),
        F.expr("max(fetched_at) FILTER (WHERE outcome = 'ok') AS good_as_of"),
    )
    valid_snapshots = snapshots.filter("entries IS NOT NULL").select(
        "feed_id", "saved_at"
    )
    age_seconds = seconds_between(F.col("good_as_of"), F.col("last_polled_at")).cast(
        "double"
    )
    return (
        feed_stats.join(valid_snapshots, "feed_id", "left")
        .withColumn("good_as_of", F.coalesce("good_as_of", "saved_at"))
        .withColumn("stale_hours", age_seconds / HOUR)
        .drop("saved_at")
    )


def compute_network_turnover(polls: DataFrame) -> DataFrame:
    """Return networks that ``appeared`` or ``vanished`` since each feed's previous network list."""
    network_lists = polls.filter("entries IS NOT NULL").selectExpr(
        "feed_id", *POLL_ORDER, "array_compact(entries.network_id) AS networks"
    )
    changes_expr = """stack(2, 'appeared', array_except(networks, previous.networks),
                          'vanished', array_except(previous.networks, networks)) AS (change, ids)"""
    return (
        with_adjacent_rows(network_lists, ["feed_id"], POLL_ORDER, ["networks"])
        .selectExpr("feed_id", *POLL_ORDER, changes_expr)
        .selectExpr(
            "poll_id", "explode(ids) AS network_id", "feed_id", "fetched_at", "change"
        )
    )


def _with_saved_entries(feed_polls: DataFrame, snapshots: DataFrame) -> DataFrame:
    return feed_polls.join(
        snapshots.selectExpr("feed_id", "entries AS saved"), "feed_id", "left"
    )
