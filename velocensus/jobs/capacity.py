"""Jobs that process the bike-share feeds and their snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.jobs import steps
from velocensus.plans import polls
from velocensus.session import run_concurrently
from velocensus.sources import snapshot_files
from velocensus.sources.details import parse_details
from velocensus.sources.directories import parse_distinct_polls
from velocensus.sources.inputs import Inputs
from velocensus.sources.snapshots import explode_label_capacities, parse_snapshots
from velocensus.storage.scratch import materialize, short_lived_scratch


def poll_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each directory poll as ``ok``, ``throttled`` or ``error``.

    A single invalid detail response fails the whole poll. Each row also includes the number of
    home-country networks in the poll and how many of those lack a valid detail response.
    """
    inputs = Inputs(spark, input_dir)
    logged_polls = parse_distinct_polls(inputs.directories())
    return polls.assess_polls(logged_polls, parse_details(inputs.details())).drop(
        "entries"
    )


def city_capacity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the capacity per label for every successful poll and snapshot each feed's latest.

    Throttled and failed polls are quarantined.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    assessed_polls = materialize(steps.assess_all_polls(inputs))
    run_concurrently(
        spark,
        lambda: steps.save_snapshots(warehouse, assessed_polls),
        lambda: warehouse.set_aside(
            "polls", assessed_polls.filter("outcome <> 'ok'").drop("entries")
        ),
    )
    return polls.capacity_per_label(assessed_polls)


def source_fallback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each feed's live capacities, falling back to its snapshot after an error.

    Only a feed's latest poll is considered, and a throttled poll yields no capacities. Live and
    snapshot values are never mixed within a feed.
    """
    return steps.current_capacities(Inputs(spark, input_dir))


def snapshot_read(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the saved snapshots into ordered labels and capacities, quarantining malformed ones.

    A valid snapshot is a single JSON object with integer or null values. A duplicate label keeps
    its last value and its first position.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    snapshots = parse_snapshots(inputs.snapshots())
    steps.quarantine_unreadable_snapshots(warehouse, snapshots)
    return explode_label_capacities(snapshots, ["feed_id"])


def snapshot_write(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the snapshots, overwriting a feed's snapshot only from a successful poll.

    Returns every snapshot as read back from storage, with a summary of its contents.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    assessed_polls = materialize(steps.assess_all_polls(inputs))
    updated_feeds = (
        polls.ok_polls(assessed_polls)
        .selectExpr("feed_id", "true AS rewritten")
        .distinct()
    )
    snapshots = steps.save_snapshots(warehouse, assessed_polls)
    agg_exprs = {
        "labels": "int(count(*))",
        "total_capacity": "sum(capacity)",
        "first_label": "min_by(label, pos)",
        "last_label": "max_by(label, pos)",
    }
    labels_by_feed = explode_label_capacities(
        parse_snapshots(snapshots), ["feed_id"]
    ).groupBy("feed_id")
    stats = labels_by_feed.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    summary = snapshots.join(stats, "feed_id", "left").fillna(
        0, ["labels", "total_capacity"]
    )
    summary = summary.join(updated_feeds, "feed_id", "left").fillna(
        False, ["rewritten"]
    )
    return summary.select("feed_id", "rewritten", *agg_exprs, "body")


@short_lived_scratch()
def snapshot_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed's current snapshot as an indented JSON file that a later run can read.

    Existing files are replaced atomically, and malformed snapshots are quarantined. Returns each
    file's name and contents as read back from storage.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    assessed_polls = materialize(steps.assess_all_polls(inputs))
    snapshots = polls.build_current_snapshots(
        assessed_polls, warehouse.snapshots.read()
    )
    parsed = steps.materialise_parsed_responses(
        parse_snapshots(snapshots), "entries IS NULL"
    )
    steps.quarantine_unreadable_snapshots(warehouse, parsed)
    export_dir = warehouse.table("snapshot_files", snapshots.schema).replace_files(
        lambda path: snapshot_files.write_files(
            snapshot_files.format_snapshot_json(parsed), path
        )
    )
    files = snapshot_files.read_files(spark, export_dir)
    return files.selectExpr("feed_id", "concat(feed_id, '.json') AS file_name", "body")


def snapshot_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each feed's fallback snapshot with its latest successful poll.

    Each label is classified as ``added``, ``removed``, ``changed`` or ``same``. The drift is the
    error that a fallback would introduce into the fact table.
    """
    inputs = Inputs(spark, input_dir)
    return polls.compute_snapshot_drift(
        steps.assess_all_polls(inputs), parse_snapshots(inputs.snapshots())
    )


def shadowed_networks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the capacity dropped when networks share a label and only the last one is kept.

    Returns the retained capacity and the total across networks for each successful poll and
    shared label.
    """
    return polls.find_shadowed_capacity(
        steps.assess_all_polls(Inputs(spark, input_dir))
    )


def capacity_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each network's capacity history as versions with validity intervals (SCD Type 2).

    A version is closed when a valid response reports a different capacity. The current version is
    open-ended.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    versions = polls.build_capacity_history(parse_details(inputs.details()))
    return warehouse.publish("capacity_history", versions)


def feed_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often each feed fails and how stale its capacities are as a result.

    ``good_as_of`` is the time of the feed's last successful poll, falling back to the time of its
    valid snapshot. ``stale_hours`` is the time between ``good_as_of`` and the feed's last poll.
    """
    snapshots = parse_snapshots(Inputs(spark, input_dir).snapshots())
    return polls.compute_feed_freshness(poll_status(spark, input_dir), snapshots)


def network_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the networks added to or removed from a directory between polls.

    A refresh never clears a capacity, so a city keeps its last value after its network is removed.
    """
    return polls.compute_network_turnover(
        parse_distinct_polls(Inputs(spark, input_dir).directories())
    )
