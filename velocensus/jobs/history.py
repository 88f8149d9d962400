"""Jobs that backfill historical reports and archive old responses."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus import schemas
from velocensus.jobs import steps
from velocensus.jobs.capacity import poll_status
from velocensus.plans import history, polls, scrape
from velocensus.session import run_concurrently
from velocensus.sources.inputs import Inputs
from velocensus.sources.report_text import format_report_lines
from velocensus.sources.snapshots import parse_snapshots
from velocensus.sources.weather import parse_weather, select_valid_temperatures
from velocensus.storage.scratch import materialize, materialize_with_cleanup
from velocensus.storage.tables import Commit
from velocensus.storage.warehouse import Warehouse


def report_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the per-state report as of the end of each logged day.

    Each day includes the weather responses and polls up to its end, with values forward-filled
    until replaced. A text report is written per day. Stored days that the logs no longer cover are
    preserved, and the fact table is not modified. Returns the summaries for the logged days.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    days = history.get_logged_days(
        inputs.table("weather_responses"), inputs.table("directory_responses")
    )
    summaries = materialize_with_cleanup(lambda: _daily_summaries(inputs, days))
    table = warehouse.table("daily_summaries", summaries.schema)
    table.replace(
        table.read().filter(~F.col("report_day").isin(days)).unionByName(summaries)
    )
    for day in days:
        lines = format_report_lines(summaries.filter(F.col("report_day") == day))
        warehouse.publish_text(f"daily_reports/{day}", lines)
    return summaries


def response_archive(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    retention_hours: int = 48,
) -> DataFrame:
    """Archive responses that are past the retention window and no longer needed for refreshes.

    The window is measured back from the latest response across all logs. A response is ``recent``
    within the window, ``needed`` if it is older but a refresh would use it, and otherwise
    ``archived``. The retained logs and ``archived_*`` tables are written to the output directory in
    a single commit. Responses archived there by an earlier run stay archived.
    """
    if retention_hours < 0:
        raise ValueError("The retention must not be negative.")
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    logs = {
        service: inputs.table(f"{service}_responses") for service in schemas.SERVICES
    }
    temperatures = select_valid_temperatures(parse_weather(inputs.weather()))
    assessed_polls = poll_status(spark, input_dir)
    retention_statuses = history.classify_response_retention(
        logs, temperatures, assessed_polls, retention_hours
    )

    def archive_service_log(service: str, commit: Commit) -> DataFrame:
        statuses = materialize(retention_statuses[service])
        _archive_log(warehouse, f"{service}_responses", logs[service], statuses, commit)
        return statuses.select(
            F.lit(service).alias("service"), "id", "fetched_at", "verdict"
        )

    with Commit(spark, warehouse.folder) as commit:
        results = run_concurrently(
            spark, *(partial(archive_service_log, service, commit) for service in logs)
        )
    return reduce(DataFrame.union, results)


def _daily_summaries(inputs: Inputs, days: list) -> DataFrame:
    records, assessed_polls = run_concurrently(
        inputs.spark,
        lambda: scrape.build_city_records(scrape.validate_rows(inputs.pages())),
        lambda: materialize(steps.assess_all_polls(inputs)),
    )
    weather_updates = history.daily_weather_updates(
        records, select_valid_temperatures(parse_weather(inputs.weather())), days
    )
    replayed_updates = polls.replay_daily_capacity_updates(
        assessed_polls, parse_snapshots(inputs.snapshots())
    )
    updates = [weather_updates, history.daily_capacity_updates(replayed_updates, days)]
    return history.daily_summaries(inputs.facts(), inputs.states(), days, *updates)


def _archive_log(
    warehouse: Warehouse,
    log_name: str,
    log: DataFrame,
    statuses: DataFrame,
    commit: Commit,
) -> None:
    id_column = log.columns[0]
    active_table, archive_table = (
        warehouse.table(name, log.schema) for name in (log_name, f"archived_{log_name}")
    )
    classified = (
        log.dropDuplicates([id_column])
        .join(archive_table.read(), id_column, "left_anti")
        .join(
            statuses.selectExpr(f"id AS {id_column}", "verdict = 'archived' AS leaves"),
            id_column,
        )
    )
    archive_table.append(classified.filter("leaves"), commit)
    active_table.replace(classified.filter("NOT leaves"), commit)
