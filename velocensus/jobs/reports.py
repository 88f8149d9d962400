"""Jobs that build reports and chart datasets from the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs.steps import open_folders
from velocensus.plans import reports, statistics
from velocensus.sources.inputs import Inputs
from velocensus.sources.report_text import read_report, format_report_lines
from velocensus.sources.weather import parse_weather, select_valid_temperatures
from velocensus.storage.scratch import materialize
from velocensus.storage.warehouse import Warehouse


def state_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean temperature, mean bike-share capacity and total population of each state.

    Means are unweighted and skip cities that were never enriched. Cities whose state is not in the
    dimension are excluded, and duplicate city rows are each counted.
    """
    return reports.summary(_state_metrics(Inputs(spark, input_dir)))


def state_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the per-state summary as a text report and return its lines as read back from storage.

    A header is followed by one comma-separated line per state, in order. Only the capacity is
    rounded, to two decimals, and null values are written as ``None``.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    return read_report(
        spark,
        warehouse.publish_text("report", format_report_lines(_state_metrics(inputs))),
    )


def capacity_bars(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bar chart dataset of mean capacity per state, with 0 for states without any."""
    return _publish_chart(
        *open_folders(spark, input_dir, output_dir), reports.capacity_bars
    )


def population_bars(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bar chart dataset of the total population of cities with bike share, per state."""
    return _publish_chart(
        *open_folders(spark, input_dir, output_dir), reports.population_bars
    )


def population_scatter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scatter dataset of each state's total population against its mean capacity."""
    return _publish_chart(
        *open_folders(spark, input_dir, output_dir), reports.population_scatter
    )


def weather_scatter(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scatter dataset of each state's mean temperature against its mean capacity."""
    return _publish_chart(
        *open_folders(spark, input_dir, output_dir), reports.weather_scatter
    )


def population_weather_grid(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the heat map dataset of bike share, binned by population and temperature.

    Each cell spans one order of magnitude of population and ten degrees.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    grid = reports.population_weather_grid(inputs.facts())
    return warehouse.publish("charts/population_weather_grid", grid)


def scatter_sample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cities_per_state: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible random sample of cities, stratified by state and small enough to plot.

    Only cities with all three measures are eligible. ``weight`` is the number of cities that each
    sampled row represents.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    sample = statistics.sample_per_state(
        inputs.facts(), inputs.states(), cities_per_state, seed
    )
    return warehouse.publish("charts/scatter_sample", sample)


def state_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report bike-share coverage by city count and population, per state and overall.

    Also returns the capacity per 100,000 people and the population-weighted temperature.
    """
    inputs = Inputs(spark, input_dir)
    return reports.compute_coverage(inputs.facts(), inputs.states())


def top_cities_per_state(
    spark: SparkSession, input_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank each state's top cities by capacity, and its largest cities with no capacity.

    Cities are deduplicated to their latest row, and ties are broken by lowest id.
    """
    inputs = Inputs(spark, input_dir)
    return reports.rank_top_cities(inputs.facts(), inputs.states(), top_n)


def capacity_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation and trend line of capacity against population and temperature.

    Both are computed at state level, as in the scatter charts, and at city level.
    """
    inputs = Inputs(spark, input_dir)
    return statistics.compute_correlations(inputs.facts(), inputs.states())


def approx_state_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles per state and measure, as a few large cities skew the means.

    The 10th, 50th and 90th percentiles are observed values with at most 0.1 percent rank error.
    """
    inputs = Inputs(spark, input_dir)
    return statistics.compute_state_quantiles(inputs.facts(), inputs.states())


def daily_state_weather(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each state's daily temperatures, including the previous day's mean.

    Days covered by the input are overwritten, and all other stored days are preserved.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    temperatures = select_valid_temperatures(parse_weather(inputs.weather()))
    updates = materialize(
        reports.aggregate_daily_weather(inputs.facts(), inputs.states(), temperatures)
    )
    table = warehouse.table(
        "daily_state_weather", reports.replace_days(updates, updates).schema
    )
    return table.replace(
        reports.replace_days(table.read().select(updates.columns), updates)
    )


def _state_metrics(inputs: Inputs) -> DataFrame:
    return reports.aggregate_state_metrics(inputs.facts(), inputs.states())


def _publish_chart(
    inputs: Inputs, warehouse: Warehouse, build_chart: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return warehouse.publish(
        f"charts/{build_chart.__name__}", build_chart(_state_metrics(inputs))
    )
