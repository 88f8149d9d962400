"""Per-state metrics and chart datasets.

Means are unweighted. Each metric ignores nulls independently and is null if all its inputs are,
because an unenriched city has unknown capacity rather than zero bikes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocensus.functions.numbers import band_start, power_of_ten_below
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.schemas import CITY_STATE_KEYS, POINT_COLUMNS


def with_state(facts: DataFrame, states: DataFrame, how: str = "inner") -> DataFrame:
    """Add each row's ``state``. An inner join drops rows whose ``state_id`` is unknown."""
    return facts.join(states.withColumnRenamed("id", "state_id"), "state_id", how)


def aggregate_state_metrics(
    facts: DataFrame, states: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate the per-state metrics for the summary and all four charts in a single pass."""
    return (
        with_state(facts, states)
        .groupBy(*group_columns, "state")
        .agg(
            F.expr("avg(weather) AS avg_weather"),
            F.expr("avg(bikes) AS avg_bikes"),
            F.expr("sum(pop) AS total_pop"),
            F.expr("sum(pop) FILTER (WHERE bikes IS NOT NULL) AS served_pop"),
        )
    )


def summary(figures: DataFrame) -> DataFrame:
    """Return mean temperature, mean capacity and total population per state."""
    return figures.select("state", "avg_weather", "avg_bikes", "total_pop")


def capacity_bars(figures: DataFrame) -> DataFrame:
    """Return bar chart data for mean capacity per state, plotting nulls as 0."""
    return _build_bar_chart_data(
        figures, "avg_bikes", "coalesce(avg_bikes, 0D) AS value"
    )


def population_bars(figures: DataFrame) -> DataFrame:
    """Return bar chart data for the population of bike-share cities, in states that have any."""
    return _build_bar_chart_data(
        figures.filter("avg_bikes IS NOT NULL"), "served_pop AS value"
    )


def population_scatter(figures: DataFrame) -> DataFrame:
    """Return scatter plot data for total population against mean capacity per state."""
    return figures.selectExpr("state AS label", "total_pop AS x", "avg_bikes AS y")


def weather_scatter(figures: DataFrame) -> DataFrame:
    """Return scatter plot data for mean temperature against mean capacity per state."""
    return figures.selectExpr("state AS label", "avg_weather AS x", "avg_bikes AS y")


CHARTS = (capacity_bars, population_bars, population_scatter, weather_scatter)


def _build_bar_chart_data(figures: DataFrame, *value_exprs: str) -> DataFrame:
    # This unpartitioned window only receives one row per state.
    bar_no_expr = "row_number() OVER (ORDER BY state) AS bar_no"
    return figures.selectExpr(
        "state AS label", bar_no_expr, *value_exprs
    ).sortWithinPartitions("bar_no")


def compute_coverage(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute bike-share and temperature coverage per state, plus an ``ALL`` total row."""
    count_exprs = {
        "cities": "count(*)",
        "served_cities": "count(bikes)",
        "measured_cities": "count(weather)",
    }
    metric_exprs = count_exprs | {
        "total_pop": "sum(pop)",
        "served_pop": "sum(pop) FILTER (WHERE bikes IS NOT NULL)",
        "total_bikes": "sum(bikes)",
        "degree_people": "sum(weather * pop) FILTER (WHERE pop > 0)",
        "measured_pop": "sum(pop) FILTER (WHERE pop > 0 AND weather IS NOT NULL)",
    }
    aggregations = [F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()]
    per_state = with_state(facts, states).groupBy("state").agg(*aggregations)
    grand_total = per_state.selectExpr(
        "'ALL' AS state", *(f"sum({name}) AS {name}" for name in metric_exprs)
    )
    coverage = per_state.selectExpr("false AS is_total", "*").unionByName(
        grand_total.fillna(0, list(count_exprs)).selectExpr("true AS is_total", "*")
    )
    return coverage.selectExpr(
        "* EXCEPT (degree_people, measured_pop)",
        "if(total_pop > 0, 100000D * total_bikes / total_pop, NULL) AS bikes_per_100k",
        "degree_people / measured_pop AS weighted_weather",
    )


def rank_top_cities(facts: DataFrame, states: DataFrame, top_n: int) -> DataFrame:
    """Rank each state's top cities by capacity, and its most populous without bike share."""
    cities = get_latest_by_key(
        facts.select(*CITY_STATE_KEYS, "id", "pop", "bikes"), CITY_STATE_KEYS, ["id"]
    )
    candidates = with_state(cities, states).selectExpr(
        "*",
        "if(bikes IS NULL, 'largest_unserved', 'most_bikes') AS ranking",
        "coalesce(bikes, pop) AS score",
    )
    # Spark pushes the rank limit down into each task before shuffling by state.
    rank_window = Window.partitionBy("state", "ranking").orderBy(F.desc("score"), "id")
    ranked = candidates.filter("score IS NOT NULL").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("place") <= top_n).select(
        "state", "ranking", "place", "id", "city", "pop", "bikes"
    )


def population_weather_grid(facts: DataFrame) -> DataFrame:
    """Aggregate bike-share presence and capacity by population magnitude and temperature band."""
    cells = facts.filter("pop > 0 AND weather IS NOT NULL").groupBy(
        power_of_ten_below(F.col("pop")).alias("pop_from"),
        band_start("weather").alias("weather_from"),
    )
    return cells.agg(
        F.expr("count(*) AS cities"),
        F.expr("count(bikes) AS served_cities"),
        F.expr("sum(pop) AS total_pop"),
        F.expr("avg(bikes) AS avg_bikes"),
    )


def aggregate_daily_weather(
    facts: DataFrame, states: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Compute the mean of city daily means and the min and max temperature per state and day.

    Both sides are pre-aggregated by coordinates to avoid join fan-out when many responses and
    many cities share a point.
    """
    daily_temperatures = (
        temperatures.distinct()
        .groupBy(*POINT_COLUMNS, F.expr("date(fetched_at) AS fetch_day"))
        .agg(
            F.expr("avg(temperature) AS mean"),
            F.expr("min(temperature) AS low"),
            F.expr("max(temperature) AS high"),
        )
    )
    city_counts = (
        with_state(facts, states)
        .groupBy(*POINT_COLUMNS, "state")
        .agg(F.expr("count(*) AS stored"))
    )
    return (
        lookup_join(daily_temperatures, city_counts, POINT_COLUMNS, "inner")
        .groupBy("state", "fetch_day")
        .agg(
            F.expr("sum(stored) AS cities"),
            F.expr("sum(mean * stored) / sum(stored) AS avg_weather"),
            F.expr("min(low) AS min_weather"),
            F.expr("max(high) AS max_weather"),
        )
    )


def replace_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite the days present in ``updates`` and recompute ``previous_avg``."""
    retained = existing.join(
        updates.select("fetch_day").distinct(), "fetch_day", "left_anti"
    )
    state_window = "OVER (PARTITION BY state ORDER BY fetch_day)"
    previous_avg_expr = f"if(lag(fetch_day) {state_window} = fetch_day - 1, lag(avg_weather) {state_window}, NULL)"
    return updates.unionByName(retained).selectExpr(
        "*", f"{previous_avg_expr} AS previous_avg"
    )
