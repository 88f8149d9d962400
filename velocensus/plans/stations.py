"""Usage, outage and coverage metrics derived from the station feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.clock import HOUR, seconds_between, time_bucket
from velocensus.functions.geo import great_circle_km, is_valid_point
from velocensus.functions.numbers import band_start
from velocensus.operators.as_of import as_of_join
from velocensus.operators.keyed import (
    get_latest_by_key,
    lookup_join,
    skew_aware_lookup_join,
)
from velocensus.operators.sequences import measure_key_skew, compute_runs
from velocensus.plans.reports import with_state
from velocensus.schemas import POINT_COLUMNS, STATION_KEYS
from velocensus.sources.readings import (
    HAS_READING_KEY,
    apply_per_station,
    with_previous_reading,
)
from velocensus.storage.scratch import materialize

WEATHER_LOOKBACK = 6 * HOUR
MAX_USAGE_GAP = 6 * HOUR

# Target number of rows per salt bucket (lane) when salting a city's readings.
READINGS_PER_LANE = 2_000_000

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14


def get_reporting_networks(network_cities: DataFrame, readings: DataFrame) -> DataFrame:
    """Return networks with readings and a matched city, with the city's coordinates and ``lanes``.

    ``lanes`` is the number of salt buckets. The as-of join already partitions by time bucket, so
    it is sized from the city's largest time bucket.
    """
    time_slice = time_bucket("observed_at", WEATHER_LOOKBACK).alias("slice")
    reading_counts = readings.groupBy("network_id", time_slice).count()
    reading_counts = materialize(
        network_cities.filter("city_id IS NOT NULL").join(reading_counts, "network_id")
    )
    city_slice_counts = reading_counts.groupBy("city_id", "slice").agg(
        F.sum("count").alias("count")
    )
    salt_bucket_counts = city_slice_counts.groupBy("city_id").agg(
        F.expr(f"ceil(max(count) / {READINGS_PER_LANE}) AS lanes")
    )
    reporting_networks = reading_counts.select(
        "network_id", "city_id", "city_point"
    ).distinct()
    return lookup_join(
        reporting_networks, salt_bucket_counts, ["city_id"], "inner"
    ).select("network_id", "city_id", "city_point.*", "lanes")


def with_city_weather(
    readings: DataFrame,
    networks: DataFrame,
    temperatures: DataFrame,
    source_log: DataFrame | None = None,
) -> DataFrame:
    """Enrich each reading with its network's city and that city's last known temperature.

    Readings for skewed cities are salted, and the weather is replicated to every salt bucket.
    Weather is first deduplicated by timestamp: a week at one row per second fits in one bucket.

    Tasks are sized by counting the readings or, more cheaply, their ``source_log`` if given.
    """
    skew_stats = measure_key_skew(
        readings if source_log is None else source_log, ["network_id"]
    )
    networks = materialize(networks)
    cities = networks.drop("network_id").distinct()
    city_weather = lookup_join(temperatures, cities, POINT_COLUMNS, "inner").drop(
        *POINT_COLUMNS
    )
    salted_weather = get_latest_by_key(
        city_weather, ["city_id", "fetched_at"], ["response_id"]
    ).selectExpr(
        "city_id",
        "explode(sequence(0L, lanes - 1)) AS lane",
        "temperature",
        "fetched_at AS weather_at",
    )
    # Readings without a city have no weather to match, so they can be spread across partitions.
    salt = F.expr("if(lanes IS NULL, reading_id, pmod(xxhash64(reading_id), lanes))")
    events = skew_aware_lookup_join(
        readings, networks.drop(*POINT_COLUMNS), ["network_id"], skew_stats
    )
    return as_of_join(
        events.withColumn("lane", salt),
        materialize(salted_weather),
        ["city_id", "lane"],
        "observed_at",
        "weather_at",
        WEATHER_LOOKBACK,
        event_count=skew_stats.ordinary + skew_stats.hot,
    ).drop("lane", "lanes")


def compute_bike_count_deltas(readings: DataFrame) -> DataFrame:
    """Add ``moved``, the absolute change in free bikes since the station's previous reading.

    Readings with no previous reading within ``MAX_USAGE_GAP`` are dropped.
    """
    gap_seconds = seconds_between(
        F.col("previous.observed_at"), F.col("observed_at")
    ).cast("double")
    return (
        with_previous_reading(readings, ["free_bikes"], F.expr("free_bikes >= 0"))
        .withColumns(
            {
                "seconds": gap_seconds,
                "moved": F.expr("abs(free_bikes - previous.free_bikes)"),
            }
        )
        .filter(F.col("seconds") <= MAX_USAGE_GAP)
    )


def usage_by_temperature(
    deltas: DataFrame, facts: DataFrame, states: DataFrame
) -> DataFrame:
    """Aggregate weather-enriched ``compute_bike_count_deltas`` by state and temperature band."""
    per_city = (
        deltas.filter("temperature IS NOT NULL")
        .groupBy("city_id", band_start("temperature").alias("weather_from"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("sum(moved) AS moved"),
            F.expr("sum(seconds) AS seconds"),
        )
    )
    return (
        per_city.join(
            with_state(facts, states).selectExpr("id AS city_id", "state"), "city_id"
        )
        .groupBy("state", "weather_from")
        .agg(
            F.expr("sum(pairs) AS pairs"),
            F.expr("sum(moved) AS bikes_moved"),
            F.expr(f"sum(moved) / (sum(seconds) / {HOUR}) AS moved_per_hour"),
        )
    )


def detect_outages(readings: DataFrame) -> DataFrame:
    """Return the intervals during which a station was ``empty`` or ``full``."""
    outage_kind = F.expr(
        "CASE WHEN free_bikes = 0 THEN 'empty' WHEN empty_slots = 0 THEN 'full' END"
    )

    def find_outage_intervals(
        station_readings: DataFrame, sliced: bool, row_count: int
    ) -> DataFrame:
        classified_readings = station_readings.withColumn("kind", outage_kind)
        runs = compute_runs(
            classified_readings, STATION_KEYS, "observed_at", "kind", sliced, row_count
        )
        return runs.filter("kind IS NOT NULL")

    return apply_per_station(readings, find_outage_intervals).selectExpr(
        *STATION_KEYS, "started_at", "ended_at", "kind", "length AS readings"
    )


def detect_station_moves(readings: DataFrame, min_distance_km: float) -> DataFrame:
    """Return readings at least ``min_distance_km`` from the station's previous valid location."""
    return (
        with_previous_reading(readings, POINT_COLUMNS, is_valid_point())
        .withColumn("here", F.struct(*POINT_COLUMNS))
        .withColumn("distance_km", great_circle_km("previous", "here"))
        .filter(F.col("distance_km") >= min_distance_km)
        .selectExpr(
            *STATION_KEYS,
            "observed_at",
            "previous.lat AS from_lat",
            "previous.lon AS from_lon",
            *POINT_COLUMNS,
            "distance_km",
        )
    )


def estimate_reporting_counts(readings: DataFrame) -> DataFrame:
    """Estimate daily distinct stations and networks, and cumulative distinct stations."""
    daily_sketches = (
        readings.filter(HAS_READING_KEY)
        .groupBy(F.expr("date(observed_at) AS report_day"))
        .agg(
            F.hll_sketch_agg(F.xxhash64(*STATION_KEYS), SKETCH_BITS).alias(
                "station_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64("network_id"), SKETCH_BITS).alias(
                "network_sketch"
            ),
        )
    )
    # A running union of the daily sketches avoids rescanning the readings.
    cumulative_sketch_expr = "hll_union_agg(station_sketch) OVER (ORDER BY report_day)"
    return daily_sketches.selectExpr(
        "report_day",
        "hll_sketch_estimate(station_sketch) AS stations",
        "hll_sketch_estimate(network_sketch) AS networks",
        f"hll_sketch_estimate({cumulative_sketch_expr}) AS stations_so_far",
    )
