"""Jobs that analyse the station feed."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.plans import geography, stations
from velocensus.schemas import STATION_KEYS
from velocensus.sources.directories import get_country_entries, parse_directories
from velocensus.sources.inputs import Inputs
from velocensus.sources.readings import deduplicate_reading_log
from velocensus.sources.weather import parse_weather, select_valid_temperatures


def readings_with_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """As-of join each station reading to the latest known temperature in its network's city.

    A temperature is valid for six hours. Unmatched readings are kept, with nulls.
    """
    inputs = Inputs(spark, input_dir)
    columns = ["reading_id", *STATION_KEYS, "observed_at", "free_bikes"]
    return _with_weather(
        deduplicate_reading_log(inputs.readings()).select(*columns), inputs
    )


def usage_by_temperature(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute bike departure and arrival rates per state and temperature band.

    Usage is the change in free bikes between two readings that are at most six hours apart.
    """
    inputs = Inputs(spark, input_dir)
    deltas = _with_weather(
        stations.compute_bike_count_deltas(inputs.readings()), inputs
    )
    return stations.usage_by_temperature(deltas, inputs.facts(), inputs.states())


def station_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the intervals in which a station had no bikes or no free slots.

    Capacity totals hide these outages. An outage ends at the station's next reading with a
    different status; an ongoing outage has no end time.
    """
    return stations.detect_outages(Inputs(spark, input_dir).readings())


def station_moves(
    spark: SparkSession, input_dir: str, least_km: float = 0.05
) -> DataFrame:
    """Detect station relocations, which can shift capacity between areas and cities.

    Returns the readings that are at least ``least_km`` from the station's previous valid location.
    """
    return stations.detect_station_moves(Inputs(spark, input_dir).readings(), least_km)


def approx_station_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct stations and networks reporting daily, and the all-time station count.

    The estimates have a standard error of under one percent.
    """
    return stations.estimate_reporting_counts(Inputs(spark, input_dir).readings())


def _with_weather(readings: DataFrame, inputs: Inputs) -> DataFrame:
    entries = get_country_entries(parse_directories(inputs.directories(), points=True))
    network_cities = geography.match_networks_to_cities(
        entries, inputs.facts(), geography.CITY_RADIUS_KM
    )
    networks = stations.get_reporting_networks(network_cities, inputs.readings())
    temperatures = select_valid_temperatures(parse_weather(inputs.weather()))
    return stations.with_city_weather(
        readings, networks, temperatures, inputs.readings()
    )
