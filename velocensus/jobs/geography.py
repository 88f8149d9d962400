"""Geospatial jobs that match on coordinates where labels are unreliable."""

from pyspark.sql import DataFrame, SparkSession

from velocensus.jobs.steps import open_folders
from velocensus.plans import geography
from velocensus.plans.geography import CITY_RADIUS_KM, WALKING_DISTANCE_KM
from velocensus.sources.details import parse_stations
from velocensus.sources.directories import get_country_entries, parse_directories
from velocensus.sources.inputs import Inputs
from velocensus.storage.scratch import materialize


def network_cities(
    spark: SparkSession, input_dir: str, radius_km: float = CITY_RADIUS_KM
) -> DataFrame:
    """Match each home-country network to the nearest stored city within the radius.

    A network's coordinates come from its latest directory entry. Unmatched networks have nulls.
    """
    inputs = Inputs(spark, input_dir)
    entries = get_country_entries(parse_directories(inputs.directories(), points=True))
    matches = geography.match_networks_to_cities(entries, inputs.facts(), radius_km)
    return matches.select("network_id", "city_id", "city", "distance_km")


def capacity_by_nearest_city(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    radius_km: float = CITY_RADIUS_KM,
) -> DataFrame:
    """Aggregate station capacity by nearest stored city, so all competing networks are counted.

    Stations with no city within the radius are quarantined.
    """
    inputs, warehouse = open_folders(spark, input_dir, output_dir)
    stations = materialize(
        geography.get_current_stations(parse_stations(inputs.details()))
    )
    station_cities = materialize(
        geography.with_nearest_city(stations, inputs.facts(), radius_km)
    )
    unmatched_stations = station_cities.filter("city_id IS NULL").select(
        *stations.columns
    )
    warehouse.set_aside("stations_without_city", unmatched_stations)
    return geography.capacity_per_city(station_cities)


def service_areas(
    spark: SparkSession, input_dir: str, link_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Cluster stations within walking distance of each other into areas, across all networks.

    Each area is a connected component, so its overall extent is unbounded. Returns each station's
    latest valid coordinates with its area's name, station count and capacity.
    """
    return geography.service_areas(Inputs(spark, input_dir).readings(), link_km)


def weather_gap_fill(
    spark: SparkSession,
    input_dir: str,
    radius_km: float = CITY_RADIUS_KM,
    iterations: int = 5,
) -> DataFrame:
    """Iteratively impute missing city temperatures from neighbouring cities.

    In each iteration, a city without a value takes the mean of its neighbours' non-null values.
    ``filled_in`` is that iteration, 0 for a stored value or null for a city that was never filled.
    """
    return geography.fill_weather_gaps(
        Inputs(spark, input_dir).facts(), radius_km, iterations
    )
