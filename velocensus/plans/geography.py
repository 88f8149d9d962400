"""Match networks, stations and cities by location instead of by name."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.geo import is_valid_point
from velocensus.functions.numbers import station_capacity
from velocensus.operators.areas import label_connected_areas
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.operators.proximity import mean_within_radius, find_nearest_site
from velocensus.schemas import POINT_COLUMNS, POLL_ORDER, RESPONSE_ORDER, STATION_KEYS
from velocensus.sources.details import explode_stations
from velocensus.sources.readings import HAS_READING_KEY
from velocensus.storage.scratch import materialize, materialize_with_metrics

CITY_RADIUS_KM = 10.0
WALKING_DISTANCE_KM = 0.5


def with_nearest_city(df: DataFrame, facts: DataFrame, radius_km: float) -> DataFrame:
    """Add the nearest city's ``city_id``, ``city``, ``bikes``, ``city_point`` and ``distance_km``.

    The columns are null if no city is within the radius. Ties go to the lowest id.
    """
    choice_expr = (
        "struct(id AS city_id, city, bikes, struct(lat, lon) AS city_point) AS choice"
    )
    cities = facts.selectExpr(*POINT_COLUMNS, choice_expr)
    nearest_df = find_nearest_site(df, cities, radius_km).select(
        *POINT_COLUMNS, "choice.*", "distance_km"
    )
    return lookup_join(df, nearest_df, POINT_COLUMNS)


def match_networks_to_cities(
    entries: DataFrame, facts: DataFrame, radius_km: float
) -> DataFrame:
    """Match each network to the stored city nearest to its latest directory location."""
    order = [*POLL_ORDER, "entry_idx"]
    locations = entries.filter("network_id IS NOT NULL").select(
        "network_id", *order, *POINT_COLUMNS
    )
    networks = materialize(
        get_latest_by_key(locations, ["network_id"], order).drop(*order)
    )
    return with_nearest_city(networks, facts, radius_km)


def get_current_stations(parsed_df: DataFrame) -> DataFrame:
    """Return the stations in each network's latest valid response, given ``parse_stations`` rows."""
    valid_df = parsed_df.filter("valid").select(
        "network_id", *RESPONSE_ORDER, "station_list"
    )
    return explode_stations(get_latest_by_key(valid_df, ["network_id"], RESPONSE_ORDER))


def capacity_per_city(matched_stations: DataFrame) -> DataFrame:
    """Aggregate the stations that ``with_nearest_city`` assigned to each city."""
    totals = (
        matched_stations.filter("city_id IS NOT NULL")
        .groupBy("city_id", "city", "bikes")
        .agg(
            F.count("*").alias("stations"),
            F.count_distinct("network_id").alias("networks"),
            F.sum("capacity").alias("capacity"),
        )
    )
    return totals.selectExpr(
        "city_id AS id",
        "city",
        "stations",
        "networks",
        "capacity",
        "bikes AS stored_bikes",
    )


def service_areas(readings: DataFrame, link_km: float) -> DataFrame:
    """Return each station's area, named by its lowest station key, with its size and capacity."""
    order = ["observed_at", "reading_id"]
    capacity = station_capacity("free_bikes", "empty_slots").alias("capacity")
    valid_df = readings.filter(HAS_READING_KEY).filter(is_valid_point())
    stations = get_latest_by_key(
        valid_df.select(*STATION_KEYS, *order, *POINT_COLUMNS, capacity),
        STATION_KEYS,
        order,
    )
    stations = materialize(stations.drop(*order))

    members = materialize(
        lookup_join(
            stations, label_connected_areas(stations, link_km), POINT_COLUMNS, "inner"
        )
    )
    areas = members.groupBy("area").agg(
        F.expr(
            "min(struct(network_id AS area_network, station_id AS area_station)) AS name"
        ),
        F.expr("count(*) AS area_stations"),
        F.expr("sum(capacity) AS area_capacity"),
    )
    return lookup_join(members, areas, ["area"], "inner").select(
        *STATION_KEYS, "name.*", "area_stations", "area_capacity"
    )


def fill_weather_gaps(facts: DataFrame, radius_km: float, max_steps: int) -> DataFrame:
    """Iteratively impute missing temperatures with the mean of neighbouring cities.

    Returns ``id``, ``weather`` and ``filled_in``: the step that imputed the value, or 0 if stored.

    A city that is still missing a value has no neighbour filled before the previous step, or it
    would already have been imputed. Each step therefore searches only the values set by the previous
    one. Cities with identical coordinates always get the same result, so they are processed together.
    """
    points = materialize(
        facts.filter(is_valid_point())
        .groupBy(*POINT_COLUMNS)
        .agg(
            F.expr("sum(weather) AS total"),
            F.expr("count(weather) AS weight"),
            F.expr("count_if(weather IS NULL) AS gaps"),
        )
    )
    frontier = points.filter("weight > 0").drop("gaps")
    missing_df = points.filter("gaps > 0").select(*POINT_COLUMNS, "gaps")
    filled_dfs = [
        points.selectExpr(*POINT_COLUMNS, "total AS mean", "0 AS step").limit(0)
    ]
    for step in range(1, max_steps + 1):
        means_df = mean_within_radius(missing_df, frontier, radius_km)
        means_df, metrics = materialize_with_metrics(means_df, reached=F.count("mean"))
        if not metrics["reached"]:
            break
        newly_filled_df = means_df.filter("mean IS NOT NULL")
        filled_dfs.append(
            newly_filled_df.selectExpr(*POINT_COLUMNS, "mean", f"{step} AS step")
        )
        frontier = newly_filled_df.selectExpr(
            *POINT_COLUMNS, "mean * gaps AS total", "gaps AS weight"
        )
        missing_df = means_df.filter("mean IS NULL").drop("mean")

    imputed_df = lookup_join(
        facts.filter("weather IS NULL"),
        reduce(DataFrame.unionByName, filled_dfs),
        POINT_COLUMNS,
    )
    stored_df = facts.filter("weather IS NOT NULL").selectExpr(
        "id", "weather", "0 AS filled_in"
    )
    return stored_df.unionByName(
        imputed_df.selectExpr("id", "mean AS weather", "step AS filled_in")
    )
