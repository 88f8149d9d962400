"""Data quality checks for the stored tables and their upstream services."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.clock import hour_start
from velocensus.functions.geo import is_valid_point
from velocensus.functions.text import bare_name
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.plans.reports import with_state
from velocensus.schemas import CITY_STATE_KEYS
from velocensus.sources.services import TOO_MANY_REQUESTS


def violations(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per fact row and validation rule that it violates."""
    duplicates = (
        facts.groupBy(*CITY_STATE_KEYS)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    rules = {
        "unknown_state": F.expr("state IS NULL"),
        "repeated_city": F.expr("id > first_id"),
        "bad_point": ~is_valid_point(),
        "bad_pop": F.expr("pop IS NULL OR pop <= 0"),
        "negative_bikes": F.expr("bikes < 0"),
    }
    violated_rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    return (
        with_state(lookup_join(facts, duplicates, CITY_STATE_KEYS), states, "left")
        .select("id", violated_rule.alias("violation"), "city", "state_id")
        .filter("violation IS NOT NULL")
    )


def reconcile_load(
    records: DataFrame, facts: DataFrame, states: DataFrame
) -> DataFrame:
    """Report the load status of each city and state when loading resumes at the stored row count."""
    offset = facts.count()
    stored_df = with_state(facts, states).select("city", "state", "id")
    combined_df = stored_df.unionByName(
        records.select("city", "state", "pos"), allowMissingColumns=True
    )
    load_status = F.expr(f"""CASE WHEN pos IS NULL THEN 'unlisted'
                 WHEN pos < {offset} THEN if(stored_rows > 0, 'loaded', 'missed')
                 ELSE if(stored_rows > 0, 'will_repeat', 'pending') END""")
    return (
        combined_df.groupBy("city", "state")
        .agg(F.count("id").alias("stored_rows"), F.max("pos").alias("pos"))
        .withColumn("verdict", load_status)
    )


def find_coordinate_repairs(
    facts: DataFrame, states: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find cities whose stored and listed coordinates differ, and classify each mismatch."""
    join_keys = ["city", "state"]
    listed_df = get_latest_by_key(
        cities.selectExpr(*join_keys, "place", "struct(lat, lon) AS listed"),
        join_keys,
        ["place"],
    )
    mismatched_df = lookup_join(
        with_state(facts, states), listed_df, join_keys, "inner"
    ).filter("NOT (lat <=> listed.lat AND lon <=> listed.lon)")
    problem_expr = """CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
                      WHEN lat = listed.lon AND lon = listed.lat THEN 'swapped'
                      ELSE 'moved' END AS problem"""
    return mismatched_df.selectExpr(
        "id",
        *join_keys,
        "lat",
        "lon",
        "listed.lat AS listed_lat",
        "listed.lon AS listed_lon",
        problem_expr,
    )


def find_unmatched_labels(
    feed_labels: DataFrame, facts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Find labels that match no stored city, and report whether the source pages list the city."""
    stored_df = facts.selectExpr("city AS name", "true AS stored")
    listed_df = cities.selectExpr("city AS name", "false AS stored")
    known_names = (
        stored_df.unionByName(listed_df)
        .groupBy("name")
        .agg(F.bool_or("stored").alias("stored"))
    )
    reason_expr = "if(stored IS NULL, 'unknown', 'not_loaded') AS reason"
    return (
        lookup_join(
            feed_labels.withColumn("name", bare_name("label")), known_names, ["name"]
        )
        .filter("stored IS NOT TRUE")
        .selectExpr("feed_id", "label", "name", "capacity", reason_expr)
    )


def summarize_service_health(
    directories: DataFrame, details: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count parsed responses and their outcomes per service and clock hour."""

    def get_response_outcomes(
        service: str, parsed_df: DataFrame, id_col: str, unusable_expr: str
    ) -> DataFrame:
        per_response = parsed_df.groupBy(
            id_col, "fetched_at", "status", F.expr(f"{unusable_expr} AS unusable")
        )
        return per_response.count().drop(id_col).withColumn("service", F.lit(service))

    responses = reduce(
        DataFrame.unionByName,
        [
            get_response_outcomes(
                "directory", directories, "poll_id", "entries IS NULL"
            ),
            get_response_outcomes("detail", details, "response_id", "NOT valid"),
            get_response_outcomes(
                "weather", weather, "response_id", "temperature IS NULL"
            ),
        ],
    )
    return responses.groupBy(
        "service", hour_start("fetched_at").alias("hour_start")
    ).agg(
        F.expr("count(*) AS responses"),
        F.expr("sum(count - 1) AS repeats"),
        F.expr(f"count_if(status = {TOO_MANY_REQUESTS}) AS refused"),
        F.expr("count_if(status IS NULL) AS unanswered"),
        F.expr("count_if(unusable) AS unusable"),
    )
