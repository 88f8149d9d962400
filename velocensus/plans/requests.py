"""Build the HTTP requests for a run and summarise their outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.sources.directories import parse_directories
from velocensus.sources.services import TOO_MANY_REQUESTS, Endpoints


def build_requests(
    cities: DataFrame, entries: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Build the distinct weather and network detail URLs, with occurrence counts in ``uses``."""
    weather_requests = cities.select(
        endpoints.weather_url().alias("url"), F.lit("weather").alias("kind")
    )
    detail_requests = entries.filter("network_id IS NOT NULL").select(
        endpoints.detail_url().alias("url"), F.lit("detail").alias("kind")
    )
    return (
        weather_requests.unionByName(detail_requests)
        .groupBy("url", "kind")
        .agg(F.count("*").alias("uses"))
    )


def with_error(responses: DataFrame) -> DataFrame:
    """Add an ``error`` category based only on the HTTP status, or null on success."""
    error_expr = """CASE WHEN status IS NULL THEN 'no_answer'
                    WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error' END"""
    return responses.withColumn("error", F.expr(error_expr))


def count_outcomes(responses: DataFrame) -> DataFrame:
    """Count response outcomes per request kind.

    A directory can report rate limiting in the body of an HTTP 200 response.
    """
    polls = parse_directories(responses.filter("kind = 'directory'"))
    all_responses = polls.unionByName(
        responses.filter("kind <> 'directory'"), allowMissingColumns=True
    )
    is_rate_limited = (
        f"status <=> {TOO_MANY_REQUESTS} OR (throttled IS TRUE AND error IS NULL)"
    )
    return (
        with_error(all_responses)
        .withColumn("limited", F.expr(is_rate_limited))
        .groupBy("kind")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(error IS NULL AND NOT limited) AS succeeded"),
            F.expr("count_if(limited) AS rate_limited"),
            F.expr("count_if(error IS NOT NULL AND NOT limited) AS failed"),
        )
    )
