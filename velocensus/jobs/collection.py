"""Jobs that plan requests, fetch the responses and append them to the raw tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus import schemas
from velocensus.jobs import steps
from velocensus.operators.keyed import lookup_join
from velocensus.operators.numbering import with_position
from velocensus.plans import scrape
from velocensus.plans.requests import count_outcomes, build_requests, with_error
from velocensus.session import run_concurrently
from velocensus.sources import directories
from velocensus.sources.inputs import Inputs
from velocensus.sources.recorded import RecordedResponseSource
from velocensus.sources.services import RESPONSE_SCHEMA, ResponseSource, Endpoints
from velocensus.storage.scratch import materialize, materialize_with_metrics
from velocensus.storage.tables import StoredTable
from velocensus.storage.warehouse import Warehouse

# Target batch size: roughly how many live requests may have to be repeated after an interruption.
REQUESTS_PER_WAVE = 2_000

_LOG_SCHEMA = (
    "collection INT, kind STRING, requests BIGINT, succeeded BIGINT, "
    "rate_limited BIGINT, failed BIGINT"
)


def request_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    endpoints: Endpoints = Endpoints(),
) -> DataFrame:
    """Write the distinct weather and detail requests derived from the pages and directories.

    Weather is requested for every scraped city, loaded or not, and details for every home-country
    network in a feed's latest poll. ``uses`` counts the cities or networks that share a URL.
    """
    return _publish_request_plan(
        *steps.open_folders(spark, input_dir, output_dir), endpoints
    )


def fetch_payloads(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: ResponseSource | None = None,
    endpoints: Endpoints = Endpoints(),
    waves: int = 1,
) -> DataFrame:
    """Execute each planned request once and store the responses.

    Without a ``source``, responses are replayed from the input logs. A rerun with the same
    ``output_dir`` fetches only the responses that are not already stored.
    """
    inputs, warehouse = steps.open_folders(spark, input_dir, output_dir)
    source = source or RecordedResponseSource(
        inputs, endpoints, kinds=["detail", "weather"]
    )
    requests = _publish_request_plan(inputs, warehouse, endpoints).select("url", "kind")
    responses = fetch_uncached(
        requests, source, warehouse.table("responses", RESPONSE_SCHEMA), waves
    )
    return with_error(responses.drop("fetched_at"))


def live_collection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    source: ResponseSource | None = None,
    endpoints: Endpoints = Endpoints(),
    waves: int = 1,
    page_urls: Sequence[str] = (),
    feed_ids: Sequence[int] = (),
) -> DataFrame:
    """Fetch pages, weather, directories and details, and append them to the four raw tables.

    ``page_urls`` and ``feed_ids`` default to those in the input logs. Pass ``LiveResponseSource``
    as the ``source`` to call the services; without a source, the input logs are replayed as a dry
    run. Each run on an ``output_dir`` starts a new collection, or resumes the previous one if it
    was interrupted.

    Returns the counts of successful, rate-limited and otherwise failed requests for each kind.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir)
    log = warehouse.table("collection_log", _LOG_SCHEMA)
    run_number = log.read().selectExpr("coalesce(max(collection), 0) + 1").first()[0]
    run = _CollectionRun(inputs, warehouse, run_number, source, endpoints, waves)
    city_responses, feed_responses = run_concurrently(
        spark,
        lambda: run.pages_and_weather(_pages_to_fetch(inputs, page_urls)),
        lambda: run.directories_and_details(_feeds_to_poll(inputs, feed_ids)),
    )
    outcomes = count_outcomes(city_responses.unionByName(feed_responses))
    return log.append(outcomes.select(F.lit(run_number).alias("collection"), "*"))


def fetch_uncached(
    requests: DataFrame,
    source: ResponseSource,
    cache_table: StoredTable,
    waves: int = 1,
) -> DataFrame:
    """Return the responses to distinct requests, fetching only cache misses from the source.

    The source's output is only ever written, so later Spark actions cannot resend the requests.
    Each batch is written separately, so an interruption loses at most one. ``waves`` is the minimum
    number of batches. It is raised as needed to keep batches small, except for recorded responses,
    which are free to replay.
    """
    if waves < 1:
        raise ValueError("There must be at least one wave.")
    uncached = requests.join(cache_table.read(), "url", "left_anti")
    uncached, metrics = materialize_with_metrics(uncached, count=F.count("*"))
    if not isinstance(source, RecordedResponseSource):
        waves = max(waves, math.ceil(metrics["count"] / REQUESTS_PER_WAVE))
    batched = uncached.withColumn("wave", F.expr(f"pmod(xxhash64(url), {waves})"))
    if waves > 1:
        batched = materialize(batched.orderBy("wave"))
    for batch_id in range(waves):
        cache_table.append(
            source(batched.filter(F.col("wave") == batch_id).drop("wave"))
        )
    return cache_table.read().join(requests, "url", "left_semi")


@dataclass(frozen=True)
class _CollectionRun:
    """A numbered collection run across all services. Each step is idempotent."""

    inputs: Inputs
    warehouse: Warehouse
    number: int
    source: ResponseSource | None
    endpoints: Endpoints
    waves: int

    def pages_and_weather(self, page_urls: DataFrame) -> DataFrame:
        """Fetch the pages, then the weather for the cities they list. Returns all responses."""
        page_responses, pages = self._fetch(page_urls, "page", F.col("url"))
        pages = pages.withColumn(
            "html", F.expr("if(status BETWEEN 200 AND 299, body, NULL)")
        )
        pages = self._log("city_pages", pages.drop("body"), order=["place"])

        points = (
            scrape.deduplicate_listed_cities(scrape.validate_rows(pages))
            .select(*schemas.POINT_COLUMNS)
            .distinct()
        )
        weather_responses, weather = self._fetch(
            points, "weather", self.endpoints.weather_url()
        )
        self._log("weather_responses", weather)
        return page_responses.unionByName(weather_responses)

    def directories_and_details(self, feeds: DataFrame) -> DataFrame:
        """Poll the feeds, then fetch their home-country network details. Returns all responses."""
        poll_responses, polls = self._fetch(
            feeds, "directory", self.endpoints.directory_url()
        )
        polls = self._log("directory_responses", polls)

        entries = directories.get_country_entries(directories.parse_directories(polls))
        networks = entries.select(*schemas.POLL_NETWORK_KEYS).dropna().distinct()
        detail_responses, details = self._fetch(
            networks, "detail", self.endpoints.detail_url()
        )
        self._log("detail_responses", details)
        return poll_responses.unionByName(detail_responses)

    def _fetch(
        self, targets: DataFrame, kind: str, url: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch each distinct URL and return the responses and the targets joined to them."""
        targets_with_url = materialize(targets.withColumn("url", url))
        requests = (
            targets_with_url.select("url").distinct().withColumn("kind", F.lit(kind))
        )
        source = self.source or RecordedResponseSource(
            self.inputs, self.endpoints, [kind]
        )
        cache_table = self.warehouse.table(
            f"collections/{self.number}/{kind}", RESPONSE_SCHEMA
        )
        responses = fetch_uncached(requests, source, cache_table, self.waves)
        return responses, lookup_join(targets_with_url, responses, ["url"], "inner")

    def _log(
        self, table_name: str, responses: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append responses to a raw table with new ids and return this collection's rows.

        The append is skipped if an interrupted run has already written them.
        """
        table = self.warehouse.table(
            table_name, f"{schemas.TABLES[table_name]}, collection INT"
        )
        existing = table.read()
        id_column = existing.columns[0]
        max_id, last_collection = existing.agg(
            F.max(id_column), F.max("collection")
        ).first()
        if last_collection == self.number:
            return existing.filter(F.col("collection") == self.number)
        if order:
            numbered = with_position(responses, order)
        else:
            numbered = responses.withColumn("pos", F.monotonically_increasing_id())
        new_id = F.col("pos") + ((max_id or 0) + 1)
        new_rows = numbered.withColumns(
            {id_column: new_id, "collection": F.lit(self.number)}
        )
        return table.append(new_rows.select(*existing.columns))


def _pages_to_fetch(inputs: Inputs, urls: Sequence[str]) -> DataFrame:
    if urls:
        pages = inputs.spark.createDataFrame(
            enumerate(urls), "page_id BIGINT, url STRING"
        )
    else:
        pages = inputs.table("city_pages")
    return pages.groupBy("url").agg(F.min("page_id").alias("place"))


def _feeds_to_poll(inputs: Inputs, feed_ids: Sequence[int]) -> DataFrame:
    if feed_ids:
        return inputs.spark.createDataFrame(zip(set(feed_ids)), "feed_id BIGINT")
    return inputs.table("directory_responses").select("feed_id").distinct()


def _publish_request_plan(
    inputs: Inputs, warehouse: Warehouse, endpoints: Endpoints
) -> DataFrame:
    cities = scrape.deduplicate_listed_cities(scrape.validate_rows(inputs.pages()))
    entries = directories.get_country_entries(
        directories.parse_distinct_polls(inputs.current_directories())
    )
    return warehouse.publish("requests", build_requests(cities, entries, endpoints))
