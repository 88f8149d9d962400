"""Streaming jobs that monitor poll completeness and service throttling."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.functions.clock import DAY, MINUTE, time_bucket
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.schemas import POLL_NETWORK_KEYS, RESPONSE_ORDER, SERVICES
from velocensus.sources.details import parse_details
from velocensus.sources.directories import get_country_entries, parse_directories
from velocensus.sources.services import TOO_MANY_REQUESTS
from velocensus.storage.tables import KeyedOutput
from velocensus.streaming.runner import TriggerConfig, StreamRun

RESPONSE_TIMEOUT = 10 * MINUTE
EPISODE_GAP = 10 * MINUTE

_POLLED_NETWORK_SCHEMA = "poll_id BIGINT, network_id STRING"
_EPISODE_SCHEMA = (
    "service STRING, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, refusals BIGINT"
)


def _get_earliest_responses(rows: DataFrame) -> DataFrame:
    earliest = rows.groupBy(*POLL_NETWORK_KEYS, "polled_at").agg(
        F.expr(
            "min(if(response_id IS NULL, NULL, struct(answered_at, response_id))) AS answer"
        )
    )
    return earliest.select(
        *POLL_NETWORK_KEYS, "polled_at", "answer.response_id", "answer.answered_at"
    )


POLL_COMPLETENESS = KeyedOutput(
    "poll_completeness",
    f"{_POLLED_NETWORK_SCHEMA}, polled_at TIMESTAMP_NTZ, response_id BIGINT, answered_at TIMESTAMP_NTZ",
    _get_earliest_responses,
    lambda: time_bucket("polled_at", DAY),
)
_EVENTS = KeyedOutput(
    "events",
    f"{_POLLED_NETWORK_SCHEMA}, fetched_at TIMESTAMP_NTZ, response_id BIGINT, slot BIGINT",
    lambda rows: rows.distinct(),
    lambda: time_bucket("fetched_at", DAY),
    sort_by=["slot"],
)
_REFUSALS = KeyedOutput(
    "refusals",
    "service STRING, id BIGINT, fetched_at TIMESTAMP_NTZ",
    lambda rows: rows.distinct(),
    lambda: time_bucket("fetched_at", DAY),
)
# A slot's refusal count never decreases, so the version with the highest count is the latest.
_SLOTS = KeyedOutput(
    "slots",
    f"{_EPISODE_SCHEMA}, slot BIGINT",
    lambda rows: get_latest_by_key(rows, ["service", "slot"], ["refusals"]),
    lambda: time_bucket("first_at", DAY),
)


def stream_poll_completeness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each network listed in a poll to its first valid response within ten minutes, if any.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both
    sides are stored in a state table, and each micro-batch rejoins only the affected networks.
    """
    run = StreamRun(spark, input_dir, output_dir, "poll_completeness", trigger)
    event_state = run.memory(_EVENTS)
    output_table = run.output(POLL_COMPLETENESS)

    def process_batch(batch: DataFrame) -> None:
        new_events = event_state.merge(
            batch.withColumn("slot", time_bucket("fetched_at", RESPONSE_TIMEOUT))
        )
        # A listing and any response within the timeout are at most one time slot apart.
        candidate_slots = (
            new_events.selectExpr("explode(sequence(slot - 1, slot + 1))")
            .distinct()
            .collect()
        )
        day_partitions = {slot * RESPONSE_TIMEOUT // DAY for (slot,) in candidate_slots}
        slots_sql = ", ".join(str(slot) for (slot,) in candidate_slots) or "NULL"
        candidate_events = event_state.read_unresolved(day_partitions).filter(
            f"slot IN ({slots_sql})"
        )
        output_table.merge(
            _join_timely_responses(
                candidate_events, new_events.select(*POLL_NETWORK_KEYS).distinct()
            )
        )

    directories, details = run.follow("directory_responses", "detail_responses")
    listings = get_country_entries(parse_directories(directories)).select(
        *POLL_NETWORK_KEYS, "fetched_at"
    )
    responses = (
        parse_details(details)
        .filter("valid")
        .select(*POLL_NETWORK_KEYS, *RESPONSE_ORDER)
    )
    run.process(
        listings.dropna().unionByName(responses, allowMissingColumns=True),
        process_batch,
    )
    return output_table.read()


def stream_throttle_episodes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each service's HTTP 429 responses less than ten minutes apart into episodes.

    A session window would put all of a service's throttled responses in one task. Instead, they are
    counted in tumbling windows (slots) the size of the gap, and adjacent slots are merged; a slot
    never spans two episodes. The responses are stored in a state table partitioned by day, and each
    micro-batch recounts only the affected days.
    """
    run = StreamRun(spark, input_dir, output_dir, "throttle_episodes", trigger)
    logs = run.follow(*(f"{service}_responses" for service in SERVICES))
    throttled_responses = [
        log.filter(F.col("status") == TOO_MANY_REQUESTS).selectExpr(
            f"'{service}' AS service", f"{log.columns[0]} AS id", "fetched_at"
        )
        for service, log in zip(SERVICES, logs)
    ]
    refusal_state = run.memory(_REFUSALS)
    slot_state = run.memory(_SLOTS)
    episodes = run.warehouse.table("throttle_episodes", _EPISODE_SCHEMA)

    def process_batch(batch: DataFrame) -> None:
        refusal_state.merge(batch)
        slot_state.merge(
            _aggregate_refusals_by_slot(
                refusal_state.read(parts=refusal_state.last_touched())
            )
        )
        episodes.replace(_merge_slots_into_episodes(slot_state.read()))

    run.process(reduce(DataFrame.unionByName, throttled_responses), process_batch)
    return episodes.read()


def _join_timely_responses(events: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Return one row per affected listing, plus one per matching response within the timeout.

    Listings are the events with a null ``response_id``.
    """
    listings = lookup_join(
        events.filter("response_id IS NULL"),
        affected_keys,
        POLL_NETWORK_KEYS,
        "left_semi",
    )
    listings = listings.selectExpr(
        *POLL_NETWORK_KEYS, "fetched_at AS polled_at"
    ).distinct()
    responses = events.filter("response_id IS NOT NULL").withColumnRenamed(
        "fetched_at", "answered_at"
    )
    timely_responses = lookup_join(
        responses, listings, POLL_NETWORK_KEYS, "inner"
    ).filter(
        f"answered_at BETWEEN polled_at AND polled_at + INTERVAL {RESPONSE_TIMEOUT} SECONDS"
    )
    return listings.unionByName(timely_responses, allowMissingColumns=True)


def _aggregate_refusals_by_slot(refusals: DataFrame) -> DataFrame:
    return refusals.groupBy(
        "service", time_bucket("fetched_at", EPISODE_GAP).alias("slot")
    ).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("refusals"),
    )


def _merge_slots_into_episodes(slots: DataFrame) -> DataFrame:
    """Merge adjacent time slots into episodes. A service has at most 144 slots per day."""
    window_clause = "OVER (PARTITION BY service ORDER BY slot)"
    continues_episode = (
        f"first_at < lag(last_at) {window_clause} + INTERVAL {EPISODE_GAP} SECONDS"
    )
    return (
        slots.selectExpr("*", f"if({continues_episode}, 0, 1) AS opens")
        .selectExpr("*", f"sum(opens) {window_clause} AS episode")
        .groupBy("service", "episode")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("refusals").alias("refusals"),
        )
        .drop("episode")
    )
