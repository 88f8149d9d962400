"""Streaming ingestion and hourly aggregation of station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocensus.functions.clock import DAY, HOUR, time_bucket_start, time_bucket
from velocensus.functions.numbers import station_capacity
from velocensus.operators.keyed import get_latest_by_key, lookup_join
from velocensus.schemas import STATION_KEYS
from velocensus.session import run_concurrently
from velocensus.sources.readings import HAS_READING_KEY, deduplicate_readings
from velocensus.storage.tables import KeyedOutput
from velocensus.streaming.runner import TriggerConfig, StreamRun

_READING_SCHEMA = (
    "network_id STRING, station_id STRING, observed_at TIMESTAMP_NTZ, reading_id BIGINT, "
    "free_bikes BIGINT, empty_slots BIGINT"
)
_HOURLY_CAPACITY_SCHEMA = (
    "network_id STRING, hour_start TIMESTAMP_NTZ, stations BIGINT, free_bikes BIGINT, "
    "capacity BIGINT, revision INT"
)


def _clean_readings(readings: DataFrame) -> DataFrame:
    capacity = station_capacity("free_bikes", "empty_slots")
    return deduplicate_readings(readings).withColumn("capacity", capacity)


def _get_latest_hourly_readings(readings: DataFrame) -> DataFrame:
    return get_latest_by_key(
        readings, [*STATION_KEYS, "hour"], ["observed_at", "reading_id"]
    )


def _get_latest_revisions(totals: DataFrame) -> DataFrame:
    return get_latest_by_key(totals, ["network_id", "hour_start"], ["revision"])


CLEAN_READINGS = KeyedOutput(
    "clean_readings",
    f"{_READING_SCHEMA}, capacity BIGINT",
    _clean_readings,
    lambda: time_bucket("observed_at", DAY),
)
HOURLY_CAPACITY = KeyedOutput(
    "hourly_capacity",
    _HOURLY_CAPACITY_SCHEMA,
    _get_latest_revisions,
    lambda: time_bucket("hour_start", DAY),
)
_LAST_READINGS = KeyedOutput(
    "last_readings",
    f"{_READING_SCHEMA}, hour BIGINT",
    _get_latest_hourly_readings,
    lambda: time_bucket("observed_at", DAY),
    sort_by=["hour"],
)


def stream_reading_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest readings, deduplicating by station and event time and applying corrections.

    Readings without a station key or a timestamp are quarantined.
    """
    run = StreamRun(spark, input_dir, output_dir, "reading_ingest", trigger)
    output_table = run.output(CLEAN_READINGS)

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            spark,
            lambda: output_table.merge(batch),
            lambda: run.set_aside(
                "station_readings", batch.filter(f"NOT {HAS_READING_KEY}")
            ),
        )

    run.process(*run.follow("station_readings"), process_batch)
    return output_table.read()


def stream_hourly_capacity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain hourly totals of free bikes and capacity per network, by event time.

    Each station contributes its latest reading per hour. Late data can supersede that reading, so
    the latest readings are stored in a state table, and each micro-batch recomputes only the
    affected hours.
    """
    run = StreamRun(spark, input_dir, output_dir, "hourly_capacity", trigger)
    reading_state = run.memory(_LAST_READINGS)
    output_table = run.output(HOURLY_CAPACITY)

    def process_batch(batch: DataFrame) -> None:
        new_readings = reading_state.merge(batch)
        affected_hours = new_readings.agg(F.collect_set("hour")).first()[0]
        affected_keys = new_readings.select("network_id", "hour").distinct()

        def filter_affected_hours(readings: DataFrame) -> DataFrame:
            candidate_readings = readings.filter(
                f"hour IN ({', '.join(map(str, affected_hours)) or 'NULL'})"
            )
            return lookup_join(
                candidate_readings, affected_keys, affected_keys.columns, "left_semi"
            )

        totals = _aggregate_hourly_totals(
            reading_state.read(filter_affected_hours, reading_state.last_touched())
        )
        output_table.merge(
            totals.withColumn("revision", F.lit(output_table.next_version()))
        )

    (readings,) = run.follow("station_readings")
    valid_readings = readings.filter(HAS_READING_KEY).drop("received_at", "lat", "lon")
    run.process(
        valid_readings.withColumn("hour", time_bucket("observed_at", HOUR)),
        process_batch,
    )
    return output_table.read().drop("revision")


def _aggregate_hourly_totals(latest_readings: DataFrame) -> DataFrame:
    hour_start = time_bucket_start(F.col("hour"), HOUR).alias("hour_start")
    return latest_readings.groupBy("network_id", hour_start).agg(
        F.count("*").alias("stations"),
        F.sum(F.zeroifnull("free_bikes")).alias("free_bikes"),
        F.sum(station_capacity("free_bikes", "empty_slots")).alias("capacity"),
    )
