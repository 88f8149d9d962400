"""Deduplication and sequencing of the counts that stations report between polls."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from velocensus.operators.keyed import get_latest_by_key
from velocensus.operators.sequences import (
    measure_key_skew,
    apply_with_skew_split,
    with_adjacent_rows,
)
from velocensus.schemas import STATION_KEYS

HAS_READING_KEY = "(station_id IS NOT NULL AND observed_at IS NOT NULL)"

_READING_KEYS = (*STATION_KEYS, "observed_at")
_COUNT_COLUMNS = ("free_bikes", "empty_slots")


def deduplicate_readings(
    readings: DataFrame, columns: Sequence[str] = _COUNT_COLUMNS
) -> DataFrame:
    """Deduplicate readings by station and observation time, keeping the last to arrive."""
    keyed_readings = readings.filter(HAS_READING_KEY).select(
        *_READING_KEYS, "reading_id", *columns
    )
    return get_latest_by_key(keyed_readings, _READING_KEYS, ["reading_id"])


def apply_per_station(
    readings: DataFrame,
    transform: Callable[[DataFrame, bool, int], DataFrame],
    columns: Sequence[str] = _COUNT_COLUMNS,
) -> DataFrame:
    """Apply ``transform(deduplicated, sliced, row_count)`` separately to normal and hot stations.

    ``sliced`` is true for hot stations, and ``row_count`` is the number of readings before
    deduplication. Hot stations are distributed by observation time for deduplication. A timestamp
    that is itself a hot key, e.g. because of a stuck clock, is reduced map-side.
    """
    keyed_readings = readings.filter(HAS_READING_KEY)
    skew = measure_key_skew(keyed_readings, STATION_KEYS)

    def deduplicate_and_transform(subset: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return transform(
                deduplicate_readings(subset, columns), False, skew.ordinary
            )
        deduplicated = apply_with_skew_split(
            subset, _READING_KEYS, lambda df, _: deduplicate_readings(df, columns)
        )
        return transform(deduplicated, True, skew.hot)

    return apply_with_skew_split(
        keyed_readings, STATION_KEYS, deduplicate_and_transform, skew
    )


def deduplicate_reading_log(readings: DataFrame) -> DataFrame:
    """Apply ``deduplicate_readings`` to a full log, scaling the number of tasks to its size."""
    return apply_per_station(readings, lambda deduplicated, *_: deduplicated)


def with_previous_reading(
    readings: DataFrame, columns: Sequence[str], is_valid: Column
) -> DataFrame:
    """Return valid, deduplicated readings, each with its station's ``previous`` valid reading."""

    def add_adjacent_readings(
        deduplicated: DataFrame, sliced: bool, row_count: int
    ) -> DataFrame:
        valid_readings = deduplicated.filter(is_valid)
        value_columns = ["observed_at", *columns]
        return with_adjacent_rows(
            valid_readings,
            STATION_KEYS,
            ["observed_at"],
            value_columns,
            sliced,
            row_count,
        )

    return apply_per_station(readings, add_adjacent_readings, columns).drop("following")
