"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocensus.functions.clock import duration, time_bucket
from velocensus.operators.costly import repartition_by_row_count


def as_of_join(
    events: DataFrame,
    measurements: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    measurement_time_col: str,
    lookback_seconds: int,
    event_count: int | None = None,
) -> DataFrame:
    """Join each event on ``keys`` to the latest measurement within the lookback, bounds inclusive.

    Unmatched events are kept, with nulls. Measurements must be unique by keys and time.

    Both sides are unioned into one sorted timeline rather than joined pairwise, so the work is
    linear. The timeline is split into buckets one lookback wide, and each measurement is also
    replicated to the next bucket. To spread a hot key further, add a salt to the join keys.

    Both sides are counted to choose the number of partitions. If the events are expensive to
    compute, pass an upper bound as ``event_count``.
    """
    if event_count is None:
        event_count = events.count()
    value_cols = [name for name in measurements.columns if name not in keys]
    bucketed_events = events.withColumns(
        {
            "_at": F.col(event_time_col),
            "_slice": time_bucket(event_time_col, lookback_seconds),
        }
    )
    measurement_bucket = time_bucket(measurement_time_col, lookback_seconds)
    bucketed_measurements = measurements.dropna(subset=list(keys)).select(
        *keys,
        F.col(measurement_time_col).alias("_at"),
        F.struct(*value_cols).alias("_measurement"),
        F.explode(F.array(measurement_bucket, measurement_bucket + 1)).alias("_slice"),
    )
    is_event = F.col("_measurement").isNull()
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_at", is_event)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_lookback = F.col(f"_last.{measurement_time_col}") >= F.col("_at") - duration(
        lookback_seconds
    )
    matched_cols = [
        F.when(in_lookback, F.col(f"_last.{name}")).alias(name) for name in value_cols
    ]
    timeline = bucketed_events.unionByName(
        bucketed_measurements, allowMissingColumns=True
    )
    return (
        repartition_by_row_count(
            timeline, event_count + 2 * measurements.count(), *keys, "_slice"
        )
        .withColumn(
            "_last", F.last("_measurement", ignorenulls=True).over(running_window)
        )
        .filter(is_event)
        .select(*events.columns, *matched_cols)
    )
