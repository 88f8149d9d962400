"""Skew-aware window operators over each key's rows in time order.

A window partitioned only by key would send a hot key's entire history to one task. With ``sliced``,
these operators first work within short time slices. Only the first and last row of each slice are
then processed across slices, so partition size is bounded by the log's time span instead of its row
count. This needs a second shuffle, which ``apply_with_skew_split`` avoids for non-skewed keys. If
``count``, an upper bound on the row count, is given, it sets the partition count of both shuffles.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.functions.clock import MINUTE, time_bucket
from velocensus.operators.costly import repartition_by_row_count

SLICE_SECONDS = 10 * MINUTE

# Rows are counted per key hash bucket. A bucket is hot above a multiple of the mean and a minimum size.
BUCKETS_PER_CORE = 32
HOT_KEY_FACTOR = 4
SMALLEST_HOT_BUCKET = 1000


class KeySkew(NamedTuple):
    """Row counts for non-skewed and hot keys, and a predicate that matches the hot keys."""

    ordinary: int
    hot: int
    is_hot: Column


def measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> KeySkew:
    """Detect hot keys in one pass that reads only the keys and collects a fixed number of counts.

    A key classified as non-skewed holds at most an eighth of one core's share of the rows.
    """
    num_buckets = BUCKETS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    bucket = F.pmod(F.xxhash64(*keys), num_buckets)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_count = sum(bucket_sizes.values())
    threshold = max(HOT_KEY_FACTOR * total_count / num_buckets, SMALLEST_HOT_BUCKET)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    hot_count = sum(bucket_sizes[bucket_id] for bucket_id in hot_buckets)
    return KeySkew(total_count - hot_count, hot_count, bucket.isin(hot_buckets))


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    skew: KeySkew | None = None,
) -> DataFrame:
    """Apply ``transform(rows, sliced)`` with slicing to hot keys and without it to the rest.

    Non-skewed keys are shuffled once, sized by row count, so a longer log produces more tasks
    instead of larger ones. Pass ``skew`` if it has already been measured.
    """
    if skew is None:
        skew = measure_key_skew(rows, keys)
    if not skew.hot:
        return transform(repartition_by_row_count(rows, skew.ordinary, *keys), False)
    non_skewed_df = transform(
        repartition_by_row_count(rows.filter(~skew.is_hot), skew.ordinary, *keys), False
    )
    return non_skewed_df.unionByName(transform(rows.filter(skew.is_hot), True))


def with_adjacent_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sliced: bool = True,
    count: int | None = None,
) -> DataFrame:
    """Add ``previous`` and ``following``: the lag and lead of ``columns``, null if there is none.

    ``order`` must start with a timestamp column and have no ties within a key.
    """
    value = f"struct({', '.join(columns)})"
    over = _over_clause([*keys, "_slice"] if sliced else keys, order)
    window_exprs = {
        "previous": f"lag({value}) {over}",
        "following": f"lead({value}) {over}",
    }
    select_exprs = [f"{expr} AS {name}" for name, expr in window_exprs.items()]
    if not sliced:
        return rows.selectExpr("*", *select_exprs)
    sliced_df = _assign_slices(rows, keys, time_bucket(order[0], SLICE_SECONDS), count)
    interior_slice_id = F.expr(
        "if(previous IS NULL OR following IS NULL, NULL, _slice)"
    )
    return (
        _assign_slices(
            sliced_df.selectExpr("*", *select_exprs), keys, interior_slice_id, count
        )
        .withColumns(
            {
                name: F.expr(f"coalesce({name}, {expr})")
                for name, expr in window_exprs.items()
            }
        )
        .drop("_slice")
    )


def compute_runs(
    rows: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value: str,
    sliced: bool = True,
    count: int | None = None,
) -> DataFrame:
    """Run-length encode ``value`` per key. Timestamps must be unique within a key.

    Returns one row per run with the keys, the value, ``started_at``, ``ended_at`` (the next run's
    start, null for the last run) and ``length`` (its row count). Nulls form runs like other values.
    """
    segments = rows.selectExpr(
        *keys,
        value,
        f"{timestamp_col} AS started_at",
        "CAST(NULL AS TIMESTAMP_NTZ) AS ended_at",
        "1L AS length",
        "true AS _loose_start",
    )
    if not sliced:
        return _merge_adjacent_runs(segments, keys, value).drop("_loose_start")
    partition_cols = [*keys, "_slice"]
    segments = _assign_slices(
        segments, keys, time_bucket("started_at", SLICE_SECONDS), count
    )
    interior_slice_id = F.expr("if(_loose_start OR ended_at IS NULL, NULL, _slice)")
    slice_runs = _assign_slices(
        _merge_adjacent_runs(segments, partition_cols, value),
        keys,
        interior_slice_id,
        count,
    )
    return _merge_adjacent_runs(slice_runs, partition_cols, value).drop(
        "_slice", "_loose_start"
    )


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], slice_id: Column, count: int | None
) -> DataFrame:
    """Set ``_slice`` and, if ``count`` is given, repartition by key and slice for that many rows."""
    sliced_df = rows.withColumn("_slice", slice_id)
    return (
        sliced_df
        if count is None
        else repartition_by_row_count(sliced_df, count, *keys, "_slice")
    )


def _merge_adjacent_runs(
    segments: DataFrame, partition_cols: Sequence[str], value: str
) -> DataFrame:
    """Merge adjacent run segments with equal values within each window partition.

    ``_loose_start`` marks an unknown predecessor, and a null ``ended_at`` an unknown successor.
    """
    over = _over_clause(partition_cols, ["started_at"])
    run_start = f"if(_loose_start AND NOT _first AND {value} <=> _value_before, NULL, started_at)"
    return (
        segments.selectExpr(
            "*",
            f"lag(started_at) {over} IS NULL AS _first",
            f"lag({value}) {over} AS _value_before",
            f"lead(started_at) {over} AS _next_start",
        )
        .selectExpr("*", f"max({run_start}) {over} AS _run")
        .groupBy(*partition_cols, "_run", value)
        .agg(
            F.expr("max_by(coalesce(ended_at, _next_start), started_at) AS ended_at"),
            F.expr("sum(length) AS length"),
            F.expr("bool_or(_loose_start AND _first) AS _loose_start"),
        )
        .withColumnRenamed("_run", "started_at")
    )


def _over_clause(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    return (
        f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)})"
    )
