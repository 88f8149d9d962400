"""Deduplication by key, and lookup and update joins."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from velocensus.operators.costly import repartition_by_row_count
from velocensus.operators.sequences import KeySkew
from velocensus.storage.scratch import materialize


class Updates(NamedTuple):
    """Rows with new values for ``column``. The latest row per key by ``order`` takes precedence."""

    rows: DataFrame
    column: str
    order: Sequence[str]


def group_by_hashed_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by the key hash and the keys to speed up sort-based aggregation of structs or strings.

    Names and URLs share long prefixes. Sorting by hash first distinguishes them in one comparison.
    """
    return df.groupBy(F.expr(f"xxhash64({', '.join(keys)}) AS _hash"), *keys)


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order``.

    Uses an aggregation instead of a window so that hot keys are reduced map-side.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        # Separate numeric columns keep the aggregation buffer fixed-width, which avoids a sort.
        latest_exprs = [
            F.expr(f"max_by({name}, {order[0]}) AS {name}") for name in value_cols
        ]
        return df.groupBy(*keys).agg(*latest_exprs).select(*df.columns)
    latest_struct = F.expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS _last"
    )
    output_cols = [name if name in keys else f"_last.{name}" for name in df.columns]
    return group_by_hashed_keys(df, keys).agg(latest_struct).selectExpr(*output_cols)


def deduplicate_keeping_first_position(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the last values and the first position, like an ordered dict."""
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    deduplicated_df = group_by_hashed_keys(df, keys).agg(
        F.expr(f"min({position_col}) AS {position_col}"),
        F.expr(f"max_by(struct({', '.join(value_cols)}), {position_col}) AS _last"),
    )
    return deduplicated_df.selectExpr(*keys, position_col, "_last.*")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits the skewed partitions of ``df``. Splitting requires both sides to come directly
    from a shuffle, which is not the case for a table just grouped by the same keys. Adding the key
    hash to the join condition forces that shuffle. For the same reason, combine lookup tables with
    the same keys instead of joining them one after the other.
    """
    if mismatched_keys := [
        k for k in keys if df.schema[k].dataType != lookup_df.schema[k].dataType
    ]:
        raise TypeError(
            f"The keys {mismatched_keys} differ in type, and so would their hashes."
        )
    lookup_keys = [f"_table_{key}" for key in keys]
    conditions = [
        F.expr(f"{left_key} = {right_key}")
        for left_key, right_key in zip(keys, lookup_keys)
    ]
    conditions.append(
        F.expr(f"hash({', '.join(keys)}) = hash({', '.join(lookup_keys)})")
    )
    renamed_df = lookup_df.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return df.join(renamed_df, reduce(operator.and_, conditions), how).drop(
        *lookup_keys
    )


def skew_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], skew: KeySkew
) -> DataFrame:
    """Run a left ``lookup_join`` on data too large for the session's shuffle partitions to sort in memory.

    Non-skewed keys are repartitioned by row count before the join. Hot keys are joined only to
    their subset of the lookup table, which can be broadcast even when the full table is far too
    large. ``skew`` may have been measured on a DataFrame upstream of ``df``.
    """

    def repartition_and_join(subset_df: DataFrame) -> DataFrame:
        lookup_cols = [name for name in lookup_df.columns if name not in keys]
        joined_df = repartition_by_row_count(subset_df, skew.ordinary, *keys).join(
            lookup_df, list(keys), "left"
        )
        return joined_df.select(*df.columns, *lookup_cols)

    if not skew.hot:
        return repartition_and_join(df)
    hot_df = lookup_join(
        df.filter(skew.is_hot), materialize(lookup_df.filter(skew.is_hot)), keys
    )
    return repartition_and_join(df.filter(~skew.is_hot)).unionByName(hot_df)


def update_join(
    target_df: DataFrame, keys: Sequence[str], *updates: Updates
) -> DataFrame:
    """Overwrite each updated column with the latest update matching the target row's keys.

    A matching null also overwrites. Unmatched rows keep their values, and no rows are inserted.
    """
    latest_updates = [
        get_latest_by_key(df.select(*keys, *order, column), keys, order).selectExpr(
            *keys, f"struct({column} AS value) AS _new_{column}"
        )
        for df, column, order in updates
    ]
    updates_df = reduce(
        lambda left, right: left.join(right, list(keys), "full"), latest_updates
    )
    update_exprs = {
        column: F.expr(f"if(_new_{column} IS NULL, {column}, _new_{column}.value)")
        for _, column, _ in updates
    }
    return (
        lookup_join(target_df, updates_df, keys)
        .withColumns(update_exprs)
        .select(*target_df.columns)
    )
