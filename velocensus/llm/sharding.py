"""Sharding by weighted rendezvous hashing."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.llm.frames import (
    let,
    shuffle_partitions,
    uniform,
    unique_column_name,
    with_lookup_value,
)
from velocensus.storage.scratch import materialize

_SLICES_PER_TASK = 8


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(
    key: Column | str, weights: Mapping[int, float], seed: int = 0
) -> Column:
    """Return the shard in ``weights`` with the highest rendezvous score for ``key``.

    The score is ``weight / -ln(u)``, where ``u`` is a hash of the key and the shard, so shards
    receive keys in proportion to their weights. Scores are independent across shards: adding a
    shard only moves keys to it, and removing one only moves its keys. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    shards_sql = ", ".join(
        f"named_struct('id', {shard:d}, 'weight', {float(weight)}D)"
        for shard, weight in weights.items()
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column) -> Column:
            score = shard["weight"] / -F.ln(uniform(key_hash, shard["id"]))
            return F.struct(score.alias("amount"), shard["id"].alias("id"))

        return F.array_max(F.transform(F.expr(f"array({shards_sql})"), score_shard))[
            "id"
        ]

    return let(F.xxhash64(F.lit(seed), key), select_shard)


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    *,
    tie_breakers: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index per shard in seeded random order.

    To avoid processing a whole shard in one task, each shard is range-partitioned into slices.
    Cumulative slice sizes give the starting slot of each slice.

    Rows with the same key, including null, share a shard and get distinct slots. For hot keys,
    pass the columns that distinguish their rows as ``tie_breakers``, which also distributes the
    row numbering. Other columns are ignored, and an empty input returns an empty result.
    """
    sort_key = uniform(F.lit("slot"), F.lit(seed), key, *tie_breakers)
    num_slices = math.ceil(_SLICES_PER_TASK * shuffle_partitions(df) / len(weights))
    slice_col = unique_column_name(df, "_place")
    offset_col = unique_column_name(df, "_start")
    sliced = df.withColumn(
        slice_col,
        F.struct(
            rendezvous_shard(key, weights, seed).alias("shard"),
            F.floor(sort_key * num_slices).alias("slice"),
        ),
    )
    slice_sizes = sliced.groupBy(F.col(slice_col).alias("key")).count()
    running_count = F.sum("count").over(
        Window.partitionBy("key.shard").orderBy("key.slice")
    )
    offsets = materialize(
        slice_sizes.select("key", (running_count - F.col("count")).alias("value"))
    )

    row_in_slice = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(sort_key, key, *tie_breakers)
    )
    return (
        with_lookup_value(sliced, F.col(slice_col), offsets, offset_col)
        .withColumns(
            {
                "shard": F.col(slice_col)["shard"],
                "slot": F.col(offset_col) + row_in_slice - 1,
            }
        )
        .drop(slice_col, offset_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
