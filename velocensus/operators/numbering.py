"""Consecutive row numbering for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.storage.scratch import materialize_with_metrics


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "pos"
) -> DataFrame:
    """Add consecutive zero-based row numbers by ``order``, which must have no ties.

    A ranking window would move every row to a single partition. Instead, rows are range-partitioned
    and numbered within each partition, and only per-partition statistics are collected. The result
    is materialised, so it is cheap to reuse.
    """
    index_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df, metrics = materialize_with_metrics(
        df.orderBy(*order).withColumns(index_cols), last_range=F.max("_range")
    )
    if not metrics["last_range"]:
        return indexed_df.withColumn(output_col, F.col("_serial")).drop(*index_cols)
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )

    offsets = [0] * (metrics["last_range"] + 1)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    position = F.expr(
        f"_serial + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return indexed_df.withColumn(output_col, position).drop(*index_cols)
