"""Helpers for expensive computations whose cost the optimiser underestimates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_ROWS_PER_TASK = 2_000
_MOST_PER_TASK = 500_000


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, exploding a single-element array so it is evaluated only once.

    With a plain projection, predicate pushdown would copy the expression into downstream filters.
    """
    return rows.withColumn(name, value).withColumn(
        name, F.expr(f"explode(array({name}))")
    )


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by row ``count``, since sizing by bytes gives small rows too few partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(count // _MIN_ROWS_PER_TASK, parallelism), count // _MOST_PER_TASK
    )
    return rows.repartition(num_partitions, *keys)
