"""DataFrame and column helpers shared by the operators. None of them runs Python on executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def prompt_shuffle_cleanup(rows: DataFrame) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for JVM garbage collection.

    Use this for steps that materialise all their results, so nothing has to be recomputed.
    """
    conf = rows.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        yield
    finally:
        conf.set(conf_key, previous_value)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of at each use inside a lambda."""
    return F.transform(F.array(value), body)[0]


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / float(2**52)


def with_lookup_value(
    rows: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add ``lookup``'s ``value`` as ``output_col`` using a null-safe left join on ``key``.

    Including the hash in the join key forces a dedicated shuffle on both sides, without which
    adaptive query execution cannot split a skewed key.
    """
    lookup_key = unique_column_name(rows, f"{output_col}_key")
    lookup = lookup.select(
        F.col("key").alias(lookup_key), F.col("value").alias(output_col)
    )
    join_condition = key.eqNullSafe(F.col(lookup_key)) & (
        F.hash(key) == F.hash(lookup_key)
    )
    return rows.join(lookup, join_condition, "left").drop(lookup_key)


def bounded_sample(
    rows: DataFrame, key: str, size: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``size`` distinct rows, selected and ordered by the hash of ``key``.

    Rows are first downsampled based on ``row_count``, so the task that selects the final sample
    receives only a few times ``size`` rows, regardless of the number of upstream tasks.
    """
    sample_key = uniform(F.lit("sample"), key)
    fraction = 3 * size / max(rows.count() if row_count is None else row_count, 1)
    return (
        rows.filter(sample_key < fraction)
        .distinct()
        .orderBy(sample_key, *rows.columns)
        .limit(size)
    )


def range_bounds(rows: DataFrame, key: str, num_ranges: int) -> list:
    """Return sorted bounds that split the distinct keys into ``num_ranges`` similar-sized ranges."""
    keys_per_range = 16
    sample = bounded_sample(rows.select(key).dropna(), key, num_ranges * keys_per_range)
    return sorted(value for (value,) in sample.collect())[
        keys_per_range::keys_per_range
    ]


def range_partition_id(key: Column, bounds: list) -> Column:
    """Return the partition id by binary search: the number of ascending ``bounds`` <= ``key``."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.lit(bounds)
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(
            F.get(bounds_array, pos + step - 1) <= key, pos + step
        ).otherwise(pos),
    )
