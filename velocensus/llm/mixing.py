"""Mix data sources to target weights using Poisson resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.llm.frames import (
    let,
    shuffle_partitions,
    uniform,
    unique_column_name,
    with_lookup_value,
)
from velocensus.storage.scratch import materialize, materialize_with_metrics

# Truncate the Poisson distribution at this many standard deviations; the tail mass is negligible.
_TAIL_DEVIATIONS = 9
# Extra margin for small means, whose upper tail is longer than the standard deviation suggests.
_TAIL_MARGIN = 25


def tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return ``source, weight``, where the weight is the source's size raised to ``exponent``.

    An exponent of 1 preserves the input proportions, and 0 weights all sources equally.
    """
    return _source_sizes(docs, source, size).select(
        F.col("key").alias("source"), F.pow("size", exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    source: str = "source",
    identity: tuple[str, ...] = ("doc_id", "text"),
    size: Column | None = None,
    volume: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so the expected source proportions match ``weights``.

    ``weights`` has the columns ``source`` and ``weight`` and need not sum to one. Proportions are
    measured by document count, or by ``size`` if given, and the expected total is ``volume`` times
    the input's. This determines a sampling rate per source. A document's copy count is the Poisson
    inverse CDF for that rate, evaluated at the hash of its ``identity`` columns and the ``seed``.
    The output is in a global random order given by ``shuffle_key``. Neither the counts nor the
    order depend on the partitioning, so task retries produce the same rows.

    Adds ``rate``, ``n_copies``, ``copy`` (zero-based) and ``shuffle_key``.

    Null is a valid source. Sources with zero size or no positive, finite weight are dropped.
    Multiple weights for a source are summed, and weights of missing sources are redistributed.
    Null and negative sizes count as 0. Texts pass through unchanged, even if null, empty or long.
    Duplicate rows each get the same number of copies. Empty input produces empty output.
    """
    if not 0 < volume < float("inf"):
        raise ValueError("The volume must be a positive number.")
    cdf_tables = materialize(
        _poisson_cdf_tables(
            _sampling_rates(_source_sizes(docs, source, size), weights, volume)
        )
    )
    cdf_col = unique_column_name(docs, "_law")
    cdf = F.col(cdf_col)
    quantile = let(
        uniform(F.lit(seed), *identity),
        lambda draw: cdf["least"]
        + F.size(F.filter(cdf["cumulative"], lambda p: p < draw)),
    )
    resampled = (
        with_lookup_value(docs, F.col(source), cdf_tables, cdf_col)
        .withColumns({"rate": cdf["rate"], "n_copies": quantile})
        .drop(cdf_col)
        .withColumn(
            "copy",
            F.expr("explode(if(n_copies > 0, sequence(0L, n_copies - 1), NULL))"),
        )
        .withColumn("shuffle_key", uniform(F.lit(seed), *identity, "copy"))
    )
    # Keys are uniform, so equal-width ranges are balanced without a global sort's sampling pass.
    n_partitions = shuffle_partitions(docs)
    partitioned = resampled.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")


def _source_sizes(docs: DataFrame, source: str, size: Column | None) -> DataFrame:
    doc_size = F.lit(1) if size is None else F.greatest(size, F.lit(0))
    sizes = docs.groupBy(F.col(source).alias("key")).agg(
        F.sum(doc_size).cast("double").alias("size")
    )
    return sizes.filter("size > 0")


def _sampling_rates(sizes: DataFrame, weights: DataFrame, volume: float) -> DataFrame:
    """Return ``key, rate``: the expected number of copies per document for each source."""
    target_weights = (
        weights.filter("weight > 0 AND weight < double('inf')")
        .groupBy("source")
        .agg(F.sum(F.col("weight").cast("double")).alias("weight"))
    )
    # Sum as decimals so the totals, and therefore the rates, do not depend on summation order.
    weighted_sizes, totals = materialize_with_metrics(
        sizes.join(target_weights, F.expr("key <=> source")),
        size=F.sum(F.col("size").cast("decimal(38, 18)")),
        weight=F.sum(F.col("weight").cast("decimal(38, 18)")),
    )
    size_per_weight = (
        volume * float(totals["size"] / totals["weight"]) if totals["weight"] else 0.0
    )
    return weighted_sizes.select(
        "key", (F.col("weight") * size_per_weight / F.col("size")).alias("rate")
    )


def _poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF lookup table for each source, starting at the count ``least``.

    Probability masses are computed relative to the first and then normalised, because
    ``exp(-rate)`` underflows to zero when a small source is upsampled several hundred times.
    """
    tail_width_expr = f"{_TAIL_DEVIATIONS} * sqrt(rate)"
    counts_expr = f"sequence(greatest(floor(rate - {tail_width_expr}), 0), ceil(rate + {tail_width_expr}) + {_TAIL_MARGIN})"
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy("n")
    masses = rates.withColumn("n", F.expr(f"explode({counts_expr})")).withColumn(
        "mass",
        F.exp(F.sum(F.expr("if(n = 0, 0, ln(rate / n))")).over(cumulative_window)),
    )
    cdf_values = masses.withColumn(
        "p", F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window)
    )
    cdf = F.struct(
        F.max("rate").alias("rate"),
        F.min("n").alias("least"),
        F.sort_array(F.collect_list("p")).alias("cumulative"),
    )
    return cdf_values.groupBy("key").agg(cdf.alias("value"))
