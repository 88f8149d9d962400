"""Tests for Poisson resampling against a reference inverse CDF."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_worker
from velocensus.llm import queries
from velocensus.llm.frames import uniform
from velocensus.llm.mixing import mix_sources, tempered_weights


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def weights(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source string, weight double")


def poisson_quantile(mean: float, probability: float) -> int:
    count = cdf = 0
    while (
        cdf := cdf + math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    ) < probability:
        count += 1
    return count


def test_copy_counts_match_poisson_quantiles_of_row_hashes(spark):
    docs = make_corpus(spark, {"hot": 3000, "mid": 997, None: 3})
    weights_df = weights(
        spark, ("hot", 0.1), ("mid", 0.15), ("mid", 0.15), (None, 0.6), ("gone", 5.0)
    )
    rates = {"hot": 400 / 3000, "mid": 1200 / 997, None: 2400 / 3}
    draws = docs.select(
        "doc_id", "source", uniform(F.lit(0), "doc_id", "text")
    ).collect()
    expected = {
        doc_id: poisson_quantile(rates[source], draw) for doc_id, source, draw in draws
    }

    mixed_df = mix_sources(docs, weights_df)
    rows = mixed_df.collect()
    assert not uses_python_worker(mixed_df)
    assert sorted((row.doc_id, row.copy) for row in rows) == sorted(
        (doc_id, copy) for doc_id, count in expected.items() for copy in range(count)
    )
    assert {row.source: row.rate for row in rows} == pytest.approx(rates)
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"hot": 400, "mid": 1200, None: 2400}, rel=0.15
    )


def test_global_order_is_independent_of_partitioning(spark):
    docs = make_corpus(spark, {"a": 300, "b": 30})
    rows = mix_sources(docs, tempered_weights(docs)).collect()
    assert rows == mix_sources(docs.repartition(7), tempered_weights(docs)).collect()
    assert rows != mix_sources(docs, tempered_weights(docs), seed=1).collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert {row.source for row in rows[:40]} == {"a", "b"}


def test_source_proportions_can_be_weighted_by_size(spark):
    docs = make_corpus(spark, {"long": 1000, "short": 1000, "none": 5})
    size = F.expr("CASE source WHEN 'long' THEN 9 WHEN 'short' THEN 1 END")
    equal_weights = tempered_weights(docs, 0, size=size)
    rates = (
        mix_sources(docs, equal_weights, size=size, volume=2)
        .select("source", "rate")
        .distinct()
    )
    assert dict(rates.collect()) == pytest.approx({"long": 10 / 9, "short": 10})


def test_excludes_sources_without_a_positive_finite_weight(spark):
    docs = make_corpus(spark, dict.fromkeys("abcdefg", 20))
    weight_rows = zip("abcdef", [1.0, 0.0, -1.0, None, math.nan, math.inf])
    assert {
        row.source for row in mix_sources(docs, weights(spark, *weight_rows)).collect()
    } == {"a"}


def test_handles_edge_cases_duplicates_and_column_collisions(spark):
    rows = [
        (None, text, None, "mine", "mine", "mine", "old") for text in EDGE_CASE_TEXTS
    ] * 2
    columns = ["text", "source", "_law", "key", "value", "copy"]
    docs = spark.createDataFrame(
        rows, "doc_id long, " + ", ".join(f"{c} string" for c in columns)
    )
    mixed_rows = mix_sources(docs, tempered_weights(docs), volume=20).collect()
    assert Counter(row.text for row in mixed_rows) == {
        row.text: 2 * row.n_copies for row in mixed_rows
    }
    assert {row.text for row in mixed_rows} == set(EDGE_CASE_TEXTS)
    assert {(row["_law"], row.key, row.value) for row in mixed_rows} == {("mine",) * 3}


def test_handles_empty_input(spark):
    docs = make_corpus(spark, {})
    assert mix_sources(docs, tempered_weights(docs)).collect() == []


def test_approximately_preserves_row_count_on_sample_data(spark, medium_dir):
    assert queries.source_mix(spark, medium_dir).count() == pytest.approx(1000, rel=0.1)
