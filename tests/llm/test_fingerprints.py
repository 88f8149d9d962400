"""Tests for winnowing against its definition and its match detection guarantee."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_worker,
    random_words,
)
from velocensus.llm.fingerprints import (
    format_fingerprint,
    fingerprint_similarity,
    winnow,
    with_fingerprints,
)


def collect_fingerprints(spark, texts, **options):
    fingerprints_df = with_fingerprints(documents(spark, texts), **options)
    assert not uses_python_worker(fingerprints_df)
    return [row.prints for row in sorted(fingerprints_df.collect())]


@pytest.mark.parametrize("window", [1, 4, 9])
def test_selects_rightmost_minimum_in_each_window(spark, window):
    rng = random.Random(window)
    rows = [([rng.randint(-3, 3) for _ in range(size)],) for size in range(40)]
    df = spark.createDataFrame(rows, "hashes array<long>")
    for hashes, selected in df.select(
        "hashes", winnow(F.col("hashes"), window)
    ).collect():
        positions = range(len(hashes))
        spans = [
            positions[start : start + window]
            for start in positions[: max(len(positions) - window, 0) + 1]
        ]
        expected = {min(span, key=lambda pos: (hashes[pos], -pos)) for span in spans}
        assert selected == [(hashes[pos], pos) for pos in sorted(expected)]


def test_kgram_hashes_follow_rolling_hash_recurrence(spark):
    tokens = random_words(1, 30)
    tokens_df = spark.createDataFrame([(token,) for token in tokens], "token string")
    token_hashes = [
        value for (value,) in tokens_df.select(F.xxhash64("token")).collect()
    ]
    kgram_hashes = [
        fp.hash
        for fp in collect_fingerprints(spark, [" ".join(tokens)], k=4, window=1)[0]
    ]
    assert len(kgram_hashes) == 27
    for i in range(26):
        assert (
            kgram_hashes[i] << 1
            ^ token_hashes[i] << 4
            ^ token_hashes[i + 4]
            ^ kgram_hashes[i + 1]
        ) % 2**64 == 0


def test_detects_shared_passage_of_guaranteed_length_at_correct_offset(spark):
    texts = [
        " ".join(
            random_words(seed + 100 * offset, offset)
            + random_words(seed, 9)
            + random_words(seed + 9000, offset)
        )
        for seed in range(60)
        for offset in (17, 40)
    ]
    fingerprints = collect_fingerprints(spark, texts, k=4, window=6)
    for left, right in zip(fingerprints[::2], fingerprints[1::2]):
        assert {(value, pos - 17) for value, pos in left} & {
            (value, pos - 40) for value, pos in right
        }


def test_handles_edge_case_long_and_duplicate_texts(spark):
    fingerprints = collect_fingerprints(
        spark, [*EDGE_CASE_TEXTS, "two WORDS", prose(0, 60_000)]
    )
    assert [bool(fp) for fp in fingerprints[: len(EDGE_CASE_TEXTS)]] == [
        bool(text and text.strip()) for text in EDGE_CASE_TEXTS
    ]
    assert fingerprints[-2] == fingerprints[EDGE_CASE_TEXTS.index("  Two  words ")]
    assert fingerprints[-1][-1].position > 59_990


def test_similarity_reflects_text_overlap(spark):
    text = prose(1, 900)
    candidates = [text, prose(1, 600) + " " + prose(2, 300), prose(3, 900), None]
    pairs = spark.createDataFrame(
        [(text, candidate) for candidate in candidates] + [("", None)], ["text", "b"]
    )
    df = with_fingerprints(with_fingerprints(pairs), "b", "b")
    actual = [
        value
        for (value,) in df.select(
            fingerprint_similarity(F.col("prints"), F.col("b"))
        ).collect()
    ]
    assert actual == [1, pytest.approx(0.5, abs=0.08), pytest.approx(0, abs=0.01), 0, 1]


def test_string_format_column_collisions_and_empty_input(spark):
    df = with_fingerprints(
        documents(spark, [prose(1, 30)]).withColumn("prints", F.lit("old"))
    )
    fingerprints, formatted = df.select(
        "prints", format_fingerprint(F.col("prints"))
    ).first()
    assert formatted == ",".join(
        f"{value % 2**64:X}@{pos}" for value, pos in fingerprints
    )
    assert collect_fingerprints(spark, []) == []
