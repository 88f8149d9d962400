"""Tests for token counts against the Unigram model from the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from velocensus.llm import queries
from velocensus.llm.tables import resolve_tokenizer_path
from velocensus.llm.token_counts import Vocabulary, count_tokens, read_vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_tokenizer_path(queries.SCORED_PIECES_FILE))


def expected_counts(texts, vocabulary):
    # The unknown token cannot match input text because spaces are replaced before segmentation.
    pieces = [("un known", 0.0), *vocabulary.scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [len(tokenizer.encode(text or "").ids) for text in texts]


def collect_token_counts(spark, texts, vocabulary):
    return [
        row.n_tokens
        for row in count_tokens(documents(spark, texts), vocabulary).collect()
    ]


def test_handles_edge_case_long_and_duplicate_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "▁a▁ ▁b <s> <unk> <0x41>",
        prose(0, 50_000),
        "ab" * 50_000,
    ]
    assert collect_token_counts(spark, texts, vocabulary) == expected_counts(
        texts, vocabulary
    )


@pytest.mark.parametrize("seed", range(3))
def test_handles_score_ties_and_unknown_characters(spark, seed):
    rng = random.Random(seed)
    pieces = [
        "".join(rng.choices("ab▁c", [4, 4, 1, 1], k=n % 5 + 1)) for n in range(60)
    ]
    # Scores proportional to piece length make most segmentations of a word tie.
    scores = {
        piece: -float(len(piece) + (rng.random() < 0.1))
        for piece in pieces
        if piece != "c"
    }
    texts = [
        "".join(rng.choices("ab cé", [8, 8, 2, 2, 1], k=n % 40)) for n in range(600)
    ]
    tied_vocab = Vocabulary(scores, byte_fallback=False)
    assert collect_token_counts(spark, texts, tied_vocab) == expected_counts(
        texts, tied_vocab
    )


def test_handles_column_collisions_and_empty_input(spark, vocabulary):
    docs = documents(spark, ["the"]).withColumn("n_tokens", F.lit("old"))
    expected = (0, "the", *expected_counts(["the"], vocabulary))
    assert count_tokens(docs, vocabulary).collect() == [expected]
    assert collect_token_counts(spark, [], vocabulary) == []


def test_matches_reference_on_sample_data(spark, small_dir, vocabulary):
    rows = read_rows(small_dir, "documents")
    expected = expected_counts([row["text"] for row in rows], vocabulary)
    actual = (
        queries.unigram_token_counts(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(actual) == {row["doc_id"]: count for row, count in zip(rows, expected)}
