"""Tests for chunked BPE against whole-text encoding with the tokenizers library."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows
from velocensus.llm import queries, tokenization
from velocensus.llm.byte_bpe import LONGEST_CHUNK, Codec, chunk_texts, read_tokenizer
from velocensus.llm.tables import resolve_tokenizer_path

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u3000",
    "\x1c",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "à",
    "9",
    "!",
    "漢",
]
TEXT_FRAGMENTS += ["🙂", "<|endoftext|>", "<|", "\ufffd", "\x00", "international"]


@pytest.fixture(scope="module")
def bpe_file():
    return resolve_tokenizer_path(queries.BPE_FILE)


@pytest.fixture(scope="module")
def library(bpe_file):
    return Tokenizer.from_file(str(bpe_file))


@pytest.fixture(scope="module")
def codec(bpe_file):
    return Codec(*read_tokenizer(bpe_file))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None, database=None)
@given(
    text=st.lists(
        st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=80
    ).map("".join),
    cuts=st.lists(st.integers(0, 200), max_size=30),
)
def test_joined_chunks_match_reference_for_any_split_points(codec, library, text, cuts):
    chunks = [text[start:stop] for start, stop in pairwise([0, *sorted(cuts), None])]
    assert codec.join([codec.encode(chunk) for chunk in chunks]) == reference_token_ids(
        library, text
    )


def test_encoding_matches_reference_for_every_vocabulary_token(codec, library):
    for token_id in range(library.get_vocab_size()):
        text = library.decode([token_id], skip_special_tokens=False)
        assert codec.encode(text) == reference_token_ids(library, text)


def test_shared_passage_yields_same_chunks_at_different_offsets():
    texts = [prose(seed, 50 + seed) + prose(99, 3000) + "é" * 4001 for seed in range(2)]
    left_chunks, right_chunks = chunk_texts(pa.array(texts))
    assert "".join(chunk.decode() for chunk in left_chunks) == texts[0]
    assert max(map(len, left_chunks)) <= LONGEST_CHUNK
    assert len(set(left_chunks) - set(right_chunks)) <= 3 < len(left_chunks) - 20


def test_shared_chunks_are_found_across_partitions(spark):
    texts = [prose(seed, 200) + prose(99, 1000) for seed in range(4)]
    rows = tokenization._top_repeated_chunks(
        documents(spark, texts).repartition(4), 100
    ).collect()
    common_chunks = set.intersection(*map(set, chunk_texts(pa.array(texts))))
    assert common_chunks and common_chunks <= {bytes(chunk) for (chunk,) in rows}


@pytest.mark.parametrize("shared_chunks", [0, 3, 1000])
def test_round_trips_edge_case_long_and_duplicate_texts(
    spark, bpe_file, library, shared_chunks
):
    random_text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=20_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text,
        random_text[777:],
        prose(0, 30_000),
        "ab" * 40_000,
    ]
    docs = documents(spark, texts)
    rows = tokenization.encode(
        docs, bpe_file, round_trip=True, shared_chunks=shared_chunks
    ).collect()
    assert [row.token_ids for row in rows] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_encodes_very_long_whitespace_run(codec, library):
    text = "a" + " " * 1_200_000 + "b"
    (chunks,) = chunk_texts(pa.array([text]))
    assert codec.join(
        [codec.encode(chunk.decode()) for chunk in chunks]
    ) == reference_token_ids(library, text)


def test_decodes_arbitrary_token_ids(spark, bpe_file, library):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(90, 260), 50256, 50257, 60_000], k=n) for n in range(200)
    ]
    rows = [(ids, "old") for ids in [*sequences, None, [None, -1, 64]]]
    df = spark.createDataFrame(rows, "token_ids array<int>, decoded string")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "a",
    ]
    assert [
        row.decoded for row in tokenization.decode(df, bpe_file).collect()
    ] == expected


def test_handles_column_collisions_and_empty_input(spark, bpe_file):
    docs = documents(spark, ["a"]).withColumns(
        {"token_ids": F.lit("old"), "holder": F.lit("mine")}
    )
    assert tokenization.encode(docs, bpe_file).collect() == [(0, "a", [64], "mine")]
    assert tokenization.encode(documents(spark, []), bpe_file).collect() == []


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_matches_reference_on_sample_data(spark, small_dir, library):
    def compute_count_and_digests(text):
        ids = reference_token_ids(library, text)
        payloads = [
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        return len(ids), *(sha256(payload.encode()).hexdigest() for payload in payloads)

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"]))
        for row in read_rows(small_dir, "documents")
    ]
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
