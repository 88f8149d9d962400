"""BPE encoding and decoding, with a cache for passages repeated across documents.

Texts are split into content-defined chunks, which are counted by hash across the corpus. Repeated
chunks are encoded once and broadcast. Each task encodes its remaining chunks and repairs tokens at
chunk boundaries. Only hashes and repeated chunks are shuffled, never documents or their token ids.
"""

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from velocensus.llm.batches import (
    lengths_to_offsets,
    configure_arrow_batch_size,
    text_slices,
)
from velocensus.llm.byte_bpe import Codec, chunk_texts, read_tokenizer
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_MAX_CACHED_CHUNKS_PER_TASK = 1024
# Keep slices small: encoding and decoding one takes many times its size in memory.
_ENCODED_SLICE_BYTES = 256 << 10


def encode(
    docs: DataFrame,
    tokenizer_file: str | Path,
    text_col: str = "text",
    *,
    round_trip: bool = False,
    shared_chunks: int = 32_768,
) -> DataFrame:
    """Add ``token_ids``, identical to the tokenizers library's encoding of each full text.

    Special tokens are not added, but any that appear in the text are encoded to their ids. With
    ``round_trip``, the ids are also decoded into ``decoded`` in the same pass.

    The broadcast cache holds up to ``shared_chunks`` chunks of at most 2 KB, chosen to save the
    most work. Tasks encode cache misses locally, so the limit does not affect the output.

    Null and empty texts have no ids. No key is required; duplicates and row order are preserved.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    tokenizer_bc = broadcast(read_tokenizer(tokenizer_file))
    texts = docs.select(F.col(text_col).alias("text"))
    chunk_cache_bc = broadcast(
        _build_chunk_cache(_top_repeated_chunks(texts, shared_chunks), tokenizer_bc)
    )

    @F.arrow_udf("token_ids array<int>" + ", decoded string" * round_trip)
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*tokenizer_bc.value)
        chunk_cache = chunk_cache_bc.value

        @lru_cache(_MAX_CACHED_CHUNKS_PER_TASK)
        def encode_chunk(chunk: bytes) -> list[int]:
            if packed_ids := chunk_cache.get(xxh3_128_digest(chunk)):
                return np.frombuffer(packed_ids, codec.id_type).tolist()
            return codec.encode(chunk.decode())

        for text_slice in text_slices(batches, _ENCODED_SLICE_BYTES):
            ids_per_text = [
                np.array(
                    codec.join([encode_chunk(chunk) for chunk in chunks]), np.int32
                )
                for chunks in chunk_texts(text_slice)
            ]
            offsets = lengths_to_offsets([len(ids) for ids in ids_per_text])
            token_ids = pa.ListArray.from_arrays(offsets, np.concatenate(ids_per_text))
            fields = {"token_ids": token_ids} | (
                {"decoded": codec.decode(token_ids)} if round_trip else {}
            )
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result = encode_udf(text_col)
    return docs.withColumns(
        {name: result[name] for name in encode_udf.returnType.fieldNames()}
    )


def decode(
    df: DataFrame, tokenizer_file: str | Path, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, null lists decode as empty, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(*tokenizer_bc.value).decode, batches)

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip_digests() -> dict[str, Column]:
    """Return count and digest columns for comparing ``token_ids`` and ``decoded`` across runs."""
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(serialized_ids, 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }


def _top_repeated_chunks(texts: DataFrame, max_chunks: int) -> DataFrame:
    """Return the top ``max_chunks`` repeated chunks by total duplicated bytes."""
    list_chunks_udf = F.arrow_udf(
        _list_chunks, "array<struct<digest: binary, start: int, length: int>>"
    )
    chunks = texts.select(
        F.xxhash64("text").alias("holder"), F.inline(list_chunks_udf("text"))
    )
    top_chunks = (
        chunks.groupBy("digest", "length")
        .agg(
            F.count("*").alias("uses"),
            F.min("holder").alias("holder"),
            F.min_by("start", "holder").alias("start"),
        )
        .filter("uses > 1")
        .orderBy(F.expr("(1 - uses) * length"), "digest")
        .limit(max_chunks)
    )
    source_texts = texts.join(
        F.broadcast(top_chunks), F.xxhash64("text") == F.col("holder")
    )
    return source_texts.selectExpr(
        "substring(binary(text), start + 1, length) AS chunk"
    ).distinct()


def _list_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    entry_type = pa.struct(
        {"digest": pa.binary(), "start": pa.int32(), "length": pa.int32()}
    )

    def iter_entries(chunks: list[bytes]) -> Iterator[tuple[bytes, int, int]]:
        start = 0
        for chunk in chunks:
            yield xxh3_128_digest(chunk), start, len(chunk)
            start += len(chunk)

    for texts in text_slices(batches):
        yield pa.array(
            [list(iter_entries(chunks)) for chunks in chunk_texts(texts)],
            pa.list_(entry_type),
        )


def _build_chunk_cache(chunks: DataFrame, tokenizer_bc) -> dict[bytes, bytes]:
    """Encode a bounded set of chunks and collect their packed token ids, keyed by text digest."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*tokenizer_bc.value)
        for batch in batches:
            texts = [
                chunk.decode(errors="replace") for chunk in batch["chunk"].to_pylist()
            ]
            digests = [xxh3_128_digest(text.encode()) for text in texts]
            packed_ids = [
                np.array(codec.encode(text), codec.id_type).tobytes() for text in texts
            ]
            yield pa.record_batch({"digest": digests, "ids": packed_ids})

    table = chunks.mapInArrow(encode_batches, "digest binary, ids binary").toArrow()
    return dict(zip(table["digest"].to_pylist(), table["ids"].to_pylist()))
