"""Task-local byte-level BPE: text chunking and re-encoding at chunk boundaries."""

import json
from bisect import bisect_left
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from velocensus.llm.batches import lengths_to_offsets
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern: BPE merges only within these words. Whitespace is first matched in
# blocks, since a run of a million characters would otherwise overflow the regex engine's stack.
_WORD_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{1024})*\s+(?!\S)|\s+"
# Bytes that map to themselves in a tokenizer file; the others map to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACES = frozenset(b" \t\n\r")
_WHITESPACE_LAST_BYTES = frozenset(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)

SHORTEST_CHUNK, LONGEST_CHUNK = 128, 2048
# A 16-bit rolling hash below this marks a candidate boundary, on average once every 512 bytes.
_CHUNK_BOUNDARY_THRESHOLD = 128
_GEAR_TABLE = np.random.default_rng(0).integers(1 << 16, size=256, dtype=np.uint16)
_INITIAL_WINDOW_SIZE = 8


def read_tokenizer(path: str | Path) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read the base vocabulary and added tokens from a Hugging Face ``tokenizers`` file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(
            f"{path} is not a plain byte-level BPE with its ids in merge order."
        )
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    unicode_to_byte = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    vocab = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token not in added_tokens
    }
    return vocab, added_tokens


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if (model.get("type"), pre_tokenizer.get("type"), spec["normalizer"]) != (
        "BPE",
        "ByteLevel",
        None,
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    options = [model.get(name) for name in ("dropout", "continuing_subword_prefix")]
    options += [model.get("end_of_word_suffix"), pre_tokenizer["add_prefix_space"]]
    for token in spec["added_tokens"]:
        options += [token["lstrip"], token["rstrip"], token["single_word"]]
        options.append(any(map(str.isspace, token["content"])))
    return (
        pre_tokenizer.get("use_regex", True)
        and merge_ids == sorted(merge_ids)
        and not any(options)
    )


def chunk_texts(texts: pa.Array) -> list[list[bytes]]:
    """Split each text at character boundaries chosen by a gear hash of the last 16 bytes.

    Chunking is content-defined, so a passage yields the same chunks regardless of its position.
    """
    encoded = texts.cast("binary").to_pylist()
    data = b"".join(encoded)
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for span in (1, 2, 4, 8):
        hashes[span:] += hashes[:-span] << span
    candidates = [
        *(np.flatnonzero(hashes < _CHUNK_BOUNDARY_THRESHOLD) + 1).tolist(),
        len(data) + LONGEST_CHUNK,
    ]

    chunks_per_text, start = [], 0
    for end in lengths_to_offsets([len(text_bytes) for text_bytes in encoded])[
        1:
    ].tolist():
        chunks_per_text.append(chunks := [])
        while start < end:
            boundary = min(
                candidates[bisect_left(candidates, start + SHORTEST_CHUNK)],
                start + LONGEST_CHUNK,
                end,
            )
            while boundary < end and _is_continuation_byte(data[boundary]):
                boundary -= 1
            chunks.append(data[start:boundary])
            start = boundary
    return chunks_per_text


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


class Codec:
    """Encodes chunks, merges their token ids into the full text's encoding, and decodes ids."""

    def __init__(self, vocab: dict[bytes, int], added_tokens: dict[str, int]):
        self._added = added_tokens
        self._merger = tiktoken.Encoding(
            "chunks",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=vocab,
            special_tokens=added_tokens,
        )
        id_to_bytes = {token_id: token for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        # The trailing empty entry is the placeholder for all unknown ids.
        self._spelling = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spelling_column = pa.array(self._spelling, pa.large_binary())
        self.id_type = np.min_scalar_type(len(self._spelling))

    def encode(self, text: str) -> list[int]:
        """Encode a standalone text as token ids."""
        for token in self._added:
            if token in text:
                return self._merger.encode(text, allowed_special="all")
        return self._merger.encode_ordinary(text)

    def join(self, encoded_chunks: list[list[int]]) -> list[int]:
        """Merge per-chunk token ids into those of the full text, re-encoding at the boundaries."""
        raw_ids, boundaries = [], []
        for ids in encoded_chunks:
            boundaries.append(len(raw_ids))
            raw_ids += ids
        merged_ids, cursor = [], 0
        for boundary in boundaries:
            if boundary > cursor:
                left, replacement_ids, right = self._mend(raw_ids, cursor, boundary)
                merged_ids += raw_ids[cursor:left]
                merged_ids += replacement_ids
                cursor = right
        return merged_ids + raw_ids[cursor:]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token id lists to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spelling) - 1
        token_bytes = self._spelling_column.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, token_bytes),
            pa.scalar(b"", pa.large_binary()),
        )
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _mend(
        self, raw_ids: list[int], cursor: int, boundary: int
    ) -> tuple[int, list[int], int]:
        """Return ``left, ids, right``, where ``ids`` replace ``raw_ids[left:right]`` at a boundary.

        A window around the chunk boundary is re-encoded, and doubled until the new ids match the
        old ones from each end of the window up to a word boundary. No BPE merge crosses a word
        boundary, so the ids between the two are identical to those from encoding the full text.
        """
        radius = _INITIAL_WINDOW_SIZE
        while True:
            start = max(boundary - radius, cursor)
            stop = min(boundary + radius, len(raw_ids))
            while _is_continuation_byte(self._spelling[raw_ids[start]][0]):
                start -= 1
            while stop < len(raw_ids) and _is_continuation_byte(
                self._spelling[raw_ids[stop]][0]
            ):
                stop += 1
            left = self._first_break(raw_ids, range(start, boundary + 1))
            right = self._first_break(raw_ids, range(stop, boundary - 1, -1))
            if left is not None and right is not None:
                new_ids = self.encode(self._merger.decode(raw_ids[start:stop]))
                head = left - start
                tail = len(new_ids) - (stop - right)
                if (
                    new_ids[:head] == raw_ids[start:left]
                    and new_ids[tail:] == raw_ids[right:stop]
                ):
                    return left, new_ids[head:tail], right
            radius *= 2

    def _first_break(self, ids: list[int], positions: range) -> int | None:
        """Return the first position at either end of the text or where whitespace begins."""
        for pos in positions:
            if pos == 0 or pos == len(ids):
                return pos
            if self._spelling[ids[pos]][0] in _SPACES:
                if self._spelling[ids[pos - 1]][-1] not in _WHITESPACE_LAST_BYTES:
                    return pos
        return None
