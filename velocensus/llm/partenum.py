"""Compute shingle sets, PartEnum signatures and set overlaps within a single task.

PartEnum (Arasu, Ganti and Kaushik, 2006) partitions the shingle domain into groups, and each group
into three parts. A set has one signature for each pair of parts in a group: a hash of its shingles
in those parts. A shingle present in only one of two sets causes two of its group's signatures to
mismatch, and a second such shingle is needed to change the third. Similar sets differ in a bounded
number of shingles, so they must share a minimum number of signatures. The bound depends on set
size, so each size band has its own groups, and a set near its band's upper bound also gets
signatures for the next band.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from velocensus.llm.batches import lengths_to_offsets
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

_PARTS = 3
_SUBSETS = np.array(
    [
        [part in subset for subset in combinations(range(_PARTS), 2)]
        for part in range(_PARTS)
    ],
    np.uint64,
)
# Half a group per allowed difference guarantees one shared signature. The extra groups guarantee
# enough that each set can drop its most frequent signatures, which are empty or boilerplate.
_GROUPS_PER_DIFFERENCE = 0.65
_SPARE_GROUPS = 4
_BAND_GROWTH_FACTOR = Fraction(3, 2)
_MAX_MATRIX_CELLS = 1 << 22


class Signed(NamedTuple):
    """A set's signatures in one size band, and the minimum number a similar set must share."""

    band: int
    needed: int
    signatures: np.ndarray


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted 64-bit hashes."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten().cast("binary")
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = vocabulary_hashes[encoded.indices.to_numpy()[is_word]]

    shingles = _hash_shingles(word_hashes, width)
    for start, stop in pairwise(
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()].tolist()
    ):
        if stop - start < width:
            yield _hash_shingles(word_hashes[start:stop], max(stop - start, 1))
        else:
            doc_shingles = np.sort(shingles[start : stop - width + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        hashes = scrambled(hashes + word_hashes[offset : offset + count])
    return hashes


class PartEnum:
    """Signature generation and exact verification for a given Jaccard similarity threshold."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1.")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._above = ratio.numerator
        self._below = ratio.denominator
        self._band_tops = [4]
        while self._band_tops[-1] < 1 << 32:
            self._band_tops.append(
                math.ceil(self._band_tops[-1] * max(_BAND_GROWTH_FACTOR, 1 / ratio))
            )
        self._salts: dict[int, np.ndarray] = {}

    def sign(self, shingles: np.ndarray) -> Iterator[Signed]:
        """Yield a set's signatures for its own band, and the next if it may hold a similar set."""
        size = len(shingles)
        max_match_size = size * self._below // self._above
        first_band, last_band = (
            bisect_left(self._band_tops, set_size)
            for set_size in (size, max_match_size)
        )
        for band in range(first_band, last_band + 1):
            salts = self._salts_of(band)
            part_hashes = np.zeros(len(salts), np.uint64)
            np.add.at(
                part_hashes, (shingles % len(part_hashes)).view(np.int64), shingles
            )
            signatures = (part_hashes.reshape(-1, _PARTS) @ _SUBSETS).ravel() + salts
            max_differences = self._differences(
                size, min(max_match_size, self._band_tops[band])
            )
            max_mismatches = max_differences + min(
                max_differences, len(salts) // _PARTS
            )
            yield Signed(band, len(signatures) - max_mismatches, signatures)

    def compare(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise match mask and intersection sizes for a bounded block of sets."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        shingles = shingles[order]
        rows = np.repeat(np.arange(len(sets)), sizes)[order]
        is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
        is_shared = ~(is_run_start[:-1] & is_run_start[1:])
        rows = rows[is_shared]
        columns = np.cumsum(is_run_start[:-1][is_shared]) - 1

        overlaps = np.zeros((len(sets), len(sets)), np.int32)
        n_columns = columns.max(initial=-1) + 1
        chunk_width = _MAX_MATRIX_CELLS // len(sets)
        for start in range(0, n_columns, chunk_width):
            cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (len(sets), min(chunk_width, n_columns - start)), np.float32
            )
            incidence[rows[cells], columns[cells] - start] = 1
            np.add(overlaps, incidence @ incidence.T, out=overlaps, casting="unsafe")
        # Substituting union = size_a + size_b - overlap keeps the test in integer arithmetic.
        overlap_factor = np.int64(self._above + self._below)
        similar = [
            row * overlap_factor >= (sizes + size) * self._above
            for row, size in zip(overlaps, sizes)
        ]
        return np.array(similar), overlaps

    def _differences(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference size for two similar sets of the given sizes."""
        return (
            (size + other_size)
            * (self._below - self._above)
            // (self._below + self._above)
        )

    def _salts_of(self, band: int) -> np.ndarray:
        """Return one salt per signature position in a band, unique across all bands."""
        if band not in self._salts:
            max_size = self._band_tops[band]
            n_groups = (
                math.ceil(
                    _GROUPS_PER_DIFFERENCE * self._differences(max_size, max_size)
                )
                + _SPARE_GROUPS
            )
            self._salts[band] = scrambled(
                np.arange(n_groups * _PARTS, dtype=np.uint64) + (band << 48)
            )
        return self._salts[band]
