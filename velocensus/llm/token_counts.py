"""Unigram token counting without materializing the tokens."""

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.llm.batches import configure_arrow_batch_size, text_slices
from velocensus.session import register_module_by_value

register_module_by_value(__name__)

WORD_START = "▁"
# Unigram tokenizers score an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


class Vocabulary(NamedTuple):
    """Piece scores, and whether unknown characters fall back to byte tokens."""

    scores: dict[str, float]
    byte_fallback: bool


def read_vocabulary(model_file: str | Path) -> Vocabulary:
    """Load a SentencePiece vocabulary, excluding unknown, control and unused pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    piece_ids = range(model.get_piece_size())
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in piece_ids
        if not (
            model.is_unknown(piece_id)
            or model.is_control(piece_id)
            or model.is_unused(piece_id)
        )
    }
    return Vocabulary(scores, any(map(model.is_byte, piece_ids)))


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text's highest-scoring segmentation.

    Counts match the tokenizers library's ``Unigram`` model with the ``Metaspace`` pre-tokenizer
    and no normaliser: text is split before each space, scores are summed in double precision, and
    ties go to the segmentation with the longer final piece. Unknown characters count as one token
    per UTF-8 byte, or as one token per consecutive run without byte fallback.

    Null and empty texts have 0 tokens. Rows are counted independently, with no shuffle, and the
    Viterbi search uses constant memory regardless of word length.
    """
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _build_viterbi_counter(*vocabulary_bc.value)
        cached_counter = lru_cache(_WORD_CACHE_SIZE)(counter)
        for texts in text_slices(batches):
            word_lists = pc.split_pattern(
                pc.replace_substring(texts, WORD_START, " "), " "
            )
            words = word_lists.flatten().dictionary_encode()
            counts = [
                (
                    cached_counter(word)
                    if len(word) <= _MAX_CACHED_WORD_LENGTH
                    else counter(word)
                )
                for word in words.dictionary.to_numpy(zero_copy_only=False)
            ]
            tokens_per_word = np.array(counts, np.int64)[words.indices.to_numpy()]
            text_offsets = word_lists.offsets.to_numpy()[:-1]
            # Don't count the empty string before a leading space as a word.
            tokens_per_word[text_offsets] *= (
                pc.binary_length(pc.list_element(word_lists, 0)).to_numpy() > 0
            )
            yield pa.array(np.add.reduceat(tokens_per_word, text_offsets))

    return docs.withColumn("n_tokens", count_tokens_udf(text_col))


def _build_viterbi_counter(
    scores: dict[str, float], byte_fallback: bool
) -> Callable[[str], int]:
    """Build a function that counts the pieces in a word's Viterbi segmentation.

    The automaton yields matches by end position, longest first. A position's score is therefore
    final before any match extends it, and ties favour the longer piece. Only a ring buffer of the
    best scores and counts at recent positions is needed, with no backpointers.
    """
    automaton = ahocorasick.Automaton()
    for piece, score in scores.items():
        automaton.add_word(piece, (len(piece), score, True))
    automaton.make_automaton()
    alphabet = {piece for piece in scores if len(piece) == 1}
    unknown_entry = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
    buffer_size = max(map(len, scores)) + 1
    best_scores = [0.0] * buffer_size
    counts = [0] * buffer_size

    def count_pieces(word: str) -> int:
        word = WORD_START + word
        matches = automaton.iter(word)
        if not alphabet.issuperset(word):
            unknown_matches = (
                (i, unknown_entry)
                for i, char in enumerate(word)
                if char not in alphabet
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        best_scores[-1], counts[-1] = 0.0, 0
        last_end = last_unknown = None
        for end, (length, score, is_known) in matches:
            prev = (end - length) % buffer_size
            curr = end % buffer_size
            path_score = best_scores[prev] + score
            if end != last_end or path_score > best_scores[curr]:
                increment = 1
                if not is_known:
                    increment = (
                        len(word[end].encode())
                        if byte_fallback
                        else last_unknown != end - 1
                    )
                    last_unknown = end
                last_end, best_scores[curr], counts[curr] = (
                    end,
                    path_score,
                    counts[prev] + increment,
                )
        return counts[last_end % buffer_size]

    return count_pieces
