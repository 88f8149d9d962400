"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.llm.frames import let

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|\S"
_MAX_NGRAM_SIZE = 32


def with_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "prints",
    k: int = 4,
    window: int = 6,
) -> DataFrame:
    """Add as ``name`` each text's fingerprint: an array of ``hash, position``, by position.

    The text is read in lower case as tokens, which are its words, with unbroken runs cut every 24
    characters. Every ``k`` tokens in a row have a rolling hash. Of every ``window`` hashes in a row
    the least is chosen, the rightmost if several are, with the place of its first token from 0.
    Two texts that share ``window + k - 1`` tokens in a row are thus sure to share a hash there.

    A text with too few tokens for a window, or for one hash, has a single print of what there is.
    Null, empty and blank texts have none. Each row is taken by itself and in full, with no shuffle.
    """
    if not 1 <= k <= _MAX_NGRAM_SIZE or window < 1:
        raise ValueError(
            f"k must lie between 1 and {_MAX_NGRAM_SIZE}, and window be at least 1."
        )
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_TOKEN), 0
    )
    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    gram_hashes = let(token_hashes, lambda hashes: _rolling_hashes(hashes, k))
    return docs.withColumn(
        name, let(gram_hashes, lambda hashes: winnow(hashes, window))
    )


def winnow(hashes: Column, window: int) -> Column:
    """The rightmost minimum of every window over ``hashes``, each once, as ``hash, position``."""

    def least(start: Column) -> Column:
        return F.least(
            *(F.get(hashes, start + step) for step in range(window)), F.lit(None)
        )

    def last_place(value: Column, start: Column) -> Column:
        places = [start + step for step in reversed(range(window))]
        return F.coalesce(*(F.when(F.get(hashes, at) == value, at) for at in places))

    def without_repeats(places: Column) -> Column:
        return F.filter(
            places, lambda at, number: ~at.eqNullSafe(F.get(places, number - 1))
        )

    chosen = let(
        F.transform(_map_sliding_windows(hashes, window, least), last_place),
        without_repeats,
    )
    return F.transform(
        chosen, lambda at: F.struct(hashes[at].alias("hash"), at.alias("position"))
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have; 1 if neither has any."""
    common = F.size(F.array_intersect(one["hash"], other["hash"]))
    either = F.size(F.array_union(one["hash"], other["hash"]))
    return F.coalesce(F.try_divide(common, either), F.lit(1.0))


def format_fingerprint(prints: Column) -> Column:
    """A fingerprint written as ``HASH@position`` with commas between, the hashes in hexadecimal."""
    written = F.transform(
        prints,
        lambda one: F.concat(
            F.hex(one["hash"]), F.lit("@"), one["position"].cast("string")
        ),
    )
    return F.array_join(written, ",")


def _map_sliding_windows(items: Column, length: int, value) -> Column:
    """``value(start)`` for every stretch of ``length`` items; too few items are one stretch."""
    stretches = F.greatest(
        F.size(items) - (length - 1), F.least(F.size(items), F.lit(1))
    )
    return F.transform(
        F.array_repeat(F.lit(0), stretches), lambda _, start: value(start)
    )


def _rolling_hashes(token_hashes: Column, k: int) -> Column:
    """The hashes that roll as ``h' = (h << 1) ^ (leaving << k) ^ entering``.

    SQL has no scan over an array, so each is written out as the sum that this recurrence keeps.
    """

    def gram(start: Column) -> Column:
        terms = [
            F.shiftleft(
                F.coalesce(F.get(token_hashes, start + step), F.lit(0)), k - 1 - step
            )
            for step in range(k)
        ]
        return reduce(lambda one, other: one.bitwiseXOR(other), terms)

    return _map_sliding_windows(token_hashes, k, gram)
