"""Synthetic documents, helpers and reference implementations shared by the corpus tests."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ka lo mi ren tu sha é ño ß vi or the an 1 7 ' , .".split()

# Synthetic edge cases, including null, blank, non-Latin and control-character texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two  words ",
    "a\x00b \x01 c\u00a0d\u2003e\u3000 f\u0085 g",
    "漢字かな交じり文。" * 40,
    "Привет, мир! " * 60,
    "👩‍👩‍👧 🙂🙃 " * 50,
    "it's we'll they'RE ''' 'tis",
    "x" * 5000,
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate a text of `count` synthetic words."""
    return " ".join(random_words(seed, count))


def apply_random_edits(text: str, edits: int, seed: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of texts with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def read_rows(folder, table: str) -> list[dict]:
    """Read a sample data table as a list of dicts."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def uses_python_worker(df) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def shingles(text: str | None, width: int) -> frozenset:
    """Return the set of word shingles in a text."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of every ID pair at or above the threshold."""
    min_similarity = Fraction(str(threshold))
    return {
        (left_id, right_id): overlap / union
        for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, union := len(a) + len(b) - overlap) >= min_similarity
    }


def brute_force_components(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for src, dst in pending_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
