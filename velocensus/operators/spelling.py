"""Fuzzy matching of words within an edit distance of one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.operators.keyed import lookup_join, group_by_hashed_keys

_JOIN_KEYS = ["_cut", "_rest"]
_DELETE_CHAR_EXPR = "concat(left(word, _cut - 1), substring(word, _cut + 1))"


def match_within_one_edit(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find the best vocabulary ``choice`` within one edit of each distinct ``word``.

    The vocabulary has ``word`` and ``choice``. Matches are ranked by fewest edits, then lowest
    choice. Returns ``word``, ``edits`` and ``choice``, omitting unmatched words.

    Each vocabulary word is indexed unchanged (``_cut`` 0) and under every single-character deletion.
    The deletion position is part of the join key, so there are no false positives. Each key
    therefore keeps only its best choice, and candidate pairs are never enumerated.
    """
    deletion_positions = "explode(sequence(0, length(word))) AS _cut"
    index_df = vocabulary.selectExpr("*", deletion_positions).withColumn(
        "_rest", F.expr(_DELETE_CHAR_EXPR)
    )
    index_df = group_by_hashed_keys(index_df, _JOIN_KEYS).agg(
        F.min("choice").alias("choice")
    )
    # In order: exact match or substitution; one extra character; one missing character.
    variants_expr = """inline(array(
        named_struct('_cut', _cut, '_rest', _shorter, 'edits', least(_cut, 1)),
        named_struct('_cut', 0, '_rest', _shorter, 'edits', least(_cut, 1)),
        named_struct('_cut', _cut + 1, '_rest', word, 'edits', 1)
    ))"""
    variants_df = (
        words.select("word")
        .distinct()
        .selectExpr("word", deletion_positions)
        .withColumn("_shorter", F.expr(_DELETE_CHAR_EXPR))
        .selectExpr("word", variants_expr)
    )
    matches = lookup_join(variants_df, index_df, _JOIN_KEYS, "inner")
    best_matches = matches.groupBy("word").agg(
        F.expr("min(struct(edits, choice)) AS _best")
    )
    return best_matches.select("word", "_best.*")
