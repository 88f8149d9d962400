"""Apply, flatten and suggest label aliases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocensus.functions.text import bare_name, fold_name
from velocensus.operators.chains import resolve_chains
from velocensus.operators.keyed import lookup_join
from velocensus.operators.spelling import match_within_one_edit
from velocensus.storage.scratch import materialize


def with_label(entries: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Add ``label``: the entry's ``city``, rewritten once if an alias matches it exactly."""
    if aliases is None:
        return entries.withColumn("label", F.col("city"))
    joined_df = lookup_join(
        entries, aliases.selectExpr("label AS city", "new_label"), ["city"]
    )
    return joined_df.withColumn("label", F.coalesce("new_label", "city")).drop(
        "new_label"
    )


def flatten_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its final label and rewrite count, or flag that it leads to a cycle."""
    resolved_df = resolve_chains(
        aliases.selectExpr("label AS source", "new_label AS target")
    )
    return resolved_df.selectExpr(
        "source AS label",
        "if(ends, target, NULL) AS last_label",
        "int(if(ends, steps, NULL)) AS rewrites",
        "NOT ends AS loops",
    )


def suggest_aliases(
    entries: DataFrame, aliases: DataFrame, facts: DataFrame
) -> DataFrame:
    """Suggest the most likely stored city for each unmatched directory name.

    Names are normalised and matched within one edit. Matches are ranked by fewest edits, then
    largest population, then lowest id.
    """
    labels = with_label(entries.select("city").dropna().distinct(), aliases)
    names = labels.select(bare_name("label").alias("city")).distinct()
    unmatched_df = lookup_join(
        names, facts.select("city").distinct(), ["city"], "left_anti"
    )
    unmatched_df = materialize(
        unmatched_df.selectExpr("city AS name").withColumn("word", fold_name("name"))
    )

    ranking_key = F.expr(
        "struct(pop IS NULL AS no_pop, ~pop AS smallness, id, city) AS choice"
    )
    vocabulary = facts.select(fold_name("city").alias("word"), ranking_key)
    return lookup_join(
        unmatched_df, match_within_one_edit(unmatched_df, vocabulary), ["word"]
    ).selectExpr("name", "choice.id AS city_id", "choice.city", "edits")
