"""URL matching against allow and block rules, using a sort-merge range join.

A key is a host with its labels reversed, ``#`` and a path: ``org.example#/es/``. Keys prefixed by
a rule's key form an interval, and any two such intervals are disjoint or nested. A URL has one key
for its host and one for each parent domain. A single sweep over sorted keys and interval endpoints
finds each key's innermost enclosing rule. Neither side is broadcast, so both may be of any size.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocensus.llm.frames import (
    range_bounds,
    range_partition_id,
    shuffle_partitions,
    unique_column_name,
    with_lookup_value,
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so it sorts after any continuation of a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_RANGES_PER_TASK = 2


def parse_url_parts(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    text = F.coalesce(url, F.lit(""))
    return {
        "host": _ascii_lower(F.regexp_extract(text, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(text, _HOST_AND_PATH_PATTERN, 2),
    }


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` to every page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule
    matches by path prefix on its host and all subdomains. The longest match wins, with ties
    broken by the longer host. Unmatched pages get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    pages are preserved. A null rule path is treated as empty, rules without a host or a valid
    verdict are ignored, and conflicting verdicts resolve to ``block``. Either table may be empty.
    """
    parsed = pages.withColumns(parse_url_parts(url_col))
    address = F.struct("host", "path")
    intervals = _build_rule_intervals(rules)
    max_depth = intervals.agg(F.max("labels")).first()[0] or 1

    addresses = parsed.select(address.alias("address"))
    all_keys = (
        _build_probe_keys(addresses, max_depth)
        .select("key")
        .union(intervals.select("key"))
    )
    bounds = range_bounds(all_keys, "key", _RANGES_PER_TASK * shuffle_partitions(pages))
    matches = _sweep_line_join(
        _build_probe_keys(addresses.distinct(), max_depth), intervals, bounds
    )
    best_matches = matches.groupBy(F.col("address").alias("key")).agg(
        F.max("rule").alias("value")
    )

    match_col = unique_column_name(parsed, "_found")
    verdict = F.coalesce(F.col(match_col)["verdict"], F.lit(default))
    joined = with_lookup_value(parsed, address, best_matches, match_col)
    return joined.withColumns(
        {"rule": F.col(match_col)["name"], "verdict": verdict}
    ).drop(match_col)


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def _reversed_labels(host: Column | str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path_col: str) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("#"), path_col).cast("binary")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Return one row per distinct valid rule. Greater ``rule`` structs take precedence."""
    distinct_rules = (
        rules.filter(
            "host != '' AND NOT contains(host, '#') AND verdict IN ('allow', 'block')"
        )
        .groupBy(
            _ascii_lower("host").alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    rule_sql = "struct(length(host || path) AS size, length(host) AS tie, host || path AS name, verdict)"
    return distinct_rules.select(
        _key(_reversed_labels("host"), "path").alias("key"),
        F.size(_reversed_labels("host")).alias("labels"),
        F.expr(rule_sql).alias("rule"),
    )


def _build_probe_keys(addresses: DataFrame, max_depth: int) -> DataFrame:
    """Explode each address into one join key per domain suffix of up to ``max_depth`` labels."""
    labels = _reversed_labels("address.host")
    depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_depth)))
    return addresses.withColumn("depth", F.explode(depths)).select(
        "address", _key(F.slice(labels, 1, F.col("depth")), "address.path").alias("key")
    )


def _sweep_line_join(
    probes: DataFrame, intervals: DataFrame, bounds: list
) -> DataFrame:
    """Inner-join each probe key to its innermost enclosing interval, returning ``address, rule``.

    Each key range is swept independently, along with the intervals that overlap it. An interval's
    start pushes its rule onto a stack and its end pops it. The running sum of these steps is the
    stack height, and the top of the stack is the rule most recently pushed at that height.
    """
    end_key = F.concat("key", F.lit(_UPPER_BOUND_SENTINEL))
    range_ids = F.sequence(
        range_partition_id(F.col("key"), bounds), range_partition_id(end_key, bounds)
    )
    steps = F.array(
        F.struct("key", F.lit(1).alias("step")),
        F.struct(end_key.alias("key"), F.lit(-1).alias("step")),
    )
    endpoints = intervals.withColumn("range", F.explode(range_ids)).select(
        "range", "rule", F.inline(steps)
    )
    probe_keys = probes.withColumns(
        {"range": range_partition_id(F.col("key"), bounds), "step": F.lit(0)}
    )

    def running_window(*partition_cols: str) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy("key", F.desc("step"))
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    pushed_rule = F.when(F.col("step") == 1, F.col("rule"))
    return (
        endpoints.unionByName(probe_keys, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window("range")))
        .withColumn(
            "rule",
            F.last(pushed_rule, ignorenulls=True).over(
                running_window("range", "height")
            ),
        )
        .filter("step = 0 AND height > 0")
        .select("address", "rule")
    )
