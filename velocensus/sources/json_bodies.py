"""Strict parsing of a JSON string column in the JVM.

Spark's JSON parsers stop after the first value and ignore trailing content. To reject such input,
each body is wrapped in an array with its own hash appended as a sentinel. The sentinel is parsed
as the second element only if the body is exactly one well-formed value.

The Python fallback parser is used only for long bodies that the JVM rejects but that look like
JSON objects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.operators.costly import with_column_computed_once
from velocensus.sources import json_unlimited

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# Bodies shorter than this cannot hit any of the JVM parser's limits.
_SAFE_BODY_LENGTH = 1000


def with_document(responses: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into a ``document`` struct, null unless it is exactly one JSON object.

    A field that does not match its type becomes null without affecting other fields. Keys are
    case-sensitive. Duplicate keys resolve to the last value, which requires a session config that
    this function sets.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.expr("try_parse_json(concat('[', body, ',', xxhash64(body), ']'))")
    sentinel_matches = F.expr(
        "try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(body)"
    )
    document = F.when(sentinel_matches, F.try_variant_get("_sealed", "$[0]", schema))
    parsed = with_column_computed_once(
        responses.withColumn("_sealed", wrapped), "document", document
    )
    fallback = json_unlimited.parse_document_and_keys(
        body_for_fallback_parse("document"), schema
    )
    coalesced = F.coalesce("document", "_again.document")
    return with_column_computed_once(parsed, "_again", fallback).withColumn(
        "document", coalesced
    )


def document_keys() -> Column:
    """Return all top-level keys of ``body``. Requires ``with_document`` to be applied first."""
    return F.coalesce("_again.keys", F.json_object_keys("body"))


def body_for_fallback_parse(parsed_column: str) -> Column:
    """Return ``body`` if ``parsed_column`` is null, possibly due to a parser limit; else null."""
    trimmed = r"btrim(body, ' \t\r\n')"
    return F.expr(
        f"""if({parsed_column} IS NULL AND octet_length(body) > {_SAFE_BODY_LENGTH}
               AND startswith({trimmed}, '{{') AND endswith({trimmed}, '}}'), body, NULL)"""
    )


def with_ordered_pairs(files: DataFrame, value_type: str) -> DataFrame:
    """Parse a flat JSON object into key-value ``pairs``, preserving order and duplicate keys.

    ``pairs`` is null unless ``body`` is exactly one object whose values are null or ``value_type``.
    """
    wrapped = F.expr(f"""from_json(concat('[', body, ',{{"', xxhash64(body), '":0}}]'),
                      'array<map<string, {value_type}>>', {_STRICT_JSON_OPTIONS})""")
    sentinel_matches = F.expr(
        "map_keys(get(_sealed, 1)) = array(string(xxhash64(body)))"
    )
    pairs = F.when(sentinel_matches, F.expr("map_entries(get(_sealed, 0))"))
    parsed = with_column_computed_once(
        files.withColumn("_sealed", wrapped), "pairs", pairs
    ).drop("_sealed")
    fallback = json_unlimited.parse_ordered_pairs(
        body_for_fallback_parse("pairs"), value_type
    )
    return with_column_computed_once(parsed, "pairs", F.coalesce("pairs", fallback))
