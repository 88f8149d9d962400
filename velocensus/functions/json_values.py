"""Typed accessors for JSON values stored in variant columns.

A plain cast would coerce ``"7"`` to 7 and ``7`` to ``"7"``. These accessors return null on a JSON
type mismatch instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is any JSON number, otherwise null."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_missing(value: Column) -> Column:
    """Return whether the value is absent or a JSON null."""
    return value.isNull() | F.is_variant_null(value)
