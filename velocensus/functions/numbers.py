"""Numeric parsing, formatting and arithmetic helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from velocensus.functions.text import strip_whitespace

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_grouped_int(text: Column | str) -> Column:
    """Parse an integer with optional thousands separators; return null for invalid input."""
    digits = F.replace(strip_whitespace(text), F.lit(","))
    return F.regexp_extract(digits, _INTEGER, 0).try_cast("long")


def parse_decimal(text: Column | str) -> Column:
    """Parse a finite decimal; return null for other forms a cast accepts, such as NaN or 1d."""
    number = F.regexp_extract(text, _DECIMAL, 0).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def coordinate_tokens(text: Column | str) -> Column:
    """Tokenise the last segment of coordinates such as ``10°N 20°W / 10.5; -20.25 (Name)``."""
    segment = F.element_at(F.split(strip_whitespace(text), " / "), -1)
    return F.regexp_extract_all(segment, F.lit(r"(?U)\S+"), 0)


def parse_latitude(tokens: Column | str) -> Column:
    """Parse the latitude from the output of ``coordinate_tokens``."""
    return parse_decimal(F.replace(F.get(tokens, 0), F.lit(";")))


def parse_longitude(tokens: Column | str) -> Column:
    """Parse the longitude from the output of ``coordinate_tokens``."""
    return parse_decimal(F.replace(F.get(tokens, 1), F.lit("\ufeff")))


def station_capacity(free_bikes: Column | str, empty_slots: Column | str) -> Column:
    """Sum free bikes and empty slots. Nulls count as 0 and negative counts are used as is."""
    return F.zeroifnull(free_bikes) + F.zeroifnull(empty_slots)


def band_start(number: Column | str, width: int = 10) -> Column:
    """Round the number down to a multiple of ``width``."""
    floored = F.floor(number)
    return floored - F.pmod(floored, F.lit(width))


def power_of_ten_below(positive_integer: Column) -> Column:
    """Round down to a power of ten, counting digits to avoid log10 floating-point error."""
    zeros = F.repeat(F.lit("0"), F.length(positive_integer.cast("string")) - 1)
    return F.concat(F.lit("1"), zeros).cast("long")


def format_two_decimals(number: Column | str) -> Column:
    """Format the double's exact value to two decimals (half-even); null becomes ``"None"``."""
    return F.coalesce(F.replace(F.format_number(number, 2), F.lit(",")), F.lit("None"))


def format_plain(number: Column) -> Column:
    """Format the number without rounding; null becomes ``"None"``."""
    return F.coalesce(number.cast("string"), F.lit("None"))


def format_positional(number: Column) -> Column:
    """Format the number as the shortest decimal that round-trips, without scientific notation."""
    text = F.abs(number).cast("string")
    exponent = F.get(F.split(text, "E"), 1).cast("int")
    digits = F.regexp_replace(text, r"\.|0*E.*", "")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.concat(digits, F.repeat(F.lit("0"), exponent + 2 - F.length(digits)))
    large = F.overlay(padded, F.lit("."), exponent + 2, 0)
    unsigned = (
        F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)
    )
    return F.concat(F.when(number < 0, "-").otherwise(""), unsigned)
