"""String helpers for normalising, splitting and composing place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, which excludes U+FEFF.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def bare_name(label: Column | str) -> Column:
    """Return the untrimmed text before the first comma, or the whole label if it has none."""
    return F.substring_index(label, ",", 1)


def city_part(label: Column | str) -> Column:
    """Return the first comma-separated field of a label, trimmed."""
    return strip_whitespace(bare_name(label))


def state_part(label: Column | str) -> Column:
    """Return the second comma-separated field of a label, trimmed; null if there is no comma."""
    return strip_whitespace(F.get(F.split(label, ",", 3), 1))


def compose_key(city: Column | str, state: Column | str) -> Column:
    """Build a key of the form ``City, ST``."""
    return F.concat(city, F.lit(", "), state)


def fold_name(name: Column | str) -> Column:
    """Trim, NFC-normalise and lowercase a name for case-insensitive matching."""

    # Spark has no built-in Unicode normalisation.
    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda n: unicodedata.normalize("NFC", n).lower(), na_action="ignore"
        )

    return to_nfc_lowercase(strip_whitespace(name))
