"""Parsing of raw text values into typed columns.

Spark 4 runs with ANSI casts by default, where a bad cast raises. Raw landing
data is dirty, so every parse here is a ``try_cast`` that yields NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for "no value" in the statistics files.
NA_MARKERS = ["NA", "N/A"]

# A plain decimal number: optional sign, digits with an optional fraction, or a
# bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# The same with an optional exponent and surrounding blanks, or "not a number".
DOUBLE_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*$"


def na_to_null(c: Column) -> Column:
    """Turn ``NA``, ``N/A`` and the empty string into NULL."""
    return F.when(~c.isin(*NA_MARKERS) & (c != F.lit("")), c)


def parse_int(c: Column) -> Column:
    """Parse text as an integer; ``7.0`` gives 7, anything else unparsable NULL."""
    return F.regexp_replace(c, r"\.0+$", "").try_cast("int")


def parse_double(c: Column) -> Column:
    """Parse a plain or exponent decimal, or ``NaN``; other text gives NULL.

    A cast alone would also take type suffixes and hexadecimal digits.
    """
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is a plain decimal number such as ``-3``, ``49.5`` or ``.5``."""
    return c.rlike(DECIMAL_PATTERN)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
