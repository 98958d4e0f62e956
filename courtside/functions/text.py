"""Text standardization and word splitting for team names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 32 ASCII punctuation characters, as a regex character class.
ASCII_PUNCTUATION_CLASS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def ascii_punctuation_stripped(c: Column) -> Column:
    """Remove every ASCII punctuation character; white space stays."""
    return F.regexp_replace(c, ASCII_PUNCTUATION_CLASS, "")


def split_words(c: Column) -> Column:
    """Maximal runs of non-white-space characters, leading and trailing white
    space ignored. An all-blank value gives an empty array."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )


def fold_name(c: Column) -> Column:
    """Loose form of a name for matching: lower case, tabs as spaces, runs of
    spaces collapsed, ends trimmed."""
    return F.trim(F.regexp_replace(F.translate(F.lower(c), "\t", " "), " +", " "))
