"""Words of a text: what lies between ASCII white space."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")


def split_words(text: Column) -> Column:
    """The text's words as an array; null, empty and blank texts have one empty word."""
    return F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[ \t\n\x0B\f\r]+")
