"""Splitting CSV lines that are already held as text rows.

A field is either double-quoted (commas allowed inside, ``""`` for a quote) or
runs to the next comma. Appending one comma makes every field comma-terminated,
so the matches are contiguous and the field count is exact, trailing empty
fields included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that long quoted fields need no stack for backtracking.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def unquote_csv_field(field: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble inner quotes."""
    return F.when(
        field.rlike(r'^".*"$'),
        F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"'),
    ).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Array of the unquoted fields of one CSV line; nothing is trimmed."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    # Most lines hold no quote at all; only those need per-field unquoting.
    return F.when(line.contains('"'), F.transform(raw, unquote_csv_field)).otherwise(raw)
