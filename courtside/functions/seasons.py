"""College seasons: a game from June to December belongs to the next year's season."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A statistics file names its season as cbb<YYYY>.csv.
SEASON_FILE_PATTERN = r"cbb([0-9]{4})\.csv"


def season_from_date(d: Column) -> Column:
    """Season of a date: the year for January-May, the year + 1 for June-December.

    Adding seven months moves June onward into the next calendar year, so the
    rule is one native expression instead of a Python UDF.
    """
    return F.year(F.add_months(d.cast("date"), 7))


def season_from_path(path: Column) -> Column:
    """Season from the first ``cbb<YYYY>.csv`` in a file path, else NULL."""
    return F.regexp_extract(path, SEASON_FILE_PATTERN, 1).try_cast("int")
