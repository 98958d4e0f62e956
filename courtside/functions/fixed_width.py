"""Slices of fixed-width text lines (1-based positions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.values import parse_int


def fixed_width_text(line: Column, start: int, length: int) -> Column:
    """The slice with leading and trailing spaces removed; tabs stay. A slice
    past the end of the line is the empty string."""
    return F.trim(F.substring(line, start, length))


def fixed_width_int(line: Column, start: int, length: int) -> Column:
    """The slice parsed as an integer, NULL when it is not one."""
    return parse_int(fixed_width_text(line, start, length))


def fixed_width_date(line: Column, start: int, length: int, fmt: str = "MM/dd/yyyy") -> Column:
    """The slice parsed as a date, NULL when it is not a real date."""
    return F.try_to_date(fixed_width_text(line, start, length), fmt)
