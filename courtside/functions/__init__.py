"""Column -> Column building blocks. Every function returns a native Spark
expression, so plans stay inside whole-stage code generation."""

from courtside.functions.csv_text import split_csv_line, unquote_csv_field
from courtside.functions.fixed_width import fixed_width_date, fixed_width_int, fixed_width_text
from courtside.functions.seasons import season_from_date, season_from_path
from courtside.functions.text import ascii_punctuation_stripped, fold_name, split_words
from courtside.functions.values import (
    is_decimal_text,
    na_to_null,
    parse_double,
    parse_int,
    utc_date,
)

__all__ = [
    "ascii_punctuation_stripped",
    "fixed_width_date",
    "fixed_width_int",
    "fixed_width_text",
    "fold_name",
    "is_decimal_text",
    "na_to_null",
    "parse_double",
    "parse_int",
    "season_from_date",
    "season_from_path",
    "split_csv_line",
    "split_words",
    "unquote_csv_field",
    "utc_date",
]
