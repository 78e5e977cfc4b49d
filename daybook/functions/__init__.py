"""Column expressions shared by the operators."""

from daybook.functions.calendar import calendar_columns, date_key, file_name_date
from daybook.functions.keys import region_key
from daybook.functions.parsing import bad_value, parse_count, parse_double, parse_fips, parse_timestamp
from daybook.functions.text import (
    null_missing_tokens,
    standardize_placeholder,
    strip_outer_space,
    title_case,
)

__all__ = [
    "bad_value",
    "calendar_columns",
    "date_key",
    "file_name_date",
    "null_missing_tokens",
    "parse_count",
    "parse_double",
    "parse_fips",
    "parse_timestamp",
    "region_key",
    "standardize_placeholder",
    "strip_outer_space",
    "title_case",
]
