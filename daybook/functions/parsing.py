"""Typing of raw report text into bronze column types.

Every parser returns a pair ``(value, bad)``: the typed value, or NULL,
and a boolean that is true when the text was present but unreadable.
Text is checked against one pattern (which also allows the surrounding
white space that the cast trims) before ``try_cast``, so only the
documented forms are accepted: Spark's own casts also take forms such as
``1e3``, ``1.5d`` or ``Infinity``.  Callers pass a column reference, not a
compound expression, so that each field is parsed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Most counts are plain digits, which need no decimal arithmetic.
_DIGITS = r"^[0-9]{1,9}\z"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"
_FLOAT_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_TIMESTAMP_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\s*$"

# Wide enough for any count that fits an int, with room for fractions.
_WORK_DECIMAL = "decimal(38,18)"


def bad_value(text: Column, value: Column) -> Column:
    """True when text was present but gave no value."""
    return text.isNotNull() & value.isNull()


def parse_decimal_text(text: Column) -> Column:
    """Decimal text (outer white space allowed) as ``decimal(38,18)``, else NULL."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(_WORK_DECIMAL))


def parse_count(text: Column) -> Column:
    """A count: decimal text rounded half away from zero to an int.

    ``' 12'`` and ``'12.0'`` give 12; ``'1,204'`` and ``'37a'`` give NULL.
    """
    return F.when(text.rlike(_DIGITS), text.try_cast("int")).otherwise(
        F.round(parse_decimal_text(text), 0).try_cast("int")
    )


def parse_fips(text: Column) -> Column:
    """An area code as ``decimal(10,2)``, rounding half away from zero."""
    return F.round(parse_decimal_text(text), 2).try_cast("decimal(10,2)")


def parse_double(text: Column) -> Column:
    """Decimal or scientific text as a double."""
    return F.when(text.rlike(_FLOAT_TEXT), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` (or with ``T``) as a zone-less timestamp."""
    return F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
