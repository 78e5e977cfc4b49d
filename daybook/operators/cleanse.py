"""Bronze to silver: the cleansing rules and the rows they remove.

Cleansing is a chain of narrow transformations (projection and filters), so
a whole batch, or every batch at once, is cleansed in a single pass without
a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import standardize_placeholder, title_case
from daybook.operators.columns import (
    all_of,
    drop_columns,
    drop_negative_rows,
    drop_null_rows,
    non_negative,
    present,
    require_columns,
)
from daybook.schemas import (
    PLACEHOLDER_VALUES,
    SILVER_COLUMNS,
    SILVER_DROPPED,
    SILVER_NAME_COLUMNS,
    SILVER_NON_NEGATIVE,
    SILVER_REQUIRED,
)


@dataclass(frozen=True)
class CleanseRules:
    """Which columns each cleansing step applies to."""

    dropped: tuple[str, ...] = SILVER_DROPPED
    required: tuple[str, ...] = SILVER_REQUIRED
    non_negative: tuple[str, ...] = SILVER_NON_NEGATIVE
    title_cased: tuple[str, ...] = SILVER_NAME_COLUMNS
    placeholder_columns: tuple[str, ...] = ("province_state",)
    placeholders: tuple[str, ...] = PLACEHOLDER_VALUES


DEFAULT_RULES = CleanseRules()


def title_case_columns(df: DataFrame, columns) -> DataFrame:
    """Strip, lower-case and title-case the listed text columns."""
    cols = require_columns(df, columns)
    return df.withColumns({c: title_case(F.col(c)) for c in cols})


def standardize_placeholders(df: DataFrame, columns, values=PLACEHOLDER_VALUES) -> DataFrame:
    """Turn exact placeholder spellings in the listed columns into ``'None'``."""
    cols = require_columns(df, columns)
    return df.withColumns({c: standardize_placeholder(F.col(c), values) for c in cols})


def standardize_names(df: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> DataFrame:
    """Title case, then the placeholder rule, as silver stores names."""
    df = title_case_columns(df, rules.title_cased)
    return standardize_placeholders(df, rules.placeholder_columns, rules.placeholders)


def cleanse(bronze: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> DataFrame:
    """Cleanse bronze rows into silver rows (repeats kept).

    Drops unused columns, rows missing a required value, rows with a
    negative count or rate, then standardizes region names.
    """
    df = drop_columns(bronze, rules.dropped)
    df = drop_null_rows(df, rules.required)
    df = drop_negative_rows(df, rules.non_negative)
    df = standardize_names(df, rules)
    return df.select(*SILVER_COLUMNS)


def kept_condition(bronze: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> Column:
    """True for the bronze rows that ``cleanse`` keeps."""
    complete = all_of(present(bronze, c) for c in rules.required)
    positive = all_of(non_negative(bronze, c) for c in rules.non_negative)
    return complete & positive


def first_failing(bronze: DataFrame, columns, test) -> Column:
    """Name of the first column in order that fails ``test``, else NULL."""
    expr = F.lit(None).cast("string")
    for c in reversed(list(columns)):
        expr = F.when(~test(bronze, c), F.lit(c)).otherwise(expr)
    return expr


def cleanse_rejects(bronze: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> DataFrame:
    """The bronze rows cleansing removes, with the rule and column that removed them.

    ``reason`` is ``missing_value`` when a required column is NULL (or NaN),
    otherwise ``negative_value``; ``column_name`` is the first offending
    column in rule order.  Kept rows plus rejected rows are the bronze rows.
    """
    missing = first_failing(bronze, rules.required, present)
    negative = first_failing(bronze, rules.non_negative, non_negative)
    rejected = bronze.where(~kept_condition(bronze, rules))
    return rejected.select(
        "ingested_at",
        "country_region",
        "province_state",
        F.when(missing.isNotNull(), F.lit("missing_value"))
        .otherwise(F.lit("negative_value"))
        .alias("reason"),
        F.coalesce(missing, negative).alias("column_name"),
    )
