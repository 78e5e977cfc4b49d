"""Generic column-level operators: rename, stamp, drop and row filters.

They validate column names up front, because Spark's ``drop`` silently
ignores unknown names and a row filter on a misspelt column would only fail
later, inside the plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def require_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return ``columns`` as a list; raise ``KeyError`` naming any unknown one."""
    wanted = list(columns)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise KeyError(f"unknown columns: {missing}")
    return wanted


def _require_some_columns(df: DataFrame) -> None:
    if not df.columns:
        raise ValueError("the frame has no columns")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip outer white space from column names and lower-case them."""
    _require_some_columns(df)
    return df.toDF(*[name.strip().lower() for name in df.columns])


def stamp_batch_date(df: DataFrame, batch_date: dt.date | Column, name: str = "ingested_at") -> DataFrame:
    """Add or replace the batch-date column with a constant or an expression."""
    value = batch_date if isinstance(batch_date, Column) else F.lit(batch_date).cast("date")
    return df.withColumn(name, value)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns; unknown names raise ``KeyError``."""
    _require_some_columns(df)
    return df.drop(*require_columns(df, columns))


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, column: str) -> Column:
    """True when the value is neither NULL nor, for floating columns, NaN."""
    col = F.col(column)
    if _is_floating(df, column):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    cols = require_columns(df, columns)
    return df.where(all_of(present(df, c) for c in cols))


def non_negative(df: DataFrame, column: str) -> Column:
    """True when the value is at least 0; NULL and NaN are not."""
    return F.coalesce(present(df, column) & (F.col(column) >= 0), F.lit(False))


def drop_negative_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a row only when every listed column is ``>= 0`` (zero passes)."""
    cols = require_columns(df, columns)
    return df.where(all_of(non_negative(df, c) for c in cols))
