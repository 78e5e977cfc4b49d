"""Profiling jobs: shape, non-null counts, descriptions, distinct counts, ranges.

Each profile is one aggregation pass over the table (plus, for exact
quartiles, a few narrowing passes); per-column results are unpivoted into
one row per column afterwards, on the single aggregated row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.operators.columns import require_columns
from daybook.operators.quantiles import exact_quantiles
from daybook.session import materialize

QUARTILES = (0.25, 0.5, 0.75)


def _as_double(df: DataFrame, column: str) -> Column:
    """The column as a double with NaN turned into NULL (NaN is missing)."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _rows_per_column(row: DataFrame, columns: Sequence[str], fields: dict[str, str], types: dict[str, str]) -> DataFrame:
    """Turn one aggregated row of ``<field>_<i>`` columns into a row per column."""
    entries = []
    for i, column in enumerate(columns):
        parts = [F.lit(column).alias("column_name")]
        for name, spark_type in types.items():
            parts.append(F.col(f"{fields[name]}_{i}").cast(spark_type).alias(name))
        entries.append(F.struct(*parts))
    return row.select(F.inline(F.array(*entries)))


def profile_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name, rows, columns and cells (NULLs included)."""
    columns = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(columns).cast("int").alias("column_count"),
        (F.col("row_count") * F.lit(columns)).cast("long").alias("cell_count"),
    )


def profile_non_null(df: DataFrame) -> DataFrame:
    """Per column: its Spark SQL type and the number of non-NULL values."""
    columns = df.columns
    row = df.agg(*[F.count(F.col(c)).alias(f"n_{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"n_{i}").cast("long").alias("non_null"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        value = _as_double(df, c)
        aggs += [
            F.count(value).alias(f"count_{i}"),
            F.avg(value).alias(f"mean_{i}"),
            F.stddev_samp(value).alias(f"stddev_{i}"),
            F.min(value).alias(f"min_{i}"),
            F.max(value).alias(f"max_{i}"),
        ]
    return df.agg(*aggs)


_DESCRIBE_TYPES = {
    "count": "long",
    "mean": "double",
    "stddev": "double",
    "min": "double",
    "q25": "double",
    "q50": "double",
    "q75": "double",
    "max": "double",
}


def profile_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Quartiles interpolate linearly between order statistics at position
    ``(count - 1) * p``, as pandas does, so 1, 2, 3, 4 gives 1.75, 2.5,
    3.25.  They are exact: ``exact_quantiles`` finds the order statistics
    by narrowing value ranges with aggregations, never by sorting or
    collecting a column.
    """
    cols = require_columns(df, columns)
    values = materialize(df.select(*[_as_double(df, c).alias(c) for c in cols]))
    quartiles = exact_quantiles(values, cols, QUARTILES)
    row = _moments(values, cols)
    for i, c in enumerate(cols):
        for p, name in zip(QUARTILES, ("q25", "q50", "q75")):
            row = row.withColumn(f"{name}_{i}", F.lit(quartiles[c][p]).cast("double"))
    fields = {name: name for name in _DESCRIBE_TYPES}
    return _rows_per_column(row, cols, fields, _DESCRIBE_TYPES)


def profile_describe_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """As ``profile_describe`` with quartiles from ``percentile_approx``.

    Count, min and max stay exact.  A quartile is a value of the column whose
    rank is within ``count / accuracy`` of the target, computed from
    mergeable sketches in the same single pass.
    """
    cols = require_columns(df, columns)
    values = df.select(*[_as_double(df, c).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        value = F.col(c)
        quartiles = F.percentile_approx(value, list(QUARTILES), accuracy)
        aggs += [
            F.count(value).alias(f"count_{i}"),
            F.avg(value).alias(f"mean_{i}"),
            F.stddev_samp(value).alias(f"stddev_{i}"),
            F.min(value).alias(f"min_{i}"),
            F.max(value).alias(f"max_{i}"),
            quartiles.alias(f"q_{i}"),
        ]
    row = values.agg(*aggs)
    for i, _ in enumerate(cols):
        for j, name in enumerate(("q25", "q50", "q75")):
            row = row.withColumn(f"{name}_{i}", F.col(f"q_{i}")[j])
    fields = {name: name for name in _DESCRIBE_TYPES}
    return _rows_per_column(row, cols, fields, _DESCRIBE_TYPES)


def value_counts(df: DataFrame, column: str = "country_region") -> DataFrame:
    """How often each non-NULL value occurs, most frequent first."""
    require_columns(df, [column])
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(F.col("value").cast("string").alias("value"), "count").orderBy(
        F.desc("count"), F.asc("value")
    )


def _comparable_text(df: DataFrame, column: str) -> Column:
    """A text form of a value in which equal values have equal text."""
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = col + F.lit(0.0)  # -0.0 and 0.0 are the same value
    return col.cast("string")


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact distinct counts per column, without and with NULL as a value.

    The table is unpivoted into (column, value) pairs and deduplicated with
    one aggregation, so frequent values collapse in the map-side partial
    aggregate and no single task ever holds a whole column.
    """
    columns = df.columns
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), _comparable_text(df, c).alias("value"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    distinct = pairs.groupBy("column_name", "value").count()
    counted = distinct.groupBy("column_name").agg(
        F.count("value").alias("distinct_non_null"),
        F.max(F.col("value").isNull().cast("int")).alias("has_null"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name",
        F.coalesce("distinct_non_null", F.lit(0)).cast("long").alias("distinct_non_null"),
        (F.coalesce("distinct_non_null", F.lit(0)) + F.coalesce("has_null", F.lit(0)))
        .cast("long")
        .alias("distinct_with_null"),
    )


def profile_distinct_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct counts per column from HyperLogLog++ sketches.

    ``rsd`` is the sketch's relative standard deviation; the NULL flag is
    exact.
    """
    columns = df.columns
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.approx_count_distinct(_comparable_text(df, c), rsd).alias(f"d_{i}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"n_{i}"))
    row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"d_{i}").cast("long").alias("distinct_non_null"),
            (F.col(f"d_{i}") + F.coalesce(F.col(f"n_{i}"), F.lit(0))).cast("long").alias(
                "distinct_with_null"
            ),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*entries)))


def column_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Minimum and maximum of each listed column, as doubles."""
    cols = require_columns(df, columns)
    aggs = []
    for i, c in enumerate(cols):
        value = _as_double(df, c)
        aggs += [F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}")]
    fields = {"min_value": "min", "max_value": "max"}
    return _rows_per_column(df.agg(*aggs), cols, fields, {"min_value": "double", "max_value": "double"})


def heavy_hitters(df: DataFrame, column: str = "country_region", support: float = 0.05) -> DataFrame:
    """Values holding at least ``support`` of the rows, with counts and shares.

    Counting per value is a partial aggregation whose shuffle carries one
    row per value and map task, so the counts are exact at the cost of an
    approximate one; only the values at or above the support are kept.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(support) * total).select(
        column,
        F.col("approx_rows").cast("long").alias("approx_rows"),
        (F.col("approx_rows") / total).alias("share"),
    )


def daily_distinct_regions_approx(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct regions per batch date (NULL province a value)."""
    region = F.struct("country_region", "province_state")
    return silver.groupBy("ingested_at").agg(
        F.approx_count_distinct(region, rsd).cast("long").alias("approx_regions")
    )
