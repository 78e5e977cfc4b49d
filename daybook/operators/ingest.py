"""Deciding which delivered files bronze accepts, and the bronze rows they give.

A file loads only if its name is valid, every header name is a known
column, none of its lines has an untypable value and no text field is over
its length limit.  The per-file verdicts are an aggregation whose output
has one row per file; the bronze rows are a join of the typed lines
with the accepted files, which Spark broadcasts when they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import FILE_DATE_FORMAT
from daybook.sources.lines import too_long
from daybook.sources.registry import file_name_dates, header_check
from daybook.schemas import BRONZE_COLUMNS


def file_status(files: DataFrame, typed_lines: DataFrame, date_format: str = FILE_DATE_FORMAT) -> DataFrame:
    """One row per registry file with its verdict.

    Columns: ``file_name``, ``file_date``, ``lines`` (data lines, repeats
    counted), ``loadable`` and ``reason`` (the first failing check, NULL when
    loadable).
    """
    per_file = typed_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bool_or("bad_value").alias("any_bad"),
        F.bool_or(too_long()).alias("any_long"),
    )
    names = file_name_dates(files, date_format)
    status = (
        names.join(header_check(files), "file_name")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            "file_date",
            F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
            F.when(~F.col("valid"), F.lit("bad_name"))
            .when(~F.col("header_ok"), F.lit("bad_header"))
            .when(F.coalesce("any_bad", F.lit(False)), F.lit("bad_value"))
            .when(F.coalesce("any_long", F.lit(False)), F.lit("too_long"))
            .alias("reason"),
        )
    )
    return status.withColumn("loadable", F.col("reason").isNull())


def rejected_files(status: DataFrame) -> DataFrame:
    """The files bronze refuses: ``file_name``, ``reason`` and ``lines``."""
    return status.where(~F.col("loadable")).select("file_name", "reason", "lines")


def bronze_rows(typed_lines: DataFrame, status: DataFrame) -> DataFrame:
    """Typed lines of loadable files, in bronze layout (repeats kept).

    The date comes from the file's verdict, so that it is read from a name once per file, not per line.
    """
    accepted = status.where("loadable").select("file_name", F.col("file_date").alias("ingested_at"))
    return typed_lines.drop("ingested_at").join(accepted, "file_name").select(*BRONZE_COLUMNS)
