"""The file registry: delivered files, the dates their names carry, their headers.

A registry row describes one delivered file: ``file_name``, ``arrived_at``
and ``header_line`` (the file's first line).  It is metadata, one row per
file, so joins against it are broadcast lookups bounded by the number of
delivered files rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import (
    FILE_DATE_FORMAT,
    file_name_date,
    revised_name_date,
    revised_name_version,
)
from daybook.functions.text import strip_outer_space
from daybook.schemas import REPORT_FIELDS


def file_name_dates(files: DataFrame, date_format: str = FILE_DATE_FORMAT) -> DataFrame:
    """One row per file: ``file_name``, ``valid`` and ``file_date``.

    A name is valid only if it is exactly ``MM-DD-YYYY.csv`` and the digits
    form a real calendar date.  A day-first name whose first number is 12
    or less is read month first; the name alone cannot tell them apart.
    """
    file_date = file_name_date(F.col("file_name"), date_format)
    return files.select(
        "file_name",
        file_date.isNotNull().alias("valid"),
        file_date.alias("file_date"),
    )


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per comma-separated name of each file's header line.

    ``position`` counts from 1, ``raw_name`` is the name as written,
    ``column_name`` is it without outer white space and lower-cased, and
    ``known`` tells whether a bronze column has that name.  A NULL header
    gives no rows.
    """
    names = files.select(
        "file_name",
        F.posexplode(F.split(F.col("header_line"), ",", -1)).alias("pos", "raw_name"),
    )
    column_name = F.lower(strip_outer_space(F.col("raw_name")))
    return names.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        column_name.alias("column_name"),
        column_name.isin(list(REPORT_FIELDS)).alias("known"),
    )


def header_check(files: DataFrame) -> DataFrame:
    """Per file: ``header_ok``, true when every header name is a known column."""
    return files.select("file_name", header_ok(F.col("header_line")).alias("header_ok"))


def header_ok(header_line: Column) -> Column:
    """True when every name in the line is a known column; a NULL line has none."""
    names = F.split(header_line, ",", -1)
    known = F.forall(names, lambda name: F.lower(strip_outer_space(name)).isin(list(REPORT_FIELDS)))
    return F.coalesce(known, F.lit(True))


def deliveries(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """First files and corrected files as one registry, with what their names say.

    ``source`` is ``report`` or ``revised``.  A first file has version 0; a
    corrected one must be named ``MM-DD-YYYY_vN.csv``.  ``file_date`` and
    ``version`` are NULL for an invalid name.
    """
    name = F.col("file_name")
    first = reports.select(F.lit("report").alias("source"), "*", file_name_date(name).alias("file_date"), F.lit(0).alias("version"))
    later = revisions.select(
        F.lit("revised").alias("source"), "*", revised_name_date(name).alias("file_date"), revised_name_version(name).alias("version")
    )
    dated = F.when(F.col("file_date").isNotNull(), F.col("version")).alias("version")
    return first.unionByName(later).select("source", "file_name", "arrived_at", "header_line", "file_date", dated)


def delivered_lines(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """The lines of first and corrected files with their ``source``."""
    first = reports.select(F.lit("report").alias("source"), "file_name", *REPORT_FIELDS)
    return first.unionByName(revisions.select(F.lit("revised").alias("source"), "file_name", *REPORT_FIELDS))
