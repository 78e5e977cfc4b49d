"""Dates: file-name dates, integer date keys and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A daily file is named MM-DD-YYYY.csv, month first, nothing before or after.
FILE_NAME_PATTERN = r"^([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv\z"
FILE_DATE_FORMAT = "MM-dd-yyyy"
# A corrected file adds its version, 1 to 999, to the name of the day it corrects.
REVISED_NAME_PATTERN = r"^([0-9]{2}-[0-9]{2}-[0-9]{4})_v([1-9][0-9]{0,2})\.csv\z"


def file_name_date(file_name: Column, date_format: str = FILE_DATE_FORMAT) -> Column:
    """The business date a file name carries, or NULL if the name is invalid.

    The name must be exactly ``NN-NN-NNNN.csv`` and the digits must form a
    real calendar date in ``date_format`` (month first by default).
    """
    stem = F.regexp_extract(file_name, FILE_NAME_PATTERN, 1)
    return F.when(stem != "", F.try_to_date(stem, date_format))


def revised_name_date(file_name: Column, date_format: str = FILE_DATE_FORMAT) -> Column:
    """The business date that a corrected file's name carries, or NULL if the name is invalid."""
    stem = F.regexp_extract(file_name, REVISED_NAME_PATTERN, 1)
    return F.when(stem != "", F.try_to_date(stem, date_format))


def revised_name_version(file_name: Column) -> Column:
    """The version in a corrected file's name, or NULL if it has none."""
    return F.regexp_extract(file_name, REVISED_NAME_PATTERN, 2).try_cast("int")


def date_key(date: Column) -> Column:
    """The integer ``YYYYMMDD`` of a date."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def calendar_columns(date: Column) -> list[Column]:
    """The eleven date-dimension columns of a date.

    Monday is day 1, the week is the ISO week, the year is the calendar year
    (so 2021-01-01 is day 5 of week 53 of 2021) and only Saturday and Sunday
    are weekend days.  Day and month names are full English names.
    """
    weekday = (F.weekday(date) + 1).cast("int")
    return [
        date_key(date).alias("date_key"),
        date.alias("full_date"),
        weekday.alias("day_of_week"),
        F.dayofmonth(date).cast("int").alias("day_of_month"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.weekofyear(date).cast("int").alias("week_of_year"),
        F.month(date).cast("int").alias("month"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.quarter(date).cast("int").alias("quarter"),
        F.year(date).cast("int").alias("year"),
        (weekday >= 6).alias("is_weekend"),
    ]
