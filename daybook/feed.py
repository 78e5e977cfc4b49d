"""The delivered feed as Spark tables, and the layers derived from it.

A feed folder holds one Parquet table per name: ``report_lines`` (one row
per data line of a delivered CSV file, every field as text),
``report_files`` (the file registry), ``revised_lines`` and
``revised_files`` (the same for corrected files), ``run_requests`` (requests to run the
daily job), and the dimensions stored by earlier loads, ``region_registry``
and ``date_registry``.  The functions here derive bronze, silver and gold
rows from it lazily; nothing is collected and nothing is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.cleanse import CleanseRules, cleanse
from daybook.operators.columns import drop_columns
from daybook.operators.ingest import bronze_rows, file_status
from daybook.operators.star import build_facts, date_dim_merge, region_dim_merge
from daybook.schemas import SILVER_DROPPED
from daybook.sources.lines import conform_lines, parsed_once, typed_table
from daybook.sources.registry import file_name_dates

FEED_TABLES = (
    "report_lines",
    "report_files",
    "revised_lines",
    "revised_files",
    "run_requests",
    "region_registry",
    "date_registry",
)

# The daily rules for rows whose unused columns are dropped already.
READY_RULES = CleanseRules(dropped=())


@dataclass
class Feed:
    """Lazily read feed tables and the layers every report builds on."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("report_lines")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("report_files")

    @cached_property
    def revised_lines(self) -> DataFrame:
        return self.table("revised_lines")

    @cached_property
    def revised_files(self) -> DataFrame:
        return self.table("revised_files")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("run_requests")

    @cached_property
    def region_registry(self) -> DataFrame:
        return self.table("region_registry")

    @cached_property
    def date_registry(self) -> DataFrame:
        return self.table("date_registry")

    @cached_property
    def typed_lines(self) -> DataFrame:
        """Every report line typed by column name, with ``bad_value``."""
        return conform_lines(self.lines)

    @cached_property
    def stored_lines(self) -> DataFrame:
        """``typed_lines`` written once, for jobs that go through the same lines many times."""
        return typed_table(self.lines)

    def newest_bronze(self, cleansed: bool = False) -> DataFrame:
        """Bronze rows of the newest date that has any, or any that cleansing keeps.

        Files are judged one by one from the newest date back, until one has
        rows; as a rule that is the first, and no other file is read.
        """
        dated = file_name_dates(self.files).where("valid")
        while newest := dated.orderBy(F.desc("file_date")).first():
            name = F.col("file_name") == newest["file_name"]
            status = file_status(self.files.where(name), self.typed_lines.where(name))
            rows = bronze_rows(self.typed_lines.where(name), status)
            if not (cleanse(rows) if cleansed else rows).isEmpty():
                return rows
            dated = dated.where(F.col("file_date") < F.lit(newest["file_date"]))
        return self.bronze

    @cached_property
    def file_status(self) -> DataFrame:
        return file_status(self.files, self.typed_lines)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze rows: typed lines of every file bronze accepts."""
        return bronze_rows(self.typed_lines, self.file_status)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver rows of every batch, cleansed with the daily rules."""
        return cleanse(parsed_once(drop_columns(self.bronze, SILVER_DROPPED)), READY_RULES)

    @cached_property
    def facts(self) -> DataFrame:
        """Gold fact rows of every silver batch, with region names."""
        return build_facts(self.silver, self.region_registry)

    @cached_property
    def region_dim(self) -> DataFrame:
        """The stored region dimension plus every new region once."""
        return region_dim_merge(self.region_registry, self.silver)

    @cached_property
    def date_dim(self) -> DataFrame:
        """The stored date dimension plus every new batch date once."""
        return date_dim_merge(self.date_registry, self.silver)


def open_feed(spark: SparkSession, folder: str) -> Feed:
    return Feed(spark, folder)
