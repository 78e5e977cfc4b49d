"""The daily job: ingest files to bronze, cleanse to silver, load the star schema.

Every stage works on an explicit set of business dates, so a late file is
loaded under its own date and only that date's partitions are rewritten.
A date's batch is always rebuilt from all of its loadable files seen so
far, which makes reruns, retries and at-least-once stream batches
idempotent.  Each stage reports its counts; only file names, dates and
counts ever reach the Python driver.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.calendar import FILE_DATE_FORMAT, calendar_columns, date_key, file_name_date
from daybook.operators.cleanse import cleanse, cleanse_rejects, kept_condition
from daybook.operators.star import build_facts, new_regions, stored_fact_rows
from daybook.schemas import GOLD_NAME_LIMITS
from daybook.session import at_once, small_frame, stored
from daybook.sources.landing import read_files
from daybook.sources.lines import conform_lines, too_long
from daybook.sources.registry import header_ok
from daybook.sources.warehouse import NO_VALUE, TABLES, LoadRefused, Warehouse


# Daily runs that are worked out at the same time.
RUNS_AT_ONCE = 8


class LineSource:
    """Where the raw lines of delivered files come from.

    ``by_file`` tells that a file's lines lie together, so that they can be
    written by date without a shuffle.
    """

    by_file = False

    def lines_for(self, files: list[Row]) -> DataFrame:
        """Lines of the files, each given by ``file_name`` and ``header_line``."""
        raise NotImplementedError

    def typed_for(self, files: list[Row], date_format: str) -> DataFrame:
        """The files' lines typed for bronze."""
        return conform_lines(self.lines_for(files), date_format)


@dataclass
class TableLines(LineSource):
    """Lines from a line table (``file_name`` plus the report fields as text)."""

    lines: DataFrame

    def lines_for(self, files: list[Row]) -> DataFrame:
        return self.lines.where(F.col("file_name").isin([f["file_name"] for f in files]))


@dataclass
class TypedLines(LineSource):
    """Lines typed beforehand, for many runs over one feed; see ``typed_table``."""

    typed: DataFrame

    def typed_for(self, files: list[Row], date_format: str) -> DataFrame:
        return self.typed.where(F.col("file_name").isin([f["file_name"] for f in files]))


@dataclass
class LandingLines(LineSource):
    """Lines read from CSV files in a landing folder, by their own headers."""

    by_file = True
    spark: SparkSession
    folder: str
    multi_line: bool = False

    def lines_for(self, files: list[Row]) -> DataFrame:
        return read_files(self.spark, self.folder, files, self.multi_line)

    def typed_for(self, files: list[Row], date_format: str) -> DataFrame:
        """The files' lines typed for bronze, stored so that the CSV text is read once."""
        return stored(super().typed_for(files, date_format), "typed-lines")


@dataclass
class DateCounts:
    """Rows of one business date: read from its files, kept by cleansing, and added as facts."""

    read: int = 0
    kept: int = 0
    facts: int = 0


@dataclass
class RunReport:
    """Counts of one run, per stage and per business date."""

    by_date: dict[dt.date, DateCounts] = field(default_factory=dict)
    dates: list[dt.date] = field(default_factory=list)
    files: list[dict] = field(default_factory=list)
    bronze_rows: int = 0
    silver_read: int = 0
    silver_rows: int = 0
    removed_rows: int = 0
    new_dates: int = 0
    new_regions: int = 0
    fact_rows: int = 0
    audit: dict | None = None

    @property
    def newest(self) -> list[dt.date]:
        """The newest date that has bronze rows, if any."""
        return [d for d in self.dates if self.by_date[d].read][-1:]

    @property
    def file_found(self) -> bool:
        return any(f["reason"] is None for f in self.files)


def _dates_filter(column: str, dates: Iterable[dt.date]):
    return F.col(column).isin([F.lit(d) for d in dates])


def ingest_bronze(
    wh: Warehouse,
    registry: DataFrame,
    source: LineSource,
    dates: Iterable[dt.date] | None = None,
    date_format: str = FILE_DATE_FORMAT,
) -> RunReport:
    """Validate the files of ``dates`` (all files when None) and write bronze.

    Names, headers, values and lengths are checked before anything is
    written; each date's bronze partition is replaced by the rows of all its
    loadable files, and every file's verdict goes to the file log.
    """
    report = RunReport()
    columns = ("file_name", "header_line", file_name_date(F.col("file_name"), date_format).alias("file_date"))
    named = registry.select(*columns, header_ok(F.col("header_line")).alias("header_ok"))
    files = (named if dates is None else named.where(_dates_filter("file_date", dates))).collect()
    if not files:
        return report
    typed = source.typed_for(files, date_format)
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept_condition(typed)).alias("kept"),
        F.bool_or("bad_value").alias("bad_value"),
        F.bool_or(too_long()).alias("too_long"),
    )
    found = {r["file_name"]: r for r in per_file.collect()}
    for f in files:
        lines = found.get(f["file_name"])
        failed = {
            "bad_name": f["file_date"] is None,
            "bad_header": not f["header_ok"],
            "bad_value": lines is not None and lines["bad_value"],
            "too_long": lines is not None and lines["too_long"],
        }
        reason = next((name for name, fails in failed.items() if fails), None)
        n = lines["lines"] if lines else 0
        report.files.append({"file_name": f["file_name"], "file_date": f["file_date"], "reason": reason, "lines": n})
        if reason is None:
            day = report.by_date.setdefault(f["file_date"], DateCounts())
            day.read += n
            day.kept += lines["kept"] if lines else 0
    report.dates = sorted(report.by_date)
    loaded = [f["file_name"] for f in report.files if f["reason"] is None]

    def write_bronze() -> None:
        if any(day.read for day in report.by_date.values()):
            rows = typed.where(F.col("file_name").isin(loaded)).drop("file_name", "bad_value")
            report.bronze_rows = wh.replace_partitions(rows, "bronze", clustered=source.by_file or len(report.dates) == 1)
        wh.empty_partitions("bronze", [day for day in report.dates if not report.by_date[day].read])

    def write_log() -> None:
        log = [f | {"rows_written": f["lines"] if f["reason"] is None else 0} for f in report.files]
        verdicts = small_frame(wh.spark, log, TABLES["file_log"][0])
        if any(f["file_date"] is None for f in report.files):
            # Files without a date share a partition, so those judged earlier are written again.
            verdicts = verdicts.unionByName(wh.read_partitions("file_log", [NO_VALUE]).join(verdicts, "file_name", "left_anti"))
        wh.replace_partitions(verdicts.coalesce(1), "file_log", clustered=True)

    with wh.change():
        at_once(wh.spark, write_bronze, write_log)
    return report


def cleanse_silver(wh: Warehouse, dates: list[dt.date], report: RunReport) -> None:
    """Replace the silver partitions of ``dates`` with their cleansed bronze rows."""
    if not dates:
        return
    bronze = wh.read_partitions("bronze", dates)
    report.silver_read = sum(report.by_date[d].read for d in dates)
    kept = {d: report.by_date[d].kept for d in dates}
    removed = {d: report.by_date[d].read - n for d, n in kept.items()}

    def write_silver() -> int:
        rows = wh.replace_partitions(cleanse(bronze), "silver", clustered=True) if any(kept.values()) else 0
        wh.empty_partitions("silver", [day for day in dates if not kept[day]])
        return rows

    def write_rejects() -> None:
        if any(removed.values()):
            wh.replace_partitions(cleanse_rejects(bronze), "cleanse_rejects", clustered=True)
        wh.empty_partitions("cleanse_rejects", [day for day in dates if not removed[day]])

    with wh.change():
        report.silver_rows, _ = at_once(wh.spark, write_silver, write_rejects)
    report.removed_rows = report.silver_read - report.silver_rows


def load_gold(wh: Warehouse, dates: list[dt.date], report: RunReport, facts: bool = True) -> None:
    """Add new dates and regions, then replace the fact partitions of ``dates``.

    New regions must have names and keys that fit their table, and every fact
    must find its region and its date; one row that breaks a rule refuses the
    load before anything of it can be seen.  Without ``facts`` only the
    dimensions are loaded.
    """
    if not dates:
        return
    silver = wh.read_partitions("silver", dates)
    filled = [d for d in dates if report.by_date[d].kept]

    def add_dates() -> None:
        known = wh.read("date_dim").where(F.col("date_key").isin([date_key_of(d) for d in filled]))
        known = {r["date_key"] for r in known.select("date_key").collect()}
        fresh = [{"full_date": d} for d in filled if date_key_of(d) not in known]
        if fresh:
            rows = small_frame(wh.spark, fresh, T.StructType([T.StructField("full_date", T.DateType())]))
            wh.append(rows.select(*calendar_columns(F.col("full_date"))), "date_dim")
        report.new_dates = len(fresh)

    def add_regions() -> None:
        too_long_names = reduce(or_, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in GOLD_NAME_LIMITS])
        missing = F.col("country_region").isNull() | F.col("region_key").isNull()
        rules = {"missing names or keys": missing, "names over the length limit": too_long_names}
        report.new_regions = wh.append(new_regions(silver, wh.read("region_dim")), "region_dim", rules) if filled else 0

    with wh.change():
        at_once(wh.spark, add_dates, add_regions)
        if not facts:
            return
        if filled:
            named = build_facts(silver, wh.read("region_dim"), assign_new_keys=False)
            keys = [date_key_of(d) for d in filled]
            rules = {"facts without a region": F.col("region_key").isNull(), "facts without a date": ~F.col("date_key").isin(keys)}
            report.fact_rows = wh.replace_partitions(stored_fact_rows(named), "fact", clustered=True, rules=rules)
        for day in filled:
            report.by_date[day].facts = report.by_date[day].kept
        wh.empty_partitions("fact", [date_key_of(day) for day in dates if not report.by_date[day].kept])


def batch_audit(wh: Warehouse, dates: list[dt.date]) -> dict:
    """The newest of ``dates`` and its bronze rows, counted in the written table; no date has none."""
    if not dates:
        return {"ingested_at": None, "row_count": 0}
    newest = max(dates)
    return {"ingested_at": newest, "row_count": wh.read_partitions("bronze", [newest]).count()}


def run_dates(
    wh: Warehouse,
    registry: DataFrame,
    source: LineSource,
    dates: Iterable[dt.date] | None,
    audit: bool = True,
) -> RunReport:
    """Bronze, silver and gold for the given dates, in that order, then the audit.

    Readers see all tables change together once everything is written.
    """
    with wh.change():
        report = ingest_bronze(wh, registry, source, dates)
        cleanse_silver(wh, report.dates, report)
        load_gold(wh, report.dates, report)
        if audit:
            report.audit = batch_audit(wh, report.dates)
    return report


def daily_run(wh: Warehouse, registry: DataFrame, source: LineSource, logical_date: dt.date) -> RunReport:
    """The whole daily job for one business date."""
    return run_dates(wh, registry, source, [logical_date])


def daily_runs(wh: Warehouse, source: LineSource, runs: Iterable[tuple[DataFrame, dt.date]]) -> Iterator[RunReport]:
    """``daily_run`` for each registry and date of ``runs``; the reports come in their order.

    A run's jobs are short and mostly wait for each other, so the next runs
    are worked out meanwhile, each on a draft of the warehouse.  The drafts
    are published one by one in order.  A date is started again only when
    its earlier run is published, so every run finds its date as it was left.
    """
    waiting, started = deque(runs), deque()
    run_here = inheritable_thread_target(wh.spark)(daily_run)
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        while waiting or started:
            while waiting and len(started) < RUNS_AT_ONCE and waiting[0][1] not in [day for day, _, _ in started]:
                registry, day = waiting.popleft()
                draft = wh.draft()
                started.append((day, draft, pool.submit(run_here, draft, registry, source, day)))
            _, draft, run = started.popleft()
            report = run.result()
            added = wh.adopt(draft)
            report.new_regions = report.new_regions if added is None else added
            yield report


def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


__all__ = [
    "LandingLines",
    "LineSource",
    "LoadRefused",
    "RunReport",
    "TableLines",
    "Warehouse",
    "batch_audit",
    "cleanse_silver",
    "daily_run",
    "daily_runs",
    "date_key",
    "date_key_of",
    "ingest_bronze",
    "load_gold",
    "run_dates",
]
