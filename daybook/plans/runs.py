"""Pipeline jobs over a feed folder that write a warehouse and report on it.

Each job starts a fresh warehouse under the shared checkpoint folder, seeds
its dimensions from the feed's stored ones, runs the pipeline stages and
returns what the tables hold afterwards (or the run reports).  Lines come
from the feed's line table; ``daybook.plans.pipeline.LandingLines`` reads
the same lines from CSV files instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.feed import Feed, open_feed
from daybook.functions.calendar import date_key
from daybook.operators.ingest import file_status
from daybook.plans.pipeline import (
    LineSource,
    RunReport,
    TableLines,
    TypedLines,
    cleanse_silver,
    daily_run,
    daily_runs,
    date_key_of,
    ingest_bronze,
    load_gold,
    run_dates,
)
from daybook.session import scratch_folder
from daybook.sources.registry import file_name_dates
from daybook.sources.warehouse import Warehouse


def new_warehouse(spark: SparkSession, feed: Feed, purpose: str) -> Warehouse:
    """A fresh warehouse whose dimensions start as the feed's stored ones."""
    wh = Warehouse(spark, scratch_folder(spark, purpose))
    wh.seed_dimensions(feed.region_registry, feed.date_registry)
    return wh


def _source(feed: Feed) -> LineSource:
    return TableLines(feed.lines)


def valid_file_dates(feed: Feed) -> list[dt.date]:
    """Distinct dates of valid file names, ascending (one per delivered day)."""
    rows = file_name_dates(feed.files).where("valid").select("file_date").distinct().collect()
    return sorted(r["file_date"] for r in rows)


# --- whole-history loads ----------------------------------------------------


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every delivered file into bronze and return the bronze table."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "bronze-ingest")
    ingest_bronze(wh, feed.files, _source(feed))
    return wh.read("bronze")


def file_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every file into bronze and return the recorded verdict per file."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "file-log")
    ingest_bronze(wh, feed.files, _source(feed))
    return wh.read("file_log")


def file_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every file into bronze and return the refused ones from the log beside it."""
    refused = file_log(spark, source_dir).where("reason is not null")
    return refused.select("file_name", "reason", "lines")


def silver_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse every bronze batch into silver at once and return the silver table."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "silver-backfill")
    report = ingest_bronze(wh, feed.files, _source(feed))
    cleanse_silver(wh, report.dates, report)
    return wh.read("silver")


def silver_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the newest bronze batch into silver and return the silver table."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "silver-cleanse")
    report = ingest_bronze(wh, feed.files, _source(feed))
    cleanse_silver(wh, report.newest, report)
    return wh.read("silver")


def cleanse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse every batch and return the quarantined rows written beside silver."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "cleanse-rejects")
    report = ingest_bronze(wh, feed.files, _source(feed))
    cleanse_silver(wh, report.dates, report)
    rejects = wh.read("cleanse_rejects")
    return rejects.select("ingested_at", "country_region", "province_state", "reason", "column_name")


def _rebuilt(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, purpose)
    run_dates(wh, feed.files, _source(feed), None, audit=False)
    return wh


def gold_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole star schema from every batch and return the named facts."""
    return _rebuilt(spark, source_dir, "gold-rebuild").named_facts()


def _dimensions(spark: SparkSession, source_dir: str, purpose: str) -> Warehouse:
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, purpose)
    report = ingest_bronze(wh, feed.files, _source(feed))
    cleanse_silver(wh, report.dates, report)
    load_gold(wh, report.dates, report, facts=False)
    return wh


def region_dim_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The region dimension after loading every batch."""
    return _dimensions(spark, source_dir, "region-dim").read("region_dim")


def date_dim_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date dimension after loading every batch."""
    return _dimensions(spark, source_dir, "date-dim").read("date_dim")


def gold_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load only the newest batch into gold and return the named facts."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "gold-load")
    report = ingest_bronze(wh, feed.files, _source(feed))
    newest = report.newest
    cleanse_silver(wh, newest, report)
    load_gold(wh, newest, report)
    return wh.named_facts()


# --- daily runs -------------------------------------------------------------

DAILY_RUN_SCHEMA = T.StructType(
    [
        T.StructField("logical_date", T.DateType()),
        T.StructField("file_found", T.BooleanType()),
        T.StructField("bronze_rows", T.LongType()),
        T.StructField("silver_rows", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("new_dates", T.IntegerType()),
        T.StructField("new_regions", T.LongType()),
        T.StructField("audit_count", T.LongType()),
    ]
)


def _report_row(day: dt.date, report: RunReport) -> tuple:
    found = report.file_found
    audit = report.audit or {}
    return (
        day,
        found,
        report.bronze_rows,
        report.silver_rows,
        report.fact_rows,
        report.new_dates,
        report.new_regions,
        int(audit.get("row_count") or 0) if found else 0,
    )


def daily_run_job(spark: SparkSession, source_dir: str, logical_date: dt.date | None = None) -> DataFrame:
    """Run the daily job for one date (default: the newest file date); one report row."""
    feed = open_feed(spark, source_dir)
    day = logical_date or valid_file_dates(feed)[-1]
    wh = new_warehouse(spark, feed, "daily-run")
    report = daily_run(wh, feed.files, _source(feed), day)
    return spark.createDataFrame([_report_row(day, report)], DAILY_RUN_SCHEMA)


def _table_counts(wh: Warehouse) -> dict[str, int]:
    return {t: wh.read(t).count() for t in ("bronze", "silver", "date_dim", "region_dim", "fact")}


def batch_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every date in order, run every date again, and compare table sizes."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "batch-rerun")
    days = valid_file_dates(feed)
    source = TypedLines(feed.stored_lines)
    counts = []
    for _ in range(2):
        for _ in daily_runs(wh, source, [(feed.files, day) for day in days]):
            pass
        counts.append(_table_counts(wh))
    rows = [(t, counts[0][t], counts[1][t]) for t in counts[0]]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_rerun bigint")


def late_file_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load files one at a time in arrival order, each under its own date.

    Each run sees only the files that had arrived by then, so a date's batch
    grows as its files arrive; a late file still reaches gold because its
    date is passed explicitly instead of taking the newest date.
    """
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "late-file-backfill")
    source = TypedLines(feed.stored_lines)
    loadable = file_status(feed.files, source.typed).where("loadable").select("file_name", "file_date")
    dated = feed.files.join(loadable, "file_name")
    arrivals = dated.select("file_name", "file_date", "arrived_at").orderBy("arrived_at", "file_name").collect()
    loaded_first: dict[dt.date, dt.datetime] = {}
    newest_loaded: dt.date | None = None
    late: dict[dt.date, bool] = {}
    loads = [(feed.files.where(F.col("arrived_at") <= F.lit(row["arrived_at"])), row["file_date"]) for row in arrivals]
    for row, report in zip(arrivals, daily_runs(wh, source, loads)):
        verdict = {f["file_name"]: f["reason"] for f in report.files}
        if verdict.get(row["file_name"], "missing") is None:
            day = row["file_date"]
            if day not in loaded_first:
                loaded_first[day] = row["arrived_at"]
                late[day] = newest_loaded is not None and newest_loaded > day
            newest_loaded = max(newest_loaded or day, day)
    silver = wh.read("silver").groupBy("ingested_at").agg(F.count(F.lit(1)).alias("silver_rows"))
    facts = wh.read("fact").groupBy("date_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    flags = spark.createDataFrame(sorted(late.items()), "logical_date date, arrived_late boolean")
    joined = flags.join(silver, flags["logical_date"] == silver["ingested_at"], "left").join(
        facts, date_key(flags["logical_date"]) == facts["date_key"], "left"
    )
    return joined.select(
        "logical_date",
        "arrived_late",
        F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"),
    )


def scheduled_runs_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the run requests in order, each seeing only files arrived by then."""
    feed = open_feed(spark, source_dir)
    wh = new_warehouse(spark, feed, "scheduled-runs")
    source = TypedLines(feed.stored_lines)
    requests = feed.requests.orderBy("requested_at", "request_id").collect()
    loads = [(feed.files.where(F.col("arrived_at") <= F.lit(r["requested_at"])), r["logical_date"]) for r in requests]
    after = [(report, wh.state()) for report in daily_runs(wh, source, loads)]
    fact_rows, region_rows = (wh.rows_per_folder(table) for table in ("fact", "region_dim"))
    rows = []
    for request, (report, state) in zip(requests, after):
        day = request["logical_date"]
        facts = {name: sum(fact_rows[f] for f in folders) for name, folders in state.get("fact", {}).items()}
        rows.append(
            (
                request["request_id"],
                day,
                report.file_found,
                facts.get(f"date_key={date_key_of(day)}", 0),
                report.new_regions,
                sum(region_rows[f] for f in state.get("region_dim", {}).get("", [])),
                sum(facts.values()),
            )
        )
    schema = (
        "request_id bigint, logical_date date, file_found boolean, fact_rows_for_date bigint, "
        "new_regions bigint, region_count bigint, fact_count bigint"
    )
    return spark.createDataFrame(rows, schema)


def sql_scan(spark: SparkSession, source_dir: str, query: str | None = None, **args) -> DataFrame:
    """Run caller-written SQL over a fully loaded warehouse's layer tables."""
    wh = _rebuilt(spark, source_dir, "sql-scan")
    default = (
        "SELECT r.country_region, f.date_key, COUNT(*) AS records, SUM(f.confirmed) AS confirmed "
        "FROM fact f JOIN region_dim r ON f.region_key = r.region_key "
        "GROUP BY r.country_region, f.date_key"
    )
    return wh.sql(query or default, **args)
