"""Ready-made jobs over a feed folder, one function per report or check.

Each job takes a ``SparkSession`` and the folder holding the feed tables
(see ``daybook.feed``) and returns a lazy DataFrame.  Only the jobs on the
newest date look for it first.  The layers are derived in Spark from the feed itself:
bronze from the delivered lines, silver by cleansing bronze, and gold by
loading silver against the stored dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.feed import open_feed
from daybook.operators import checks, history, panel, profiling, quality, reports, series, star
from daybook.operators.cleanse import cleanse, cleanse_rejects as cleanse_rejects_of
from daybook.operators.ingest import bronze_rows as bronze_rows_of, rejected_files
from daybook.schemas import SILVER_MEASURES
from daybook.session import stored
from daybook.sources.lines import null_tokens
from daybook.sources.registry import file_name_dates, normalize_headers

# --- files and typing -------------------------------------------------------


def file_name_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each delivered file name and read its month-first date."""
    return file_name_dates(open_feed(spark, source_dir).files)


def normalize_headers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every file header into normalized names and flag unknown ones."""
    return normalize_headers(open_feed(spark, source_dir).files)


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type every delivered line into the bronze layout, flagging bad values."""
    return open_feed(spark, source_dir).typed_lines


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines as text with missing-value tokens nulled."""
    return null_tokens(open_feed(spark, source_dir).lines)


def file_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files bronze refuses, with the first reason and their line count."""
    return rejected_files(open_feed(spark, source_dir).file_status)


def bronze_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows of every file bronze accepts."""
    return open_feed(spark, source_dir).bronze


# --- bronze and silver ------------------------------------------------------


def latest_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows of the newest batch (greatest ``ingested_at``)."""
    return open_feed(spark, source_dir).newest_bronze()


def latest_batch_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit: the newest bronze batch date and its row count."""
    newest = latest_batch(spark, source_dir)
    return newest.agg(F.max("ingested_at").alias("ingested_at"), F.count(F.lit(1)).alias("row_count"))


def silver_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of the newest bronze batch."""
    return cleanse(latest_batch(spark, source_dir))


def silver_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows of every bronze batch, cleansed with the daily rules."""
    return open_feed(spark, source_dir).silver


def cleanse_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows cleansing removes, with the rule and column responsible."""
    return cleanse_rejects_of(open_feed(spark, source_dir).bronze)


# --- gold -------------------------------------------------------------------


def gold_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of every silver batch, with region names."""
    return open_feed(spark, source_dir).facts


def gold_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows of the newest silver batch, keyed against the stored dimensions."""
    feed = open_feed(spark, source_dir)
    return star.build_facts(silver_cleanse(spark, source_dir), feed.region_registry)


def date_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every date a valid file name carries."""
    dates = file_name_dates(open_feed(spark, source_dir).files)
    return star.date_dimension_rows(dates, "file_date")


def region_dim_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored region dimension plus each new region once."""
    return open_feed(spark, source_dir).region_dim


def date_dim_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored date dimension plus each new batch date once."""
    return open_feed(spark, source_dir).date_dim


def distinct_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (country, province) pairs of the cleansed rows."""
    return star.distinct_regions(open_feed(spark, source_dir).silver)


# --- checks -----------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts per batch date in each column silver requires."""
    return checks.check_not_null(open_feed(spark, source_dir).bronze)


def check_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values over the bronze, silver or gold column limits."""
    return checks.check_length(open_feed(spark, source_dir).typed_lines)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys stored more than once in the stored dimensions."""
    feed = open_feed(spark, source_dir)
    return checks.check_unique(feed.region_registry, feed.date_registry)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys missing from their dimensions after a full load."""
    feed = open_feed(spark, source_dir)
    return checks.check_foreign_keys(feed.facts, feed.region_dim, feed.date_dim)


# --- profiling --------------------------------------------------------------


def profile_shape(spark: SparkSession, source_dir: str, table: str = "report_lines") -> DataFrame:
    """Rows, columns and cells of a feed table."""
    return profiling.profile_shape(open_feed(spark, source_dir).table(table), table)


def profile_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-missing values per column of the typed lines."""
    return profiling.profile_non_null(open_feed(spark, source_dir).typed_lines)


def profile_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of the cleansed measures."""
    return profiling.profile_describe(open_feed(spark, source_dir).silver, SILVER_MEASURES)


def profile_describe_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed measures described with approximate quartiles."""
    return profiling.profile_describe_approx(open_feed(spark, source_dir).silver, SILVER_MEASURES)


def value_counts(spark: SparkSession, source_dir: str, column: str = "country_region") -> DataFrame:
    """How often each value of a cleansed column occurs."""
    return profiling.value_counts(open_feed(spark, source_dir).silver, column)


def profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct values per column of the typed lines."""
    return profiling.profile_distinct(open_feed(spark, source_dir).typed_lines)


def profile_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct values per column of the typed lines."""
    return profiling.profile_distinct_approx(open_feed(spark, source_dir).typed_lines)


def column_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum and maximum of each cleansed measure."""
    return profiling.column_range(open_feed(spark, source_dir).silver, SILVER_MEASURES)


def heavy_countries_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Countries holding at least 5% of the cleansed rows."""
    return profiling.heavy_hitters(open_feed(spark, source_dir).silver, "country_region", 0.05)


def daily_distinct_regions_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct regions per batch date."""
    return profiling.daily_distinct_regions_approx(open_feed(spark, source_dir).silver)


# --- data quality -----------------------------------------------------------


def region_name_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw region spellings and the standardized names they map to."""
    return quality.region_name_map(open_feed(spark, source_dir).bronze)


def name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardized regions delivered under several raw spellings."""
    return quality.name_variants(region_name_map(spark, source_dir))


def duplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that repeat a data line."""
    return quality.duplicate_lines(open_feed(spark, source_dir).lines)


def late_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files that arrived after a file for a later date."""
    return quality.late_files(open_feed(spark, source_dir).files)


def header_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header layout changes between consecutive daily files."""
    return quality.header_changes(open_feed(spark, source_dir).files)


def stale_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze rows whose source update predates the file's date."""
    return quality.stale_rows(open_feed(spark, source_dir).bronze)


def measure_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date, cleansed rows whose active count disagrees with the others."""
    return quality.measure_consistency(open_feed(spark, source_dir).silver)


def file_coverage_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions added, dropped and kept between consecutive batches."""
    return quality.file_coverage_change(open_feed(spark, source_dir).silver)


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch dates inside a region's span on which it did not report."""
    return quality.reporting_gaps(open_feed(spark, source_dir).silver)


def batch_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch and numeric column: missing share and mean against the previous batch."""
    return quality.batch_drift(open_feed(spark, source_dir).bronze)


def failed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested runs that found nothing to load, with the later run that made up for each."""
    feed = open_feed(spark, source_dir)
    return quality.failed_runs(feed.requests, feed.files, feed.file_status)


def batch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business date: files, lines, bronze, silver and fact rows, new regions."""
    feed = open_feed(spark, source_dir)
    status = stored(feed.file_status, "file-status")
    return quality.batch_audit(status, bronze_rows_of(feed.typed_lines, status), feed.region_registry)


# --- reports ----------------------------------------------------------------


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows, confirmed and deaths for the ten newest dates."""
    return reports.daily_totals(open_feed(spark, source_dir).facts)


def top_regions(spark: SparkSession, source_dir: str, date_key: int | None = None) -> DataFrame:
    """The twenty fact rows with the most confirmed cases on one date."""
    feed = open_feed(spark, source_dir)
    if date_key is not None:
        return reports.top_regions(feed.facts, date_key)
    # One date only, so every row has the greatest date key.
    newest = star.build_facts(cleanse(feed.newest_bronze(cleansed=True)), feed.region_registry)
    return reports.most_confirmed(newest)


def region_daily_metrics(spark: SparkSession, source_dir: str, year: int = 2023, month: int = 1,
                         country: str = "Kestavia") -> DataFrame:
    """Every fact row of one country in one month."""
    feed = open_feed(spark, source_dir)
    return reports.region_daily_metrics(feed.facts, feed.date_dim, year, month, country)


def country_daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per date and country: provinces, fact rows and summed measures."""
    return reports.country_daily_totals(open_feed(spark, source_dir).facts)


def latest_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's totals on its last reported date."""
    return reports.latest_per_region(open_feed(spark, source_dir).silver)


def weekly_country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country and ISO week: days reported and last-day totals."""
    feed = open_feed(spark, source_dir)
    return reports.weekly_country_summary(feed.facts, feed.date_dim)


def region_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: first and last dates and dates reported."""
    return reports.region_first_seen(open_feed(spark, source_dir).silver)


def preview(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The first cleansed rows in a fixed order."""
    return reports.preview(open_feed(spark, source_dir).silver, n)


def sample_rows(spark: SparkSession, source_dir: str, n: int = 10, seed: int = 7) -> DataFrame:
    """A repeatable random sample of cleansed rows."""
    return reports.sample_rows(open_feed(spark, source_dir).silver, n, seed)


# --- time series ------------------------------------------------------------


def daily_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily new confirmed cases and deaths per region."""
    return series.daily_new_cases(open_feed(spark, source_dir).silver)


def cumulative_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region-dates where the cumulative confirmed count fell."""
    return series.cumulative_corrections(daily_new_cases(spark, source_dir))


def rolling_new_cases_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day trailing mean of each country's new cases."""
    return series.rolling_new_cases(series.country_daily(open_feed(spark, source_dir).silver), 7)


def anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-dates whose new cases depart sharply from recent history."""
    return series.anomaly_flags(series.country_daily(open_feed(spark, source_dir).silver))


def case_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line forecast of each country's totals for the next week."""
    return series.case_trend_forecast(series.country_daily(open_feed(spark, source_dir).silver))


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast's error at every past date, beside that of assuming no change."""
    return series.forecast_backtest(series.country_daily(open_feed(spark, source_dir).silver))


def region_daily_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gapless daily series of every region."""
    found = panel.daily_panel(open_feed(spark, source_dir).silver)
    return found.select(*panel.REGION, "day", "source_date", "days_stale", *panel.PANEL_COUNTS)


def country_incidence_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """New cases per 100,000 people over seven days, per country and day."""
    return panel.country_incidence(panel.daily_panel(open_feed(spark, source_dir).silver), 7)


def period_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases and deaths per week, month, quarter and year at every level."""
    return panel.period_rollup(panel.daily_panel(open_feed(spark, source_dir).silver))


def growth_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the fastest growth over their last week."""
    return series.growth_ranking(series.country_daily(open_feed(spark, source_dir).silver))


def country_case_fatality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case fatality per country and date from summed counts."""
    return series.country_case_fatality(open_feed(spark, source_dir).silver)


def region_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each region's delivered spelling."""
    feed = open_feed(spark, source_dir)
    return history.region_history_scd2(feed.bronze, feed.region_registry)
