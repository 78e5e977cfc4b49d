"""A gapless daily series per region, and the comparisons and totals built on it.

A region that misses a report keeps its last one, so totals over regions
don't jump when some of them are late.  The series is made from one row per
region and reported date: each row is repeated for the days up to the next
report, without a calendar table or a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REGION = ("country_region", "province_state")
PANEL_COUNTS = ("confirmed", "deaths", "recovered", "active")
PERIODS = ("week", "month", "quarter", "year")


def daily_panel(silver: DataFrame) -> DataFrame:
    """One row per region and day from its first report to the last date of all.

    ``source_date`` is the report that a day's counts come from and
    ``days_stale`` its age.  Counts are only carried forward.  ``population``
    is derived from the rates of that report: a rate is confirmed cases per
    100,000 people; it is NULL if no row has both above 0.
    """
    rated = (F.col("confirmed") > 0) & (F.col("incident_rate") > 0)
    people = F.when(rated, F.col("confirmed") * F.lit(100_000.0) / F.col("incident_rate"))
    reported = silver.groupBy(*REGION, "ingested_at").agg(
        *[F.sum(c).cast("long").alias(c) for c in PANEL_COUNTS], F.sum(people).alias("population")
    )
    last_day = silver.select(F.max("ingested_at")).scalar()
    following = F.lead("ingested_at").over(Window.partitionBy(*REGION).orderBy("ingested_at"))
    until = F.coalesce(F.date_sub(following, 1), last_day)
    return reported.withColumn("until", until).select(
        *REGION,
        F.explode(F.sequence("ingested_at", "until")).alias("day"),
        F.col("ingested_at").alias("source_date"),
        *PANEL_COUNTS,
        "population",
    ).withColumn("days_stale", F.date_diff("day", "source_date"))


def country_incidence(panel: DataFrame, days: int = 7) -> DataFrame:
    """New confirmed cases per 100,000 people over ``days`` days, per country and day.

    A region counts on days on which it has a population and was already
    reporting ``days`` days before.
    """
    # The series has no gaps, so the row that many places before is that many days older.
    by_region = Window.partitionBy(*REGION).orderBy("day")
    before = panel.withColumn("earlier", F.lag("confirmed", days).over(by_region))
    counted = before.where(F.col("earlier").isNotNull() & F.col("population").isNotNull())
    totals = counted.groupBy("country_region", "day").agg(
        F.count(F.lit(1)).alias("regions"),
        F.sum(F.col("confirmed") - F.col("earlier")).alias(f"new_cases_{days}d"),
        F.sum("population").alias("population"),
    )
    rate = F.lit(100_000.0) * F.col(f"new_cases_{days}d") / F.col("population")
    return totals.withColumn(f"incidence_{days}d", rate)


def _period_start(period: str) -> Column:
    return F.trunc("day", period).alias("period_start")


def period_rollup(panel: DataFrame) -> DataFrame:
    """Cases and deaths per week, month, quarter and year for regions, countries and the world.

    ``confirmed`` and ``deaths`` are the totals on the period's last day and
    the new ones are their rise since the day before the period, or since a
    region's first day if that is later.  Each region gives one row per
    period, and those rows add up to all levels in one pass.
    """
    by_region = Window.partitionBy(*REGION).orderBy("day")
    based = panel.select(
        *REGION, "day", "confirmed", "deaths",
        *[F.coalesce(F.lag(c).over(by_region), c).alias(f"{c}_before") for c in ("confirmed", "deaths")],
    )
    starts = F.array(*[F.struct(F.lit(p).alias("period"), _period_start(p)) for p in PERIODS])
    regions = (
        based.select("*", F.inline(starts))
        .groupBy(*REGION, "period", "period_start")
        .agg(
            F.max("day").alias("last_day"),
            *[F.max_by(c, "day").alias(c) for c in ("confirmed", "deaths")],
            *[F.min_by(f"{c}_before", "day").alias(f"{c}_before") for c in ("confirmed", "deaths")],
        )
    )
    period = [F.col("period"), F.col("period_start")]
    country, province = (F.col(c) for c in REGION)
    levels = regions.groupingSets([period, [*period, country], [*period, country, province]], *period, country, province)
    return levels.agg(
        F.grouping("country_region").alias("all_countries"),
        F.grouping("province_state").alias("all_provinces"),
        F.max("last_day").alias("last_day"),
        *[F.sum(c).alias(c) for c in ("confirmed", "deaths")],
        *[F.sum(F.col(c) - F.col(f"{c}_before")).alias(f"new_{c}") for c in ("confirmed", "deaths")],
    ).select(
        F.when(F.col("all_countries") == 1, "world").when(F.col("all_provinces") == 1, "country").otherwise("region").alias("level"),
        *REGION, "period", "period_start", "last_day", "confirmed", "deaths", "new_confirmed", "new_deaths",
    )
