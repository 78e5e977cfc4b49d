"""Type-2 history of the region dimension.

The tracked attribute is the raw spelling under which the feed delivers a
region: its most frequent raw (country, province) pair on each batch date.
When that spelling changes, the open version of the region closes the day
before and a new version starts, so a report can show a region under the
name the source used at any date.  Regions stored in the dimension that
never report keep one open version with no start date.

Everything is aggregated to one row per (region, date) before the windows,
which therefore hold at most one row per calendar day per region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.keys import region_key
from daybook.operators.cleanse import DEFAULT_RULES, CleanseRules, kept_condition, standardize_names

REGION = ("country_region", "province_state")


def region_spellings(bronze: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> DataFrame:
    """Per standardized region and date: the dominant raw spelling and its lines."""
    kept = bronze.where(kept_condition(bronze, rules)).select(
        F.col("country_region").alias("raw_country"),
        F.col("province_state").alias("raw_province"),
        "country_region",
        "province_state",
        "ingested_at",
    )
    named = standardize_names(kept, rules)
    counts = named.groupBy(*REGION, "ingested_at", "raw_country", "raw_province").agg(
        F.count(F.lit(1)).alias("lines")
    )
    pick = Window.partitionBy(*REGION, "ingested_at").orderBy(
        F.desc("lines"), F.asc_nulls_first("raw_country"), F.asc_nulls_first("raw_province")
    )
    return counts.withColumn("pick", F.row_number().over(pick)).where("pick = 1").drop("pick")


def region_history_scd2(bronze: DataFrame, region_dim: DataFrame, rules: CleanseRules = DEFAULT_RULES) -> DataFrame:
    """Versions of each region with validity dates.

    Columns: region_key, country_region, province_state, version (from 1),
    raw_country, raw_province, valid_from, valid_to (the day before the
    next version starts, NULL while open), last_seen and is_current.
    """
    daily = region_spellings(bronze, rules)
    by_date = Window.partitionBy(*REGION).orderBy("ingested_at")
    previous_country = F.lag("raw_country").over(by_date)
    previous_province = F.lag("raw_province").over(by_date)
    changed = (
        previous_country.isNull() & previous_province.isNull() & F.lag("ingested_at").over(by_date).isNull()
    ) | ~(
        F.col("raw_country").eqNullSafe(previous_country) & F.col("raw_province").eqNullSafe(previous_province)
    )
    flagged = daily.withColumn("starts", changed.cast("int"))
    numbered = flagged.withColumn("version", F.sum("starts").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy(*REGION, "version").agg(
        F.min("ingested_at").alias("valid_from"),
        F.max("ingested_at").alias("last_seen"),
        F.first("raw_country").alias("raw_country"),
        F.first("raw_province").alias("raw_province"),
    )
    by_version = Window.partitionBy(*REGION).orderBy("version")
    next_start = F.lead("valid_from").over(by_version)
    dated = versions.select(
        *REGION,
        F.col("version").cast("int").alias("version"),
        "raw_country",
        "raw_province",
        "valid_from",
        F.date_sub(next_start, 1).alias("valid_to"),
        "last_seen",
        next_start.isNull().alias("is_current"),
    )
    keys = region_dim.groupBy(*REGION).agg(F.min("region_key").alias("stored_key"))
    stored = keys.select(*[F.col(c).alias("k_" + c) for c in REGION], "stored_key")
    cond = dated["country_region"].eqNullSafe(stored["k_country_region"]) & dated[
        "province_state"
    ].eqNullSafe(stored["k_province_state"])
    reported = dated.join(stored, cond, "left").select(
        F.coalesce("stored_key", region_key(F.col("country_region"), F.col("province_state"))).alias(
            "region_key"
        ),
        *dated.columns,
    )
    silent = keys.join(
        daily.select(*[F.col(c).alias("k_" + c) for c in REGION]).distinct(),
        keys["country_region"].eqNullSafe(F.col("k_country_region"))
        & keys["province_state"].eqNullSafe(F.col("k_province_state")),
        "left_anti",
    ).select(
        F.col("stored_key").alias("region_key"),
        *REGION,
        F.lit(1).alias("version"),
        F.lit(None).cast("string").alias("raw_country"),
        F.lit(None).cast("string").alias("raw_province"),
        F.lit(None).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(None).cast("date").alias("last_seen"),
        F.lit(True).alias("is_current"),
    )
    return reported.unionByName(silent)
