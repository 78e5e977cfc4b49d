"""Silver to gold: the date and region dimensions and the fact rows.

Regions are matched on (country_region, province_state) with NULL equal to
NULL: ``(Egypt, NULL)`` stored once must not come back as new, and
``(Egypt, NULL)`` and ``(Egypt, 'None')`` are different regions.  A stored
region keeps its stored key (the least one if the pair is stored twice); a
new region gets a key hashed from its names, so it is the same on every run.

The fact side is never shuffled for a key lookup: the lookup table is the
stored dimension with one row per region, which Spark broadcasts when its
statistics fit the broadcast threshold and joins by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.calendar import calendar_columns, date_key
from daybook.functions.keys import region_key
from daybook.schemas import DATE_DIM_COLUMNS, FACT_COLUMNS, NAMED_FACT_COLUMNS, REGION_DIM_COLUMNS


def date_dimension_rows(dates: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar attributes of each distinct non-null date in ``column``."""
    distinct = dates.select(F.col(column).alias("d")).where(F.col("d").isNotNull()).distinct()
    return distinct.select(*calendar_columns(F.col("d")))


def new_dates(batch: DataFrame, date_dim: DataFrame, column: str = "ingested_at") -> DataFrame:
    """Date-dimension rows for batch dates whose key is not stored yet."""
    rows = date_dimension_rows(batch, column)
    return rows.join(date_dim.select("date_key"), "date_key", "left_anti").select(*DATE_DIM_COLUMNS)


def date_dim_merge(date_dim: DataFrame, batch: DataFrame, column: str = "ingested_at") -> DataFrame:
    """The stored date dimension plus each new batch date once."""
    stored = date_dim.select(*DATE_DIM_COLUMNS)
    return stored.unionByName(new_dates(batch, stored, column))


def distinct_regions(silver: DataFrame) -> DataFrame:
    """Distinct (country_region, province_state) pairs; NULLs compare equal."""
    return silver.select("country_region", "province_state").distinct()


def _same_region(left: DataFrame, right: DataFrame, prefix: str) -> Column:
    return left["country_region"].eqNullSafe(right[f"{prefix}country_region"]) & left[
        "province_state"
    ].eqNullSafe(right[f"{prefix}province_state"])


def region_lookup(region_dim: DataFrame) -> DataFrame:
    """One stored key per natural key (the least, if a pair is stored twice)."""
    return region_dim.groupBy("country_region", "province_state").agg(
        F.min("region_key").alias("region_key")
    )


def new_regions(silver: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Regions of ``silver`` not yet in ``region_dim``, each once, with a new key."""
    stored = region_dim.select(
        F.col("country_region").alias("s_country_region"),
        F.col("province_state").alias("s_province_state"),
    )
    regions = distinct_regions(silver)
    fresh = regions.join(stored, _same_region(regions, stored, "s_"), "left_anti")
    return fresh.select(
        region_key(F.col("country_region"), F.col("province_state")).alias("region_key"),
        "country_region",
        "province_state",
    )


def region_dim_merge(region_dim: DataFrame, silver: DataFrame) -> DataFrame:
    """The stored region dimension unchanged plus each new region once."""
    stored = region_dim.select(*REGION_DIM_COLUMNS)
    return stored.unionByName(new_regions(silver, stored))


def build_facts(silver: DataFrame, region_dim: DataFrame, assign_new_keys: bool = True) -> DataFrame:
    """One fact row per silver row (repeats kept), with keys and region names.

    Counts become ``bigint`` and ``date_key`` is ``YYYYMMDD`` of
    ``ingested_at``.  With ``assign_new_keys`` a region missing from
    ``region_dim`` gets the same hashed key ``new_regions`` gives it;
    without, its key stays NULL.
    """
    lookup = region_lookup(region_dim).select(
        F.col("country_region").alias("k_country_region"),
        F.col("province_state").alias("k_province_state"),
        F.col("region_key").alias("stored_key"),
    )
    joined = silver.join(lookup, _same_region(silver, lookup, "k_"), "left")
    key = F.col("stored_key")
    if assign_new_keys:
        key = F.coalesce(key, region_key(F.col("country_region"), F.col("province_state")))
    return joined.select(
        date_key(F.col("ingested_at")).alias("date_key"),
        key.alias("region_key"),
        "country_region",
        "province_state",
        *[F.col(c).cast("long").alias(c) for c in ("confirmed", "deaths", "recovered", "active")],
        "incident_rate",
        "case_fatality_ratio",
    ).select(*NAMED_FACT_COLUMNS)


def stored_fact_rows(named_facts: DataFrame) -> DataFrame:
    """Fact rows in the stored layout: measures and the two keys."""
    return named_facts.select(*FACT_COLUMNS)


def name_facts(facts: DataFrame, region_dim: DataFrame) -> DataFrame:
    """Stored fact rows with region names looked up by key (keys are unique)."""
    names = region_dim.select(
        F.col("region_key").alias("n_region_key"), "country_region", "province_state"
    )
    joined = facts.join(names, facts["region_key"] == names["n_region_key"], "left")
    return joined.select(*NAMED_FACT_COLUMNS)
