"""Comparing two states of the fact table, region by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.schemas import SILVER_MEASURES

REGION = ("date_key", "country_region", "province_state")


def reconcile_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Dates and regions whose facts differ between two states of the named facts.

    The rows of a group are compared as multisets of measures, so order,
    keys and files don't matter, and NULL equals NULL.  Equal rows are first
    counted on both sides; the differences then add up per region.  Nothing
    is joined, and the sums of a date's differences (after less before) are
    the change of that date's totals.
    """
    sides = before.select(*REGION, *SILVER_MEASURES, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select(*REGION, *SILVER_MEASURES, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = sides.groupBy(*REGION, *SILVER_MEASURES).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))

    def total(measure: str, side: str) -> Column:
        return F.coalesce(F.sum(F.col(measure) * F.col(side)), F.lit(0)).cast("long")

    groups = rows.groupBy(*REGION).agg(
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        *[
            total(measure, side).alias(f"{measure}_{name}")
            for measure in ("confirmed", "deaths")
            for side, name in (("old", "before"), ("new", "after"))
        ],
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return groups.where("differs").select(
        *REGION, change.alias("change"), "rows_before", "rows_after",
        "confirmed_before", "confirmed_after", "deaths_before", "deaths_after",
    )
