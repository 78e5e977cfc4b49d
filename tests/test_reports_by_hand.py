"""Reports, checks and profiles on a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from daybook.operators import profiling
from daybook.operators.star import build_facts, date_dimension_rows
from daybook.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from daybook.sources.registry import normalize_headers

NEW_YEAR, MONDAY, TUESDAY = dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 1, 3)
MEASURES = ["confirmed", "deaths", "recovered", "active", "incident_rate", "case_fatality_ratio"]


def table(spark, schema, columns, rows):
    default = {"country_region": "Kest", "deaths": 1, "recovered": 2, "active": 3, "incident_rate": 1.005, "case_fatality_ratio": 0.125}
    return spark.createDataFrame([tuple((default | r).get(c) for c in columns) for r in rows], schema)


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        {"confirmed": 10, "ingested_at": NEW_YEAR},
        {"confirmed": 20, "ingested_at": MONDAY},
        {"confirmed": 30, "ingested_at": TUESDAY, "province_state": "None"},
        {"confirmed": 30, "ingested_at": TUESDAY},
        {"confirmed": 30, "ingested_at": TUESDAY, "deaths": 5},
        {"confirmed": 7, "ingested_at": TUESDAY, "country_region": "Vell", "case_fatality_ratio": -2.0},
    ]
    return table(spark, SILVER_SCHEMA, SILVER_COLUMNS, rows)


@pytest.fixture(scope="module")
def facts(spark, silver):
    return build_facts(silver, spark.createDataFrame([], "region_key string, country_region string, province_state string"))


@pytest.fixture(scope="module")
def bronze(spark):
    at = dt.datetime(2023, 1, 1, 23, 59)
    rows = [
        {"confirmed": 10, "ingested_at": NEW_YEAR, "last_update": at},
        {"confirmed": None, "ingested_at": NEW_YEAR, "incident_rate": float("nan")},
        {"confirmed": 15, "ingested_at": TUESDAY, "last_update": at, "admin2": "x" * 256},
        {"confirmed": 15, "ingested_at": TUESDAY, "last_update": dt.datetime(2023, 1, 3)},
    ]
    return table(spark, BRONZE_SCHEMA, BRONZE_COLUMNS, rows)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_profiles(silver, bronze):
    assert rows_of(profiling.profile_shape(silver, "silver")) == [("silver", 6, 9, 54)]
    non_null = {r[0]: r[1:] for r in rows_of(profiling.profile_non_null(bronze))}
    assert non_null["confirmed"] == ("int", 3) and non_null["last_update"] == ("timestamp_ntz", 3) and len(non_null) == 15
    ranges = {r[0]: r[1:] for r in rows_of(profiling.column_range(silver, MEASURES))}
    assert ranges["confirmed"] == (7.0, 30.0) and ranges["case_fatality_ratio"] == (-2.0, 0.125)
    described = {r["column_name"]: r for r in profiling.profile_describe_approx(silver, MEASURES).collect()}["confirmed"]
    assert (described["count"], described["min"], described["max"], described["mean"]) == (6, 7.0, 30.0, pytest.approx(127 / 6))
    distinct = {r[0]: r[1:] for r in rows_of(profiling.profile_distinct_approx(silver))}
    assert distinct["confirmed"] == (4, 4) and distinct["province_state"] == (1, 2)


def test_heavy_countries_and_daily_regions(spark, silver):
    many = silver.where("country_region = 'Kest'").crossJoin(spark.range(20).select()).unionAll(silver.where("country_region = 'Vell'"))
    assert rows_of(profiling.heavy_hitters(many, "country_region", 0.05)) == [("Kest", 100, pytest.approx(100 / 101))]
    assert dict(rows_of(profiling.daily_distinct_regions_approx(silver))) == {NEW_YEAR: 1, MONDAY: 1, TUESDAY: 3}


def test_headers_are_split_and_normalized(spark):
    files = spark.createDataFrame([("a.csv", " FIPS ,Case Count,"), ("b.csv", None)], "file_name string, header_line string")
    assert rows_of(normalize_headers(files)) == [
        ("a.csv", 1, " FIPS ", "fips", True), ("a.csv", 2, "Case Count", "case count", False), ("a.csv", 3, "", "", False),
    ]
