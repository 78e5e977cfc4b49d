import datetime as dt

from daybook.operators.star import build_facts, new_dates, new_regions, region_dim_merge
from daybook.schemas import DATE_DIM_SCHEMA, REGION_DIM_SCHEMA, SILVER_SCHEMA

KEY = "11111111-2222-3333-4444-555555555555"


def silver(spark, rows=None):
    rows = rows or [(None, "Egypt", 2, 3, 4, 5, 134.8, 4.19, dt.date(2021, 1, 1))]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_new_dates_against_empty_and_stored_dimension(spark):
    empty = spark.createDataFrame([], DATE_DIM_SCHEMA)
    row = new_dates(silver(spark), empty).collect()
    assert tuple(row[0]) == (20210101, dt.date(2021, 1, 1), 5, 1, "Friday", 53, 1, "January", 1, 2021, False)
    stored = spark.createDataFrame([tuple(row[0])], DATE_DIM_SCHEMA)
    again = new_dates(silver(spark), stored)
    assert again.count() == 0 and len(again.columns) == 11


def test_new_regions_match_null_provinces(spark):
    empty = spark.createDataFrame([], REGION_DIM_SCHEMA)
    fresh = new_regions(silver(spark), empty).collect()
    assert [(r["country_region"], r["province_state"]) for r in fresh] == [("Egypt", None)]
    stored = spark.createDataFrame([(KEY, "Egypt", None)], REGION_DIM_SCHEMA)
    assert new_regions(silver(spark), stored).count() == 0


def test_build_facts_looks_up_stored_key(spark):
    stored = spark.createDataFrame([(KEY, "Egypt", None)], REGION_DIM_SCHEMA)
    fact = build_facts(silver(spark), stored).first()
    assert (fact["confirmed"], fact["deaths"], fact["recovered"], fact["active"]) == (2, 3, 4, 5)
    assert fact["region_key"] == KEY and fact["date_key"] == 20210101
    assert fact["incident_rate"] == 134.8 and fact["case_fatality_ratio"] == 4.19


def test_null_and_none_provinces_are_different_regions(spark):
    rows = [(None, "Egypt", 1, 0, 0, 1, 1.0, 1.0, dt.date(2021, 1, 1)), ("None", "Egypt", 1, 0, 0, 1, 1.0, 1.0, dt.date(2021, 1, 1))]
    empty = spark.createDataFrame([], REGION_DIM_SCHEMA)
    keys = {r["province_state"]: r["region_key"] for r in new_regions(silver(spark, rows), empty).collect()}
    assert len(keys) == 2 and keys[None] != keys["None"]


def test_twice_stored_region_uses_one_key_and_merge_adds_nothing(spark):
    stored = spark.createDataFrame([("b-key", "Egypt", None), ("a-key", "Egypt", None)], REGION_DIM_SCHEMA)
    facts = build_facts(silver(spark), stored).collect()
    assert len(facts) == 1 and facts[0]["region_key"] == "a-key"
    assert region_dim_merge(stored, silver(spark)).count() == 2


def test_two_counties_of_one_province_give_one_region_two_facts(spark):
    rows = [("P", "C", 1, 0, 0, 1, 1.0, 1.0, dt.date(2021, 1, 1))] * 2
    empty = spark.createDataFrame([], REGION_DIM_SCHEMA)
    assert new_regions(silver(spark, rows), empty).count() == 1
    assert build_facts(silver(spark, rows), empty).count() == 2
