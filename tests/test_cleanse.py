import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators.cleanse import cleanse, cleanse_rejects
from daybook.operators.columns import drop_columns, drop_negative_rows, drop_null_rows, normalize_columns
from daybook.schemas import BRONZE_SCHEMA


def test_normalize_columns(spark):
    df = spark.createDataFrame([("EGY", 231)], "`  Country ` string, ` CASES` bigint")
    assert normalize_columns(df).columns == ["country", "cases"]


def test_drop_columns_checks_names(spark):
    df = spark.createDataFrame([("a", "b", True)], "col1 string, col2 string, col3 boolean")
    assert drop_columns(df, ["col1", "col3"]).columns == ["col2"]
    with pytest.raises(KeyError):
        drop_columns(df, ["nope"])
    with pytest.raises(ValueError):
        drop_columns(spark.range(1).select(), ["x"])


def test_drop_null_rows_drops_null_and_nan(spark):
    df = spark.createDataFrame([("1", "A", 1.0), (None, "B", 2.0), ("3", "C", float("nan"))], "a string, b string, c double")
    assert [r["b"] for r in drop_null_rows(df, ["a", "c"]).collect()] == ["A"]
    with pytest.raises(KeyError):
        drop_null_rows(df, ["zzz"])


def test_drop_negative_rows_keeps_zero_only(spark):
    df = spark.createDataFrame([(0.0,), (float("nan"),), (None,), (-1.0,), (2.0,)], "v double")
    assert [r["v"] for r in drop_negative_rows(df, ["v"]).collect()] == [0.0, 2.0]


def bronze_rows(spark, rows):
    """Bronze rows made up for the test: (province, country, confirmed, deaths, recovered, active, rate, cfr)."""
    full = []
    for p, c, conf, d, rec, act, ir, cfr in rows:
        full.append((None, None, p, c, None, None, None, conf, d, rec, act, None, ir, cfr, dt.date(2024, 1, 30)))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def test_cleanse_rules_and_rejects_partition_the_batch(spark):
    bronze = bronze_rows(
        spark,
        [
            (" unknown ", "egypt ", 1, 0, 0, 1, 1.0, -0.5),
            ("null", "EGYPT", 1, 0, 0, 1, 1.0, 0.1),
            (None, "Egypt", 1, 0, 0, 1, 1.0, 0.1),
            ("UNKNOWN", "Egypt", 1, 0, 0, 1, 1.0, 0.1),
            ("x", None, 1, 0, 0, 1, 1.0, 0.1),
            ("x", "Egypt", -1, 0, 0, 1, 1.0, 0.1),
            ("x", "Egypt", 1, 0, None, 1, 1.0, 0.1),
            ("x", "Egypt", 1, 0, 0, 1, float("nan"), 0.1),
            ("x", "Egypt", 1, 0, 0, 1, 1.0, 0.1),
            ("x", "Egypt", 1, 0, 0, 1, 1.0, 0.1),
        ],
    )
    silver = cleanse(bronze).collect()
    assert [(r["province_state"], r["country_region"]) for r in silver] == [
        ("None", "Egypt"),
        ("Null", "Egypt"),
        (None, "Egypt"),
        ("None", "Egypt"),
        ("X", "Egypt"),
        ("X", "Egypt"),
    ]
    rejects = cleanse_rejects(bronze).collect()
    assert [(r["reason"], r["column_name"]) for r in rejects] == [
        ("missing_value", "country_region"),
        ("negative_value", "confirmed"),
        ("missing_value", "recovered"),
        ("missing_value", "incident_rate"),
    ]
    assert len(silver) + len(rejects) == bronze.count()
