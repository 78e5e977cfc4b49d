import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions import (
    calendar_columns,
    file_name_date,
    parse_count,
    parse_double,
    parse_fips,
    parse_timestamp,
    region_key,
    standardize_placeholder,
    title_case,
)
from daybook.sources.lines import null_tokens


def one_column(spark, values, column="x"):
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


TITLE_CASES = [
    ("dATa", "Data"),
    ("DATA", "Data"),
    ("Data,data", "Data,Data"),
    ("  DatA   ", "Data"),
    ("data data   ", "Data Data"),
    ("cote d'ivoire", "Cote D'Ivoire"),
    ("guinea-bissau", "Guinea-Bissau"),
    ("US", "Us"),
    ("2nd st", "2Nd St"),
    ("ΡΙΛΟΘΟ", "Ριλοθο"),
    ("湖川", "湖川"),
    ("tangör", "Tangör"),
    ("", ""),
    (" ", ""),
]


@pytest.mark.parametrize("raw,expected", TITLE_CASES)
def test_title_case_matches_python_title(spark, raw, expected):
    row = one_column(spark, [raw]).select(title_case(F.col("x")).alias("y")).first()
    assert row["y"] == expected == raw.strip().lower().title()


def test_title_case_keeps_null(spark):
    assert one_column(spark, [None]).select(title_case(F.col("x"))).first()[0] is None


def test_placeholders_become_text_none(spark):
    values = ["None", "N/A", "null", "Unknown", "", " ", "data", "Null", None]
    got = [r[0] for r in one_column(spark, values).select(standardize_placeholder(F.col("x"))).collect()]
    assert got == ["None"] * 6 + ["data", "Null", None]


@pytest.mark.parametrize(
    "name,expected",
    [
        ("02-03-2024.csv", dt.date(2024, 2, 3)),
        ("01-01-2025.csv", dt.date(2025, 1, 1)),
        ("12-30-2025.csv", dt.date(2025, 12, 30)),
        ("25-03-2025.csv", None),
        ("02-30-2025.csv", None),
        ("02-03-2024.CSV", None),
        ("02_03_2024.csv", None),
        ("02-03-2024.csv.csv", None),
        ("02-03-2024 (1).csv", None),
        ("01-01|2025.csv", None),
        ("01-01-2025.pdf", None),
        ("01-01-2025....csv", None),
    ],
)
def test_file_name_date(spark, name, expected):
    row = one_column(spark, [name], "file_name").select(file_name_date(F.col("file_name"))).first()
    assert row[0] == expected


def test_count_parsing(spark):
    values = [" 12", "12.0", "12.5", "-12.5", "-16", "1,204", "37a", None]
    df = one_column(spark, values).select(parse_count(F.col("x")).alias("v"))
    assert [r["v"] for r in df.collect()] == [12, 12, 13, -13, -16, None, None, None]


def test_double_fips_and_timestamp_parsing(spark):
    df = spark.createDataFrame(
        [("1.5", "100093.0", "2023-01-02 03:04:05"), ("x1", "abc", "2023-01-02T03:04:05"), ("1e2", None, "2023-02-30 00:00:00")],
        "d string, f string, t string",
    )
    rows = df.select(
        parse_double(F.col("d")).alias("d"), parse_fips(F.col("f")).alias("f"), parse_timestamp(F.col("t")).alias("t")
    ).collect()
    assert rows[0]["d"] == 1.5 and str(rows[0]["f"]) == "100093.00"
    assert rows[0]["t"] == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert rows[1]["d"] is None and rows[1]["f"] is None and rows[1]["t"] == dt.datetime(2023, 1, 2, 3, 4, 5)
    assert rows[2]["d"] == 100.0 and rows[2]["t"] is None


def test_missing_tokens_are_exact(spark):
    from daybook.schemas import RAW_LINE_SCHEMA

    fields = [None] * 14
    rows = []
    for token in ["NA", "nan", " NA", "na", "N/A", ""]:
        values = list(fields)
        values[7] = token
        rows.append(tuple(["f.csv"] + values))
    df = null_tokens(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    assert [r["confirmed"] for r in df.collect()] == [None, None, " NA", "na", None, None]


def test_calendar_attributes_of_2021_01_01(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2023, 1, 1),)], "d date")
    rows = df.select(*calendar_columns(F.col("d"))).collect()
    assert tuple(rows[0]) == (20210101, dt.date(2021, 1, 1), 5, 1, "Friday", 53, 1, "January", 1, 2021, False)
    assert rows[1]["day_name"] == "Sunday" and rows[1]["is_weekend"] and rows[1]["day_of_week"] == 7


def test_region_keys_are_stable_and_distinguish_null_from_none(spark):
    df = spark.createDataFrame([("Egypt", None), ("Egypt", "None"), ("Egypt", None)], "c string, p string")
    keys = [r[0] for r in df.select(region_key(F.col("c"), F.col("p"))).collect()]
    assert keys[0] == keys[2] != keys[1]
    assert all(len(k) == 64 for k in keys)
