"""Table layouts, column groups and limits of the case-report warehouse.

The warehouse has three layers: ``bronze`` holds every delivered line typed
by column name, ``silver`` the cleansed lines, and ``gold`` a star schema of
a date dimension, a region dimension and a fact table.  Everything here is
plain data; the operators import it so that one place states the layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen report fields a daily file may carry, in the canonical order.
REPORT_FIELDS = (
    "fips",
    "admin2",
    "province_state",
    "country_region",
    "last_update",
    "lat",
    "long_",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "combined_key",
    "incident_rate",
    "case_fatality_ratio",
)

# Raw line table: the source file's name plus every report field as text.
RAW_LINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in REPORT_FIELDS]
)

# Text that a CSV reader treats as a missing value (the pandas default list).
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

TEXT_FIELDS = ("admin2", "province_state", "country_region", "combined_key")
COUNT_FIELDS = ("confirmed", "deaths", "recovered", "active")
DOUBLE_FIELDS = ("lat", "long_", "incident_rate", "case_fatality_ratio")

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("fips", T.DecimalType(10, 2)),
        T.StructField("admin2", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long_", T.DoubleType()),
        T.StructField("confirmed", T.IntegerType()),
        T.StructField("deaths", T.IntegerType()),
        T.StructField("recovered", T.IntegerType()),
        T.StructField("active", T.IntegerType()),
        T.StructField("combined_key", T.StringType()),
        T.StructField("incident_rate", T.DoubleType()),
        T.StructField("case_fatality_ratio", T.DoubleType()),
        T.StructField("ingested_at", T.DateType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

# Longest text each bronze column accepts; names over these refuse the file.
BRONZE_TEXT_LIMITS = (
    ("admin2", 255),
    ("province_state", 255),
    ("country_region", 255),
    ("combined_key", 500),
)
# The gold region dimension stores names in narrower columns.
GOLD_NAME_LIMITS = (("country_region", 200), ("province_state", 200))

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType(), False),
        T.StructField("confirmed", T.IntegerType(), False),
        T.StructField("deaths", T.IntegerType(), False),
        T.StructField("recovered", T.IntegerType(), False),
        T.StructField("active", T.IntegerType(), False),
        T.StructField("incident_rate", T.DoubleType(), False),
        T.StructField("case_fatality_ratio", T.DoubleType(), False),
        T.StructField("ingested_at", T.DateType(), False),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Columns silver requires (NULL or NaN drops the row), in the order checked.
SILVER_REQUIRED = (
    "country_region",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "incident_rate",
    "case_fatality_ratio",
)
# Columns that must not be negative; case_fatality_ratio may be.
SILVER_NON_NEGATIVE = ("confirmed", "deaths", "recovered", "active", "incident_rate")
# Bronze columns silver does not keep.
SILVER_DROPPED = ("fips", "admin2", "combined_key", "last_update", "lat", "long_")
SILVER_NAME_COLUMNS = ("province_state", "country_region")
# Province spellings that mean "no province"; they become the text 'None'.
PLACEHOLDER_VALUES = ("None", "Unknown", "", " ", "N/A", "null")
SILVER_MEASURES = (
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "incident_rate",
    "case_fatality_ratio",
)

DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType(), False),
        T.StructField("full_date", T.DateType(), False),
        T.StructField("day_of_week", T.IntegerType(), False),
        T.StructField("day_of_month", T.IntegerType(), False),
        T.StructField("day_name", T.StringType(), False),
        T.StructField("week_of_year", T.IntegerType(), False),
        T.StructField("month", T.IntegerType(), False),
        T.StructField("month_name", T.StringType(), False),
        T.StructField("quarter", T.IntegerType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("is_weekend", T.BooleanType(), False),
    ]
)
DATE_DIM_COLUMNS = tuple(f.name for f in DATE_DIM_SCHEMA.fields)

REGION_DIM_SCHEMA = T.StructType(
    [
        T.StructField("region_key", T.StringType(), False),
        T.StructField("country_region", T.StringType(), False),
        T.StructField("province_state", T.StringType()),
    ]
)
REGION_DIM_COLUMNS = tuple(f.name for f in REGION_DIM_SCHEMA.fields)

# Stored fact table: measures and the two dimension keys.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("confirmed", T.LongType(), False),
        T.StructField("deaths", T.LongType(), False),
        T.StructField("active", T.LongType(), False),
        T.StructField("recovered", T.LongType(), False),
        T.StructField("incident_rate", T.DoubleType(), False),
        T.StructField("case_fatality_ratio", T.DoubleType(), False),
        T.StructField("region_key", T.StringType()),
        T.StructField("date_key", T.IntegerType(), False),
    ]
)
FACT_COLUMNS = tuple(f.name for f in FACT_SCHEMA.fields)

# Fact rows as reports read them: keys, region names and measures.
NAMED_FACT_COLUMNS = (
    "date_key",
    "region_key",
    "country_region",
    "province_state",
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "incident_rate",
    "case_fatality_ratio",
)

# File registry: one row per delivered file.
FILE_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("header_line", T.StringType()),
    ]
)
