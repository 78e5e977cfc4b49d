"""The feed jobs against their reference SQL, evaluated by DuckDB."""

import datetime as dt

import duckdb
import pandas as pd
import pytest

from daybook import jobs, oracles
from daybook.plans import runs

JOBS = {
    "silver_backfill": jobs.silver_backfill,
    "gold_rebuild": jobs.gold_facts,
    "daily_totals": jobs.daily_totals,
    "distinct_regions": jobs.distinct_regions,
    "value_counts": jobs.value_counts,
    "measure_consistency": jobs.measure_consistency,
    "region_first_seen": jobs.region_first_seen,
    "daily_new_cases": jobs.daily_new_cases,
    "country_case_fatality": jobs.country_case_fatality,
}


def normalized(df: pd.DataFrame, columns) -> list[tuple]:
    def cell(v):
        if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT or v is pd.NA:
            return None
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (dt.date, pd.Timestamp)):
            return str(v)[:10]
        return v if isinstance(v, str) else int(v) if hasattr(v, "__int__") else v

    rows = [tuple(cell(v) for v in row) for row in df[list(columns)].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(small_feed):
    con = duckdb.connect()
    for table in ("report_lines", "report_files", "region_registry", "date_registry"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{small_feed}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, duck, small_feed, name):
    got = JOBS[name](spark, small_feed).toPandas()
    want = duck.sql(oracles.ORACLE_SQL[name]).df()
    assert normalized(got, got.columns) == normalized(want, got.columns)


def test_written_pipeline_equals_lazy_layers(spark, small_feed):
    written = runs.gold_rebuild(spark, small_feed).toPandas()
    lazy = jobs.gold_facts(spark, small_feed).toPandas()
    assert normalized(written, lazy.columns) == normalized(lazy, lazy.columns)


def test_checks_find_no_violations_after_a_full_load(spark, small_feed):
    assert jobs.check_foreign_keys(spark, small_feed).count() == 0
