"""Written pipelines: reruns, late files and the daily run report."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.feed import open_feed
from daybook.plans import runs
from daybook.operators.ingest import bronze_rows, file_status
from daybook.plans.pipeline import LandingLines, LoadRefused, TableLines, daily_run, daily_runs, ingest_bronze, run_dates
from daybook.schemas import REPORT_FIELDS
from daybook.sources.lines import conform_lines, typed_table
from daybook.sources.registry import file_name_dates
from daybook.sources.warehouse import Warehouse


def per_date(df, column):
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def test_rerun_changes_no_table(spark, small_feed):
    rows = {r["table_name"]: (r["rows_first"], r["rows_rerun"]) for r in runs.batch_rerun(spark, small_feed).collect()}
    assert set(rows) == {"bronze", "silver", "date_dim", "region_dim", "fact"}
    assert all(first == again for first, again in rows.values())
    assert rows["silver"][0] == jobs.silver_backfill(spark, small_feed).count()
    assert rows["fact"][0] == rows["silver"][0]
    assert rows["region_dim"][0] == jobs.region_dim_merge(spark, small_feed).count()


def test_late_files_reach_gold_under_their_own_date(spark, small_feed):
    result = {r["logical_date"]: r for r in runs.late_file_backfill(spark, small_feed).collect()}
    expected = per_date(jobs.silver_backfill(spark, small_feed), "ingested_at")
    assert {d: (r["silver_rows"], r["fact_rows"]) for d, r in result.items()} == {d: (n, n) for d, n in expected.items()}


def test_daily_run_twice_gives_the_same_tables(spark, small_feed):
    feed = open_feed(spark, small_feed)
    day = runs.valid_file_dates(feed)[-1]
    wh = runs.new_warehouse(spark, feed, "test-daily")
    first = daily_run(wh, feed.files, TableLines(feed.lines), day)
    sizes = {t: wh.read(t).count() for t in ("bronze", "silver", "fact", "region_dim", "date_dim")}
    second = daily_run(wh, feed.files, TableLines(feed.lines), day)
    assert sizes == {t: wh.read(t).count() for t in sizes}
    assert second.new_regions == 0 and second.new_dates == 0
    assert second.fact_rows == first.fact_rows == first.silver_rows
    assert first.audit["row_count"] == first.bronze_rows


def test_missing_date_changes_nothing(spark, small_feed):
    feed = open_feed(spark, small_feed)
    wh = runs.new_warehouse(spark, feed, "test-missing")
    report = daily_run(wh, feed.files, TableLines(feed.lines), dt.date(1999, 1, 1))
    assert not report.file_found and report.bronze_rows == 0
    assert wh.read("fact").count() == 0


def test_gold_load_writes_facts_for_the_newest_date_only(spark, small_feed):
    facts = runs.gold_load(spark, small_feed)
    assert facts.select("date_key").distinct().count() == 1
    assert facts.where(F.col("region_key").isNull()).count() == 0


LINE = {
    "country_region": "Kest", "last_update": "2023-01-02 05:00:00", "confirmed": "5", "deaths": "1",
    "recovered": "1", "active": "3", "incident_rate": "1.5", "case_fatality_ratio": "20.0",
}


def delivered(spark, files):
    """A registry and its lines from {file name: list of changes to ``LINE``}."""
    header = ",".join(REPORT_FIELDS)
    registry = spark.createDataFrame([(name, header) for name in files], "file_name string, header_line string")
    schema = ", ".join(f"{c} string" for c in ("file_name", *REPORT_FIELDS))
    rows = [tuple((LINE | change | {"file_name": name}).get(c) for c in ("file_name", *REPORT_FIELDS))
            for name, lines in files.items() for change in lines]
    return registry, TableLines(spark.createDataFrame(rows, schema))


def test_rerun_without_rows_empties_the_date(spark, small_feed):
    wh = runs.new_warehouse(spark, open_feed(spark, small_feed), "test-emptied")
    day = dt.date(2023, 1, 2)
    daily_run(wh, *delivered(spark, {"01-02-2023.csv": [{}, {}]}), day)
    assert wh.read("silver").count() == wh.read("fact").count() == 2
    report = daily_run(wh, *delivered(spark, {"01-02-2023.csv": [{"deaths": "-1"}]}), day)
    assert (report.by_date[day].read, report.by_date[day].kept) == (1, 0)
    assert wh.read("bronze").count() == 1
    assert wh.read("silver").count() == wh.read("fact").count() == 0


def test_audit_counts_the_date_that_ran_and_newest_needs_rows(spark, small_feed):
    wh = runs.new_warehouse(spark, open_feed(spark, small_feed), "test-audit")
    files = delivered(spark, {"01-02-2023.csv": [{}], "01-03-2023.csv": [{}, {}], "01-04-2023.csv": []})
    report = run_dates(wh, *files, None)
    assert report.newest == [dt.date(2023, 1, 3)]
    assert daily_run(wh, *files, dt.date(2023, 1, 2)).audit == {"ingested_at": dt.date(2023, 1, 2), "row_count": 1}


def test_a_long_region_name_refuses_the_gold_load(spark, small_feed):
    wh = runs.new_warehouse(spark, open_feed(spark, small_feed), "test-refused")
    before = wh.read("region_dim").count(), wh.read("date_dim").count()
    with pytest.raises(LoadRefused, match="1 names over the length limit"):
        daily_run(wh, *delivered(spark, {"01-02-2023.csv": [{"province_state": "x" * 220}]}), dt.date(2023, 1, 2))
    assert before == (wh.read("region_dim").count(), wh.read("date_dim").count())
    assert wh.read("fact").count() == 0


def test_file_name_must_end_after_its_suffix(spark):
    files = spark.createDataFrame([("01-02-2023.csv",), ("01-02-2023.csv\n",)], "file_name string")
    assert [r["valid"] for r in file_name_dates(files).orderBy("file_name").collect()] == [True, False]


def test_file_log_keeps_files_without_a_date(spark, small_feed):
    wh = runs.new_warehouse(spark, open_feed(spark, small_feed), "test-log")
    for files in ({"notes.csv": [{}], "01-02-2023.csv": [{}]}, {"other.csv": [{}, {}]}, {"notes.csv": [{}, {}, {}]}):
        run_dates(wh, *delivered(spark, files), None)
    log = {r["file_name"]: (r["reason"], r["lines"]) for r in wh.read("file_log").collect()}
    assert log == {"notes.csv": ("bad_name", 3), "other.csv": ("bad_name", 2), "01-02-2023.csv": (None, 1)}


def test_runs_worked_out_together_leave_what_single_runs_leave(spark, small_feed):
    registry, source = delivered(spark, {
        "01-02-2023.csv": [{}, {"country_region": "Ostra"}],
        "01-03-2023.csv": [{"country_region": "Ostra"}, {"country_region": "Vell"}, {"deaths": "-1"}],
        "01-04-2023.csv": [{"country_region": "Vell"}],
    })
    only_second = registry.where("file_name = '01-03-2023.csv'")
    runs_wanted = [(registry, dt.date(2023, 1, day)) for day in (2, 3, 4, 5)] + [(only_second, dt.date(2023, 1, 3)), (only_second, dt.date(2023, 1, 2))]
    feed = open_feed(spark, small_feed)
    single, together = (runs.new_warehouse(spark, feed, f"test-{name}") for name in ("single", "together"))
    expected = [daily_run(single, files, source, day) for files, day in runs_wanted]
    assert list(daily_runs(together, source, runs_wanted)) == expected
    for table in ("bronze", "silver", "cleanse_rejects", "fact", "date_dim", "region_dim", "file_log"):
        assert sorted(map(str, together.read(table).collect())) == sorted(map(str, single.read(table).collect()))
    facts = together.state()["fact"]
    counted = together.rows_per_folder("fact")
    assert {name: sum(counted[f] for f in folders) for name, folders in facts.items()} == {
        "date_key=20230102": 2, "date_key=20230103": 2, "date_key=20230104": 1,
    }


def test_a_run_reads_only_its_own_typed_lines(spark):
    _, source = delivered(spark, {"01-02-2023.csv": [{}, {}], "01-03-2023.csv": [{}]})
    typed = typed_table(source.lines)
    assert sorted(map(str, typed.collect())) == sorted(map(str, conform_lines(source.lines).collect()))
    folders = {path.rsplit("/", 2)[-2] for path in typed.inputFiles()}
    assert folders == {"file_name=01-02-2023.csv", "file_name=01-03-2023.csv"}


def test_landed_files_reach_bronze_without_a_shuffle(spark, tmp_path, monkeypatch):
    names = ("Country_Region", "Confirmed")
    for day, count in ((2, 5), (3, 7)):
        (tmp_path / f"01-0{day}-2023.csv").write_text(f"{','.join(names)}\nKest,{count}\n")
    registry = spark.createDataFrame([(f"01-0{day}-2023.csv", ",".join(names)) for day in (2, 3)], "file_name string, header_line string")
    shuffled = []
    replace = Warehouse.replace_partitions

    def noted(self, df, table, clustered=False, rules=None):
        shuffled.extend([] if clustered else [table])
        return replace(self, df, table, clustered, rules)

    monkeypatch.setattr(Warehouse, "replace_partitions", noted)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    ingest_bronze(wh, registry, LandingLines(spark, str(tmp_path)))
    assert sorted((r["ingested_at"].day, r["confirmed"]) for r in wh.read("bronze").collect()) == [(2, 5), (3, 7)]
    assert shuffled == []
