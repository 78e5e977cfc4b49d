"""Guarded loads of first and corrected files, on made-up deliveries."""

import datetime as dt

import pytest

from daybook.functions.keys import region_key
from daybook.operators.reconcile import reconcile_facts
from daybook.schemas import REPORT_FIELDS
from daybook.session import scratch_folder
from daybook.sources.registry import deliveries
from daybook.sources.warehouse import Warehouse

HEADER = ",".join(REPORT_FIELDS)
GOOD = {
    "country_region": "kest", "province_state": "north", "last_update": "2023-01-02 05:00:00", "confirmed": "5",
    "deaths": "1", "recovered": "1", "active": "3", "incident_rate": "1.5", "case_fatality_ratio": "20.0",
}
LINES_SCHEMA = ", ".join(f"{c} string" for c in ("source", "file_name", *REPORT_FIELDS))
FILES_SCHEMA = "file_name string, arrived_at timestamp_ntz, header_line string"
NO_REGIONS = "region_key string, country_region string, province_state string"


@pytest.fixture
def warehouse(spark, small_feed):
    wh = Warehouse(spark, scratch_folder(spark, "guarded"))
    wh.seed_dimensions(spark.createDataFrame([("k1", "Kest", None)], NO_REGIONS), spark.read.parquet(f"{small_feed}/date_registry.parquet"))
    return wh


def delivered(spark, files, headers=None, arrivals=None):
    """Registry and lines of {file name: changes to ``GOOD`` per line}; corrected files have ``_v`` in their name."""
    arrived = dt.datetime(2023, 1, 3)
    registry = {kind: [(n, (arrivals or {}).get(n, arrived), (headers or {}).get(n, HEADER)) for n in files if ("_" in n) == kind] for kind in (False, True)}
    frames = [spark.createDataFrame(registry[kind], FILES_SCHEMA) for kind in (False, True)]
    rows = []
    for name, lines in files.items():
        source = "revised" if "_" in name else "report"
        rows += [tuple((GOOD | line | {"source": source, "file_name": name}).get(c) for c in ("source", "file_name", *REPORT_FIELDS)) for line in lines]
    return deliveries(*frames), spark.createDataFrame(rows, LINES_SCHEMA)


def test_reconciliation_compares_multisets(spark):
    columns = "date_key int, country_region string, province_state string, confirmed long, deaths long, recovered long, active long, incident_rate double, case_fatality_ratio double"

    def facts(*rows):
        return spark.createDataFrame([(1, *place, n, 1, 0, 0, 0.5, 0.5) for *place, n in rows], columns)

    before = facts(("A", None, 1), ("A", None, 1), ("A", "None", 2), ("B", None, 3), ("C", None, 4), ("C", None, 5))
    after = facts(("A", None, 1), ("A", "None", 2), ("C", None, 5), ("C", None, 4), ("D", None, 6))
    found = {(r["country_region"], r["province_state"]): tuple(r)[3:] for r in reconcile_facts(before, after).collect()}
    assert found == {
        ("A", None): ("changed", 2, 1, 2, 1, 2, 1),
        ("B", None): ("removed", 1, 0, 3, 0, 1, 0),
        ("D", None): ("added", 0, 1, 0, 6, 0, 1),
    }
