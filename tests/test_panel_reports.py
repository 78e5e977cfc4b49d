"""The gapless panel and the reports built on it, against plain Python on made-up silver rows."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from daybook.operators.panel import country_incidence, daily_panel, period_rollup
from daybook.schemas import SILVER_COLUMNS, SILVER_SCHEMA

START = dt.date(2022, 12, 20)
REGIONS = [("Kest", None), ("Kest", "None"), ("Kest", "North"), ("Vell", None)]


def day(n):
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def rows():
    """Regions that start late, stop early, miss days, repeat lines or have no rate."""
    rng = random.Random(8)
    found = []
    for k, (country, province) in enumerate(REGIONS):
        for n in range(3 * k, 60 - 9 * k):
            if rng.random() < 0.7:
                confirmed = rng.choice([0, 50 * n + rng.randint(0, 40)])
                row = {
                    "country_region": country, "province_state": province, "confirmed": confirmed, "deaths": n, "recovered": 2,
                    "active": 3, "incident_rate": rng.choice([0.0, 12.5]), "case_fatality_ratio": 1.0, "ingested_at": day(n),
                }
                found += [row] * rng.choice([1, 1, 2])
    return found


@pytest.fixture(scope="module")
def silver(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in SILVER_COLUMNS) for r in rows], SILVER_SCHEMA)


@pytest.fixture(scope="module")
def expected(rows):
    """{(region, day): (source date, confirmed, deaths, population)}"""
    last, found = max(r["ingested_at"] for r in rows), {}
    for region in REGIONS:
        own = defaultdict(list)
        for r in rows:
            if (r["country_region"], r["province_state"]) == region:
                own[r["ingested_at"]].append(r)
        at, source = min(own), None
        while at <= last:
            source = at if at in own else source
            rated = [r for r in own[source] if r["confirmed"] > 0 and r["incident_rate"] > 0]
            people = sum(r["confirmed"] * 1e5 / r["incident_rate"] for r in rated) if rated else None
            found[region, at] = (source, sum(r["confirmed"] for r in own[source]), sum(r["deaths"] for r in own[source]), people)
            at += dt.timedelta(days=1)
    return found


def test_panel_has_every_day_once(silver, expected):
    panel = daily_panel(silver).collect()
    found = {((r["country_region"], r["province_state"]), r["day"]): (r["source_date"], r["confirmed"], r["deaths"]) for r in panel}
    assert len(panel) == len(found) and found == {k: v[:3] for k, v in expected.items()}
    assert all(r["days_stale"] == (r["day"] - r["source_date"]).days for r in panel)


def test_incidence_leaves_out_regions_without_population_or_history(silver, expected):
    want = defaultdict(lambda: [0, 0, 0.0])
    for (region, at), (_, confirmed, _, people) in expected.items():
        before = expected.get((region, at - dt.timedelta(days=7)))
        if before and people is not None:
            total = want[region[0], at]
            total[0] += 1
            total[1] += confirmed - before[1]
            total[2] += people
    found = {(r["country_region"], r["day"]): r for r in country_incidence(daily_panel(silver)).collect()}
    assert found.keys() == want.keys()
    for key, (regions, new, people) in want.items():
        assert (found[key]["regions"], found[key]["new_cases_7d"]) == (regions, new)
        assert found[key]["incidence_7d"] == pytest.approx(1e5 * new / people)


def test_rollup_adds_up_and_matches_the_panel(silver, expected):
    rows = period_rollup(daily_panel(silver)).collect()
    by_level = defaultdict(lambda: np.zeros(4, int))
    for r in rows:
        by_level[r["level"], r["period"], r["period_start"]] += [r[c] for c in ("confirmed", "deaths", "new_confirmed", "new_deaths")]
    for (level, *period), sums in by_level.items():
        assert (sums == by_level[("world", *period)]).all()
    regions = [r for r in rows if r["level"] == "region" and r["period"] == "month"]
    assert len(regions) == len({(k[0], k[1].replace(day=1)) for k in expected})
    for r in regions:
        region, start = (r["country_region"], r["province_state"]), r["period_start"]
        first = min(at for reg, at in expected if reg == region)
        base = expected.get((region, start - dt.timedelta(days=1))) or expected[region, max(start, first)]
        assert (r["confirmed"], r["new_confirmed"]) == (expected[region, r["last_day"]][1], expected[region, r["last_day"]][1] - base[1])
    new = {(p, r["country_region"], r["province_state"]): 0 for p in ("month", "quarter", "year") for r in regions}
    for r in rows:
        if r["level"] == "region" and r["period"] != "week":
            new[r["period"], r["country_region"], r["province_state"]] += r["new_confirmed"]
    assert all(new["month", *region] == new["quarter", *region] == new["year", *region] for region in REGIONS)
