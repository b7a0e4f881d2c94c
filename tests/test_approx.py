"""Approximate statistics stay within their stated error of the exact answer."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pitwall.plans import jobs


@pytest.fixture(params=["sf0.01", "odd", "sf0.1"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_lap_time_quantiles_within_one_percent_of_rank(spark, root):
    laps = defaultdict(list)
    for r in pq.read_table(f"{root}/laps_data.parquet", columns=["session_key", "lap_duration"]).to_pylist():
        if r["lap_duration"] is not None:
            laps[r["session_key"]].append(r["lap_duration"])
    got = {r.session_key: r for r in jobs.approx_lap_time_quantiles(spark, root).collect()}
    assert set(got) == set(laps)
    for key, values in laps.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.laps == n
        tol = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lowest = sum(v < value for v in values) + 1
            highest = sum(v <= value for v in values)
            assert lowest <= target + tol and highest >= target - tol, (key, q, value)


def test_distinct_drivers_within_five_percent(spark, root):
    season = {}
    for m in pq.read_table(f"{root}/meeting_info.parquet", columns=["meeting_key", "year"]).to_pylist():
        season[m["meeting_key"]] = m["year"]
    names = defaultdict(set)
    for d in pq.read_table(f"{root}/drivers_data.parquet", columns=["meeting_key", "full_name"]).to_pylist():
        if d["meeting_key"] in season and d["full_name"] is not None:
            names[season[d["meeting_key"]]].add(d["full_name"])
    got = {r.season: r.drivers for r in jobs.approx_distinct_drivers(spark, root).collect()}
    assert set(got) == set(names)
    for year, exact in ((y, len(s)) for y, s in names.items()):
        if exact < 100:
            assert got[year] == exact
        else:
            assert abs(got[year] - exact) <= 0.05 * exact
