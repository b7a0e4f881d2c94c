"""Every query with reference SQL returns the same rows as DuckDB running it,
on the regular tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from pitwall.operators import sql
from pitwall.plans import jobs

from helpers import assert_same_rows

NAMES = sql.available()
BATCH = [n for n in NAMES if hasattr(jobs, n)]


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), sql.reference_sql(name), sf001)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_odd(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), sql.reference_sql(name), odd)


def test_every_reference_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert set(missing) <= {"live_car_positions", "live_best_laps", "live_weather_windows", "live_pit_stops", "live_timing_board"}
