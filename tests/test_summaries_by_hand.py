"""Summaries on a small made-up season, with expected values worked out by hand.

Two rounds; number 1 carries two names, number 9 is in no driver list, and one
meeting has no date.
"""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.functions.columns import iso_date_part
from pitwall.operators import approx, summaries


@pytest.fixture(scope="module")
def season(spark):
    results = spark.createDataFrame(
        [(10, 1, 1, 25), (10, 2, 2, 18), (10, 9, 3, 15), (11, 2, 1, 25), (11, 1, 2, 18), (12, 2, 1, 25), (12, 2, 1, 25)],
        "meeting_key bigint, driver_number int, position int, points int")
    meetings = spark.createDataFrame(
        [(10, 2030, 1, dt.date(2030, 3, 1)), (11, 2030, 2, dt.date(2030, 3, 8)), (12, 2030, 3, None)],
        "meeting_key bigint, season int, round bigint, race_date date")
    drivers = spark.createDataFrame(
        [(1, "A One", "Red", "AA", None), (1, "A ONE", "Red", "AA", None), (2, "B Two", "Blue", None, None)],
        "driver_number int, full_name string, team_name string, country_code string, headshot_url string")
    return results, meetings, drivers


def test_driver_standings(season):
    got = {(r.full_name, r.driver_number, r.total_points, r.rank) for r in summaries.driver_standings(*season).collect()}
    assert got == {("A One", 1, 86, 1), ("A ONE", 1, 86, 1), ("B Two", 2, 68, 2), (None, None, 15, 3)}


def test_constructor_standings(season):
    got = {(r.team_name, r.total_points, r.rank) for r in summaries.constructor_standings(*season).collect()}
    assert got == {("Red", 86, 1), ("Blue", 68, 2)}


def test_running_totals(season):
    got = {(r.full_name, r["round"], r.cumulative_points) for r in summaries.driver_cumulative_pts(*season).collect()}
    assert got == {("A One", 1, 25), ("A ONE", 1, 25), ("A One", 2, 43), ("A ONE", 2, 43), ("B Two", 1, 18), ("B Two", 2, 43), ("B Two", 3, 68), (None, 1, 15)}
    teams = {(r.team_name, r["round"], r.cumulative_points) for r in summaries.constructor_cumulative_pts(*season).collect()}
    assert teams == {("Red", 1, 50), ("Red", 2, 86), ("Blue", 1, 18), ("Blue", 2, 43), ("Blue", 3, 93), (None, 1, 15)}


def test_latest_results(season):
    got = summaries.latest_race_result(*season, "2030-12-31").collect()
    assert {(r["round"], r.driver_number, r.full_name) for r in got} == {(1, 1, "A One"), (1, 1, "A ONE"), (1, 2, "B Two"), (2, 2, "B Two"), (2, 1, "A One"), (2, 1, "A ONE"), (3, 2, "B Two")}
    assert summaries.latest_race_result(*season, "2031-01-01").isEmpty()


def test_small_distinct_counts_are_exact(spark):
    # Made-up names: 200 seasons of 95 drivers each.
    drivers = spark.range(200 * 95).selectExpr("id % 200 AS meeting_key", "concat('driver ', id) AS full_name")
    meetings = spark.range(200).selectExpr("id AS meeting_key", "id AS year")
    assert {r.drivers for r in approx.distinct_drivers_per_season(drivers, meetings).collect()} == {95}


def test_partial_dates_are_no_dates(spark):
    texts = spark.createDataFrame([("2026-03-04T05:06:07+00:00",), ("2026-03",), ("2026",), ("soon",), (None,)], "t string")
    assert [r[0] for r in texts.select(iso_date_part("t")).collect()] == [dt.date(2026, 3, 4), None, None, None, None]
