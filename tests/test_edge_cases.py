"""Hand-made edge cases on small made-up rows: calendars, ties, nulls, points,
date splitting, photos, best laps, ranks, running totals, colours and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import ingest, models, quality, reports, summaries


def frame(spark, schema, rows):
    """Made-up rows: dicts filled up to ``schema`` with nulls."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def meetings(spark, rows):
    return models.dim_meeting(frame(spark, schemas.MEETING_INFO, rows))


def test_current_year_and_greatest_season(spark):
    dim = meetings(spark, [
        {"meeting_key": 1, "year": 2030, "date_start": "2030-03-01T10:00:00+00:00"},
        {"meeting_key": 2, "year": 2031, "date_start": "2031-03-01T10:00:00+00:00"},
    ])
    assert [r.meeting_key for r in summaries.latest_race(dim, dt.date(2030, 5, 1)).collect()] == [1]
    assert summaries.latest_race(dim, dt.date(2032, 5, 1)).count() == 0
    assert [r.meeting_key for r in summaries.meetings_this_season(dim).collect()] == [2]


def test_rounds_number_every_row_of_a_season(spark):
    starts = ["2030-05-02T10:00:00+00:00", "2030-05-02T09:00:00+00:00", None, "2030-03-01T10:00:00+00:00", "2030-05-02T09:00:00+00:00", "soon", None]
    rows = [{"meeting_key": key, "year": year, "date_start": start} for year in (2030, 2031, None) for key, start in enumerate([*starts, starts[0]], 1)]
    rows.append(rows[0])
    got = sorted((r.season or 0, r.round, r.meeting_key) for r in meetings(spark, rows).collect())
    want = []
    for season in (2030, 2031, None):
        mine = sorted((r for r in rows if r["year"] == season), key=lambda r: (r["date_start"] is None, r["date_start"] or "", r["meeting_key"]))
        want += [(season or 0, i, r["meeting_key"]) for i, r in enumerate(mine, 1)]
    assert got == sorted(want)


def test_one_driver_can_hold_two_final_places(spark):
    sessions = frame(spark, schemas.SESSION_INFO, [{"session_key": 10, "meeting_key": 1, "session_name": "Race"}])
    events = frame(spark, schemas.POSITION_DATA, [
        {"session_key": 10, "meeting_key": 1, "driver_number": 7, "date": "2030-03-01T10:00:00+00:00", "position": 2},
        {"session_key": 10, "meeting_key": 1, "driver_number": 7, "date": "2030-03-01T11:00:00+00:00", "position": 1},
        {"session_key": 10, "meeting_key": 1, "driver_number": 8, "date": None, "position": 1},
    ])
    got = sorted((r.position, r.driver_number) for r in ingest.final_positions(events, sessions).collect())
    assert got == [(1, 7), (2, 7)]


def test_points_table(spark):
    rows = [{"session_key": 1, "meeting_key": 1, "driver_number": i, "date": "x", "position": p}
            for i, p in enumerate([1, 10, 11, 0, -1, None])]
    got = [r.points for r in models.race_result(frame(spark, schemas.POSITION_DATA, rows)).collect()]
    assert got == [25, 1, 0, 0, 0, 0]


def test_local_start_keeps_its_date_and_offset(spark):
    dim = meetings(spark, [{"meeting_key": 1, "year": 2030, "date_start": "2030-03-01T23:30:00-04:00"}])
    row = dim.collect()[0]
    assert (row.race_date, row.race_time, row.round) == (dt.date(2030, 3, 1), "23:30:00-04:00", 1)


def test_driver_photo_prefers_least_present_value(spark):
    rows = [{"driver_number": 7, "full_name": "A B", "team_name": "T", "headshot_url": h} for h in (None, "b", "a")]
    got = models.dim_driver(frame(spark, schemas.DRIVERS_DATA, rows)).collect()
    assert [(r.headshot_url, r.rn) for r in got] == [("a", 1)]


def test_fastest_laps_keep_ties_and_skip_untimed_drivers(spark):
    def lap(driver, duration, n):
        return {"meeting_key": 1, "session_key": 1, "driver_number": driver, "lap_duration": duration, "lap_number": n}
    laps = frame(spark, schemas.LAPS_DATA, [lap(1, 90.1, 2), lap(1, 90.1, 3), lap(1, 91.0, 4),
                                            lap(2, 90.1, 2), lap(3, 92.0, 2), lap(4, None, 2)])
    got = sorted((r.driver_number, r.lap_number, r.fastest_lap_rank) for r in models.fastest_lap(laps).collect())
    assert got == [(1, 2, 1), (1, 3, 1), (2, 2, 1), (3, 2, 2)]


def test_dense_ranks_and_shared_running_totals(spark):
    dim = meetings(spark, [
        {"meeting_key": 1, "year": 2030, "date_start": "2030-03-01T10:00:00+00:00"},
        {"meeting_key": 2, "year": 2030, "date_start": "2030-03-01T15:00:00+00:00"},
        {"meeting_key": 3, "year": 2030, "date_start": "2030-04-01T10:00:00+00:00"},
    ])
    drivers = models.dim_driver(frame(spark, schemas.DRIVERS_DATA, [
        {"driver_number": n, "full_name": f"Driver {n}", "team_name": f"Team {n}"} for n in (1, 2, 3)]))
    results = frame(spark, schemas.flat_schema(
        "session_key bigint, meeting_key bigint, driver_number int, race_date string, position int, points int"), [
        {"meeting_key": 1, "driver_number": 1, "position": 1, "points": 25},
        {"meeting_key": 2, "driver_number": 1, "position": 2, "points": 18},
        {"meeting_key": 1, "driver_number": 2, "position": 2, "points": 18},
        {"meeting_key": 2, "driver_number": 2, "position": 1, "points": 25},
        {"meeting_key": 3, "driver_number": 3, "position": 3, "points": 15},
    ])
    standings = summaries.driver_standings(results, dim, drivers)
    assert sorted((r.driver_number, r.total_points, r.rank) for r in standings.collect()) == [
        (1, 43, 1), (2, 43, 1), (3, 15, 2)]
    running = summaries.driver_cumulative_pts(results, dim, drivers).filter(F.col("full_name") == "Driver 1")
    assert sorted((r.round, r.cumulative_points) for r in running.collect()) == [(1, 43), (2, 43)]


def test_missing_colour_is_a_bare_hash(spark):
    drivers = frame(spark, schemas.DRIVERS_DATA, [{"driver_number": 1, "team_name": "T", "team_colour": None}])
    assert [r.colour for r in reports.team_colour(drivers).collect()] == ["#"]


def test_checks_count_values_or_rows(spark):
    values = [None, None, 0, -1, -1]
    laps = frame(spark, schemas.LAPS_DATA, [{"meeting_key": 1, "lap_number": v, "st_speed": 1.0} for v in values])
    drivers = frame(spark, schemas.flat_schema("driver_number int"), [{"driver_number": v} for v in values])
    empty = {name: spark.createDataFrame([], s) for name, s in [
        ("dim_meeting", schemas.flat_schema("meeting_key bigint")),
        ("dim_session", schemas.flat_schema("session_key bigint")),
        ("fastest_lap", schemas.flat_schema("meeting_key bigint, driver_number int, speed double")),
        ("race_result", schemas.flat_schema("meeting_key bigint, driver_number int, position int")),
        ("weather_data", schemas.flat_schema("wind_speed double, wind_direction int")),
    ]}
    tables = {**empty, "laps_data": laps, "dim_driver": drivers}
    report = {(r.model, r.test, r.column_name): r.failures for r in quality.quality_report(tables).collect()}
    assert report[("dim_driver", "unique", "driver_number")] == 1
    assert report[("dim_driver", "not_null", "driver_number")] == 2
    assert report[("laps_data", "non_negative", "lap_number")] == 2
    assert report[("laps_data", "not_null", "lap_number")] == 2
    assert len(report) == 22
