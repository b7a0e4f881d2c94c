"""Archival-provider operators checked against a plain-Python reading of the
same rows (``ast.literal_eval`` of the dict text, ``json`` of the envelopes)."""

from __future__ import annotations

import ast
import datetime as dt
import json
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from pitwall.operators import archive
from pitwall.plans import jobs, pipeline
from pitwall.sources import versioned

from helpers import normalise, spark_rows


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _obj(text):
    return None if text is None or text == "nan" else ast.literal_eval(text)


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(key)
    return obj


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_repair_json_text_parses_to_the_same_objects(spark, root):
    got = {(r.season, r.round, r.number): r for r in jobs.repair_json_text(spark, root).collect()}
    rows = _table(root, "race_results")
    assert len(got) == len(rows)
    for src in rows:
        out = got[(src["season"], src["round"], src["number"])]
        for col, name in [("Driver", "driver_json"), ("Constructor", "constructor_json"),
                          ("Time", "time_json"), ("FastestLap", "fastestlap_json")]:
            expected = _obj(src[col])
            value = getattr(out, name)
            assert (json.loads(value) if value is not None else None) == expected


def test_apostrophes_and_accents_survive(spark):
    # Made-up dict text in the landed form: an apostrophe name is double-quoted.
    df = spark.createDataFrame(
        [(1, 1, 3, """{'driverId': 'val', 'familyName': "D'Arcy", 'givenName': 'Valère'}""",
          "nan", "{'millis': '', 'time': '+2.1'}", "nan")],
        "season int, round int, number int, Driver string, Constructor string, Time string, FastestLap string",
    )
    row = archive.repair_json_text(df).collect()[0]
    assert json.loads(row.driver_json) == {"driverId": "val", "familyName": "D'Arcy", "givenName": "Valère"}
    assert row.constructor_json is None and row.fastestlap_json is None
    assert json.loads(row.time_json) == {"millis": "", "time": "+2.1"}


def test_clean_nan(spark, root):
    want = []
    for r in _table(root, "season_schedule"):
        r = dict(r)
        for c in ("SecondPractice", "ThirdPractice", "Sprint"):
            if r[c] == "nan":
                r[c] = None
        want.append(tuple(r.values()))
    assert normalise(spark_rows(jobs.clean_nan(spark, root))) == normalise(want)


def test_flatten_drivers(spark, root):
    want = set()
    for r in _table(root, "race_results"):
        d = _obj(r["Driver"]) or {}
        want.add(tuple(d.get(k) for k in ("driverId", "permanentNumber", "code", "url", "givenName",
                                            "familyName", "dateOfBirth", "nationality")))
    got = spark_rows(jobs.flatten_drivers(spark, root))
    assert len(got) == len(set(got)) and set(got) == want


def test_flatten_schedule(spark, root):
    want = []
    for r in _table(root, "season_schedule"):
        c = _obj(r["Circuit"]) or {}
        want.append((r["season"], r["round"], r["url"], r["raceName"], c.get("circuitId"), c.get("url"),
                     c.get("circuitName"), json.dumps(c.get("Location"), sort_keys=True), r["date"], r["time"],
                     *[_get(_obj(r[s]), "date") for s in ("FirstPractice", "SecondPractice", "ThirdPractice",
                                                          "Qualifying", "Sprint")]))
    got = []
    for row in spark_rows(jobs.flatten_schedule(spark, root)):
        row = list(row)
        row[7] = json.dumps(json.loads(row[7]), sort_keys=True)
        got.append(tuple(row))
    assert normalise(got) == normalise(want)


def test_flatten_fastest_laps_and_results(spark, root):
    rows = _table(root, "race_results")
    want_laps = {(r["season"], r["round"], _get(_obj(r["Driver"]), "driverId"),
                  _get(_obj(r["Constructor"]), "constructorId"), _get(_obj(r["FastestLap"]), "rank"),
                  _get(_obj(r["FastestLap"]), "lap"), _get(_obj(r["FastestLap"]), "Time", "time"),
                  _get(_obj(r["FastestLap"]), "AverageSpeed", "speed")) for r in rows}
    assert set(spark_rows(jobs.flatten_fastest_laps(spark, root))) == want_laps
    want_results = [(r["position"], r["positionText"], r["points"], _get(_obj(r["Driver"]), "driverId"),
                     _get(_obj(r["Constructor"]), "constructorId"), r["grid"], r["laps"], r["status"],
                     _get(_obj(r["Time"]), "millis"), _get(_obj(r["Time"]), "time"), r["season"], r["round"])
                    for r in rows]
    assert normalise(spark_rows(jobs.flatten_results(spark, root))) == normalise(want_results)


def _int_or_none(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def test_finish_seconds_and_labels(spark, root):
    want = []
    for r in _table(root, "race_results"):
        ms = _int_or_none(_get(_obj(r["Time"]), "millis"))
        want.append((r["season"], r["round"], r["number"], None if ms is None else int(ms / 1000)))
    assert normalise(spark_rows(jobs.finish_seconds(spark, root))) == normalise(want)
    labels = [(r["season"], r["round"],
               "Round " + ("" if r["round"] is None else str(r["round"])) + ": " + (r["raceName"] or ""))
              for r in _table(root, "season_schedule")]
    assert normalise(spark_rows(jobs.race_labels(spark, root))) == normalise(labels)


def _dec(text):
    try:
        return Decimal(text).quantize(Decimal("0.000001"))
    except (InvalidOperation, TypeError):
        return None


def test_circuit_locations(spark, root):
    want = []
    for r in _table(root, "season_schedule"):
        c = _obj(r["Circuit"]) or {}
        loc = c.get("Location") or {}
        want.append((r["season"], r["round"], c.get("circuitName"), loc.get("country"),
                     loc.get("locality"), _dec(loc.get("lat")), _dec(loc.get("long"))))
    assert normalise(spark_rows(jobs.circuit_locations(spark, root))) == normalise(want)


def test_explode_envelopes(spark, root):
    seasons, results = [], []
    for r in _table(root, "archive_responses"):
        races = json.loads(r["body"])["MRData"]["RaceTable"]["Races"]
        if r["kind"] == "schedule":
            for x in races:
                seasons.append((_int_or_none(x.get("season")), _int_or_none(x.get("round")), x.get("url"),
                                x.get("raceName"), _get(x, "Circuit", "circuitId"),
                                dt.date.fromisoformat(x["date"]) if x.get("date") else None,
                                x.get("time"), "Sprint" in x and x["Sprint"] is not None))
        elif r["kind"] == "results" and races:
            x = races[0]
            for c in x.get("Results") or []:
                results.append((_int_or_none(x.get("season")), _int_or_none(x.get("round")),
                                _int_or_none(c.get("number")), _int_or_none(c.get("position")),
                                c.get("positionText"), float(c["points"]) if c.get("points") else None,
                                _get(c, "Driver", "driverId"), _get(c, "Constructor", "constructorId"),
                                _int_or_none(c.get("grid")), _int_or_none(c.get("laps")), c.get("status"),
                                _int_or_none(_get(c, "Time", "millis"))))
    assert normalise(spark_rows(jobs.explode_seasons(spark, root))) == normalise(seasons)
    assert normalise(spark_rows(jobs.explode_results(spark, root))) == normalise(results)


def test_schedule_with_meeting(spark, root):
    meetings = _table(root, "meeting_info")
    want = []
    for r in _table(root, "season_schedule"):
        fp = _get(_obj(r["FirstPractice"]), "date")
        matches = [m for m in meetings if m["year"] == r["season"] and m["date_start"] is not None
                   and fp is not None and m["date_start"].split("T")[0] == fp]
        for m in matches or [None]:
            want.append((r["season"], r["round"], r["raceName"], fp,
                         m and m["meeting_key"], m and m["meeting_official_name"]))
    assert normalise(spark_rows(jobs.schedule_with_meeting(spark, root))) == normalise(want)


def test_last_completed_round(spark, root):
    as_of = dt.date(2026, 7, 15)
    runs = [r for r in _table(root, "season_schedule")
            if r["season"] == 2026 and r["date"] is not None and r["date"] < as_of]
    got = spark_rows(jobs.last_completed_round(spark, root))
    if not runs:
        assert got == []
    else:
        best = max(runs, key=lambda r: (r["date"], r["round"]))
        assert got == [(2026, best["round"])]


def test_results_request_grid(spark, root):
    rows = _table(root, "season_schedule")
    as_of = dt.date(2026, 7, 15)
    got = {(r.season, r.round): r.url for r in archive.results_request_grid(
        jobs.Feeds(spark, root).season_schedule, as_of).collect()}
    past = {(r["season"], r["round"]) for r in rows if r["season"] is not None and r["round"] is not None and r["season"] < 2026}
    done = [r for r in rows if r["season"] == 2026 and r["date"] is not None and r["date"] < as_of]
    last = max(done, key=lambda r: (r["date"], r["round"]))["round"] if done else 0
    want = past | {(2026, n) for n in range(1, last + 1)}
    assert set(got) == want
    assert got[(2025, 3)] == "/2025/3/results.json"


def test_request_grid_follows_a_long_calendar(spark):
    # A made-up past season of 25 rounds.
    calendar = spark.createDataFrame([(2020, n, dt.date(2020, 3, n)) for n in range(1, 26)], "season int, round int, date date")
    assert archive.results_request_grid(calendar, "2021-01-01").count() == 25


def test_dict_text_keeps_every_key(spark):
    # Made-up objects with a key beyond the declared ones.
    text = "{'driverId': 'x', 'nickname': \"O'Ne\"}"
    rows = spark.createDataFrame([(2020, 1, 5, text, "nan", "nan", "nan")], "season int, round int, number int, Driver string, Constructor string, Time string, FastestLap string")
    got = archive.repair_json_text(rows).first()
    assert json.loads(got.driver_json) == {"driverId": "x", "nickname": "O'Ne"} and got.time_json is None


def test_refresh_takes_the_latest_readable_response_of_each_request(spark, scratch):
    # Made-up envelopes; the last two answers to round 1 are an error object and broken text.
    def body(season, round_number, *cars):
        results = [{"number": "1", "position": str(p), "points": points, "Driver": {"driverId": name, "givenName": name.upper()}} for p, (name, points) in enumerate(cars, 1)]
        return json.dumps({"MRData": {"RaceTable": {"Races": [{"season": str(season), "round": str(round_number), "Results": results}]}}})

    def at(hour):
        return dt.datetime(2030, 1, 1, hour)

    calendar = json.dumps({"MRData": {"RaceTable": {"Races": [{"season": "2030", "round": str(r), "raceName": f"R{r}", "FirstPractice": {"date": f"2030-03-0{r}"}} for r in (1, 2)]}}})
    rows = [
        (1, "results", 2030, 1, at(1), body(2030, 1, ("old", "25"), ("b", "18"))), (2, "results", 2030, 1, at(2), body(2030, 1, ("a", "25"), ("b", "18"))),
        (3, "results", 2030, 1, at(3), '{"detail": "none"}'), (4, "results", 2030, 1, at(4), "{"), (5, "results", 2030, 2, at(1), body(2030, 2, ("b", "25"), ("a", None), ("c", "18"))),
        (6, "schedule", 2030, None, at(1), json.dumps({"MRData": {"RaceTable": {"Races": []}}})), (7, "schedule", 2030, None, at(1), calendar),
    ]
    spark.createDataFrame(rows, "response_id bigint, kind string, season int, round int, fetched_at timestamp, body string").write.parquet(f"{scratch}/in/archive_responses.parquet")
    meetings = spark.createDataFrame([(50, 2030, "2030-03-01T10:00:00+00:00", "One")] * 2, "meeting_key bigint, year int, date_start string, meeting_official_name string")
    meetings.write.parquet(f"{scratch}/in/meeting_info.parquet")
    got = sorted(map(tuple, pipeline.archive_refresh(spark, f"{scratch}/in", f"{scratch}/out").collect()))
    assert got == [(2030, "a", 2, 1, 25.0, 2), (2030, "b", 2, 1, 43.0, 1), (2030, "c", 1, 0, 18.0, 3)]
    calendar = versioned.read_latest(spark, f"{scratch}/out/archive/calendar")
    assert sorted((x["round"], x.racename, x.meeting_key) for x in calendar.collect()) == [(1, "R1", 50), (2, "R2", None)]
    assert {x.given_name for x in versioned.read_latest(spark, f"{scratch}/out/archive/drivers").collect()} == {"A", "B", "C"}
