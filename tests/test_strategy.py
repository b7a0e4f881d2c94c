"""Pit stops, pace and titles on made-up rows, against plain computations."""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pytest

from pitwall.operators import championship, identity, pace, pitstops, sql
from pitwall.plans import jobs

from helpers import assert_same_rows

LAPS = "session_key bigint, driver_number int, lap_number int, lap_duration double, is_pit_out_lap boolean, date_start string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pit_stops_of_a_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.pit_stops(spark, root), sql.reference_sql("live_pit_stops"), root)


def test_undercut_by_hand(spark):
    def lap(car, number, second, out=False):
        return 1, car, number, 90.0, out, f"2030-03-01T10:{number:02d}:{second:02d}+00:00"

    rows = [lap(7, n, 20 if n < 6 else 5, n == 6) for n in range(1, 12)]  # stops first, five seconds behind, and comes out ahead
    rows += [lap(8, n, 15 if n < 8 else 12, n == 8) for n in range(1, 12)]
    rows += [lap(9, n, 10, n == 10) for n in range(1, 12)]  # stops too late to answer the first, but answers the second
    got = {tuple(x) for x in pitstops.undercuts(spark.createDataFrame(rows + rows[:3], LAPS)).collect()}
    assert got == {(1, 7, 6, 8, 8, 5.0, -7.0, True), (1, 8, 8, 9, 10, 5.0, 2.0, False)}


def cost(times, cuts):
    return sum(np.var(times[a:b]) * (b - a) + 2 for a, b in pairwise([0, *cuts, len(times)]))


def test_pace_breaks_reach_the_least_cost_of_all_cuts(spark):
    rng = np.random.default_rng(9)
    stints = {car: np.round(90 + np.repeat(rng.normal(0, 2, 4), 3)[: rng.integers(1, 12)] + rng.normal(0, 0.7), 3) for car in range(60)}
    stints = {car: times + np.round(rng.normal(0, 0.6, len(times)), 3) for car, times in stints.items()}
    rows = []
    for car, times in stints.items():  # lap 1, a stop before lap 3, then the stint
        rows += [(1, car, 1, 95.0, True, None), (1, car, 2, 99.0, False, None), (1, car, 3, 110.0, True, None), (1, car, 4, None, False, None)]
        rows += [(1, car, 5 + i, float(t), None, None) for i, t in enumerate(times)]
    got = pitstops.stint_pace_breaks(spark.createDataFrame(rows + rows[:50], LAPS).repartition(3)).collect()
    for car, times in stints.items():
        runs = sorted((x.first_lap, x.last_lap, x.laps, x.mean_duration) for x in got if x.driver_number == car)
        assert runs.pop(0) == (1, 1, 1, 95.0)
        assert [a for a, *_ in runs] == [5, *[b + 1 for _, b, *_ in runs[:-1]]] and runs[-1][1] == 4 + len(times)
        assert all(n == b - a + 1 and mean == pytest.approx(times[a - 5 : b - 4].mean()) for a, b, n, mean in runs)
        least = min(cost(times, cuts) for k in range(len(times)) for cuts in combinations(range(1, len(times)), k))
        assert cost(times, [a - 5 for a, *_ in runs[1:]]) == pytest.approx(least)


def test_slow_phases_need_most_cars_and_two_laps(spark):
    def time(car, lap):
        slow = lap in (5, 6, 7) and car < 3 or lap == 10 or lap in (12, 13) and car < 2  # most cars; a lone lap; half of the cars
        return 120.0 if slow else 80.0 + (lap == 2) * 15

    rows = [(1, car, lap, time(car, lap), None, None) for car in range(4) for lap in range(1, 20)] + [(1, 9, 6, None, None, None), (1, 0, None, 500.0, None, None)]
    got = pace.slow_phases(spark.createDataFrame(rows + rows[:30], LAPS)).collect()
    assert [tuple(x)[:3] for x in got] == [(1, 5, 7)] and got[0].slowdown == pytest.approx((9 * 1.5 + 3) / 12)


def test_driver_and_car_effects_solve_the_ridge_regression(spark):
    rng = np.random.default_rng(5)
    driver, car = rng.normal(0, 0.5, 24), rng.normal(0, 0.8, 10)
    rows = []
    for session in range(60):
        season = session // 30
        for d in rng.choice(24, 18, replace=False):
            team = (d // 3 + season * (d % 2)) % 5  # half of the drivers move
            rows.append((session, 80 + session % 7 + driver[d] + car[team + 5 * season] + rng.normal(0, 0.1), f"d{d}", season, f"t{team}"))
    got = pace.driver_car_effects(spark.createDataFrame([(a, float(b), *c) for a, b, *c in rows], "session_key int, best double, driver string, season int, team_name string")).collect()
    names = {(x.kind, x.season, x.name): i for i, x in enumerate(got)}
    design, best = np.zeros((len(rows), len(names))), np.array([r[1] for r in rows])
    for i, (_, _, d, season, team) in enumerate(rows):
        design[i, names["driver", None, d]] = design[i, names["car", season, team]] = 1
    session = np.array([r[0] for r in rows])
    centred = [x - np.array([x[session == s].mean(axis=0) for s in range(60)])[session] for x in (design, best)]
    solution = np.linalg.solve(centred[0].T @ centred[0] + np.eye(len(names)), centred[0].T @ centred[1])
    assert np.abs(solution - [x.effect for x in got]).max() < 1e-3
    assert [x.observations for x in got] == design.sum(axis=0).tolist()
    found = np.array([next(x.effect for x in got if x.name == f"d{d}") for d in range(24)])
    assert np.corrcoef(found, driver)[0, 1] > 0.9


def test_title_is_decided_once_nobody_can_catch_up(spark):
    points = {1: (25, 18, 0), 2: (25, 18, 0), 3: (25, 0, 18), 4: (0, 25, 18)}
    results = [(2030, r, name, float(p)) for r, row in points.items() for name, p in zip("abc", row)] + [(2030, 3, None, 40.0), (2030, 4, "late", None)]
    schedule = spark.createDataFrame([(2030, r) for r in (1, 2, 3, 4, 4, None)], "season int, round int")
    got = championship.title_race(spark.createDataFrame(results, "season int, round int, driver_id string, points double"), schedule).collect()
    assert sorted(map(tuple, got)) == [
        (2030, 1, 3, 25.0, 4, None, False), (2030, 2, 2, 50.0, 4, None, False), (2030, 3, 1, 75.0, 1, "a", True), (2030, 4, 0, 75.0, 1, "a", False)]


@pytest.mark.parametrize("name,words", [
    (" José-María  O'Neil Jr. ", ["jose", "maria", "oneil", "jr"]), ("J. Gałecki", ["j", "gałecki"]), ("Nicolò D’ARCY", ["nicolo", "darcy"]), ("...", [])])
def test_words_of_names(name, words):
    assert identity.name_words(name) == words


def test_drivers_match_by_name_and_seats(spark):
    def archived(key, given, family, season, number):
        return "{'driverId': '%s', 'givenName': '%s', 'familyName': \"%s\"}" % (key, given, family), season, number

    results = spark.createDataFrame([
        archived("one", "José", "O'Neil", 2030, 4), archived("one", "José", "O'Neil", 2031, 4), archived("two", "Jan", "Berg", 2030, 5),
        archived("three", "Julia", "Berg", 2030, 6), archived("gone", "Max", "Wall", 2030, 7), archived("unseen", "K.", "Lund", 2030, 8),
    ], "Driver string, season int, number int")
    sessions = spark.createDataFrame([(1, 2030), (1, 2030), (2, 2031)], "session_key int, year int")
    drivers = spark.createDataFrame([
        (1, 4, "Jose ONEIL "), (2, 4, "Jose Oneil"), (1, 5, "J. BERG"), (1, 6, "J. BERG"), (1, 9, "Karl LUND"), (1, 7, "Maxim WALL"), (1, 7, None),
    ], "session_key int, driver_number int, full_name string")
    got = {tuple(x) for x in identity.driver_identity_match(results, drivers, sessions).collect()}
    assert got == {("one", "Jose ONEIL", 2), ("two", None, None), ("three", None, None), ("gone", None, None), ("unseen", "Karl LUND", 0)}
