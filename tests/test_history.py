"""Driver history: both snapshot modes against a plain-Python replay of the two
captures, plus the hand-made change cases and rerun idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from pitwall import schemas
from pitwall.operators import history
from pitwall.plans import history_runs

from helpers import normalise, spark_rows

UTC = dt.timezone.utc
RUN1 = dt.datetime(2028, 7, 20)
RUN2 = dt.datetime(2028, 7, 27)
COLS = schemas.DRIVER_COLUMNS


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _captures(root):
    sessions = pq.read_table(f"{root}/session_info.parquet").to_pylist()
    early = {s["session_key"] for s in sessions if s["date_start"] is not None and s["date_start"] < "2027"}
    drivers = pq.read_table(f"{root}/drivers_data.parquet").to_pylist()
    return [d for d in drivers if d["session_key"] in early], drivers


def test_snapshot_as_configured_only_adds_unseen_numbers(spark, root):
    first, second = _captures(root)
    want = [tuple(d[c] for c in COLS) + (RUN1, RUN1, None) for d in first]
    seen = {d["driver_number"] for d in first}
    want += [tuple(d[c] for c in COLS) + (RUN2, RUN2, None)
             for d in second if d["driver_number"] is None or d["driver_number"] not in seen]
    got = history_runs.snapshot_dim_driver(spark, root)
    rows = spark_rows(got.drop("scd_id"))
    assert normalise(rows) == normalise(want)
    ids = {}
    for r in got.collect():
        ids.setdefault((r.driver_number, r.updated_at), set()).add(r.scd_id)
    assert all(len(v) == 1 for v in ids.values())
    assert len({next(iter(v)) for v in ids.values()}) == len(ids)


def _one_per_number(rows):
    def key(d):
        return (-d["session_key"],
                d["full_name"] is None, d["full_name"] or "",
                d["team_name"] is None, d["team_name"] or "",
                d["headshot_url"] is None, d["headshot_url"] or "")
    best = {}
    for d in rows:
        n = d["driver_number"]
        if n is None:
            continue
        if n not in best or key(d) < key(best[n]):
            best[n] = d
    return best


def test_snapshot_of_team_changes(spark, root):
    first, second = _captures(root)
    hist = [dict(row, valid_from=RUN1, valid_to=None) for row in _one_per_number(first).values()]
    for n, row in _one_per_number(second).items():
        open_rows = [h for h in hist if h["driver_number"] == n and h["valid_to"] is None]
        if not open_rows:
            hist.append(dict(row, valid_from=RUN2, valid_to=None))
        elif open_rows[0]["team_name"] != row["team_name"]:
            open_rows[0]["valid_to"] = RUN2
            hist.append(dict(row, valid_from=RUN2, valid_to=None))
    want = [tuple(h[c] for c in COLS) + (h["valid_from"], h["valid_from"], h["valid_to"]) for h in hist]
    got = history_runs.snapshot_driver_team_changes(spark, root)
    assert got.columns == COLS + ["updated_at", "valid_from", "valid_to"]
    assert normalise(spark_rows(got)) == normalise(want)
    current = history_runs.current_versions(spark, root)
    numbers = [r.driver_number for r in current.collect()]
    assert len(numbers) == len(set(numbers)) == len({h["driver_number"] for h in hist})


def _drivers(spark, rows):
    full = [dict(zip(COLS, [None] * len(COLS)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in COLS) for r in full],
                                 schemas.DRIVERS_DATA.__class__([schemas.DRIVERS_DATA[c] for c in COLS]))


def test_hand_made_second_run(spark):
    # Made-up drivers: 7 changes team, 8 vanishes, 9 is new.
    run1 = _drivers(spark, [{"driver_number": 7, "team_name": "A"}, {"driver_number": 8, "team_name": "B"}])
    run2 = _drivers(spark, [{"driver_number": 7, "team_name": "C"}, {"driver_number": 9, "team_name": "B"}])
    t1, t2 = RUN1.replace(tzinfo=UTC), RUN2.replace(tzinfo=UTC)
    plain = history.snapshot(history.snapshot(None, run1, "driver_number", ["driver_number"], t1),
                             run2, "driver_number", ["driver_number"], t2)
    assert sorted((r.driver_number, r.team_name, r.valid_to) for r in plain.collect()) == [
        (7, "A", None), (8, "B", None), (9, "B", None)]
    checked = history.snapshot(
        history.snapshot(None, run1, "driver_number", ["team_name"], t1, with_scd_id=False),
        run2, "driver_number", ["team_name"], t2, with_scd_id=False)
    rows = sorted((r.driver_number, r.team_name, r.valid_to is not None) for r in checked.collect())
    assert rows == [(7, "A", True), (7, "C", False), (8, "B", False), (9, "B", False)]


def test_rerun_with_same_run_time_changes_nothing(spark, odd, scratch):
    path = os.path.join(scratch, "history")
    first, second = history_runs.captures(spark, odd)
    a = history_runs.record_snapshot(spark, path, first, history_runs.FIRST_RUN)
    before = normalise(spark_rows(a))
    again = history_runs.record_snapshot(spark, path, second, history_runs.FIRST_RUN)
    assert normalise(spark_rows(again)) == before


def test_row_ids_do_not_depend_on_the_session_time_zone(spark):
    # Made-up driver rows, snapshotted under two session time zones.
    source = _drivers(spark, [{"driver_number": 7, "team_name": "A"}, {"driver_number": None, "team_name": "B"}])
    ids = {}
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            snap = history.snapshot(None, source, "driver_number", ["driver_number"], RUN1.replace(tzinfo=UTC))
            ids[zone] = sorted(r.scd_id for r in snap.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert ids["UTC"] == ids["America/New_York"] and len(set(ids["UTC"])) == 2
