"""The incremental refresh against a full rebuild, and the refresh that sets broken rows aside."""

from __future__ import annotations

import datetime as dt

from pitwall.plans import pipeline
from pitwall.sources import versioned

from helpers import normalise, spark_rows


def test_incremental_refresh_equals_full_rebuild(spark, odd, scratch):
    counts = {r.model: r for r in pipeline.incremental_refresh(spark, odd, warehouse=f"{scratch}/a").collect()}
    pipeline.build_star_schema(spark, odd, as_of=dt.date(2029, 7, 15), warehouse=f"{scratch}/b")
    for name in ["dim_meeting", "dim_session", "race_result", "laps_data", "fastest_lap", "weather_data"]:
        got, want = (normalise(spark_rows(versioned.read_latest(spark, f"{scratch}/{x}/models/{name}"))) for x in "ab")
        assert got == want, name
        assert counts[name].rows_after == sum(want.values())
    assert all(r.rows_before + r.rows_added - r.rows_removed == r.rows_after for r in counts.values())
    assert counts["dim_meeting"].rows_added and counts["dim_meeting"].rows_removed
    assert counts["snapshot_dim_driver"].rows_removed == 0


def test_quarantine_leaves_clean_models(spark, odd, scratch):
    rows = {r.name: r for r in pipeline.refresh_with_quarantine(spark, odd, warehouse=f"{scratch}/a").collect()}
    plain = {r.model: r.row_count for r in pipeline.build_star_schema(spark, odd, warehouse=f"{scratch}/b").collect()}
    for name in ["dim_driver", "dim_meeting", "dim_session", "laps_data", "weather_data", "race_result"]:
        assert rows[name].row_count + rows[name].quarantined == plain[name]
        aside = versioned.read_latest(spark, f"{scratch}/a/quarantine/{name}")
        assert aside.filter("size(broken_rules) = 0").isEmpty() and aside.count() == rows[name].quarantined
    assert {r.quarantined for n, r in rows.items() if n.endswith(".csv")} == {None} and len(rows) == 16
