"""Properties: clean races add up, partitioning does not change results, and a
rerun of the weekly job into the same warehouse gives the same tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import ingest, models, reports, summaries
from pitwall.plans import pipeline
from pitwall.sources import versioned
from pitwall.sources.tables import Feeds

from helpers import normalise, spark_rows


def _clean_season(spark):
    """Made-up clean season: three races of 20 cars, every place held once."""
    meetings = [{"meeting_key": m, "year": 2030, "date_start": f"2030-0{m}-01T12:00:00+00:00"} for m in (1, 2, 3)]
    sessions = [{"session_key": 10 * m, "meeting_key": m, "session_name": "Race"} for m in (1, 2, 3)]
    drivers = [{"session_key": 10 * m, "meeting_key": m, "driver_number": d, "full_name": f"Driver {d}",
                "team_name": f"Team {d % 10}"} for m in (1, 2, 3) for d in range(1, 21)]
    events = [{"session_key": 10 * m, "meeting_key": m, "driver_number": d,
               "date": f"2030-0{m}-01T14:00:00+00:00", "position": (d + m) % 20 + 1}
              for m in (1, 2, 3) for d in range(1, 21)]

    def make(schema, rows):
        return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)

    return (make(schemas.MEETING_INFO, meetings), make(schemas.SESSION_INFO, sessions),
            make(schemas.DRIVERS_DATA, drivers), make(schemas.POSITION_DATA, events))


def test_clean_season_adds_up(spark):
    meeting_info, session_info, drivers_data, positions = _clean_season(spark)
    results = models.race_result(ingest.final_positions(positions, session_info))
    dim_m, dim_d = models.dim_meeting(meeting_info), models.dim_driver(drivers_data)
    per_race = results.groupBy("meeting_key").agg(F.sum("points").alias("p")).collect()
    assert sorted(r.p for r in per_race) == [101, 101, 101]
    recon = reports.season_points_reconciliation(
        summaries.driver_standings(results, dim_m, dim_d), summaries.constructor_standings(results, dim_m, dim_d),
        summaries.driver_round_points(results, dim_m, dim_d),
        summaries.team_round_points(results, dim_m, dim_d)).collect()
    assert [(r.season, r.driver_points, r.agree) for r in recon] == [(2030, 303, True)]


def test_repartitioning_changes_nothing(spark, odd):
    feeds = Feeds(spark, odd)

    def standings(positions, sessions, meetings, drivers):
        results = models.race_result(ingest.final_positions(positions, sessions))
        return summaries.driver_standings(results, models.dim_meeting(meetings), models.dim_driver(drivers))

    plain = standings(feeds.position_data, feeds.session_info, feeds.meeting_info, feeds.drivers_data)
    spread = standings(feeds.position_data.repartition(13), feeds.session_info.repartition(3),
                       feeds.meeting_info.repartition(5), feeds.drivers_data.repartition(7))
    assert normalise(spark_rows(plain)) == normalise(spark_rows(spread))


def test_rerun_into_the_same_warehouse_gives_the_same_tables(spark, odd, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    first = {r.name: r.row_count for r in pipeline.weekly_refresh(spark, odd, warehouse=warehouse).collect()}
    snapshot = {name: normalise(spark_rows(versioned.read_latest(spark, f"{warehouse}/models/{name}")))
                for name in ("dim_driver", "race_result", "fastest_lap")}
    second = {r.name: r.row_count for r in pipeline.weekly_refresh(spark, odd, warehouse=warehouse).collect()}
    assert first == second
    for name, rows in snapshot.items():
        assert normalise(spark_rows(versioned.read_latest(spark, f"{warehouse}/models/{name}"))) == rows
