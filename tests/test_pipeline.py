"""Whole-pipeline jobs: staged feeds, model and view sizes, the check verdict
and the gated exports, against the single jobs run over staged inputs."""

from __future__ import annotations

import os

import duckdb
import pytest

from pitwall import schemas
from pitwall.plans import jobs, pipeline

RACE_FILTER = """session_name = 'Race'
  AND try_cast(date_start AS TIMESTAMPTZ) >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
  AND try_cast(date_end AS TIMESTAMPTZ) <= TIMESTAMPTZ '2026-07-15 00:00:00+00'"""


def _con(root: str, staged: bool):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW raw_{name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    if not staged:
        for name in schemas.TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM raw_{name}")
        return con
    keys = f"SELECT session_key FROM raw_session_info WHERE {RACE_FILTER}"
    con.execute('CREATE VIEW meeting_info AS SELECT * FROM raw_meeting_info WHERE "year" BETWEEN 2023 AND 2026')
    con.execute(f"CREATE VIEW session_info AS SELECT * FROM raw_session_info WHERE {RACE_FILTER}")
    for name in ("drivers_data", "position_data", "laps_data", "weather_info"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM raw_{name} WHERE session_key IN ({keys})")
    for name in ("feed_responses", "race_results", "season_schedule", "archive_responses"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM raw_{name}")
    return con


def _count(spark, tables: str, name: str) -> int:
    return getattr(jobs, name)(spark, tables).count()


MODEL_QUERIES = {"dim_driver": "dim_driver", "dim_meeting": "dim_meeting", "dim_session": "dim_session",
                 "race_result": "race_result", "laps_data": "laps_fact", "fastest_lap": "fastest_lap",
                 "weather_data": "weather_data"}


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def staged(root, tmp_path_factory):
    """A tables folder as staging leaves it."""
    folder, con = tmp_path_factory.mktemp("staged"), _con(root, staged=True)
    for name in schemas.TABLES:
        con.execute(f"COPY {name} TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return str(folder)


@pytest.fixture(scope="module")
def refresh(spark, root):
    return {r.name: r for r in pipeline.weekly_refresh(spark, root).collect()}


def test_ingest_feeds_counts(spark, root, staged):
    con = _con(root, staged=True)
    got = {r.feed: r.row_count for r in pipeline.ingest_feeds(spark, root).collect()}
    want = {name: con.execute(f"SELECT count(*) FROM {name}").fetchone()[0] for name in schemas.LIVE_FEEDS}
    want["position_data"] = _count(spark, staged, "final_positions")
    assert got == want


def test_star_schema_counts(spark, root, staged):
    con = _con(root, staged=True)
    got = {r.model: r.row_count for r in pipeline.build_star_schema(spark, root).collect()}
    want = {model: _count(spark, staged, q) for model, q in MODEL_QUERIES.items()}
    want["snapshot_dim_driver"] = con.execute("SELECT count(*) FROM drivers_data").fetchone()[0]
    assert got == want


def test_summary_view_counts(spark, root, staged):
    got = {r.view: r.row_count for r in pipeline.build_summary_views(spark, root).collect()}
    assert got == {name: _count(spark, staged, name) for name in pipeline.VIEW_NAMES}


def test_materialized_models_use_the_raw_feeds(spark, root):
    con = _con(root, staged=False)
    got = {(r.name, r.kind): r.row_count for r in pipeline.materialize_models(spark, root).collect()}
    want = {(m, "table"): _count(spark, root, q) for m, q in MODEL_QUERIES.items()}
    want.update({(v, "view"): _count(spark, root, v) for v in pipeline.VIEW_NAMES})
    assert got == want


def test_quality_verdict(spark, root, staged):
    con = _con(root, staged=True)
    report = jobs.quality_report(spark, staged).collect()
    got = pipeline.run_quality_checks(spark, root).collect()[0]
    failures = [r[3] for r in report]
    assert (got.rules, got.failed_rules, got.failures, got.passed) == (
        22, sum(1 for f in failures if f > 0), sum(failures), all(f == 0 for f in failures))


def test_export_dashboard_file_counts(spark, root, staged):
    con = _con(root, staged=True)
    got = {r.file: r.row_count for r in pipeline.export_dashboard_files(spark, root).collect()}

    def season_rows(name, distinct=False):
        rows = getattr(jobs, name)(spark, staged).where("season = 2026")
        return (rows.distinct() if distinct else rows).count()

    want = {
        "driver_standings.csv": season_rows("driver_standings", True),
        "constructor_standings.csv": season_rows("constructor_standings", True),
        "driver_cumulative_pts.csv": season_rows("driver_cumulative_pts"),
        "constructor_cumulative_pts.csv": season_rows("constructor_cumulative_pts"),
        "latest_race.csv": _count(spark, staged, "latest_race"),
        "latest_race_result.csv": _count(spark, staged, "latest_race_result"),
        "latest_fastest_lap.csv": _count(spark, staged, "latest_fastest_lap"),
        "meetings_this_season.csv": _count(spark, staged, "meetings_this_season"),
        "team_colour.csv": _count(spark, staged, "team_colour"),
    }
    assert got == want


def test_weekly_refresh_gates_exports_on_the_checks(spark, refresh, root, staged):
    con = _con(root, staged=True)
    assert len(refresh) == 6 + 1 + 7 + 8 + 9
    assert all(not r.checks_passed for r in refresh.values())
    for name in pipeline.EXPORT_FILES:
        assert refresh[name].row_count is None and refresh[name].written is False
    for name in pipeline.VIEW_NAMES:
        assert refresh[name].row_count == _count(spark, staged, name) and refresh[name].written
    assert refresh["staged_laps_data"].row_count == con.execute("SELECT count(*) FROM laps_data").fetchone()[0]


def test_stage_feed_responses(spark, root):
    con = _con(root, staged=False)
    got = {r.name: r.row_count for r in pipeline.stage_feed_responses(spark, root).collect()}
    keys = jobs.session_keys(spark, root)
    want = {
        "drivers_data": jobs.drivers_from_responses(spark, root).join(keys, "session_key", "left_semi").count(),
        "weather_info": jobs.weather_from_responses(spark, root).join(keys, "session_key", "left_semi").count(),
        "failed_requests": jobs.session_fetch_status(spark, root).where("not ok").count(),
    }
    assert got == want


def test_empty_batches_keep_the_earlier_staging_tables(spark, root, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    first = {r.feed: r.row_count for r in pipeline.ingest_feeds(spark, root, warehouse=warehouse).collect()}
    again = {r.feed: r.row_count for r in
             pipeline.ingest_feeds(spark, root, as_of="2010-01-01", warehouse=warehouse).collect()}
    assert again == first and all(n > 0 for n in first.values())
