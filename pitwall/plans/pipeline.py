"""The weekly refresh as Spark jobs: stage, record history, build models and
views, run the checks, and export the dashboard files only if every check passes.

All outputs go under one warehouse folder on the cluster's shared file system:

* ``staging/<feed>``            -- the six staged feeds (versioned tables)
* ``history/snapshot_dim_driver`` -- the driver history (one version per run time)
* ``models/<name>``             -- the seven model tables
* ``quality/quality_report``    -- the per-rule results of each check run
* ``exports/<file>.csv``        -- the nine dashboard files
* ``landing/<feed>.csv``        -- CSV landings, ``raw/<table>`` landed responses

Every table is written as a new version and read back from storage before the
next step uses it, which cuts the lineage between steps (an executor lost in
a later step never recomputes an earlier one) and means a rerun after a stop
reads the same inputs and writes the same results.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import archive, history, ingest, models, quality, reports, summaries
from pitwall.operators.ingest import as_date
from pitwall.plans.history_runs import record_snapshot
from pitwall.plans.jobs import Star, run_date
from pitwall.session import new_work_dir, side_by_side
from pitwall.sources import exports, landing, responses, versioned
from pitwall.sources.conform import conform_schema
from pitwall.sources.tables import Feeds

MODEL_NAMES = ["dim_driver", "dim_meeting", "dim_session", "race_result", "laps_data",
               "fastest_lap", "weather_data"]
VIEW_NAMES = ["driver_standings", "constructor_standings", "driver_cumulative_pts",
              "constructor_cumulative_pts", "latest_race", "latest_race_result",
              "latest_fastest_lap", "meetings_this_season"]
EXPORT_FILES = ["driver_standings.csv", "constructor_standings.csv", "driver_cumulative_pts.csv",
                "constructor_cumulative_pts.csv", "latest_race.csv", "latest_race_result.csv",
                "latest_fastest_lap.csv", "meetings_this_season.csv", "team_colour.csv"]
HISTORY_NAME = "snapshot_dim_driver"
#: Run date of the refresh that follows the first build, when none is given.
NEXT_REFRESH = dt.date(2029, 7, 15)


def _row_counts(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, int]:
    return side_by_side(spark, {name: df.count for name, df in frames.items()})


def _counts(spark: SparkSession, label: str, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per name with the row count of its frame."""
    return spark.createDataFrame(list(_row_counts(spark, frames).items()), f"{label} string, row_count bigint")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


@dataclass
class Warehouse:
    """Folders of one warehouse and the objects of the current run."""

    spark: SparkSession
    path: str
    staged: dict[str, DataFrame] = field(default_factory=dict)
    models: dict[str, DataFrame] = field(default_factory=dict)
    views: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, area: str, name: str) -> str:
        return f"{self.path}/{area}/{name}"

    def store(self, area: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return that version read back."""
        path = self.table(area, name)
        version = versioned.write_version(df, path)
        return self.spark.read.parquet(versioned.version_path(path, version))

    def store_all(self, area: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Store tables that don't depend on each other, at the same time."""
        return side_by_side(self.spark, {name: partial(self.store, area, name, df) for name, df in frames.items()})


# -- staging ---------------------------------------------------------------

def staged_batches(raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """The run's batches: meetings in range, race sessions, their child feeds,
    and positions reduced to final places before staging."""
    sessions = ingest.race_sessions(raw["session_info"], as_of)
    keys = sessions.select("session_key").distinct()

    def child(df: DataFrame) -> DataFrame:
        return df.join(keys, "session_key", "left_semi")

    return {
        "meeting_info": ingest.meetings_in_range(raw["meeting_info"], as_of),
        "session_info": sessions,
        "drivers_data": child(raw["drivers_data"]),
        "position_data": ingest.final_positions(child(raw["position_data"]), sessions),
        "laps_data": child(raw["laps_data"]),
        "weather_info": child(raw["weather_info"]),
    }


def stage(wh: Warehouse, raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """Write the six staging tables with their declared types.

    A feed whose batch is empty keeps its earlier staging table.  Each batch is
    computed once: it is written, and committed only if the written files hold
    rows (checking first would run the position reduction twice).
    """
    def stage_feed(feed: str, batch: DataFrame) -> DataFrame:
        path = wh.table("staging", feed)
        typed = conform_schema(batch, schemas.LIVE_FEEDS[feed])
        folder = versioned.write_version(typed, path, skip_empty=True)
        if folder is not None:
            return wh.spark.read.parquet(versioned.version_path(path, folder))
        current = versioned.read_latest(wh.spark, path)
        return current if current is not None else _empty(wh.spark, schemas.LIVE_FEEDS[feed])

    wh.staged.update(side_by_side(wh.spark, {feed: partial(stage_feed, feed, batch) for feed, batch in staged_batches(raw, as_of).items()}))
    return wh.staged


def stage_new(wh: Warehouse, raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """Bring the staging tables up to date without taking in staged sessions again.

    Meetings and race sessions that aren't staged yet come from the feeds, with their
    child rows; what has left the range is dropped.  Rows without a key can't be told
    apart from staged ones and are taken anew.  Final places of new sessions are merged
    with the staged ones, as a meeting's sessions share them.
    """
    before = {feed: versioned.read_latest(wh.spark, wh.table("staging", feed)) for feed in schemas.LIVE_FEEDS}
    before = {feed: df if df is not None else _empty(wh.spark, schemas.LIVE_FEEDS[feed]) for feed, df in before.items()}

    def fresh(feed: str, key: str) -> DataFrame:
        return raw[feed].join(before[feed].select(key).distinct(), key, "left_anti").select(raw[feed].columns)

    old_sessions = ingest.race_sessions(before["session_info"], as_of).filter(F.col("session_key").isNotNull())
    new_sessions = ingest.race_sessions(fresh("session_info", "session_key"), as_of)
    sessions = old_sessions.unionByName(new_sessions)

    def child(feed: str) -> DataFrame:
        kept = before[feed].join(old_sessions.select("session_key").distinct(), "session_key", "left_semi")
        new = raw[feed].join(new_sessions.select("session_key").distinct(), "session_key", "left_semi")
        return kept.unionByName(conform_schema(new, schemas.LIVE_FEEDS[feed]))

    old_meetings = ingest.meetings_in_range(before["meeting_info"], as_of).filter(F.col("meeting_key").isNotNull())
    batches = {
        "meeting_info": old_meetings.unionByName(ingest.meetings_in_range(fresh("meeting_info", "meeting_key"), as_of)),
        "session_info": sessions,
        **{feed: child(feed) for feed in ("drivers_data", "laps_data", "weather_info")},
        "position_data": ingest.final_positions(child("position_data"), sessions),
    }
    wh.staged.update(wh.store_all("staging", {feed: conform_schema(batch, schemas.LIVE_FEEDS[feed]) for feed, batch in batches.items()}))
    return wh.staged


# -- history ---------------------------------------------------------------

def default_run_ts(as_of: dt.date) -> dt.datetime:
    return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)


# -- models and views ------------------------------------------------------

def build_models(wh: Warehouse, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """History first, then the seven model tables, each replaced whole."""
    staged = wh.staged
    snap = record_snapshot(wh.spark, wh.table("history", HISTORY_NAME), staged["drivers_data"], run_ts)
    wh.models[HISTORY_NAME] = snap
    laps = staged["laps_data"]
    built = {
        "dim_driver": models.dim_driver(history.current_versions(snap)),
        "dim_meeting": models.dim_meeting(staged["meeting_info"]),
        "dim_session": models.dim_session(staged["session_info"]),
        "race_result": models.race_result(staged["position_data"]),
        "laps_data": models.laps_fact(laps),
        "fastest_lap": models.fastest_lap(laps),
        "weather_data": models.weather_data(staged["weather_info"]),
    }
    wh.models.update(wh.store_all("models", built))
    return wh.models


def define_views(wh: Warehouse, as_of: dt.date) -> dict[str, DataFrame]:
    """The eight dashboard summaries as temporary views over the model tables.

    Views are computed when read, like the warehouse views they stand for.
    """
    r, m, d = wh.models["race_result"], wh.models["dim_meeting"], wh.models["dim_driver"]
    wh.views = {
        "driver_standings": summaries.driver_standings(r, m, d),
        "constructor_standings": summaries.constructor_standings(r, m, d),
        "driver_cumulative_pts": summaries.driver_cumulative_pts(r, m, d),
        "constructor_cumulative_pts": summaries.constructor_cumulative_pts(r, m, d),
        "latest_race": summaries.latest_race(m, as_of),
        "latest_race_result": summaries.latest_race_result(r, m, d, as_of),
        "latest_fastest_lap": summaries.latest_fastest_lap(wh.models["fastest_lap"], d, m, as_of),
        "meetings_this_season": summaries.meetings_this_season(m),
    }
    for name, df in wh.views.items():
        df.createOrReplaceTempView(name)
    return {name: wh.spark.table(name) for name in wh.views}


def run_checks(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The 22 rules over the models; per-rule results are kept for review."""
    tables = {name: wh.models[name] for name in MODEL_NAMES}
    report = wh.store("quality", "quality_report", quality.quality_report(tables))
    return report, quality.verdict(report)


def quarantine_broken_rows(wh: Warehouse) -> dict[str, int]:
    """Move model rows that break a rule to ``quarantine``, with the rules they break.

    Dimensions come first, because facts need their parents among the kept rows.  The
    best laps are built again from the kept laps.  Returns the rows moved per model.
    """
    moved = {}
    least = {"dim_driver": "full_name", "dim_meeting": "round"}
    for name in ["dim_driver", "dim_meeting", "dim_session", "laps_data", "weather_data", "race_result"]:
        marked = quality.mark_broken(name, wh.models, least.get(name))
        bad = F.size("broken_rules") > 0
        rejected = wh.store("quarantine", name, marked.filter(bad))
        wh.models[name] = wh.store("models", name, marked.filter(~bad).drop("broken_rules"))
        moved[name] = rejected.count()
    wh.models["fastest_lap"] = wh.store("models", "fastest_lap", models.fastest_lap(wh.models["laps_data"]))
    return moved | {"fastest_lap": 0}


def dashboard_files(wh: Warehouse, as_of: dt.date) -> dict[str, tuple[DataFrame, list]]:
    """The nine files' rows and report order, read from the views."""
    season = as_of.year
    v = {name: wh.spark.table(name) for name in VIEW_NAMES}

    def in_season(df: DataFrame) -> DataFrame:
        return df.filter(F.col("season") == season)

    return {
        "driver_standings.csv": (in_season(v["driver_standings"]).distinct(), [F.asc("rank")]),
        "constructor_standings.csv": (in_season(v["constructor_standings"]).distinct(), [F.asc("rank")]),
        "driver_cumulative_pts.csv": (in_season(v["driver_cumulative_pts"]), [F.asc("round")]),
        "constructor_cumulative_pts.csv": (in_season(v["constructor_cumulative_pts"]), [F.asc("round")]),
        "latest_race.csv": (v["latest_race"], [F.asc("round")]),
        "latest_race_result.csv": (v["latest_race_result"], [F.asc("round"), F.asc_nulls_last("position")]),
        "latest_fastest_lap.csv": (v["latest_fastest_lap"], [F.asc("round"), F.asc("fastest_lap_rank")]),
        "meetings_this_season.csv": (v["meetings_this_season"], [F.asc("round")]),
        "team_colour.csv": (reports.team_colour(wh.models["dim_driver"]), [F.asc("team_name"), F.asc("colour")]),
    }


def write_exports(wh: Warehouse, as_of: dt.date) -> dict[str, DataFrame]:
    def write(file_name: str, df: DataFrame, order: list) -> DataFrame:
        path = wh.table("exports", file_name)
        exports.export_csv(df, path, order)
        return exports.read_export(wh.spark, path, df.schema)

    return side_by_side(wh.spark, {name: partial(write, name, df, order) for name, (df, order) in dashboard_files(wh, as_of).items()})


# -- runnable jobs of (spark, root) ---------------------------------------

def _warehouse(spark: SparkSession, job: str, warehouse: str | None) -> Warehouse:
    return Warehouse(spark, warehouse or new_work_dir(spark, job))


def ingest_feeds(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Stage the six feeds; one row per feed with its staged row count."""
    wh = _warehouse(spark, "ingest_feeds", warehouse)
    staged = stage(wh, Feeds(spark, root).live(), run_date(spark, as_of))
    return _counts(spark, "feed", staged)


def build_star_schema(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None,
                      run_ts: dt.datetime | None = None) -> DataFrame:
    """Stage, record the driver history, write the seven model tables."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "build_star_schema", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    built = build_models(wh, run_ts or default_run_ts(day))
    return _counts(spark, "model", {n: built[n] for n in [HISTORY_NAME, *MODEL_NAMES]})


def build_summary_views(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """As the model build, then define the eight summaries as views."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "build_summary_views", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    build_models(wh, default_run_ts(day))
    return _counts(spark, "view", define_views(wh, day))


def materialize_models(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Store the seven models (from the raw feeds) as tables and the eight
    summaries as views over them; report each object's kind and size."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "materialize_models", warehouse)
    star = Star(spark, root)
    wh.models.update(wh.store_all("models", star.model_tables()))
    views = define_views(wh, day)
    counts = _row_counts(spark, {n: wh.models[n] for n in MODEL_NAMES} | views)
    rows = [(n, "table", counts[n]) for n in MODEL_NAMES] + [(n, "view", counts[n]) for n in VIEW_NAMES]
    return spark.createDataFrame(rows, "name string, kind string, row_count bigint")


def run_quality_checks(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """As the model build, then the 22 checks and one verdict."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "run_quality_checks", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    build_models(wh, default_run_ts(day))
    _, verdict = run_checks(wh)
    return verdict


def export_dashboard_files(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """As the view build, then write the nine dashboard files."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "export_dashboard_files", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    build_models(wh, default_run_ts(day))
    define_views(wh, day)
    return _counts(spark, "file", write_exports(wh, day))


def weekly_refresh(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The whole weekly job; files are exported only when every check passes,
    otherwise the earlier files stay current."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "weekly_refresh", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    build_models(wh, default_run_ts(day))
    views = define_views(wh, day)
    _, verdict = run_checks(wh)
    passed = bool(verdict.first()["passed"])
    files = write_exports(wh, day) if passed else {}
    written = {f"staged_{feed}": df for feed, df in wh.staged.items()} | {name: wh.models[name] for name in [HISTORY_NAME, *MODEL_NAMES]} | views
    rows = [(name, count, True) for name, count in _row_counts(spark, written).items()]
    counts = _row_counts(spark, files)
    rows += [(name, counts.get(name), passed) for name in EXPORT_FILES]
    return spark.createDataFrame(
        [(n, c, w, passed) for n, c, w in rows],
        "name string, row_count bigint, written boolean, checks_passed boolean",
    )


def refresh_with_quarantine(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """The weekly job for dirty feeds: rows that fail a check are set aside, the rest exported.

    One row per model and file with its rows, and for models how many were set aside.
    """
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "refresh_with_quarantine", warehouse)
    stage(wh, Feeds(spark, root).live(), day)
    build_models(wh, default_run_ts(day))
    moved = quarantine_broken_rows(wh)
    report, verdict = run_checks(wh)
    if not verdict.first()["passed"]:
        raise RuntimeError(f"checks still fail after the quarantine: {report.filter('not passed').collect()}")
    define_views(wh, day)
    counts = _row_counts(spark, {name: wh.models[name] for name in MODEL_NAMES} | write_exports(wh, day))
    rows = [(name, count, moved.get(name)) for name, count in counts.items()]
    return spark.createDataFrame(rows, "name string, row_count bigint, quarantined bigint")


def _changed_rows(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """Rows found only after and only before a run, repeats counted and nulls equal."""
    sides = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    net = sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n"))
    return tuple(net.agg(F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)), F.coalesce(-F.sum(F.least("_n", F.lit(0))), F.lit(0))).first())


def incremental_refresh(spark: SparkSession, root: str, as_of=None, next_as_of: dt.date | str = NEXT_REFRESH,
                        warehouse: str | None = None) -> DataFrame:
    """Build the models, then bring them up to date from new meetings and sessions only.

    One row per model with its rows before and after, and how many came and went.
    """
    first, second = run_date(spark, as_of), as_date(next_as_of)
    wh = _warehouse(spark, "incremental_refresh", warehouse)
    raw = Feeds(spark, root).live()
    stage(wh, raw, first)
    before = dict(build_models(wh, default_run_ts(first)))
    stage_new(wh, raw, second)
    after = build_models(wh, default_run_ts(second))
    rows = []
    for name in [HISTORY_NAME, *MODEL_NAMES]:
        added, removed = _changed_rows(before[name], after[name])
        rows.append((name, before[name].count(), added, removed, after[name].count()))
    return spark.createDataFrame(rows, "model string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint")


def stage_feed_responses(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Land the raw responses, then stage drivers and weather from them and
    write failed requests apart."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "stage_feed_responses", warehouse)
    feeds = Feeds(spark, root)
    landed = wh.store("raw", "feed_responses", feeds.feed_responses)
    keys = ingest.session_keys(feeds.session_info, day)
    drivers = responses.drivers_from_responses(landed).join(keys, "session_key", "left_semi")
    weather = responses.weather_from_responses(landed).join(keys, "session_key", "left_semi")
    failed = responses.fetch_status(feeds.session_info, landed, day).filter(~F.col("ok"))
    out = {
        "drivers_data": wh.store("staging", "drivers_data", drivers),
        "weather_info": wh.store("staging", "weather_info", weather),
        "failed_requests": wh.store("quarantine", "failed_requests", failed),
    }
    return _counts(spark, "name", out)


def archive_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh everything that comes from the archival provider; returns its season standings.

    The latest readable responses are landed and staged as races and results.  From them
    the driver, calendar, result and fastest-lap tables are written, each replaced whole.
    """
    wh = _warehouse(spark, "archive_refresh", warehouse)
    feeds = Feeds(spark, root)
    landed = wh.store("raw", "archive_responses", archive.latest_readable(feeds.archive_responses))
    staged = wh.store_all("staging", {
        "season_races": archive.explode_seasons(landed), "race_results": archive.explode_results(landed),
        "loaded_schedule": archive.loaded_schedule(landed), "loaded_results": archive.loaded_results(landed),
    })
    schedule, results = staged["loaded_schedule"], staged["loaded_results"]
    meetings = archive.schedule_with_meeting(schedule, feeds.meeting_info).select("season", "round", "meeting_key").distinct()
    wh.models.update(wh.store_all("archive", {
        "drivers": archive.flatten_drivers(results),
        "calendar": archive.flatten_schedule(schedule).join(meetings, ["season", "round"], "left"),
        "results": archive.flatten_results(results),
        "fastest_laps": archive.flatten_fastest_laps(results),
    }))
    return archive.season_standings(staged["race_results"])


def scan_landing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land the six feeds as CSV objects and stage each as a table."""
    wh = _warehouse(spark, "scan_landing", warehouse)
    for feed, df in Feeds(spark, root).live().items():
        landing.land_csv(df, wh.table("landing", f"{feed}.csv"))
    return landing.scan_landing(spark, f"{wh.path}/landing", f"{wh.path}/staged")


def export_csv(spark: SparkSession, root: str, as_of=None, warehouse: str | None = None) -> DataFrame:
    """Export the season's distinct driver standings by rank; return the file read back."""
    day = run_date(spark, as_of)
    wh = _warehouse(spark, "export_csv", warehouse)
    standings = summaries.driver_standings(*Star(spark, root).standings_inputs())
    season_rows = standings.filter(F.col("season") == day.year).distinct()
    path = wh.table("exports", "driver_standings.csv")
    exports.export_csv(season_rows, path, [F.asc("rank")])
    return exports.read_export(spark, path, season_rows.schema)
