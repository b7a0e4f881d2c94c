"""Driver history runs: one snapshot per run time into a versioned history,
and the two weekly captures the history is built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import history
from pitwall.session import new_work_dir
from pitwall.sources import versioned
from pitwall.sources.tables import Feeds

#: Run times of the two weekly captures the history is replayed from.
FIRST_RUN = dt.datetime(2028, 7, 20, tzinfo=dt.timezone.utc)
SECOND_RUN = dt.datetime(2028, 7, 27, tzinfo=dt.timezone.utc)
#: The first capture holds the sessions that started before this year (text order).
FIRST_CAPTURE_BEFORE = "2027"


def record_snapshot(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    run_ts: dt.datetime,
    check_cols: list[str] | None = None,
    key: str = "driver_number",
    with_scd_id: bool = True,
) -> DataFrame:
    """Run one snapshot of ``source`` into the versioned history at ``path``.

    The version is named by the run time: a rerun with the same run time finds
    it committed and changes nothing, and the version read is never rewritten.
    """
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=dt.timezone.utc)
    label = "run-" + run_ts.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    if not versioned.has_version(spark, path, label):
        previous = versioned.read_latest(spark, path)
        new_history = history.snapshot(
            previous, source.select(*schemas.DRIVER_COLUMNS), key, check_cols or [key], run_ts,
            columns=schemas.DRIVER_COLUMNS, with_scd_id=with_scd_id,
        )
        versioned.write_version(new_history, path, version=label)
    return versioned.read_latest(spark, path)


def captures(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The driver rows of the two captures: sessions started before the first
    capture's cut-off year, then every session."""
    feeds = Feeds(spark, root)
    early_sessions = feeds.session_info.filter(F.col("date_start") < F.lit(FIRST_CAPTURE_BEFORE)).select("session_key")
    drivers = feeds.drivers_data
    return drivers.join(early_sessions, "session_key", "left_semi"), drivers


def snapshot_dim_driver(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The driver history as configured (keyed and checked on the number) after
    both captures: the second run only adds rows of unseen numbers."""
    path = path or new_work_dir(spark, "snapshot_dim_driver")
    first, second = captures(spark, root)
    record_snapshot(spark, path, first, FIRST_RUN)
    return record_snapshot(spark, path, second, SECOND_RUN)


def snapshot_driver_team_changes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The driver history that records team changes, after both captures.

    Each capture is reduced to one row per number first, as the check mode
    needs; a number whose team differs has its open row closed.
    """
    path = path or new_work_dir(spark, "snapshot_driver_team_changes")
    first, second = captures(spark, root)
    for source, run_ts in ((first, FIRST_RUN), (second, SECOND_RUN)):
        record_snapshot(spark, path, history.latest_row_per_driver(source), run_ts,
                        check_cols=["team_name"], with_scd_id=False)
    return versioned.read_latest(spark, path)


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Open rows of the team-change history: one per number."""
    return history.current_versions(snapshot_driver_team_changes(spark, root))
