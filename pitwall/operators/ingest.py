"""Extraction-side operators: choose the run's meetings and race sessions,
reduce position events to final places, and append per-session batches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import instant, utc_midnight

#: The session name of a Grand Prix race (a Sprint is a different session).
RACE_SESSION_NAME = "Race"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a run date as a ``date`` or ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def meetings_in_range(meetings: DataFrame, as_of: dt.date | str, years: int = 3) -> DataFrame:
    """Meetings from ``years`` calendar years before the run's year through that year.

    Later meetings of the current year are kept: the calendar is fetched whole.
    """
    year = as_date(as_of).year
    return meetings.filter(F.col("year").between(year - years, year))


def race_sessions(sessions: DataFrame, as_of: dt.date | str, years: int = 3) -> DataFrame:
    """Race sessions that started on or after 1 January ``years`` years before the
    run's year and ended by midnight UTC of the run date.

    Names compare exactly, so a Sprint or a re-cased name is not a race.  A null
    or unreadable bound drops the session.
    """
    day = as_date(as_of)
    start_bound = utc_midnight(dt.date(day.year - years, 1, 1))
    end_bound = utc_midnight(day)
    return sessions.filter(
        (F.col("session_name") == F.lit(RACE_SESSION_NAME))
        & (instant("date_start") >= start_bound)
        & (instant("date_end") <= end_bound)
    )


def session_keys(sessions: DataFrame, as_of: dt.date | str, years: int = 3) -> DataFrame:
    """Distinct keys of the race sessions whose child feeds are fetched.

    Kept as a DataFrame so that child feeds are reduced by a semi-join instead
    of a key list collected on the driver.
    """
    return race_sessions(sessions, as_of, years).select("session_key").distinct()


def final_positions(positions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Final holder of each position per meeting: the latest event of race sessions.

    One row per ``(meeting_key, position)``: the event with the greatest date
    text; undated events lose to dated ones; remaining ties go to the least
    session key, then the least driver number.  Results are per position, not
    per driver.

    The reduction is a grouped ``max`` over an ordering struct, so Spark combines
    partial maxima on the map side before the shuffle: a meeting that holds a
    large share of all events never lands in one task whole.
    """
    race_keys = sessions.filter(F.col("session_name") == F.lit(RACE_SESSION_NAME)).select(
        "session_key"
    ).distinct()
    events = positions.join(race_keys, "session_key", "left_semi").filter(
        F.col("meeting_key").isNotNull() & F.col("position").isNotNull()
    )
    best = F.max(
        F.struct(
            F.col("date").isNotNull().alias("dated"),
            F.coalesce(F.col("date"), F.lit("")).alias("date_key"),
            (F.lit(0) - F.col("session_key")).alias("neg_session"),
            (F.lit(0) - F.col("driver_number")).alias("neg_driver"),
        )
    ).alias("best")
    return events.groupBy("meeting_key", "position").agg(best).select(
        (F.lit(0) - F.col("best.neg_session")).alias("session_key"),
        "meeting_key",
        (F.lit(0) - F.col("best.neg_driver")).alias("driver_number"),
        F.when(F.col("best.dated"), F.col("best.date_key")).alias("date"),
        "position",
    )


def append_batches(*batches: DataFrame) -> DataFrame:
    """Append batches by column name; repeats stay, absent columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
