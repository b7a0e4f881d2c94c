"""Dashboard summaries over the star schema: standings, running totals and
the current season's results.

The four points summaries deliberately differ on dirty data (which rows they
de-duplicate, which joins are inner, what they sum by), so each is written out
on its own rather than derived from one shared join.  ``results``, ``meetings``
and ``drivers`` are the ``race_result``, ``dim_meeting`` and ``dim_driver``
models; the standings need no rounds and take ``season_meetings`` as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ingest import as_date


def _result_side(results: DataFrame) -> DataFrame:
    # The fact's own race_date is event text; summaries use the meeting's date.
    return results.select("meeting_key", "driver_number", "position", "points")


def _meeting_side(meetings: DataFrame) -> DataFrame:
    return meetings.select("meeting_key", "season", "round", "race_date")


def _driver_side(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        F.col("driver_number").alias("d_driver_number"),
        "full_name", "team_name", "country_code", "headshot_url",
    )


def _season_dense_rank(points_col: str) -> F.Column:
    order = Window.partitionBy("season").orderBy(F.desc(points_col))
    return F.dense_rank().over(order).cast("bigint")


def driver_standings(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Season points total and dense championship rank of each driver.

    Distinct ``(meeting, driver, points)`` results are left-joined to both
    dimensions; every match counts, so a number with two dimension rows doubles
    its total.  Totals are summed per the result's driver number and season,
    and the output carries the dimension's number and names, so unknown drivers
    show nulls and merge when their totals are equal.
    """
    points = (
        results.select("meeting_key", "driver_number", "points").distinct()
        .join(meetings.select("meeting_key", "season"), "meeting_key", "left")
        .groupBy("season", F.col("driver_number").alias("number")).agg(F.sum("points").alias("points"))
    )
    names = _driver_side(drivers)
    matches = names.groupBy(F.col("d_driver_number").alias("number")).agg(F.count(F.lit(1)).alias("matches"))
    totals = (
        points.join(matches, "number", "left")
        .join(names, F.col("number") == F.col("d_driver_number"), "left")
        .select(
            "season", "full_name",
            F.col("d_driver_number").alias("driver_number"),
            "team_name", "country_code", "headshot_url",
            (F.col("points") * F.coalesce("matches", F.lit(1))).cast("bigint").alias("total_points"),
        )
        .distinct()
    )
    return totals.withColumn("rank", _season_dense_rank("total_points"))


def constructor_standings(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Season points total and dense championship rank of each team.

    Distinct ``(meeting, season, driver, points)`` of results with a known
    meeting, inner-joined to the driver dimension, summed per team and season.
    """
    r = _result_side(results).join(meetings.select("meeting_key", "season"), "meeting_key", "inner").select(
        "meeting_key", "season", "driver_number", "points"
    ).distinct()
    joined = r.join(
        _driver_side(drivers), F.col("driver_number") == F.col("d_driver_number"), "inner"
    )
    totals = joined.groupBy("season", "team_name").agg(
        F.sum("points").cast("bigint").alias("total_points")
    )
    return totals.select(
        "season", "team_name", "total_points", _season_dense_rank("total_points").alias("rank")
    )


def driver_round_points(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Distinct points of each driver name in each round, with team and season."""
    joined = _result_side(results).join(_meeting_side(meetings), "meeting_key", "left").join(
        _driver_side(drivers), F.col("driver_number") == F.col("d_driver_number"), "left"
    )
    return joined.select("round", "race_date", "full_name", "team_name", "points", "season").distinct()


def _with_running_total(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with the points of ``by`` in the season up to each row's date.

    Rows on one date share a total, and rows without a date get the whole season's.
    A date's rows are gathered first and go through the running total together, so
    the input is computed once and the window sees a year's days at most.
    """
    keys = [by, "season", "race_date"]
    days = rows.groupBy(*keys).agg(F.sum("points").alias("_points"), F.collect_list(F.struct(*[c for c in rows.columns if c not in keys])).alias("_rows"))
    order = Window.partitionBy(by, "season").orderBy(F.asc_nulls_last("race_date"))
    running = days.select(*keys, F.sum("_points").over(order).cast("bigint").alias("cumulative_points"), "_rows")
    return running.select(*keys, "cumulative_points", F.inline("_rows")).select(*rows.columns, "cumulative_points")


def driver_cumulative_pts(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Running points total of each driver name through a season, by race date."""
    return _with_running_total(driver_round_points(results, meetings, drivers), "full_name")


def team_round_points(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points of each team in each round: results of known meetings, left-joined
    to drivers, summed per round, date, team and season (no de-duplication)."""
    joined = _result_side(results).join(_meeting_side(meetings), "meeting_key", "inner").join(
        _driver_side(drivers), F.col("driver_number") == F.col("d_driver_number"), "left"
    )
    return joined.groupBy("round", "race_date", "team_name", "season").agg(
        F.sum("points").cast("bigint").alias("points")
    ).select("round", "race_date", "team_name", "season", "points")


def constructor_cumulative_pts(results: DataFrame, meetings: DataFrame, drivers: DataFrame) -> DataFrame:
    """Running points total of each team through a season, by race date."""
    rows = _with_running_total(team_round_points(results, meetings, drivers), "team_name")
    return rows.select("round", "race_date", "team_name", "points", "season", "cumulative_points")


def latest_race(meetings: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every meeting of the run date's calendar year, past and future."""
    return meetings.filter(F.col("season") == as_date(as_of).year)


def meetings_this_season(meetings: DataFrame) -> DataFrame:
    """Every meeting of the greatest season present; the clock plays no part."""
    greatest = meetings.agg(F.max("season").alias("season"))
    return meetings.join(greatest, "season", "left_semi").select(*meetings.columns)


def latest_race_result(
    results: DataFrame, meetings: DataFrame, drivers: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Classified results of every round of the current year, with names and teams.

    Unknown drivers and meetings drop out; a number with two dimension rows
    gives two rows.
    """
    season = as_date(as_of).year
    m = _meeting_side(meetings).filter(F.col("season") == season)
    joined = _result_side(results).join(m, "meeting_key", "inner").join(
        _driver_side(drivers), F.col("driver_number") == F.col("d_driver_number"), "inner"
    )
    return joined.select(
        "season", "round", "driver_number", "team_name", "position", "points", "full_name"
    ).distinct()


def latest_fastest_lap(
    fastest: DataFrame, drivers: DataFrame, meetings: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Best laps of every round of the current year, with names and teams.

    Ranks are the fact's own, so a dropped unknown driver leaves a gap.
    """
    season = as_date(as_of).year
    m = _meeting_side(meetings).filter(F.col("season") == season)
    joined = fastest.join(
        _driver_side(drivers), F.col("driver_number") == F.col("d_driver_number"), "inner"
    ).join(m, "meeting_key", "inner")
    return joined.select(
        "season", "round", "full_name", "driver_number", "team_name",
        "fastest_lap_rank", "lap_number", "duration", "speed",
    ).distinct()


def latest_round_only(season_results: DataFrame) -> DataFrame:
    """Rows of the highest round present in each season of ``season_results``."""
    last = season_results.groupBy("season").agg(F.max("round").alias("round"))
    return season_results.join(last, ["season", "round"], "left_semi")
