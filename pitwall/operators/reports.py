"""Report tables behind the dashboard: leaderboards, a round's classification
and best laps, a meeting header, team colours and a season reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def driver_leaderboard(standings: DataFrame, season: int) -> DataFrame:
    """Rank, points, name, photo, team and country of a season, by rank."""
    return (
        standings.filter(F.col("season") == season)
        .select("rank", "total_points", "full_name", "headshot_url", "team_name", "country_code")
        .orderBy("rank")
    )


def constructor_leaderboard(standings: DataFrame, season: int) -> DataFrame:
    """Rank, points and team of a season, by points descending."""
    return (
        standings.filter(F.col("season") == season)
        .select("rank", "total_points", "team_name")
        .orderBy(F.desc("total_points"))
    )


def round_classification(season_results: DataFrame, round_number: int) -> DataFrame:
    """Position, driver, team and points of one round, by position (nulls last)."""
    return (
        season_results.filter(F.col("round") == round_number)
        .select("position", "full_name", "team_name", "points")
        .orderBy(F.asc_nulls_last("position"))
    )


def round_fastest_laps(season_fastest: DataFrame, round_number: int) -> DataFrame:
    """Driver, team, rank, lap and time of one round's best laps, by time."""
    return (
        season_fastest.filter(F.col("round") == round_number)
        .select("full_name", "team_name", "fastest_lap_rank", "lap_number", "duration")
        .orderBy(F.asc_nulls_last("duration"))
    )


def meeting_by_name(season_meetings: DataFrame, name: str | DataFrame) -> DataFrame:
    """Round, official name, date and circuit of the first meeting with ``name``.

    ``name`` is exact text, or a DataFrame with a ``meeting_name`` column whose
    values are looked up by a semi-join.  At most one row: the least round.
    """
    if isinstance(name, DataFrame):
        matches = season_meetings.join(name.select("meeting_name"), "meeting_name", "left_semi")
    else:
        matches = season_meetings.filter(F.col("meeting_name") == F.lit(name))
    return (
        matches.select("round", "meeting_official_name", "race_date", "circuit_short_name")
        .orderBy("round")
        .limit(1)
    )


def team_colour(drivers: DataFrame) -> DataFrame:
    """Each team with each colour code it carries, as ``#`` plus the hex text.

    ``concat_ws`` skips a null colour, which gives ``#`` alone.
    """
    return drivers.select(
        "team_name", F.concat_ws("", F.lit("#"), F.col("team_colour")).alias("colour")
    ).distinct()


def team_colour_lookup(colours: DataFrame) -> DataFrame:
    """One chart colour per team: the greatest colour text (byte order)."""
    return colours.groupBy("team_name").agg(F.max("colour").alias("colour"))


def season_points_reconciliation(
    driver_standings: DataFrame,
    constructor_standings: DataFrame,
    driver_rounds: DataFrame,
    team_rounds: DataFrame,
) -> DataFrame:
    """Per season, whether driver totals, team totals and final running totals agree.

    Each source is reduced to one value per season first, so the combine step
    is a small grouped union rather than a chain of outer joins.
    """
    driver_points = driver_standings.groupBy("season").agg(
        F.sum("total_points").alias("v")).withColumn("k", F.lit("driver_points"))
    team_points = constructor_standings.groupBy("season").agg(
        F.sum("total_points").alias("v")).withColumn("k", F.lit("team_points"))
    # Points are never negative, so the last running totals add up to the season's points.
    driver_running, team_running = (
        running.groupBy("season").agg(F.sum("points").alias("v")).withColumn("k", F.lit(name))
        for name, running in (("driver_running", driver_rounds), ("team_running", team_rounds))
    )
    parts = driver_points.unionByName(team_points).unionByName(driver_running).unionByName(team_running)
    keys = ["driver_points", "team_points", "driver_running", "team_running"]
    wide = (
        parts.filter(F.col("season").isNotNull())
        .groupBy("season")
        .agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k) for k in keys])
    )
    all_present = F.lit(True)
    for k in keys:
        all_present = all_present & F.col(k).isNotNull()
    agree = all_present & (F.col("driver_points") == F.col("team_points")) & (
        F.col("team_points") == F.col("driver_running")) & (F.col("driver_running") == F.col("team_running"))
    return wide.select("season", *keys, F.coalesce(agree, F.lit(False)).alias("agree"))
