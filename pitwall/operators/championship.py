"""Championship points cut for reports, and when a title was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The most points that a driver can score in a round.
ROUND_POINTS = 25


def points_cube(results: DataFrame, sessions: DataFrame, drivers: DataFrame) -> DataFrame:
    """Results, wins and points by every subset of season, circuit and team, down to the grand total.

    ``by_season``, ``by_circuit`` and ``by_team`` tell what a row is grouped by, so an unknown
    team (null where ``by_team`` is true) is no total.  All cuts come from one pass.
    """
    venues = sessions.groupBy("session_key").agg(F.min(F.struct(F.col("year").alias("season"), "circuit_key")).alias("venue"))
    teams = drivers.groupBy("session_key", "driver_number").agg(F.min("team_name").alias("team_name"))
    placed = results.join(venues, "session_key", "left").join(teams, ["session_key", "driver_number"], "left").select(
        "venue.season", "venue.circuit_key", "team_name", "position", "points")
    cuts = {"by_season": "season", "by_circuit": "circuit_key", "by_team": "team_name"}
    return placed.cube(*cuts.values()).agg(
        *[(F.grouping(c) == 0).alias(name) for name, c in cuts.items()],
        F.count("*").alias("results"), F.count_if(F.col("position") == 1).alias("wins"), F.sum("points").cast("bigint").alias("points"),
    ).select(*cuts, *cuts.values(), "results", "wins", "points")


def title_race(results: DataFrame, schedule: DataFrame) -> DataFrame:
    """After each round, how many drivers can still win the title, and the champion once one is left.

    ``results`` has ``season``, ``round``, ``driver_id`` and ``points``.  A driver can win as long as all
    points of the rounds left would at least equal the leader's total; equal totals
    aren't separated.  Everybody with a result in the season takes part from its start.

    Totals run over one driver's season, and a round holds one row for each driver.
    """
    scored = results.filter("driver_id is not null").groupBy("season", "round", "driver_id").agg(F.sum("points").alias("points"))
    rounds = results.select("season", "round").distinct()
    calendar = schedule.filter("round is not null").groupBy("season").agg(F.collect_set("round").alias("calendar"))
    left = F.coalesce(F.size(F.filter("calendar", lambda x: x > F.col("round"))), F.lit(0)).cast("bigint")
    rounds = rounds.join(calendar, "season", "left").select("season", "round", F.when(F.col("calendar").isNull(), 0).otherwise(left).alias("rounds_left"))

    so_far = Window.partitionBy("season", "driver_id").orderBy("round")
    totals = (
        rounds.join(scored.select("season", "driver_id").distinct(), "season", "left")
        .join(scored, ["season", "round", "driver_id"], "left")
        .withColumn("total", F.sum(F.coalesce("points", F.lit(0.0))).over(so_far))
    )
    standings = totals.groupBy("season", "round", "rounds_left").agg(
        F.max("total").alias("leader_points"), F.collect_list(F.struct("total", "driver_id")).alias("drivers"))
    able = F.filter("drivers", lambda x: x["driver_id"].isNotNull() & (x["total"] + ROUND_POINTS * F.col("rounds_left") >= F.col("leader_points")))
    found = standings.select("season", "round", "rounds_left", "leader_points", able.alias("able")).select(
        "season", "round", "rounds_left", "leader_points", F.size("able").cast("bigint").alias("contenders"),
        F.when(F.size("able") == 1, F.get("able", F.lit(0))["driver_id"]).alias("champion"))
    first = F.min(F.when(F.col("champion").isNotNull(), F.col("round"))).over(Window.partitionBy("season"))
    return found.withColumn("decided", F.coalesce(F.col("round") == first, F.lit(False)))
