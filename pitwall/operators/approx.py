"""Approximate statistics with bounded error, for large lap and driver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Accuracy of the quantile sketch: rank error is about 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
#: The distinct-count sketch keeps 2 to this power values: exact below that, and
#: within about 1 % beyond.
DISTINCT_BITS = 14


def lap_time_quantiles(laps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th-percentile lap time per session, exact lap counts.

    ``percentile_approx`` keeps a mergeable sketch per session, so partial
    sketches are combined on the map side and a session with a huge share of the
    laps never ships its raw rows through one task.
    """
    timed = laps.filter(F.col("lap_duration").isNotNull())
    return timed.groupBy("session_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("laps"),
        F.percentile_approx("lap_duration", [0.5, 0.9], accuracy).alias("q"),
    ).select("session_key", "laps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def distinct_drivers_per_season(drivers: DataFrame, meetings: DataFrame, bits: int = DISTINCT_BITS) -> DataFrame:
    """Approximate count of distinct driver names per season (exact text, nulls ignored).

    Meetings are reduced to distinct ``(meeting_key, year)`` first, so repeated
    meeting rows cannot multiply driver rows.
    """
    seasons = meetings.select("meeting_key", F.col("year").alias("season")).distinct()
    return (
        drivers.select("meeting_key", "full_name")
        .join(seasons, "meeting_key", "inner")
        .groupBy("season")
        .agg(F.round(F.theta_sketch_estimate(F.theta_sketch_agg("full_name", bits))).cast("bigint").alias("drivers"))
    )
