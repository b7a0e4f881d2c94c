"""The star schema: three dimensions and four facts built from staged feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.columns import iso_date_part, iso_time_part, nulls_last_key, points_for_position

LAP_KEYS = ["meeting_key", "session_key", "driver_number"]


def season_meetings(meetings: DataFrame) -> DataFrame:
    """Meetings with season and split start date and time, one row for each input row.

    ``race_date`` is the local date written before the ``T`` of ``date_start``
    and ``race_time`` the rest (offset kept).
    """
    return meetings.withColumnRenamed("year", "season").select(*_meeting_columns())


def _meeting_columns() -> list[str | Column]:
    return [
        "meeting_name", "meeting_official_name", "location", "country_key", "country_code",
        "country_name", "circuit_key", "circuit_short_name",
        iso_date_part("date_start").alias("race_date"),
        iso_time_part("date_start").alias("race_time"),
        "gmt_offset", "meeting_key", "season", "meeting_code",
    ]


def dim_meeting(meetings: DataFrame) -> DataFrame:
    """:func:`season_meetings` with a round per season.

    Rounds number every row of a season by start text (nulls last), then meeting
    key, so repeated rows get rounds of their own.  Rows are numbered within each day
    and days are offset by the count of rows before them, so a task holds the
    meetings of one day and never a season's.
    """
    # Rename before numbering: a later filter on ``season`` then names the
    # window's own partition column and is pushed below the window to the scan.
    dated = meetings.withColumnRenamed("year", "season").withColumn("day", F.substring("date_start", 1, 10))
    before = Window.partitionBy("of_season").orderBy(F.asc_nulls_last("of_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy(F.col("season").alias("of_season"), F.col("day").alias("of_day")).agg(F.count(F.lit(1)).alias("held"))
    offsets = days.select("of_season", "of_day", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("season", "day").orderBy(F.asc_nulls_last("date_start"), F.asc_nulls_last("meeting_key"))
    same_day = F.col("season").eqNullSafe(F.col("of_season")) & F.col("day").eqNullSafe(F.col("of_day"))
    return dated.withColumn("place", F.row_number().over(order)).join(offsets, same_day).select(
        *_meeting_columns(), (F.col("earlier") + F.col("place")).cast("bigint").alias("round")
    )


def dim_driver(current_rows: DataFrame) -> DataFrame:
    """One row per exact ``(full_name, driver_number)`` of current rows with a team.

    The chosen row has the least ``headshot_url`` (missing photos last), then the
    least remaining columns, nulls last.  Names compare exactly, so case, accents
    and trailing spaces give separate rows.  ``rn`` is kept as 1 on every row.

    A grouped ``min`` over an ordering struct keeps this a map-side-combined
    aggregate rather than a window that would gather a driver's rows in one task.
    Spark sorts the rows of such a ``min`` over texts, so equal ones, which a driver has
    for most sessions of a season, are first reduced to one by hashing.  Without the
    repartition between them, the optimizer would drop that step as redundant.
    """
    tie_columns = ["headshot_url", "broadcast_name", "country_code", "first_name",
                   "last_name", "team_colour", "team_name", "name_acronym"]
    fields = []
    for name in tie_columns:
        is_null, value = nulls_last_key(name)
        fields += [is_null.alias(f"{name}_missing"), value.alias(name)]
    chosen = (
        current_rows.filter(F.col("team_name").isNotNull())
        .select("full_name", "driver_number", *tie_columns).distinct()
        .repartition("full_name", "driver_number", *tie_columns)
        .groupBy("full_name", "driver_number")
        .agg(F.min(F.struct(*fields)).alias("pick"))
    )
    return chosen.select(
        *[
            F.col(f"pick.{c}").alias(c) if c not in ("full_name", "driver_number") else F.col(c)
            for c in schemas.DRIVER_COLUMNS
        ],
        F.lit(1).cast("bigint").alias("rn"),
    )


def dim_session(sessions: DataFrame) -> DataFrame:
    """The session feed as a table: all 14 columns, values unchanged."""
    return sessions.select(*schemas.SESSION_INFO.fieldNames())


def weather_data(weather: DataFrame) -> DataFrame:
    """The weather feed as a table: all 10 columns; negative and null readings stay."""
    return weather.select(*schemas.WEATHER_INFO.fieldNames())


def laps_fact(laps: DataFrame) -> DataFrame:
    """The lap feed's 16 columns, unfiltered; segment texts are copied, not parsed."""
    return laps.select(*schemas.LAPS_DATA.fieldNames())


def race_result(final_positions: DataFrame) -> DataFrame:
    """Final positions with championship points; ``race_date`` is the event text."""
    return final_positions.select(
        "session_key", "meeting_key", "driver_number",
        F.col("date").alias("race_date"),
        "position",
        points_for_position("position").alias("points"),
    )


def best_lap_duration(laps: DataFrame) -> DataFrame:
    """Each driver's least non-null lap time per meeting and session."""
    return laps.groupBy(*LAP_KEYS).agg(F.min("lap_duration").alias("duration"))


def best_lap_rows(laps: DataFrame) -> DataFrame:
    """The laps that equal their driver's session best, ties and repeats kept.

    ``rank() == 1`` finds them in one scan of laps; Spark applies a per-partition
    group limit before the shuffle, so only candidate best laps move.
    """
    order = Window.partitionBy(*LAP_KEYS).orderBy("lap_duration")
    return (
        laps.filter(F.col("lap_duration").isNotNull())
        .select(*LAP_KEYS, "lap_duration", "lap_number", "st_speed",
                F.rank().over(order).alias("lap_rank"))
        .filter(F.col("lap_rank") == 1)
        .select(*LAP_KEYS,
                F.col("lap_duration").alias("duration"),
                "lap_number",
                F.col("st_speed").alias("speed"))
    )


def fastest_lap(laps: DataFrame) -> DataFrame:
    """Best-lap rows with a dense rank of duration within meeting and session."""
    order = Window.partitionBy("meeting_key", "session_key").orderBy("duration")
    return best_lap_rows(laps).withColumn(
        "fastest_lap_rank", F.dense_rank().over(order).cast("bigint")
    )


def laps_of_known_drivers(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Laps whose driver number occurs in the driver feed; each lap appears once.

    The driver side is reduced to its distinct numbers first (at most a few
    hundred), so the join broadcasts a measured-small side instead of shuffling
    laps on a key with so few values.
    """
    numbers = drivers.select("driver_number").distinct()
    return laps.join(numbers, "driver_number", "left_semi").select(
        *schemas.LAPS_DATA.fieldNames()
    )
