"""The archival results provider: dict-text repair, flattening and envelopes.

The archival tables were landed from a dataframe library, so their nested
columns hold dict literals of the host language: single-quoted, with a name
that contains an apostrophe double-quoted, every leaf a string, and the text
``nan`` for a missing object.  Spark's JSON reader accepts that form directly
(single quotes allowed), so every field is read with ``from_json`` against a
declared schema: no Python runs per row, and text with apostrophes survives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitwall.functions.columns import null_if_nan_text
from pitwall.operators.ingest import as_date


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


DRIVER_OBJECT = StructType(_strings(
    "driverId", "permanentNumber", "code", "url", "givenName", "familyName",
    "dateOfBirth", "nationality"))
CONSTRUCTOR_OBJECT = StructType(_strings("constructorId", "url", "name", "nationality"))
TIME_OBJECT = StructType(_strings("millis", "time"))
FASTEST_LAP_OBJECT = StructType(_strings("rank", "lap") + [
    StructField("Time", StructType(_strings("time")), True),
    StructField("AverageSpeed", StructType(_strings("units", "speed")), True),
])
LOCATION_OBJECT = StructType(_strings("lat", "long", "locality", "country"))
CIRCUIT_OBJECT = StructType(_strings("circuitId", "url", "circuitName") + [
    StructField("Location", LOCATION_OBJECT, True)])
SESSION_OBJECT = StructType(_strings("date", "time"))

RESULT_ELEMENT = StructType(
    _strings("number", "position", "positionText", "points") + [
        StructField("Driver", DRIVER_OBJECT, True),
        StructField("Constructor", CONSTRUCTOR_OBJECT, True),
    ] + _strings("grid", "laps", "status") + [
        StructField("Time", TIME_OBJECT, True),
        StructField("FastestLap", FASTEST_LAP_OBJECT, True),
    ])
RACE_ELEMENT = StructType(
    _strings("season", "round", "url", "raceName") + [
        StructField("Circuit", CIRCUIT_OBJECT, True),
    ] + _strings("date", "time") + [
        StructField(s, SESSION_OBJECT, True)
        for s in ("FirstPractice", "SecondPractice", "ThirdPractice", "Qualifying", "Sprint")
    ] + [StructField("Results", ArrayType(RESULT_ELEMENT), True)])
ENVELOPE = StructType([StructField("MRData", StructType([
    StructField("RaceTable", StructType([
        StructField("season", StringType(), True),
        StructField("Races", ArrayType(RACE_ELEMENT), True),
    ]), True)]), True)])

#: Reader options for dict-literal text: single quotes, and backslash escapes of
#: any character (a literal escapes a quote that matches its delimiter).
DICT_TEXT_OPTIONS = {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}

#: Weekend sessions whose missing objects are landed as ``nan``.
OPTIONAL_SESSIONS = ["SecondPractice", "ThirdPractice", "Sprint"]


def parse_dict_text(c: str | Column, schema: StructType) -> Column:
    """Dict-literal text to a struct; ``nan`` (a missing object) gives null."""
    return F.from_json(null_if_nan_text(c), schema, DICT_TEXT_OPTIONS)


def dict_text_variant(c: str | Column) -> Column:
    """Dict-literal text with all its keys; ``nan`` (a missing object) gives null."""
    return F.from_json(null_if_nan_text(c), "variant", DICT_TEXT_OPTIONS)


def repair_json_text(results: DataFrame) -> DataFrame:
    """The results' dict texts rewritten as valid JSON objects (``nan`` gives null)."""
    objects = {"driver_json": "Driver", "constructor_json": "Constructor", "time_json": "Time", "fastestlap_json": "FastestLap"}
    return results.select(
        "season", "round", "number",
        *[F.to_json(dict_text_variant(src)).alias(out) for out, src in objects.items()],
    )


def clean_nan(schedule: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The exact text ``nan`` becomes null in the optional session columns."""
    targets = set(columns or OPTIONAL_SESSIONS)
    return schedule.select(
        *[null_if_nan_text(c).alias(c) if c in targets else F.col(c) for c in schedule.columns]
    )


def flatten_drivers(results: DataFrame) -> DataFrame:
    """Distinct driver records read from the results' Driver objects."""
    d = parse_dict_text("Driver", DRIVER_OBJECT)
    return results.select(d.alias("d")).select(
        F.col("d.driverId").alias("driver_id"),
        F.col("d.permanentNumber").alias("driver_number"),
        F.col("d.code").alias("driver_code"),
        F.col("d.url").alias("driver_url"),
        F.col("d.givenName").alias("given_name"),
        F.col("d.familyName").alias("family_name"),
        F.col("d.dateOfBirth").alias("birthdate"),
        F.col("d.nationality").alias("nationality"),
    ).distinct()


def flatten_schedule(schedule: DataFrame) -> DataFrame:
    """The calendar with circuit fields and the date of each weekend session."""
    circuit = parse_dict_text("Circuit", CIRCUIT_OBJECT)
    session_dates = {
        "first_practice_date": "FirstPractice",
        "second_practice_date": "SecondPractice",
        "third_practice_date": "ThirdPractice",
        "qualifying_date": "Qualifying",
        "sprint_date": "Sprint",
    }
    return schedule.select(
        "season", "round", "url",
        F.col("raceName").alias("racename"),
        circuit.alias("circuit"),
        F.to_json(F.variant_get(dict_text_variant("Circuit"), "$.Location", "variant")).alias("circuit_location"),
        F.col("date").alias("race_date"),
        F.col("time").alias("race_time"),
        *[parse_dict_text(src, SESSION_OBJECT)["date"].alias(out) for out, src in session_dates.items()],
    ).select(
        "season", "round", "url", "racename",
        F.col("circuit.circuitId").alias("circuit_id"),
        F.col("circuit.url").alias("circuit_url"),
        F.col("circuit.circuitName").alias("circuit_name"),
        "circuit_location",
        "race_date", "race_time", *session_dates,
    )


def flatten_fastest_laps(results: DataFrame) -> DataFrame:
    """Distinct fastest-lap facts per driver and round, leaves kept as text."""
    lap = parse_dict_text("FastestLap", FASTEST_LAP_OBJECT)
    return results.select(
        "season", "round",
        parse_dict_text("Driver", DRIVER_OBJECT)["driverId"].alias("driver_id"),
        parse_dict_text("Constructor", CONSTRUCTOR_OBJECT)["constructorId"].alias("constructor_id"),
        lap.alias("lap"),
    ).select(
        "season", "round", "driver_id", "constructor_id",
        F.col("lap.rank").alias("fastest_lap_rank"),
        F.col("lap.lap").alias("lap"),
        F.col("lap.Time.time").alias("time"),
        F.col("lap.AverageSpeed.speed").alias("average_speed"),
    ).distinct()


def flatten_results(results: DataFrame) -> DataFrame:
    """Results with driver and team ids and finish times beside the provider's points."""
    t = parse_dict_text("Time", TIME_OBJECT)
    return results.select(
        "position",
        F.col("positionText").alias("positiontext"),
        "points",
        parse_dict_text("Driver", DRIVER_OBJECT)["driverId"].alias("driver_id"),
        parse_dict_text("Constructor", CONSTRUCTOR_OBJECT)["constructorId"].alias("constructor_id"),
        "grid", "laps", "status",
        t["millis"].alias("absolute_millisecond"),
        t["time"].alias("relative_time"),
        "season", "round",
    )


def race_labels(schedule: DataFrame) -> DataFrame:
    """``Round <n>: <name>`` per calendar race; a null part is skipped."""
    return schedule.select(
        "season", "round",
        F.concat_ws("", F.lit("Round "), F.col("round").cast("string"), F.lit(": "), F.col("raceName"))
        .alias("racename_text"),
    )


def finish_seconds(results: DataFrame) -> DataFrame:
    """Whole seconds of each finish time: millisecond text integer-divided by 1000."""
    millis = parse_dict_text("Time", TIME_OBJECT)["millis"].try_cast("int")
    # Casting the quotient to int drops the fraction (7999 gives 7).
    return results.select(
        "season", "round", "number", (millis / F.lit(1000)).cast("int").alias("absolute_second")
    )


def circuit_locations(schedule: DataFrame) -> DataFrame:
    """Country, locality and decimal coordinates of each calendar race."""
    circuit = parse_dict_text("Circuit", CIRCUIT_OBJECT)
    return schedule.select("season", "round", circuit.alias("c")).select(
        "season", "round",
        F.col("c.circuitName").alias("circuit_name"),
        F.col("c.Location.country").alias("country"),
        F.col("c.Location.locality").alias("locality"),
        F.col("c.Location.lat").try_cast("decimal(9,6)").alias("latitude"),
        F.col("c.Location.long").try_cast("decimal(9,6)").alias("longitude"),
    )


def _races(archive: DataFrame, kind: str) -> DataFrame:
    envelope = F.from_json("body", ENVELOPE)
    return archive.filter(F.col("kind") == kind).select(
        envelope["MRData"]["RaceTable"]["Races"].alias("races")
    )


def explode_seasons(archive: DataFrame) -> DataFrame:
    """Season-list envelopes to one row per scheduled race."""
    races = _races(archive, "schedule").select(F.explode("races").alias("r"))
    return races.select(
        F.col("r.season").try_cast("int").alias("season"),
        F.col("r.round").try_cast("int").alias("round"),
        F.col("r.url").alias("url"),
        F.col("r.raceName").alias("race_name"),
        F.col("r.Circuit.circuitId").alias("circuit_id"),
        F.col("r.date").try_cast("date").alias("race_date"),
        F.col("r.time").alias("race_time"),
        F.col("r.Sprint").isNotNull().alias("has_sprint"),
    )


def explode_results(archive: DataFrame) -> DataFrame:
    """Result envelopes to one row per classified car of the envelope's first race.

    Envelopes of rounds not yet run hold no race and give no rows.
    """
    first = _races(archive, "results").select(F.get(F.col("races"), 0).alias("race"))
    cars = first.filter(F.col("race").isNotNull()).select(
        F.col("race.season").alias("race_season"),
        F.col("race.round").alias("race_round"),
        F.explode("race.Results").alias("x"),
    )
    return cars.select(
        F.col("race_season").try_cast("int").alias("season"),
        F.col("race_round").try_cast("int").alias("round"),
        F.col("x.number").try_cast("int").alias("number"),
        F.col("x.position").try_cast("int").alias("position"),
        F.col("x.positionText").alias("position_text"),
        F.col("x.points").try_cast("double").alias("points"),
        F.col("x.Driver.driverId").alias("driver_id"),
        F.col("x.Constructor.constructorId").alias("constructor_id"),
        F.col("x.grid").try_cast("int").alias("grid"),
        F.col("x.laps").try_cast("int").alias("laps"),
        F.col("x.status").alias("status"),
        F.col("x.Time.millis").try_cast("bigint").alias("millis"),
    )


def latest_readable(archive: DataFrame) -> DataFrame:
    """The latest readable response of each request (kind, season and round; nulls are equal).

    A response is readable if it holds a list of races, even an empty one.
    """
    races = F.from_json("body", ENVELOPE)["MRData"]["RaceTable"]["Races"]
    readable = archive.filter(races.isNotNull())
    last = readable.groupBy("kind", "season", "round").agg(F.max(F.struct("fetched_at", "response_id")).alias("last"))
    return readable.join(last.select("last.response_id"), "response_id", "left_semi").select(archive.columns)


def loaded_results(archive: DataFrame) -> DataFrame:
    """Result envelopes in the shape of the provider's result table, whose nested objects are text."""
    race = _races(archive, "results").select(F.get("races", F.lit(0)).alias("race"))
    cars = race.select("race.season", "race.round", F.explode("race.Results").alias("x"))
    types = {"number": "int", "position": "int", "points": "double", "grid": "int", "laps": "int"}
    return cars.select(
        *[F.col(f"x.{c}").try_cast(kind).alias(c) for c, kind in types.items()], "x.positionText", "x.status",
        *[F.to_json(f"x.{c}").alias(c) for c in ("Driver", "Constructor", "Time", "FastestLap")],
        *[F.col(c).try_cast("int").alias(c) for c in ("season", "round")])


def loaded_schedule(archive: DataFrame) -> DataFrame:
    """Season envelopes in the shape of the provider's calendar table, whose nested objects are text."""
    races = _races(archive, "schedule").select(F.explode("races").alias("r"))
    return races.select(
        *[F.col(f"r.{c}").try_cast("int").alias(c) for c in ("season", "round")], "r.url", "r.raceName", F.col("r.date").try_cast("date").alias("date"), "r.time",
        *[F.to_json(f"r.{c}").alias(c) for c in ("Circuit", "FirstPractice", "SecondPractice", "ThirdPractice", "Qualifying", "Sprint")])


def season_standings(results: DataFrame) -> DataFrame:
    """Races, wins, points and rank of every driver of a season, by the provider's own points."""
    totals = results.filter("driver_id is not null").groupBy("season", "driver_id").agg(
        F.count_distinct("round").alias("races"), F.count_if(F.col("position") == 1).alias("wins"), F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"))
    order = Window.partitionBy("season").orderBy(F.desc("points"))  # a season's drivers
    return totals.withColumn("rank", F.dense_rank().over(order).cast("bigint"))


def schedule_with_meeting(schedule: DataFrame, meetings: DataFrame) -> DataFrame:
    """Match calendar races to live-feed meetings by season and first-practice date.

    A left join on two keys: repeated meeting rows repeat the race, and a race
    without a match appears once with nulls.
    """
    flat = flatten_schedule(schedule).select("season", "round", "racename", "first_practice_date")
    live = meetings.select(
        F.col("year").alias("m_year"),
        F.split_part(F.col("date_start"), F.lit("T"), F.lit(1)).alias("m_first_day"),
        "meeting_key", "meeting_official_name",
    )
    joined = flat.join(
        live,
        (F.col("season") == F.col("m_year")) & (F.col("first_practice_date") == F.col("m_first_day")),
        "left",
    )
    return joined.select("season", "round", "racename", "first_practice_date",
                         "meeting_key", "meeting_official_name")


def last_completed_round(schedule: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Round of the run year's latest race strictly before the run date.

    No row when no race of the year has been run.
    """
    day = as_date(as_of)
    return (
        schedule.filter((F.col("season") == day.year) & (F.col("date") < F.lit(day)))
        .groupBy("season")
        .agg(F.max(F.struct("date", "round")).alias("last"))
        .select("season", F.col("last.round").alias("round"))
    )


def results_request_grid(schedule: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The (season, round) result requests to send to the archival provider.

    Every round that the calendar lists for an earlier season, and this season's
    rounds up to its last completed one.
    """
    day = as_date(as_of)
    past = schedule.filter((F.col("season") < day.year) & F.col("round").isNotNull()).select("season", "round").distinct()
    current = last_completed_round(schedule, day).select(
        "season", F.explode(F.sequence(F.lit(1), F.col("round"))).alias("round")
    )
    return past.unionByName(current).select(
        "season", "round",
        F.concat_ws("/", F.lit(""), F.col("season").cast("string"), F.col("round").cast("string"),
                    F.lit("results.json")).alias("url"),
    )


def provider_reconciliation(schedule: DataFrame, archived: DataFrame, meetings: DataFrame, results: DataFrame) -> DataFrame:
    """The archival provider's results beside the live feed's, for every car of a round.

    ``results`` is the live feed's race result.  A round is compared with each meeting
    that the calendar matches to it; without one it has archive cars only.  A car that
    holds several live places counts with its best place and the sum of their points.
    """
    matched = schedule_with_meeting(schedule, meetings).filter(F.col("meeting_key").isNotNull()).select(
        F.col("season").alias("m_season"), F.col("round").alias("m_round"), "meeting_key").distinct()
    known = schedule.select("season", "round").unionByName(archived.select("season", "round")).distinct()
    rounds = known.join(
        matched, F.col("season").eqNullSafe(F.col("m_season")) & F.col("round").eqNullSafe(F.col("m_round")), "left"
    ).select("season", "round", "meeting_key")

    provider = archived.filter(F.col("number").isNotNull()).groupBy(
        F.col("season").alias("a_season"), F.col("round").alias("a_round"), F.col("number").alias("driver_number")
    ).agg(F.min(F.struct(F.col("position").isNull().alias("unplaced"), "position", "points")).alias("archive"))
    live = results.filter(F.col("driver_number").isNotNull()).groupBy("meeting_key", "driver_number").agg(
        F.struct(F.min("position").alias("position"), F.sum("points").cast("bigint").alias("points")).alias("live"))

    keys = ["season", "round", "meeting_key", "driver_number"]
    sides = rounds.join(
        provider, F.col("season").eqNullSafe(F.col("a_season")) & F.col("round").eqNullSafe(F.col("a_round"))
    ).select(*keys, "archive").unionByName(rounds.join(live, "meeting_key").select(*keys, "live"), allowMissingColumns=True)
    cars = sides.groupBy(*keys).agg(F.max("archive").alias("archive"), F.max("live").alias("live"))
    equal = (F.col("archive.position") == F.col("live.position")) & (F.col("archive.points") == F.col("live.points"))
    return cars.select(
        *keys,
        F.col("archive.position").alias("archive_position"), F.col("live.position").alias("live_position"),
        F.col("archive.points").alias("archive_points"), F.col("live.points").alias("live_points"),
        F.coalesce(equal, F.lit(False)).alias("agree"),
    )
