"""Declared schemas of the feeds and of the built models.

All fields are nullable: the feeds are dirty and the models keep their nulls.
Instants stay ISO-8601 text; they are parsed only where a range filter needs it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def flat_schema(columns: str) -> StructType:
    """A flat, all-nullable schema from ``"name type, name type, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


MEETING_INFO = flat_schema(
    "meeting_name string, meeting_official_name string, location string, country_key int, "
    "country_code string, country_name string, circuit_key int, circuit_short_name string, "
    "date_start string, gmt_offset string, meeting_key bigint, year int, meeting_code string"
)

SESSION_INFO = flat_schema(
    "location string, country_key int, country_code string, country_name string, "
    "circuit_key int, circuit_short_name string, session_type string, session_name string, "
    "date_start string, date_end string, gmt_offset string, session_key bigint, "
    "meeting_key bigint, year int"
)

DRIVERS_DATA = flat_schema(
    "session_key bigint, meeting_key bigint, broadcast_name string, country_code string, "
    "first_name string, full_name string, headshot_url string, last_name string, "
    "driver_number int, team_colour string, team_name string, name_acronym string"
)

POSITION_DATA = flat_schema(
    "session_key bigint, meeting_key bigint, driver_number int, date string, position int"
)

LAPS_DATA = flat_schema(
    "meeting_key bigint, session_key bigint, driver_number int, i1_speed double, "
    "i2_speed double, st_speed double, date_start string, lap_duration double, "
    "is_pit_out_lap boolean, duration_sector_1 double, duration_sector_2 double, "
    "duration_sector_3 double, segments_sector_1 string, segments_sector_2 string, "
    "segments_sector_3 string, lap_number int"
)

WEATHER_INFO = flat_schema(
    "meeting_key bigint, session_key bigint, date string, air_temperature double, "
    "humidity double, pressure double, rainfall int, track_temperature double, "
    "wind_direction int, wind_speed double"
)

FEED_RESPONSES = flat_schema(
    "request_id bigint, endpoint string, url string, session_key bigint, "
    "fetched_at timestamp, http_status int, body string, error string"
)

RACE_RESULTS = flat_schema(
    "number int, position int, positionText string, points double, Driver string, "
    "Constructor string, grid int, laps int, status string, Time string, FastestLap string, "
    "season int, round int"
)

SEASON_SCHEDULE = flat_schema(
    "season int, round int, url string, raceName string, Circuit string, date date, "
    "time string, FirstPractice string, SecondPractice string, ThirdPractice string, "
    "Qualifying string, Sprint string"
)

ARCHIVE_RESPONSES = flat_schema(
    "response_id bigint, kind string, season int, round int, fetched_at timestamp, body string"
)

#: The six live-timing feeds a weekly refresh stages, by table name.
LIVE_FEEDS: dict[str, StructType] = {
    "meeting_info": MEETING_INFO,
    "session_info": SESSION_INFO,
    "drivers_data": DRIVERS_DATA,
    "position_data": POSITION_DATA,
    "laps_data": LAPS_DATA,
    "weather_info": WEATHER_INFO,
}

#: Every input table the package reads, by table name.
TABLES: dict[str, StructType] = {
    **LIVE_FEEDS,
    "feed_responses": FEED_RESPONSES,
    "race_results": RACE_RESULTS,
    "season_schedule": SEASON_SCHEDULE,
    "archive_responses": ARCHIVE_RESPONSES,
}

#: The ten descriptive driver columns kept by the driver history and dimension.
DRIVER_COLUMNS = [
    "broadcast_name",
    "country_code",
    "first_name",
    "full_name",
    "headshot_url",
    "last_name",
    "driver_number",
    "team_colour",
    "team_name",
    "name_acronym",
]
