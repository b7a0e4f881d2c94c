"""Raw per-session API responses to feed rows.

Responses are landed before parsing (one row per request attempt), so a task
retry or a repeated action re-reads the landed text instead of calling the API
again.  Per session, only the latest successful response counts; failures are
reported apart and never become data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from pitwall import schemas
from pitwall.operators.ingest import race_sessions
from pitwall.sources.conform import convert

#: The endpoints fetched once per race session.
SESSION_ENDPOINTS = ["drivers", "weather"]


def json_records(body: str | Column, schema: StructType) -> Column:
    """A JSON-array body to an array of records, every field read as text.

    Reading leaves as text keeps quoted numbers (``"44"``) and bare numbers
    alike; :func:`typed_records` converts them to the declared types.  A missing
    field gives null and extra fields are ignored.  A body that isn't an array, such
    as an error object, holds no records.
    """
    text = F.col(body) if isinstance(body, str) else body
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    return F.when(text.rlike(r"^\s*\["), F.from_json(text, ArrayType(text_schema)))


def typed_records(
    records: DataFrame, schema: StructType, struct_col: str = "rec", keep: list[str] | None = None
) -> DataFrame:
    """Record fields converted to the declared types, plus any ``keep`` columns."""
    return records.select(
        *[convert(F.col(f"{struct_col}.{f.name}"), StringType(), f.dataType).alias(f.name)
          for f in schema.fields],
        *(keep or []),
    )


def is_successful() -> Column:
    """Whether a response has status 200 and an array as body."""
    return F.coalesce((F.col("http_status") == 200) & F.col("body").rlike(r"^\s*\["), F.lit(False))


def latest_successful(responses: DataFrame, endpoint: str, per: list[str] | None = None) -> DataFrame:
    """The body of the latest successful response of ``endpoint`` per session.

    ``responses`` are read from the files they landed in.  ``per`` names the columns of a
    finer request, such as one for each car of a session.  Success is status 200 with an
    array as body; the latest is the greatest fetch time, then request id, and repeated
    landed rows count once.

    The choice is made on fetch times and the rows' places in their files; the bodies
    are then picked by place, so none is aggregated or sorted to choose one.
    """
    per = per or ["session_key"]
    place = ["file", "row"]
    ok = responses.filter((F.col("endpoint") == endpoint) & is_successful()).select(
        *per, "fetched_at", "request_id", "body", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    chosen = ok.groupBy(*per).agg(F.max(F.struct("fetched_at", "request_id", *place)).alias("chosen"))
    return ok.join(chosen.select("chosen.file", "chosen.row"), place, "left_semi").select(*per, "body", "request_id")


def records_from_responses(responses: DataFrame, endpoint: str, schema: StructType, per: list[str] | None = None) -> DataFrame:
    """Feed rows parsed from the latest successful response of each request."""
    chosen = latest_successful(responses, endpoint, per)
    records = chosen.select(F.explode(json_records("body", schema)).alias("rec"))
    return typed_records(records, schema)


def drivers_from_responses(responses: DataFrame) -> DataFrame:
    """Driver rows (one per driver and session) from the drivers responses."""
    return records_from_responses(responses, "drivers", schemas.DRIVERS_DATA)


def weather_from_responses(responses: DataFrame) -> DataFrame:
    """Weather rows (one per sample) from the weather responses."""
    return records_from_responses(responses, "weather", schemas.WEATHER_INFO)


def laps_from_responses(responses: DataFrame) -> DataFrame:
    """Lap rows (one per car and lap) from the laps responses."""
    return records_from_responses(responses, "laps", schemas.LAPS_DATA)


def positions_from_responses(responses: DataFrame, per: list[str] | None = None) -> DataFrame:
    """Position events from the position responses."""
    return records_from_responses(responses, "position", schemas.POSITION_DATA, per)


def fetch_status(sessions: DataFrame, responses: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Attempts, final status and error of each race session's requests.

    One row per race session and endpoint; a session never requested shows 0
    attempts and ``ok`` false.  The session-by-endpoint grid is an ``explode``
    of a two-element array, not a cross join.
    """
    keys = race_sessions(sessions, as_of).select("session_key").distinct()
    grid = keys.select(
        F.explode(F.array(*[F.lit(e) for e in SESSION_ENDPOINTS])).alias("endpoint"), "session_key"
    )
    attempts = responses.filter(F.col("endpoint").isin(SESSION_ENDPOINTS)).groupBy(
        "session_key", "endpoint"
    ).agg(
        F.count_distinct("request_id").cast("bigint").alias("attempts"),
        F.max(F.struct(
            "fetched_at", "request_id", "http_status", "error",
            F.col("body").isNotNull().alias("has_body"),
        )).alias("last"),
    )
    joined = grid.join(attempts, ["session_key", "endpoint"], "left")
    return joined.select(
        "endpoint", "session_key",
        F.coalesce("attempts", F.lit(0).cast("bigint")).alias("attempts"),
        F.col("last.http_status").alias("http_status"),
        F.col("last.error").alias("error"),
        F.coalesce((F.col("last.http_status") == 200) & F.col("last.has_body"), F.lit(False)).alias("ok"),
    )
