"""Live timing with Structured Streaming.

Each live view is a streaming query whose state Spark keeps in its state store
between micro-batches, written through ``foreachBatch`` into a table of changes
(see :mod:`pitwall.sources.changes`):

* the query's checkpoint records which input files each batch read and the
  aggregation state after it, so a restart resumes where it stopped;
* the sink appends each batch's changed rows with its number and readers take the
  newest row of each key, so a batch replayed after a failure changes nothing.

Rows may arrive in any order over many batches, late and repeated ones
included; the aggregates (max over an ordering struct, min, counts, sets) are
order-insensitive and idempotent where the views need it, so the final table
equals the batch computation over all rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from pitwall import schemas
from pitwall.functions.columns import instant
from pitwall.operators import ingest, models, racecraft, summaries
from pitwall.sources import responses
from pitwall.sources.changes import BATCH, append_changes, newest, read_changes


def read_arrivals(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files that arrive under ``path``, as many a batch as Spark takes unless told."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


#: State store for the streaming aggregations: RocksDB keeps large state off
#: the JVM heap and checkpoints it incrementally.
STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_to_completion(
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> StreamingQuery:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    conf = stream.sparkSession.conf
    if not conf.get("spark.sql.streaming.stateStore.providerClass", None):
        conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE_PROVIDER)
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# -- live views ------------------------------------------------------------

def live_final_positions(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Final holder of each position per meeting, over race-session events.

    The batch operator runs unchanged on a stream: the race-session filter is a
    stream-static semi-join and the reduction a stateful ``max`` over an
    ordering struct, which is insensitive to arrival order and to repeats.
    """
    return ingest.final_positions(events, sessions)


def live_car_positions(events: DataFrame) -> DataFrame:
    """Each car's current position per session: its latest event (undated
    events last), ties to the least position with nulls last."""
    best = F.max(F.struct(
        F.col("date").isNotNull().alias("dated"),
        F.coalesce("date", F.lit("")).alias("date_key"),
        F.col("position").isNotNull().alias("placed"),
        (F.lit(0) - F.coalesce("position", F.lit(0))).alias("neg_position"),
        "meeting_key", "date", "position",
    )).alias("best")
    return events.groupBy("session_key", "driver_number").agg(best).select(
        "session_key", "driver_number",
        F.col("best.meeting_key").alias("meeting_key"), F.col("best.date").alias("date"),
        F.col("best.position").alias("position"),
    )


def live_best_laps(laps: DataFrame) -> DataFrame:
    """Each car's best lap so far and its distinct completed lap numbers.

    The lap-number set per car and session is bounded by the race distance.
    """
    return laps.groupBy("meeting_key", "session_key", "driver_number").agg(
        F.min("lap_duration").alias("best_duration"),
        F.collect_set("lap_number").alias("_laps"),
    ).select(
        "meeting_key", "session_key", "driver_number", "best_duration",
        F.size("_laps").cast("bigint").alias("laps_completed"),
    )


def live_lap_times(laps: DataFrame) -> DataFrame:
    """Least time and earliest readable start of every lap of every car."""
    return laps.groupBy("session_key", "driver_number", "lap_number").agg(
        F.min("lap_duration").alias("lap_duration"), F.min(instant("date_start")).alias("at"))


def live_weather_samples(samples: DataFrame) -> DataFrame:
    """One weather sample for each instant of a session; of several the one with the greatest date text."""
    timed = samples.select("session_key", instant("date").alias("at"), F.struct("date", "track_temperature", "rainfall").alias("value"))
    return timed.dropna(subset=["session_key", "at"]).groupBy("session_key", "at").agg(F.max("value").alias("value"))


WINDOW = "10 minutes"


def live_weather_windows(samples: DataFrame, watermark: str | None = None) -> DataFrame:
    """Ten-minute weather summaries per session, windows aligned to the hour.

    Without a watermark every window stays updatable, so a late sample still
    counts in its window; give a watermark when arrivals are known to be at
    most that late, to let Spark drop finished windows from its state.
    """
    timed = samples.withColumn("_at", F.col("date").try_cast("timestamp")).filter(F.col("_at").isNotNull())
    if watermark:
        timed = timed.withWatermark("_at", watermark)
    return timed.groupBy("session_key", F.window("_at", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).cast("bigint").alias("samples"),
        F.avg("air_temperature").alias("avg_air_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        F.max(F.col("rainfall") == 1).alias("_rain"),
    ).select(
        "session_key", F.col("w.start").alias("window_start"), "samples", "avg_air_temperature",
        "max_wind_speed", F.coalesce("_rain", F.lit(False)).alias("any_rain"),
    )


# -- runnable streams --------------------------------------------------------

def run_keyed_view(
    spark: SparkSession,
    view: DataFrame,
    keys: list[str],
    out_path: str,
    checkpoint: str,
    output_mode: str = "update",
) -> DataFrame:
    """Run a live view into a table of changes by ``keys``; return its newest rows.

    ``update`` emits a key whenever its aggregate changes; ``append`` (for a
    view with a watermark) emits each window once, when the watermark passes it.
    """
    run_to_completion(view, lambda batch, batch_id: append_changes(batch, out_path, batch_id), checkpoint, output_mode)
    return newest(read_changes(spark, out_path, view.schema), keys)


def run_live_timing_board(spark: SparkSession, laps: DataFrame, positions: DataFrame, weather: DataFrame, work: str) -> DataFrame:
    """The timing board from three streams that arrive in any order.

    Each stream keeps its own state: cars' positions, lap times and weather samples.  The
    board joins their newest rows, so a lap that comes before its weather, or long
    after it, meets it all the same, which no watermark could promise.
    """
    views = {
        "positions": (live_car_positions(positions), ["session_key", "driver_number"]),
        "lap_times": (live_lap_times(laps), ["session_key", "driver_number", "lap_number"]),
        "samples": (live_weather_samples(weather), ["session_key", "at"]),
    }
    return racecraft.timing_board(**{
        name: run_keyed_view(spark, view, keys, f"{work}/{name}", f"{work}/_checkpoint/{name}") for name, (view, keys) in views.items()})


def run_live_driver_standings(
    spark: SparkSession,
    events: DataFrame,
    sessions: DataFrame,
    meetings: DataFrame,
    drivers: DataFrame,
    work: str,
) -> DataFrame:
    """Standings kept current as position events arrive.

    The stream appends changed final positions; after each batch the standings are
    recomputed whole from the newest of them and the fixed dimensions, and appended
    as a snapshot under an identifier of their own.  The result is the last snapshot.
    """
    positions_path, standings_path = f"{work}/final_positions", f"{work}/driver_standings"
    seasons, dim_driver = models.season_meetings(meetings), models.dim_driver(drivers)

    def standings() -> DataFrame:
        finals = newest(read_changes(spark, positions_path, schemas.POSITION_DATA), ["meeting_key", "position"])
        return summaries.driver_standings(models.race_result(finals), seasons, dim_driver)

    def apply(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch.select(schemas.POSITION_DATA.fieldNames()), positions_path, batch_id)
        append_changes(standings().withColumn("_attempt", F.lit(uuid.uuid4().hex)), standings_path, batch_id)

    run_to_completion(live_final_positions(events, sessions), apply, f"{work}/_checkpoint")
    written = StructType([*standings().schema.fields, StructField("_attempt", StringType())])
    snapshots = read_changes(spark, standings_path, written)
    last = snapshots.agg(F.max(F.struct(BATCH, "_attempt")).alias("last")).first()["last"]
    if last is None:
        return standings()
    return snapshots.filter((F.col(BATCH) == last[0]) & (F.col("_attempt") == last[1])).drop(BATCH, "_attempt")


FAILED_SCHEMA = schemas.flat_schema("request_id bigint, session_key bigint, fetched_at timestamp, http_status int, error string")


def run_response_upsert(spark: SparkSession, stream: DataFrame, work: str, endpoint: str = "weather") -> DataFrame:
    """Streaming ingest of raw responses: the rows of each session's latest successful one.

    Every successful response is appended as one row with its records in an array, so
    a replay can't double them, and readers take the latest by fetch time and request
    id.  Failures are appended to a quarantine table; see :func:`failed_responses`.
    """
    schema = schemas.WEATHER_INFO if endpoint == "weather" else schemas.DRIVERS_DATA
    records = responses.json_records("body", schema).alias("records")

    def apply(batch: DataFrame, batch_id: int) -> None:
        mine = batch.filter(F.col("endpoint") == endpoint)
        good = responses.is_successful()
        append_changes(mine.filter(good).select("session_key", "fetched_at", "request_id", records), f"{work}/applied", batch_id)
        append_changes(mine.filter(~good).select(FAILED_SCHEMA.fieldNames()), f"{work}/quarantine", batch_id)

    run_to_completion(stream, apply, f"{work}/_checkpoint", output_mode="append")
    applied = StructType([*stream.select("session_key", "fetched_at", "request_id", records).schema.fields])
    latest = read_changes(spark, f"{work}/applied", applied).groupBy("session_key").agg(F.max_by("records", F.struct("fetched_at", "request_id")).alias("records"))
    return responses.typed_records(latest.select(F.explode("records").alias("rec")), schema)


def failed_responses(spark: SparkSession, work: str) -> DataFrame:
    """Failed requests that :func:`run_response_upsert` set apart, each once."""
    return read_changes(spark, f"{work}/quarantine", FAILED_SCHEMA).drop(BATCH).distinct()
