"""What the child feeds of race sessions hold and lack."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import instant
from pitwall.operators.ingest import race_sessions

CAR_FEEDS = ["drivers", "positions", "laps"]


def feed_coverage(
    sessions: DataFrame, drivers: DataFrame, positions: DataFrame, laps: DataFrame, weather: DataFrame, as_of: dt.date | str
) -> DataFrame:
    """Rows, cars and holes of every race session in each child feed, also where nothing arrived.

    ``missing_cars`` are those that another feed has for the session.  ``holes`` are, for laps,
    the lap numbers up to a car's greatest that no row has and, for weather, the whole
    minutes of the session without a sample.

    Each feed is first reduced to its cars (or minutes), so a session with very many rows
    is combined before the shuffle.
    """
    wanted = race_sessions(sessions, as_of).groupBy("session_key").agg(
        F.min(instant("date_start")).alias("start"), F.max(instant("date_end")).alias("end"))
    numbered = laps.groupBy("session_key", "driver_number", "lap_number").agg(F.count("*").alias("n"))
    per_car = {
        "drivers": drivers.groupBy("session_key", "driver_number").agg(F.count("*").alias("n"), F.lit(0).alias("holes")),
        "positions": positions.groupBy("session_key", "driver_number").agg(F.count("*").alias("n"), F.lit(0).alias("holes")),
        "laps": numbered.groupBy("session_key", "driver_number").agg(
            F.sum("n").alias("n"), (F.greatest(F.coalesce(F.max("lap_number"), F.lit(0)), F.lit(0)) - F.count_if(F.col("lap_number") > 0)).alias("holes")),
    }
    listed = None
    for feed, cars in per_car.items():
        cars = cars.select("session_key", "driver_number", F.lit(feed).alias("feed"), "n", "holes")
        listed = cars if listed is None else listed.unionByName(cars)
    seen = listed.groupBy("session_key", "driver_number").agg(
        *[F.sum(F.when(F.col("feed") == feed, F.col("n"))).alias(feed) for feed in CAR_FEEDS], F.sum("holes").alias("holes"))
    held = seen.groupBy("session_key").agg(
        F.count("*").alias("all_cars"), F.sum("holes").alias("lap_holes"),
        *[F.sum(feed).alias(f"{feed}_rows") for feed in CAR_FEEDS], *[F.count(feed).alias(f"{feed}_cars") for feed in CAR_FEEDS])

    minutes = F.greatest(F.floor((F.unix_micros("end") - F.unix_micros("start")) / 60_000_000), F.lit(0))
    minute = F.floor((F.unix_micros(instant("date")) - F.unix_micros("start")) / 60_000_000)
    sampled = (
        weather.select("session_key", "date").join(wanted, "session_key")
        .groupBy("session_key", F.when((minute >= 0) & (minute < minutes), minute).alias("minute")).agg(F.count("*").alias("n"))
        .groupBy("session_key").agg(F.sum("n").alias("weather_rows"), F.count("minute").alias("sampled"))
    )

    def known(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    none = F.lit(None).cast("bigint")
    rows = [
        F.struct(F.lit(feed).alias("feed"), known(f"{feed}_rows").alias("row_count"), known(f"{feed}_cars").alias("cars"),
                 (known("all_cars") - known(f"{feed}_cars")).alias("missing_cars"), (known("lap_holes") if feed == "laps" else none).alias("holes"))
        for feed in CAR_FEEDS
    ]
    rows.append(F.struct(F.lit("weather").alias("feed"), known("weather_rows").alias("row_count"), none.alias("cars"), none.alias("missing_cars"),
                         (minutes - known("sampled")).cast("bigint").alias("holes")))
    joined = wanted.join(held, "session_key", "left").join(sampled, "session_key", "left")
    return joined.select("session_key", F.inline(F.array(*rows)))
