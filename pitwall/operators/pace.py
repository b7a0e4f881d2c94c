"""What slows and speeds cars: phases in which a whole field was slowed, and drivers told from their cars."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.racecraft import spelt_name


def slow_phases(laps: DataFrame, slow: float = 1.2) -> DataFrame:
    """Runs of two or more consecutive laps on which more than half of the cars were slow.

    A car is slow on a lap that takes ``slow`` times the median of its laps in the session or
    more.  ``slowdown`` is the mean of time by median over all cars' laps in the phase.

    Medians are taken car by car and phases from one row per lap of a session, so no task
    holds more than a race distance.
    """
    timed = laps.filter(F.col("lap_number").isNotNull()).groupBy("session_key", "driver_number", "lap_number").agg(
        F.min("lap_duration").alias("time")).dropna(subset=["time"])
    usual = timed.groupBy("session_key", "driver_number").agg(F.median("time").alias("usual"))
    field = timed.join(usual, ["session_key", "driver_number"]).groupBy("session_key", "lap_number").agg(
        F.count_if(F.col("time") >= slow * F.col("usual")).alias("slow"), F.count("*").alias("cars"), F.sum(F.col("time") / F.col("usual")).alias("ratios"))
    lap = Window.partitionBy("session_key").orderBy("lap_number")
    phases = field.filter("2 * slow > cars").withColumn("phase", F.col("lap_number") - F.row_number().over(lap))
    return phases.groupBy("session_key", "phase").agg(
        F.min("lap_number").alias("first_lap"), F.max("lap_number").alias("last_lap"), (F.sum("ratios") / F.sum("cars")).alias("slowdown"),
    ).filter("last_lap > first_lap").drop("phase")


def pace_observations(laps: DataFrame, drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Best lap of each car in each session, with its driver, season and team; incomplete ones are left out."""
    best = laps.filter("lap_duration > 0").groupBy("session_key", "driver_number").agg(F.min("lap_duration").alias("best"))
    name = spelt_name("full_name")
    listed = drivers.filter("full_name is not null and team_name is not null").groupBy("session_key", "driver_number").agg(
        F.min(F.struct(F.lower(name).alias("person"), "team_name")).alias("seat"))
    people = drivers.filter("full_name is not null").groupBy(F.lower(name).alias("person")).agg(F.min(name).alias("driver"))
    seasons = sessions.filter("year is not null").groupBy("session_key").agg(F.min("year").alias("season"))
    return best.join(listed, ["session_key", "driver_number"]).join(seasons, "session_key").select(
        "session_key", "best", "season", "seat.*").join(people, "person").select("session_key", "best", "driver", "season", "team_name")


def driver_car_effects(observations: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """What each driver and each car of a season contributes to pace, in seconds; less is faster.

    A best lap is a level of its session plus the driver's and the car's effect.  Effects
    minimise the squared errors plus the squared effects (ridge regression).  Conjugate
    gradients solve this: each step is one pass over the observations, which stay
    distributed with one row for each session.  Only the effects themselves, one number
    for each driver and car, are sent to the tasks and back.  No effect is further than
    ``tolerance`` from the solution.
    """
    spark = observations.sparkSession
    driver = F.struct(F.lit("driver").alias("kind"), F.lit(None).cast("int").alias("season"), F.col("driver").alias("name"))
    car = F.struct(F.lit("car").alias("kind"), "season", F.col("team_name").alias("name"))
    named = observations.select("session_key", "best", driver.alias("driver"), car.alias("car"))
    effects = named.select(F.explode(F.array("driver", "car")).alias("effect")).groupBy("effect").count().collect()  # the drivers and cars, not their laps
    if not effects:
        return spark.createDataFrame([], "kind string, season int, name string, effect double, observations bigint")
    count = np.array([x["count"] for x in effects])
    numbered = spark.createDataFrame([(i, tuple(x.effect)) for i, x in enumerate(effects)], "number int, effect struct<kind: string, season: int, name: string>")

    def number(side: str) -> DataFrame:
        return numbered.select(F.col("number").alias(side), *[F.col(f"effect.{c}").alias(f"{side}_{c}") for c in ("season", "name")]).filter(F.col("effect.kind") == side)

    drivers, cars = number("driver"), number("car")
    seats = named.select("session_key", "best", F.col("driver.name").alias("driver_name"), F.col("car.season").alias("car_season"), F.col("car.name").alias("car_name"))
    seats = seats.join(drivers.drop("driver_season"), "driver_name").join(cars, ["car_season", "car_name"])
    table = seats.groupBy("session_key").agg(F.collect_list(F.struct("driver", "car", "best")).alias("seats")).select("seats").checkpoint()

    def gather(vector: np.ndarray | None) -> np.ndarray:
        """Per effect, the sum of its observations' differences from their session's mean.

        The observations are the best laps or, with a vector, what its effects add up to.
        """
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(count))
            for batch in batches:
                held = batch.column(0).flatten()
                a, b = held.field(0).to_numpy(), held.field(1).to_numpy()
                value = held.field(2).to_numpy() if vector is None else vector[a] + vector[b]
                sizes = batch.column(0).value_lengths().to_numpy()
                session = np.repeat(np.arange(len(sizes)), sizes)
                value = value - (np.bincount(session, value, len(sizes)) / np.maximum(sizes, 1))[session]
                total += np.bincount(a, value, len(count)) + np.bincount(b, value, len(count))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(total)], names=["number", "total"])

        sums = table.mapInArrow(run, "number bigint, total double").groupBy("number").agg(F.sum("total").alias("total"))
        found = np.zeros(len(count))
        for x in sums.collect():  # one number for each effect
            found[x.number] = x.total
        return found

    effect = np.zeros(len(count))
    rest = gather(None)
    scaled = rest / (count + 1)
    step, fit = scaled, rest @ scaled
    while np.linalg.norm(rest) > tolerance:  # no effect is further from the solution than this
        change = gather(step) + step
        length = fit / (step @ change)
        effect, rest = effect + length * step, rest - length * change
        scaled = rest / (count + 1)
        fit, before = rest @ scaled, fit
        step = scaled + fit / before * step
    rows = [(*x.effect, float(e), x["count"]) for x, e in zip(effects, effect)]
    return spark.createDataFrame(rows, "kind string, season int, name string, effect double, observations bigint")
