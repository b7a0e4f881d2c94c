"""Pit stops, undercut attempts and the pace within stints, from the lap feed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import instant

CAR = ["session_key", "driver_number"]

#: A rival that stops at most so many laps later answers a stop.
ANSWER_LAPS = 3

#: What a further run must save in squared seconds to be worth a cut.
RUN_PENALTY = 2.0

#: Stints that are cut at once.
SIDE_BY_SIDE = 256


def pit_stops(laps: DataFrame) -> DataFrame:
    """Every pit stop of every car, with the lap into and the lap out of the pits.

    A car stopped before a lap if any of its rows for that lap says that it left the
    pits; on lap 1 it only started from there.  Each lap's time is the least of its rows.

    A car's laps in a session are gathered as a set, bounded by the race distance, so
    repeats and order change nothing.  The operator runs on a table as on a stream:
    a late lap then gives its car's stops anew, under the same keys.
    """
    lap = F.struct("lap_number", F.coalesce("is_pit_out_lap", F.lit(False)).alias("out"), "lap_duration")
    cars = laps.filter(F.col("lap_number").isNotNull()).groupBy(*CAR).agg(F.collect_set(lap).alias("laps"))
    left = F.filter("laps", lambda x: x["out"] & (x["lap_number"] > 1))
    numbers = F.array_sort(F.array_distinct(F.transform(left, lambda x: x["lap_number"])))

    def time_of(number: Column) -> Column:
        return F.array_min(F.transform(F.filter("laps", lambda x: x["lap_number"] == number), lambda x: x["lap_duration"]))

    stops = F.transform(numbers, lambda n, i: F.struct(
        n.alias("lap_number"), (i + 1).cast("bigint").alias("stop_number"),
        time_of(n - 1).alias("in_lap_duration"), time_of(n).alias("out_lap_duration")))
    return cars.select(*CAR, F.explode(stops).alias("stop")).select(*CAR, "stop.*")


def undercuts(laps: DataFrame) -> DataFrame:
    """Stops of a car shortly before a rival that was ahead, and who led once both had stopped.

    The rival must have started the car's lap into the pits earlier, and its next stop
    must come within ``ANSWER_LAPS`` laps.  ``gap_before`` and ``gap_after`` are how much earlier
    the rival started that lap and the lap after its own lap out of the pits.

    A rival's stop is dealt to the few laps that it may answer, so stops meet in an
    equi-join on session and lap, bounded by the number of cars.
    """
    stops = pit_stops(laps).select(*CAR, "lap_number")
    starts = laps.select(*CAR, "lap_number", instant("date_start").alias("at")).dropna().groupBy(*CAR, "lap_number").agg(F.min("at").alias("at"))

    def with_start(rows: DataFrame, car: str, lap: Column, name: str, how: str) -> DataFrame:
        keys = ["session_key", car, "started_lap"]
        return rows.withColumn("started_lap", lap).join(starts.toDF(*keys, name), keys, how).drop("started_lap")

    lap, answer = F.col("lap_number"), F.col("rival_lap")
    answers = stops.select("session_key", F.col("driver_number").alias("rival_number"), lap.alias("rival_lap"), F.explode(
        F.array(*[lap - i for i in range(1, ANSWER_LAPS + 1)])).alias("lap_number"))
    attempts = (
        with_start(stops, "driver_number", lap - 1, "own_before", "inner")
        .join(answers, ["session_key", "lap_number"])
        .groupBy(*CAR, "lap_number", "rival_number", "own_before").agg(F.min("rival_lap").alias("rival_lap"))
    )
    ahead = with_start(attempts, "rival_number", lap - 1, "rival_before", "inner").filter("rival_before < own_before")
    after = with_start(with_start(ahead, "driver_number", answer + 1, "own_after", "left"), "rival_number", answer + 1, "rival_after", "left")

    def seconds(own: str, rival: str) -> Column:
        return (F.unix_micros(own) - F.unix_micros(rival)) / 1e6

    return after.select(
        *CAR, "lap_number", "rival_number", "rival_lap", seconds("own_before", "rival_before").alias("gap_before"),
        seconds("own_after", "rival_after").alias("gap_after"), (seconds("own_after", "rival_after") < 0).alias("undercut"))


def best_cuts(times: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """For each row of padded ``times`` and each lap, where the best last run ending there begins.

    A row's best cost up to a lap is the least, over all beginnings of its last run, of the
    best cost before it, the run's squared differences from its mean, and the penalty.
    All rows are extended by one lap at a time.
    """
    rows, width = times.shape
    centred = np.where(np.arange(width) < lengths[:, None], times - times[:, :1], 0.0)
    total = np.concatenate((np.zeros((rows, 1)), np.cumsum(centred, axis=1)), axis=1)
    squares = np.concatenate((np.zeros((rows, 1)), np.cumsum(centred**2, axis=1)), axis=1)
    cost = np.zeros((rows, width + 1))
    begin = np.zeros((rows, width), np.int64)
    for end in range(1, width + 1):
        held = end - np.arange(end)
        spread = squares[:, end : end + 1] - squares[:, :end] - (total[:, end : end + 1] - total[:, :end]) ** 2 / held
        tried = cost[:, :end] + np.maximum(spread, 0) + penalty
        begin[:, end - 1] = tried.argmin(axis=1)
        cost[:, end] = tried.min(axis=1)
    return begin


def stint_pace_breaks(laps: DataFrame, penalty: float = RUN_PENALTY) -> DataFrame:
    """Runs of steady pace within each stint: the cut with the least squared error plus ``penalty`` a run.

    Stints begin at laps out of the pits.  Those laps, the laps before them and laps
    without a time are left out; a steady stint is one run.

    Stints, bounded by the race distance, are padded to equal length and cut side by
    side in Arrow batches.
    """
    timed = laps.filter(F.col("lap_number").isNotNull()).groupBy(*CAR, "lap_number").agg(F.min("lap_duration").alias("time"))
    stops = pit_stops(laps).groupBy(*CAR).agg(F.collect_list("lap_number").alias("stops"))
    lap = F.col("lap_number")
    placed = timed.dropna(subset=["time"]).join(stops, CAR, "left").withColumn("stops", F.coalesce("stops", F.array().cast("array<int>")))
    kept = placed.filter(~F.array_contains("stops", lap) & ~F.array_contains("stops", lap + 1))
    stints = kept.groupBy(*CAR, F.size(F.filter("stops", lambda x: x <= lap)).alias("stint")).agg(
        F.array_sort(F.collect_list(F.struct("lap_number", "time"))).alias("laps"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).value_lengths().to_numpy()
            order = np.argsort(sizes, kind="stable")  # little padding
            for at in range(0, len(order), SIDE_BY_SIDE):
                rows = order[at : at + SIDE_BY_SIDE]
                part = batch.take(pa.array(rows))
                laps, lengths = part.column(2).flatten(), sizes[rows]
                inside = np.arange(lengths.max()) < lengths[:, None]
                times = np.zeros(inside.shape)
                times[inside] = laps.field(1).to_numpy()
                begin, offsets = best_cuts(times, lengths, penalty), np.cumsum(lengths) - lengths
                runs = []
                for i, end in enumerate(lengths):
                    while end:
                        start = begin[i, end - 1]
                        runs.append((i, offsets[i] + start, offsets[i] + end - 1, times[i, start:end].mean()))
                        end = start
                row, first, last, mean = (np.array(x) for x in zip(*runs))
                yield pa.RecordBatch.from_arrays([
                    *[part.column(c).take(pa.array(row)) for c in (0, 1)], *[laps.field(0).take(pa.array(x)) for x in (first, last)],
                    pa.array(last - first + 1), pa.array(mean)], names=[*CAR, "first_lap", "last_lap", "laps", "mean_duration"])

    return stints.select(*CAR, "laps").mapInArrow(cut, "session_key bigint, driver_number int, first_lap int, last_lap int, laps bigint, mean_duration double")
