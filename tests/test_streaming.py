"""Live views: after every row has arrived (over many micro-batches, out of
order, with a stop and restart from the checkpoint in between), each table
equals its reference result over the whole input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.operators import sql
from pitwall.operators.pitstops import pit_stops
from pitwall.plans import jobs
from pitwall.sources import changes
from pitwall.sources.tables import read_table
from pitwall.streaming import live

from helpers import assert_same_rows, normalise, spark_rows

FILES = 6


def _write_arrivals(spark, root, table, folder, parts):
    """Split ``table`` into ``FILES`` hashed arrival groups; write the groups in
    ``parts`` as Parquet files under ``folder`` (appending)."""
    df = read_table(spark, root, table)
    group = F.pmod(F.xxhash64(*df.columns, F.monotonically_increasing_id()), F.lit(FILES))
    tagged = df.withColumn("_g", group).filter(F.col("_g").isin(parts))
    tagged.repartition(len(parts), "_g").drop("_g").write.mode("append").parquet(folder)


def _run_in_two_starts(spark, root, table, scratch, build_and_run):
    folder = os.path.join(scratch, "arrivals")
    _write_arrivals(spark, root, table, folder, [0, 1, 2])
    stream = live.read_arrivals(spark, folder, schemas.TABLES[table], 1)
    build_and_run(stream)
    _write_arrivals(spark, root, table, folder, [3, 4, 5])
    stream = live.read_arrivals(spark, folder, schemas.TABLES[table], 1)
    return build_and_run(stream)


@pytest.fixture(params=["odd"])
def root(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _keyed(spark, scratch, view_fn, keys):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    return lambda stream: live.run_keyed_view(spark, view_fn(stream), keys, out, ck)


def test_live_final_positions(spark, root, scratch):
    sessions = read_table(spark, root, "session_info")
    run = _keyed(spark, scratch, lambda s: live.live_final_positions(s, sessions), ["meeting_key", "position"])
    result = _run_in_two_starts(spark, root, "position_data", scratch, run)
    assert normalise(spark_rows(result)) == normalise(spark_rows(jobs.final_positions(spark, root)))


def test_live_car_positions(spark, root, scratch):
    run = _keyed(spark, scratch, live.live_car_positions, ["session_key", "driver_number"])
    result = _run_in_two_starts(spark, root, "position_data", scratch, run)
    assert_same_rows(result, sql.reference_sql("live_car_positions"), root)


def test_live_best_laps(spark, root, scratch):
    run = _keyed(spark, scratch, live.live_best_laps, ["meeting_key", "session_key", "driver_number"])
    result = _run_in_two_starts(spark, root, "laps_data", scratch, run)
    assert_same_rows(result, sql.reference_sql("live_best_laps"), root)


def test_live_pit_stops(spark, root, scratch):
    run = _keyed(spark, scratch, pit_stops, ["session_key", "driver_number", "lap_number"])
    result = _run_in_two_starts(spark, root, "laps_data", scratch, run)
    assert_same_rows(result, sql.reference_sql("live_pit_stops"), root)


def test_live_timing_board(spark, root, scratch):
    """Weather and positions arrive in other orders than the laps, partly after a restart."""
    tables, work = ["laps_data", "position_data", "weather_info"], os.path.join(scratch, "work")
    for parts in ([0, 1, 2], [3, 4, 5]):
        for table in tables:
            _write_arrivals(spark, root, table, os.path.join(scratch, table), parts)
        streams = [live.read_arrivals(spark, os.path.join(scratch, t), schemas.TABLES[t], 2) for t in tables]
        result = live.run_live_timing_board(spark, *streams, work)
    assert_same_rows(result, sql.reference_sql("live_timing_board"), root)


def test_live_weather_windows(spark, root, scratch):
    run = _keyed(spark, scratch, live.live_weather_windows, ["session_key", "window_start"])
    result = _run_in_two_starts(spark, root, "weather_info", scratch, run)
    assert_same_rows(result, sql.reference_sql("live_weather_windows"), root)


def test_live_driver_standings(spark, root, scratch):
    statics = [read_table(spark, root, t) for t in ("session_info", "meeting_info", "drivers_data")]
    work = os.path.join(scratch, "work")

    def run(stream):
        return live.run_live_driver_standings(spark, stream, *statics, work)

    result = _run_in_two_starts(spark, root, "position_data", scratch, run)
    assert normalise(spark_rows(result)) == normalise(spark_rows(jobs.driver_standings(spark, root)))


def test_streaming_response_upsert(spark, root, scratch):
    work = os.path.join(scratch, "work")
    result = _run_in_two_starts(spark, root, "feed_responses", scratch,
                                lambda stream: live.run_response_upsert(spark, stream, work))
    assert normalise(spark_rows(result)) == normalise(spark_rows(jobs.weather_from_responses(spark, root)))
    quarantine = live.failed_responses(spark, work)
    failed = read_table(spark, root, "feed_responses").filter(
        (F.col("endpoint") == "weather") & ((F.col("http_status") != 200) | F.col("body").isNull()))
    assert quarantine.count() == failed.select("request_id").distinct().count()


def test_error_object_with_status_200_is_set_apart(spark, scratch):
    # Made-up responses: an error object follows the session's weather.
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    rows = [(1, 7, "weather", "2024-01-01 10:00:00", 200, '[{"session_key": 7}]', None), (2, 7, "weather", "2024-01-01 11:00:00", 200, '{"detail": "none"}', None)]
    table = spark.createDataFrame(rows, "request_id bigint, session_key bigint, endpoint string, fetched_at string, http_status int, body string, error string")
    table = table.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    table.write.parquet(source)
    result = live.run_response_upsert(spark, live.read_arrivals(spark, source, table.schema, 1), work)
    assert [x.session_key for x in result.collect()] == [7]
    assert [x.request_id for x in live.failed_responses(spark, work).collect()] == [2]


def test_interrupted_and_replayed_batches_change_nothing(spark, scratch):
    # Made-up rows; the second batch fails on its first write, after one of its rows.
    source, out, checkpoint = (os.path.join(scratch, x) for x in ("in", "out", "ck"))
    schema = spark.createDataFrame([], "k int, v int").schema
    for rows in ([(1, 1), (2, 1)], [(2, 5), (None, 3)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
    failing = [True]

    def sink(batch, batch_id):
        if batch_id and failing:
            failing.clear()
            changes.append_changes(batch.limit(1), out, batch_id)
            raise RuntimeError("lost")
        changes.append_changes(batch, out, batch_id)

    def run():
        stream = live.read_arrivals(spark, source, schema, 1)
        live.run_to_completion(stream.groupBy("k").agg(F.max("v").alias("v")), sink, checkpoint)

    with pytest.raises(Exception, match="lost"):
        run()
    run()
    sink(spark.createDataFrame([(2, 5)], schema), 1)
    assert {tuple(r) for r in changes.newest(changes.read_changes(spark, out, schema), ["k"]).collect()} == {(1, 1), (2, 5), (None, 3)}
    changes.compact(spark, out, schema, ["k"], out + "-compact")
    assert changes.read_changes(spark, out + "-compact", schema).count() == 3


def test_a_small_batch_writes_only_its_rows(spark, scratch):
    # Made-up keyed rows.
    out = os.path.join(scratch, "t")
    schema = spark.createDataFrame([], "k int, v string").schema
    changes.append_changes(spark.createDataFrame([(k, "a") for k in range(100)], schema), out, 0)
    changes.append_changes(spark.createDataFrame([(7, "b")], schema), out, 1)
    everything = changes.read_changes(spark, out, schema)
    assert everything.count() == 101
    assert {r.k for r in changes.newest(everything, ["k"]).collect() if r.v == "b"} == {7}


def test_weather_windows_with_a_watermark_emit_completed_windows(spark, scratch):
    # Made-up samples of one session, in time order: with a watermark each
    # window is emitted once, after the watermark has passed its end.
    folder = os.path.join(scratch, "samples")
    rows = [(1, 1, f"2030-03-01T10:{m:02d}:00+00:00", 20.0 + m, 50.0, 1000.0, m % 2, 30.0, 90, 1.0)
            for m in range(0, 45)]
    spark.createDataFrame(rows, schemas.WEATHER_INFO).coalesce(1).write.parquet(folder)
    stream = live.read_arrivals(spark, folder, schemas.WEATHER_INFO)
    view = live.live_weather_windows(stream, watermark="1 minute")
    result = live.run_keyed_view(spark, view, ["session_key", "window_start"], os.path.join(scratch, "out"),
                                 os.path.join(scratch, "ck"), output_mode="append")
    got = sorted((r.window_start.minute, r.samples) for r in result.collect())
    assert got[:3] == [(0, 10), (10, 10), (20, 10)]
