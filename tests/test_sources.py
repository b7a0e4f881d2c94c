"""Sources and sinks: versioned tables, CSV landing and tolerant reads, schema
conforming, exports with an index, and the landing-area scan."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitwall import schemas
from pitwall.functions.columns import NULL_TOKENS
from pitwall.plans import jobs, pipeline
from pitwall.sources import conform, exports, landing, responses, versioned
from pitwall.sources.tables import read_table

from helpers import normalise, spark_rows


def _expected_landed(root, name):
    """The table's rows with missing-value tokens in text columns read as null."""
    rows = pq.read_table(f"{root}/{name}.parquet").to_pylist()
    return [tuple(None if isinstance(v, str) and v in NULL_TOKENS else v for v in r.values()) for r in rows]


def test_failed_write_keeps_the_current_version(spark, scratch):
    path = os.path.join(scratch, "t")
    versioned.replace_table(spark.createDataFrame([(1,), (2,)], "x int"), path)
    broken = spark.createDataFrame([(1,), (0,)], "x int").select(
        F.when(F.col("x") == 0, F.raise_error(F.lit("boom"))).otherwise(F.col("x")).alias("x"))
    with pytest.raises(Exception):
        versioned.replace_table(broken, path)
    assert sorted(r.x for r in versioned.read_latest(spark, path).collect()) == [1, 2]


def test_replace_table_keeps_only_the_new_load(spark, sf001, scratch):
    sessions = read_table(spark, sf001, "session_info")
    path = os.path.join(scratch, "sessions")
    versioned.replace_table(sessions, path)
    versioned.replace_table(sessions.filter(F.col("year") == 2026), path)
    got = normalise(spark_rows(versioned.read_latest(spark, path)))
    assert got == normalise(spark_rows(sessions.filter(F.col("year") == 2026)))


@pytest.mark.parametrize("folder,table", [("sf0.01", "laps_data"), ("odd", "laps_data"),
                                          ("odd", "drivers_data"), ("odd", "meeting_info")])
def test_landed_csv_round_trip(spark, scratch, folder, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    feed = read_table(spark, root, table)
    path = os.path.join(scratch, f"{table}.csv")
    assert landing.land_csv(feed, path) is not None
    assert landing.land_csv(feed.limit(0), path) is None
    got = landing.read_landed_csv(spark, path, schemas.TABLES[table])
    assert got.schema == schemas.TABLES[table]
    assert normalise(spark_rows(got)) == normalise(_expected_landed(root, table))
    assert len(glob.glob(os.path.join(path, "v*", "part-*.csv"))) >= 1


def test_tolerant_scan_pads_short_rows_and_skips_long_ones(spark, scratch):
    # Made-up CSV lines: 3 fields, 2 fields, 4 fields, a doubled quote, tokens.
    path = os.path.join(scratch, "dirty.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write("a,b,c\n1,x,2.5\n2,y\n3,z,1.0,extra\n4,\"say \"\"hi\"\", ok\",NA\n5,NULL,nan\n")
    schema = schemas.flat_schema("a int, b string, c double")
    got = spark_rows(landing.scan_csv_tolerant(spark, path, schema))
    assert sorted(got) == [(1, "x", 2.5), (2, "y", None), (4, 'say "hi", ok', None), (5, None, None)]


def test_tolerant_scan_of_corrupted_laps(spark, odd, scratch):
    laps = read_table(spark, odd, "laps_data")
    version = landing.land_csv(laps, os.path.join(scratch, "laps.csv"))
    header = ",".join(laps.columns)
    lines = spark.read.text(os.path.join(scratch, "laps.csv", version)).filter(F.col("value") != header)
    lap = F.regexp_extract("value", r",([^,]*)$", 1).try_cast("int")
    dirty = lines.select(
        F.when(F.pmod(lap, F.lit(50)) == 0, F.concat("value", F.lit(",x")))
        .when(F.pmod(lap, F.lit(50)) == 1, F.regexp_replace("value", r",[^,]*$", ""))
        .otherwise(F.col("value")).alias("value"))
    dirty.write.text(os.path.join(scratch, "dirty"))
    got = landing.scan_csv_tolerant(spark, os.path.join(scratch, "dirty"), schemas.LAPS_DATA, header=False)
    want = []
    for row in _expected_landed(odd, "laps_data"):
        n = row[-1]
        if n is not None and n % 50 == 0:
            continue
        want.append(row[:-1] + (None,) if n is not None and n % 50 == 1 else row)
    assert normalise(spark_rows(got)) == normalise(want)


def test_conform_schema_converts_and_fills(spark):
    df = spark.createDataFrame(
        [("1", "3.0", "2.5", "true"), ("2", "3.5", "abc", "x"), (None, "7", "1e3", None)],
        "a string, b string, c string, d string")
    schema = schemas.flat_schema("a bigint, b int, c double, d boolean, e string")
    got = spark_rows(conform.conform_schema(df, schema))
    assert got == [(1, 3, 2.5, True, None), (2, None, None, None, None), (None, 7, 1000.0, None, None)]


def test_lowercase_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "Time int, time_x int").toDF("Time", "TIME")
    with pytest.raises(ValueError):
        conform.lowercase_columns(df)


def test_export_has_unnamed_index_in_report_order(spark, sf001, scratch):
    standings = jobs.driver_standings(spark, sf001).filter(F.col("season") == 2026).distinct()
    path = os.path.join(scratch, "driver_standings.csv")
    version = exports.export_csv(standings, path, [F.asc("rank")])
    first_lines = [open(f).readline() for f in sorted(glob.glob(os.path.join(path, version, "part-*.csv")))]
    assert all(line.startswith(",season,full_name,") for line in first_lines if line)
    back = exports.read_export(spark, path, standings.schema).orderBy("idx").collect()
    assert [r.idx for r in back] == list(range(len(back)))
    ranks = [r["rank"] for r in back]
    assert ranks == sorted(ranks)
    assert normalise([tuple(r)[1:] for r in back]) == normalise(spark_rows(standings))


def test_export_job_reads_back_all_rows(spark, sf001):
    got = pipeline.export_csv(spark, sf001)
    assert got.columns[0] == "idx"
    assert got.count() == jobs.driver_standings(spark, sf001).filter("season = 2026").distinct().count()


def test_scan_landing_reports_each_feed(spark, sf001):
    rows = {r.table_name: r for r in pipeline.scan_landing(spark, sf001).collect()}
    assert set(rows) == set(schemas.LIVE_FEEDS)
    for name, schema in schemas.LIVE_FEEDS.items():
        assert rows[name].row_count == read_table(spark, sf001, name).count()
        assert rows[name].columns == ",".join(schema.fieldNames())


def test_retry_after_an_uncommitted_attempt(spark, scratch):
    # A made-up leftover: an attempt wrote the folder of version "run-1" and died
    # before committing.  The retry must commit beside it and never read it.
    path = os.path.join(scratch, "history")
    spark.createDataFrame([(99,)], "x int").write.parquet(os.path.join(path, "run-1"))
    folder = versioned.write_version(spark.createDataFrame([(1,)], "x int"), path, version="run-1")
    assert folder != "run-1" and folder.startswith("run-1.")
    assert versioned.has_version(spark, path, "run-1")
    assert [r.x for r in versioned.read_latest(spark, path).collect()] == [1]


def test_empty_write_is_left_uncommitted(spark, scratch):
    path = os.path.join(scratch, "staged")
    versioned.write_version(spark.createDataFrame([(1,)], "x int"), path)
    assert versioned.write_version(spark.createDataFrame([], "x int"), path, skip_empty=True) is None
    assert [r.x for r in versioned.read_latest(spark, path).collect()] == [1]


def test_line_breaks_survive_landing_and_export(spark, scratch):
    # Made-up text with a line break, quotes and commas.
    schema = StructType([StructField("n", LongType()), StructField("t", StringType())])
    rows = [(1, "a\nb"), (2, 'say "x, y"'), (3, " c ")]
    df = spark.createDataFrame(rows, schema)
    landing.land_csv(df, f"{scratch}/landed")
    assert sorted(map(tuple, landing.read_landed_csv(spark, f"{scratch}/landed", schema).collect())) == rows
    exports.export_csv(df, f"{scratch}/export", [F.asc("n")])
    assert sorted(map(tuple, exports.read_export(spark, f"{scratch}/export", schema).collect())) == [(i, *r) for i, r in enumerate(rows)]


def test_rows_with_empty_surplus_fields_are_skipped(spark, scratch):
    # Deliberately malformed lines, made up for this test.
    lines = ["n,t,u", "1,x,1.0", "2,y,1.0,", "3,z", '4,"a, ""b""",', '5,"a,b",c,,', "6"]
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/rows.csv", "w") as file:
        file.write("\n".join(lines) + "\n")
    schema = StructType([StructField("n", LongType()), StructField("t", StringType()), StructField("u", StringType())])
    read = landing.scan_csv_tolerant(spark, f"{scratch}/csv", schema)
    assert sorted(map(tuple, read.collect())) == [(1, "x", "1.0"), (3, "z", None), (4, 'a, "b"', None), (6, None, None)]
    assert read.select("n").count() == 4


def test_staged_tables_hold_the_landed_values(spark, scratch):
    # Made-up feed; the newest write counts even when the clock went back.
    df = spark.createDataFrame([(1, "2026-01-02T03:04:05+00:00", "a\nb"), (2, None, "c")], "n int, at string, t string")
    landing.land_csv(df, f"{scratch}/landing/feed.csv")
    assert [tuple(r) for r in landing.scan_landing(spark, f"{scratch}/landing", f"{scratch}/staged").collect()] == [("feed", 2, "n,at,t")]
    staged = versioned.read_latest(spark, f"{scratch}/staged/feed")
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, df.collect()))


def test_newest_version_wins_whatever_the_clock_says(spark, scratch, monkeypatch):
    earlier = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)

    class EarlierClock(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return earlier

    versioned.write_version(spark.range(1), f"{scratch}/t", version="first")
    monkeypatch.setattr(versioned.dt, "datetime", EarlierClock)
    versioned.write_version(spark.range(2), f"{scratch}/t", version="again")
    assert versioned.read_latest(spark, f"{scratch}/t").count() == 2


def test_latest_response_is_chosen_without_sorting_bodies(spark, scratch):
    # Made-up responses, landed twice; the last one is an error object sent with status 200.
    at = dt.datetime(2026, 1, 1)
    rows = [(i, "laps", 7, at, 200, f' [{{"session_key": "7", "lap_number": {i}}}]') for i in (4, 3)] + [(9, "laps", 7, at, 200, '{"detail": "none"}')]
    spark.createDataFrame(rows, "request_id bigint, endpoint string, session_key bigint, fetched_at timestamp, http_status int, body string").write.parquet(f"{scratch}/raw")
    spark.read.parquet(f"{scratch}/raw").write.mode("append").parquet(f"{scratch}/raw")
    found = responses.laps_from_responses(spark.read.parquet(f"{scratch}/raw"))
    assert [(r.session_key, r.lap_number) for r in found.collect()] == [(7, 4)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    assert not [line for line in plan if ("Aggregate" in line or "Sort " in line or "Window" in line) and "body" in line]


def test_columns_are_profiled_by_short_entries(spark):
    schema = "n int, x double, t string, at timestamp, d decimal(5,2), b boolean"
    # In Berlin these two instants have the same local time.
    twice = [dt.datetime(2025, 10, 26, hour, 30, tzinfo=dt.timezone.utc) for hour in (0, 1)]
    rows = [(1, 0.0, "a", twice[0], None, True), (1, -0.0, "a ", twice[1], None, False), (None, float("nan"), "", None, None, True),
            (2, float("nan"), None, None, None, None), (2, float("nan"), None, None, None, None)]
    tables = {"full": spark.createDataFrame(rows, schema), "empty": spark.createDataFrame([], schema)}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = landing.profile_columns(tables)
        counts = {(r.table_name, r.column_name): tuple(r)[2:] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert counts == {("full", "n"): (5, 4, 2), ("full", "x"): (5, 5, 2), ("full", "t"): (5, 3, 3), ("full", "at"): (5, 2, 2),
                      ("full", "d"): (5, 0, 0), ("full", "b"): (5, 3, 2)} | {("empty", c): (0, 0, 0) for c in tables["empty"].columns}
    grouped = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "Aggregate(keys=[" in line and "keys=[]" not in line]
    assert grouped and all(line.split("keys=[")[1].split("]")[0].count("#") == 2 for line in grouped)
