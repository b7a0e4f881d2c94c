"""Drivers of two providers that share no key, matched by name and by the seats they held."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.archive import DRIVER_OBJECT, flatten_drivers, parse_dict_text
from pitwall.operators.racecraft import spelt_name


def name_words(name: str) -> list[str]:
    """A name's words in lower case, without accents, apostrophes and full stops."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    return re.sub(r"['’‘ʼ.]", "", plain).replace("-", " ").replace("‐", " ").replace("‑", " ").split()


def _with_words(names: DataFrame) -> DataFrame:
    """Adds the ``first`` word of ``name``, its ``initial`` and the ``others``; names without a word are dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [name_words(x) for x in batch.column(1).to_pylist()]
            kept = [i for i, x in enumerate(words) if x]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(kept, pa.int64())), pa.array([words[i][0] for i in kept], pa.string()),
                pa.array([words[i][0][0] for i in kept], pa.string()), pa.array([" ".join(words[i][1:]) for i in kept], pa.string())],
                names=["id", "first", "initial", "others"])

    return names.toDF("id", "name").dropna().distinct().mapInArrow(run, "id string, first string, initial string, others string")


def driver_identity_match(results: DataFrame, drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """The live feed's name of every archival driver, and how many seats (season and number) both held.

    Names agree if all words after the first are equal and the first ones are equal or
    one is the other's initial; they meet in a join on those words and the initial.  Of
    several agreeing people only one with more shared seats than the others is taken, seen
    from both sides, so nobody is matched twice and ties stay open.
    """
    person = F.lower(spelt_name("full_name"))
    people = drivers.filter("full_name is not null").groupBy(person.alias("person")).agg(F.min(spelt_name("full_name")).alias("full_name"))
    archived = flatten_drivers(results).filter("driver_id is not null")
    theirs = _with_words(archived.select("driver_id", F.concat_ws(" ", "given_name", "family_name"))).toDF("driver_id", "their_first", "initial", "others")
    ours = _with_words(people.select("person", "full_name")).toDF("person", "first", "initial", "others")
    same = (F.col("first") == F.col("their_first")) | (F.least(F.length("first"), F.length("their_first")) == 1)
    agreeing = theirs.join(ours, ["initial", "others"]).filter(same).select("driver_id", "person").distinct()

    seats = results.select(parse_dict_text("Driver", DRIVER_OBJECT)["driverId"].alias("driver_id"), "season", F.col("number").alias("driver_number")).distinct()
    seasons = sessions.select("session_key", F.col("year").alias("season")).distinct()
    held = drivers.select("session_key", "driver_number", person.alias("person")).join(seasons, "session_key").select("person", "season", "driver_number").distinct()
    shared = agreeing.join(seats, "driver_id").join(held, ["person", "season", "driver_number"]).groupBy("driver_id", "person").agg(F.count("*").alias("shared_seats"))
    pairs = agreeing.join(shared, ["driver_id", "person"], "left").fillna(0, ["shared_seats"])
    as_good = [F.count("*").over(Window.partitionBy(side).orderBy(F.desc("shared_seats"))) for side in ("driver_id", "person")]  # equal ones included
    matches = pairs.select("*", *[c.alias(name) for c, name in zip(as_good, ("theirs", "ours"))]).filter("theirs = 1 and ours = 1")
    return archived.select("driver_id").distinct().join(matches.join(people, "person"), "driver_id", "left").select("driver_id", "full_name", "shared_seats")
