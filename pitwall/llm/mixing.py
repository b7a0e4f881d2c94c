"""Mixing sources to target weights by hash thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.shared import keep

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Bits of the hash that one histogram resolves, and how many histograms follow each other.
BITS, TURNS = 12, 5


def word_count(text: str) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size`` and ``weight``.
    The sources share ``share`` times all words by weight; none gets more than
    ``most`` times its own, and what it leaves goes to the others by weight.  Sources
    fill up in the order of size over weight, so the level at which the rest share
    follows from running sums over the sources.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    summed = sizes.select(
        "*",
        F.coalesce(F.sum("source_size").over(order), F.lit(0)).alias("full"),
        F.coalesce(F.sum("weight").over(order), F.lit(0)).alias("passed"),
        F.sum("source_size").over(every).alias("total"),
        F.sum("weight").over(every).alias("weights"),
    )
    level = (share * F.col("total") - most * F.col("full")) / (F.col("weights") - F.col("passed"))
    leveled = summed.withColumn("level", F.when(level * F.col("weight") <= most * F.col("source_size"), level))
    return leveled.withColumn("level", F.max("level").over(every)).select(
        "source", "source_size", F.least(most * F.col("source_size"), F.coalesce(F.col("level") * F.col("weight"), most * F.col("source_size"))).cast("double").alias("target")
    )


def digest(id_col: str, text_col: str) -> Column:
    """The hash that a document is taken by."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``id``, ``source``, ``digest`` and ``size`` in words of every document, stored."""
    return keep(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"), digest(id_col, text_col).alias("digest"), word_count(text_col).alias("size")), "sizes")


def mixing_thresholds(sized: DataFrame, weight: Column, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How much of each source a mix takes, and below which hash it takes a document once more.

    ``sized`` is what :func:`measure` returns; ``weight`` is a column over ``rank``, the
    source's 0-based place by code point with null last.  One row per source.

    Thresholds come from histograms of words by source and hash.  Only the bucket on the
    boundary is looked at again, more finely, until it holds a single hash.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    wanted = targets(ranked.withColumn("weight", weight.cast("double")).drop("rank"), share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    edge = wanted.select(F.col("source").alias("origin"), "source_size", "target", epochs.alias("epochs")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    edge = keep(edge.withColumns({"partly": F.col("rest") > 0, "prefix": F.lit(0).cast("bigint"), "words": F.lit(0).cast("bigint")}), "targets")
    place = F.shiftrightunsigned("digest", 64 - BITS * TURNS)
    for turn in range(1, TURNS + 1):
        bits = BITS * (TURNS - turn)
        inside = sized.where("size > 0").join(edge.where("partly"), F.col("source").eqNullSafe(F.col("origin"))).where(F.shiftright(place, bits + BITS) == F.col("prefix"))
        histogram = inside.groupBy("source", "rest", F.shiftright(place, bits).alias("bucket")).agg(F.sum("size").alias("held"))
        below = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
        crossed = histogram.withColumn("below", below).where("below <= rest").groupBy("source").agg(F.max(F.struct("bucket", "below", "held")).alias("at"))
        edge = keep(
            edge.join(crossed, F.col("source").eqNullSafe(F.col("origin")), "left").select(
                "origin", "source_size", "target", "epochs", (F.col("rest") - F.coalesce("at.below", F.lit(0))).alias("rest"), "partly", F.coalesce("at.bucket", F.lit(0)).alias("prefix"), F.col("at.held").alias("words")
            ),
            "thresholds",
        )
    return edge


def take(docs: DataFrame, thresholds: DataFrame, source_col: str, hashed: Column) -> DataFrame:
    """``row`` (all columns of ``docs``), ``copies`` to take, ``source_size`` and ``target``; no document is moved but to meet its source's threshold."""
    place = F.shiftrightunsigned(hashed, 64 - BITS * TURNS)
    known = docs.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").alias("source"), place.alias("place"))
    below = (F.col("place") < F.col("prefix")) | ((F.col("place") == F.col("prefix")) & (F.col("rest") * 2 > F.col("words")))
    return known.join(thresholds, F.col("source").eqNullSafe(F.col("origin"))).select("row", (F.col("epochs") + (F.col("partly") & below).cast("int")).alias("copies"), "source_size", "target")


def mix_sources(docs: DataFrame, weight: Column, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document goes into a mix in which sources have given weights.

    Returns ``id``, ``size`` in words, ``source_size``, ``target`` (words wanted from the
    source) and ``copies``.  Every document is taken ``floor(target / source_size)`` times,
    and those whose hash lies under the source's threshold once more.  So a source
    misses its target by half a document at most, nothing is sorted, and a rerun takes
    the same documents.

    A null text has no words; a null source is a source; rows that repeat both id and
    text are taken or left together.  An empty table gives an empty result.
    """
    sized = measure(docs, id_col, text_col, source_col)
    taken = take(sized, mixing_thresholds(sized, weight, share, most), "source", F.col("digest"))
    return taken.select("row.id", "row.size", "source_size", "target", "copies")
