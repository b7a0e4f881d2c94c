"""Preparation of a training corpus, stage by stage.

Every stage takes the documents that the one before it kept.  Between stages the
documents are stored in the cluster's shared folder, so a failure repeats one stage
at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, language, mixing, sharding, simhash
from pitwall.llm.queries import weight_by_rank
from pitwall.llm.shared import keep
from pitwall.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised: those without any letter.

    Where no document names its language, none can be learned, and letters alone decide.
    """
    model = language.learn_languages(docs)
    if not model.langs:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model, docs.columns)
    return found.where(F.col("lang") != language.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat an id are told apart by their text, and of rows that repeat both
    one stays.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("digest"))
    grouped = keep(simhash.simhash_groups(docs.select(key.alias("id"), "text"), "id", "text", shingle=3, radius=3), "groups")
    rows = docs.select(F.struct("*").alias("row"), F.to_json(key, {"ignoreNullFields": "false"}).alias("key"))
    dropped = grouped.where("id <> component").select(F.to_json("id", {"ignoreNullFields": "false"}).alias("key")).distinct()
    kept = rows.join(dropped, "key", "left_anti")
    repeated = keep(grouped.where("id = component").groupBy("id").count().where("count > 1").select(F.to_json("id", {"ignoreNullFields": "false"}).alias("key")), "repeated")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "key", "left_anti").unionByName(rows.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    rows = docs.select(F.struct("*").alias("row"), F.to_json(F.struct("doc_id", F.xxhash64("text").alias("digest")), {"ignoreNullFields": "false"}).alias("key"))
    found = decontamination.find_passages(rows.select("key", "row.text"), spark.read.parquet(table_path(sf_dir, "benchmark")), ["key"])
    # Stored first: Spark then knows its size and sends it to the documents where it is small.
    dropped = keep(found.where(decontamination.is_contaminated()).select("row.key").distinct(), "contaminated")
    return rows.join(dropped, "key", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their weights: documents go, stay or are repeated."""
    thresholds = mixing.mixing_thresholds(mixing.measure(docs), weight_by_rank())
    taken = mixing.take(docs, thresholds, "source", mixing.digest("doc_id", "text"))
    return taken.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``shard`` (0 to 7) of each document; a column of that name is replaced."""
    bounds = sharding.shard_bounds(sharding.measure(docs), 8)
    return docs.withColumn("shard", sharding.shard_of(sharding.text_group("text"), bounds))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a tables folder through all stages."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
