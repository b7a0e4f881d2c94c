"""Jobs over the corpus tables: each takes a session and a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import clusters, decontamination, language, licenses, mixing, packing, personal_data, sharding, simhash, tokens, url_filter
from pitwall.sources.tables import table_path

#: Rules of the page filter: host, then the beginning of a path.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Weights that sources get in turn, by name.
WEIGHTS = [5, 2, 1]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def weight_by_rank() -> Column:
    """The weight of a source from its place among all sources."""
    return F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("rank") % len(WEIGHTS) + 1).cast("int"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by id, that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its url."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_read(spark, root, "pages"), rules).withColumnRenamed("id", "page_id")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    mixed = mixing.mix_sources(_read(spark, root, "documents"), weight_by_rank())
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    grouped = simhash.simhash_groups(_read(spark, root, "documents"))
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = decontamination.find_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    return found.select("row.doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"))


def shard_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts stay together."""
    placed = sharding.shard_documents(_read(spark, root, "documents"), 8)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never sees the held-out ones."""
    docs = _read(spark, root, "documents")
    model = language.learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs, model, ["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "shares")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind and digests of the places."""
    found = personal_data.find_personal_data(_read(spark, root, "documents"))
    found = found.withColumn("held", F.transform("base", lambda x: x.kind))
    counts = [(F.size("held") - F.size(F.array_remove("held", i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x.kind), x.start, x.end)))

    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    return tokens.count_tokens(_read(spark, root, "documents"), ["doc_id"], tokens.default_ranks()).select("row.doc_id", "n_tokens", "line_tokens")


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    notices = spark.createDataFrame(licenses.standard_templates(), "license string, text string")
    return licenses.scan_licenses(_read(spark, root, "documents"), notices).withColumnRenamed("id", "doc_id")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Nearest of 16 centroids for every embedding, with the spread of its cluster."""
    found = clusters.cluster_vectors(_read(spark, root, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 4096 tokens: where every piece of every document lies."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack_documents(_read(spark, root, "documents"), ["doc_id"], vocabulary)
    return packed.select("row.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
