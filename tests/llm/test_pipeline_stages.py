"""The corpus pipeline on the odd tables and on made-up repeated rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({"row": F.lit(1), "copies": F.lit(2), "lang_pred": F.lit(None).cast("string")})
    texts = docs.where("text rlike '[a-zA-Z]'").select("text").distinct().count()
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.keep(stage(spark, docs, odd), name)
        if name != "sharding":
            assert docs.columns == before.columns
        if name == "near_duplicates":
            assert 0.95 * texts <= docs.count() <= texts
    assert docs.select("shard").distinct().count() == 8


def test_texts_stay_when_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "a readable text", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id int, text string, lang string")
    assert sorted(x.doc_id for x in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [1, 2]


def test_one_of_repeated_rows_stays(spark):
    text = "one and the same text for all of them"
    rows = [(1, text), (1, text), (2, text), (None, text + " but for this ending that differs a lot"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(str(x.doc_id) for x in kept) == ["1", "3", "None"]


def test_stages_take_empty_tables_and_rows_of_nulls(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    nulls = spark.createDataFrame([tuple(None for _ in docs.columns)] * 2, docs.schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), odd).isEmpty()
        kept[name] = stage(spark, nulls, odd).count()
    # No language can be told without text; copies are reduced to one; a mix takes wordless documents never.
    assert kept == {"language": 0, "near_duplicates": 1, "decontamination": 2, "mixing": 0, "sharding": 2}
