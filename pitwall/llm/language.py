"""Languages of a document as a mixture, estimated from letter trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from pitwall.llm.shared import scan_texts

BUCKETS = 1 << 16

#: Documents of each language that a model is fitted on, about; hashing picks them.
SAMPLE_DOCS = 5000

UNKNOWN = "und"

SHARES = ArrayType(StructType([StructField("lang", StringType()), StructField("share", DoubleType())]))


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """A number below ``BUCKETS`` for each letter with its neighbours; word ends count as one."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint32)
    at = np.flatnonzero(codes[1:-1]) + 1
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA77) ^ codes[at + 1] * np.uint32(0xC2B2AE3D)
    return (mixed * np.uint32(0x27D4EB2F) >> np.uint32(16)).astype(np.uint16)


class Model:
    """Probability of every trigram in each language."""

    def __init__(self, counts: dict[str, np.ndarray]) -> None:
        self.langs = sorted(counts)
        self.chance = np.stack([(counts[x] + 0.1) / (counts[x].sum() + 0.1 * BUCKETS) for x in self.langs], axis=1) if counts else np.zeros((BUCKETS, 0))
        self.log = np.log(self.chance)

    def shares(self, text: str | None, turns: int, penalty: float) -> tuple[list[tuple[str, float]], float]:
        """The document's languages with their proportions, largest first, and the score of the first.

        Expectation-maximisation fits the proportions of all languages.  Taken by
        size, they are then added one at a time for as long as the likelihood grows
        by more than ``penalty`` for each doubling of the length.  With a single
        language left, the score is its probability against the others.
        """
        grams, counts = np.unique(trigrams(text), return_counts=True)
        if not len(grams) or not self.langs:
            return [], 0.0
        chance, total = self.chance[grams], counts.sum()
        alone = counts @ self.log[grams]
        order, best = [int(alone.argmax())], alone.max()
        weights = np.ones(1)
        parts = self._fit(chance, counts, turns)
        for k in np.argsort(-parts):
            if k == order[0] or parts[k] * total < 1 or parts[k] < 0.01:
                continue
            tried = [*order, int(k)]
            fitted = self._fit(chance[:, tried], counts, turns)
            likelihood = counts @ np.log(chance[:, tried] @ fitted)
            if likelihood - best <= penalty * np.log2(total + 1):
                break
            order, best, weights = tried, likelihood, fitted
        found = sorted(((self.langs[k], float(w)) for k, w in zip(order, weights)), key=lambda x: (-x[1], x[0]))
        return found, float(1 / np.exp(alone - alone.max()).sum()) if len(found) == 1 else found[0][1]

    @staticmethod
    def _fit(chance: np.ndarray, counts: np.ndarray, turns: int) -> np.ndarray:
        weights = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(turns):
            weights = weights * (chance.T @ (counts / (chance @ weights))) / counts.sum()
        return weights


def last_digest(texts: int, wanted: int) -> int:
    """The signed 64-bit number below which about ``wanted`` of so many evenly spread digests lie."""
    return min((1 << 64) - 1, (wanted << 64) // max(1, texts)) - (1 << 63)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit trigram models on labelled documents.

    At most about ``sample_docs`` different texts of each language are read, and one at
    least.  They are those with the smallest hashes, so copies neither add to a text's
    weight nor keep others out.  Rows without text or language teach nothing; without
    any labelled row the model knows no language.
    """
    labelled = docs.select(F.col(f"`{lang_col}`").cast("string").alias("lang"), F.col(f"`{text_col}`").cast("string").alias("text")).where("lang is not null and text is not null")
    labelled = labelled.withColumn("digest", F.xxhash64("text"))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("digest").alias("texts"), F.min("digest").alias("least")).collect()  # one row for each language
    if not sizes:
        return Model({})
    last = F.create_map(*[F.lit(x).cast(kind) for found in sizes for x, kind in ((found.lang, "string"), (max(last_digest(found.texts, sample_docs), found.least), "bigint"))])
    chosen = labelled.where(F.col("digest") <= last[F.col("lang")]).select("lang", "text").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.setdefault(lang, np.zeros(BUCKETS, np.int64))
                held[lang] += np.bincount(trigrams(text.as_py()), minlength=BUCKETS)
        for lang, counts in held.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])], names=["lang", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()  # at most BUCKETS rows for each language
    return Model({lang: np.bincount(x["gram"], x["n"], BUCKETS) for lang, x in table.groupby("lang")})


def identify_languages(docs: DataFrame, model: Model, carry: list[str], text_col: str = "text", turns: int = 12, penalty: float = 4.0) -> DataFrame:
    """The languages of every document, from its whole text alone.

    Returns ``row`` (the columns of ``carry``), ``lang`` (the largest part, ``und`` for a
    text that is null or has no letter), ``score`` (0 to 1) and ``shares`` (all
    languages found, with their parts).  Ties go to the language that sorts first.
    Repeated rows are each answered; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers for each language

    def make():
        def work(texts: pa.Array) -> list[pa.Array]:
            found = [shared.value.shares(t.as_py(), turns, penalty) for t in texts]
            return [
                pa.array([x[0][0] if x else UNKNOWN for x, _ in found], pa.string()),
                pa.array([score for _, score in found], pa.float64()),
                pa.array([[{"lang": k, "share": w} for k, w in x] for x, _ in found], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))),
            ]

        return work

    return scan_texts(docs, carry, text_col, [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("shares", SHARES)], make)
