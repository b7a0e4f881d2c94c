"""Spelling variants: words of a corpus that are one edit from a much more frequent one.

Words are laid out as matrices of code points, padded to equal length, and compared tile
by tile.  Two words are one edit apart if their common beginning and common ending
together reach the longer word's length less one.  One of the two then covers half the
word, so only words that share a half need to meet in a tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import LOWER, keep, slices

#: Runs of basic and Western European letters.
LETTERS = "[A-Za-zÀ-ÿ]+"

#: Letters in a bucket of words, about, and the number from which it is cut into blocks.
BUCKET_LETTERS, BLOCK_LETTERS = 1 << 13, 1 << 15

#: Letters compared at once.
CELLS = 1 << 21


def count_words(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """Each different ``word`` of all texts with its number of occurrences ``n``; A-Z are lower-cased.

    A null text has no words.  Words are counted within each batch first, so frequent
    ones reach the shuffle as a few rows.
    """
    find = re.compile(pattern).findall

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                held: Counter[str] = Counter()
                for text in batch.column(0):
                    held.update(find((text.as_py() or "").encode().translate(LOWER).decode()))
                yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def single_edits(left: list[str], right: list[str], longer: int, front: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs one edit apart whose longer word has ``longer`` code points.

    With ``front``, of those that share their first half; else of those that share their
    last half only.  So every pair is found on one side exactly.
    """
    def common(a: list[str], b: list[str]) -> np.ndarray:
        a, b = (np.array(x, f"U{longer}").view(np.uint32).reshape(len(x), longer) for x in (a, b))
        same = a[:, None] == b
        return np.where(same.all(axis=2), longer, same.argmin(axis=2))

    found, half = [], longer // 2
    size = np.array([len(w) for w in right])
    step = max(1, CELLS // (longer * max(1, len(right))))
    backward = [w[::-1] for w in right]
    for at in range(0, len(left), step):
        part = left[at : at + step]
        own = np.array([len(w) for w in part])[:, None]
        shorter = np.minimum(own, size)
        prefix = np.minimum(common(part, right), shorter)
        suffix = np.minimum(common([w[::-1] for w in part], backward), shorter)
        near = (np.maximum(own, size) == longer) & (prefix + suffix >= longer - 1) & ((prefix < longer) | (own != size))
        i, j = np.nonzero(near & ((prefix >= half) == front))
        found.append((i + at, j))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _compare(tile: pa.Table) -> pa.Table:
    """Near words of one tile, in both directions."""
    words, n = tile["word"].to_pylist(), tile["n"].to_numpy()
    block, longer, front = (tile[c].to_numpy() for c in ("block", "longer", "front"))
    first, last = tile["i"][0].as_py(), tile["j"][0].as_py()
    pairs = []
    for size, side in set(zip(longer.tolist(), front.tolist())):
        same = (longer == size) & (front == side)
        a, b = np.flatnonzero(same & (block == first)), np.flatnonzero(same & (block == last))
        i, j = single_edits([words[x] for x in a], [words[x] for x in b], size, side)
        i, j = a[i], b[j]
        pairs.append((i, j))
        if first != last:
            pairs.append((j, i))
    i, j = (np.concatenate(x) for x in zip(*pairs))
    word = tile["word"].combine_chunks()
    return pa.table({"word": word.take(pa.array(i)), "near": word.take(pa.array(j)), "near_n": pa.array(n[j])})


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` (with its count ``near_n``) that are one edit apart.

    ``words`` has different words with their counts ``n``.  A word enters by its first and by
    its last half, once for each length the pair's longer word may have.  Buckets with a
    very common half are cut into blocks, and every two blocks form a tile.
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    buckets = ceil(4 * letters / BUCKET_LETTERS) or 1
    half = F.floor(F.col("longer") / 2).cast("int")
    keyed = (
        words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer"))
        .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
        .withColumn("half", F.when(F.col("front"), F.substring("word", F.lit(1), half)).otherwise(F.reverse(F.substring(F.reverse("word"), F.lit(1), half))))
        .select("word", "n", "longer", "front", F.pmod(F.xxhash64("longer", "front", "half"), F.lit(buckets)).alias("bucket"))
    )
    blocks = keyed.groupBy("bucket").agg(F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS).cast("int").alias("blocks"))
    placed = keyed.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "longer", "front", "word", "n"
    )
    return tiles.groupBy("bucket", "i", "j").applyInArrow(_compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` from ``form`` to form until the last, ``root``; each turn doubles the steps."""
    hops = keep(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        hops = keep(hops.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if hops.where("moved").isEmpty():
            return hops.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", pattern: str = LETTERS, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every word of the corpus with the more frequent word that it is a variant of.

    Takes words of at least ``least_length`` code points that occur ``least_count`` times or
    more.  A word's ``form`` is the most frequent word one edit away (the first in
    code-point order of equally frequent ones), if that is at least ``ratio`` times (2 or
    more) as frequent, else null.  ``root`` is the last form of the chain, the word itself
    if it has none.  Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts have no words; repeated rows count each time; an empty table
    gives an empty result.
    """
    if least_length < 2 or ratio < 2:
        raise ValueError("least_length and ratio must be 2 or more")
    words = keep(count_words(docs, text_col, pattern).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    much = -F.col("best.less") >= ratio * F.col("n")
    formed = keep(
        words.join(near, "word", "left").select(
            "word", F.when(much, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(much, -F.col("best.less")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
