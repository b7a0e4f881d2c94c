"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A fingerprint is compared only inside shards.  Two fingerprints that differ in at
most ``radius`` bits agree on whole blocks of bits when the bits are cut into more
blocks than that, so every such pair meets in a shard named by blocks on which
both agree.  Shards with too many members are dealt again by further blocks; the
bits left to differ run out before a shard can outgrow a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from pitwall.llm.components import connected_components
from pitwall.llm.shared import LOWER, keep, scan_texts

HASH_SEED = 42

#: Fingerprints a shard may hold before it is dealt again.
SHARD_LIMIT = 1 << 14

#: Shingles whose bits are summed at once.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 without words."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate(([0], ends[:-1] + 1)).tolist()
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), CHUNK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view(np.int64)[0])


def tree_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a BK-tree over ``prints`` finds within ``radius`` bits.

    A node's children are keyed by their distance to it.  All queries descend
    together, each only along edges within the radius of its own distance.  One
    link per fingerprint that isn't the first of its group is enough to connect it.
    """
    everyone = np.arange(len(prints))
    group = everyone.copy()
    todo = [(everyone, everyone)]
    while todo:
        members, queries = todo.pop()
        node, rest = members[0], members[1:]
        away = np.bitwise_count(prints[queries] ^ prints[node]).astype(np.int16)
        met = np.unique(group[queries[away <= radius]])
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
        if len(rest):
            keys = np.bitwise_count(prints[rest] ^ prints[node]).astype(np.int16)
            for key in np.unique(keys):
                near = queries[np.abs(away - key) <= radius]
                if len(near):
                    todo.append((rest[keys == key], near))
    moved = group != everyone
    return prints[moved], prints[group[moved]]


def _blocks(fixed: int, radius: int) -> list[int]:
    """Masks that add to ``fixed`` every choice of two blocks out of ``radius + 2`` of the free bits."""
    free = [b for b in range(64) if not fixed >> b & 1]
    parts = [sum(1 << int(b) for b in part) for part in np.array_split(free, radius + 2)]
    return [fixed | a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(prints: DataFrame, radius: int = 3, shard_limit: int = SHARD_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``fp`` within ``radius`` bits."""
    masks, waiting, found = [0], prints.select("fp", F.lit(0).cast("bigint").alias("mask")), []
    while True:
        finer = {m: _blocks(m, radius) for m in masks}
        masks = sorted({c for made in finer.values() for c in made})
        last = max(64 - m.bit_count() for m in masks) < shard_limit.bit_length()  # too few free bits to exceed the limit
        choices = F.create_map(*[x for m, made in finer.items() for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(c)) for c in made]))])
        dealt = waiting.select("fp", F.explode(choices[F.col("mask")]).alias("mask")).withColumn("shared", F.col("fp").bitwiseAND(F.col("mask")))
        sizes = keep(dealt.groupBy("mask", "shared").agg(F.count("*").alias("held")).where("held > 1"), "shards")
        met = dealt.join(sizes, ["mask", "shared"])
        found.append(_linked(met if last else met.where(F.col("held") <= shard_limit), radius))
        if last or sizes.where(F.col("held") > shard_limit).isEmpty():
            break
        waiting = keep(met.where(F.col("held") > shard_limit).select("fp", "mask"), "large-shards")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def _linked(shards: DataFrame, radius: int) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [tree_links(np.array(x, np.int64).view(np.uint64), radius) for x in batch.column(0).to_pylist()]
            ends = [np.concatenate([m[i] for m in made]).view(np.int64) if made else np.array([], np.int64) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    return shards.groupBy("mask", "shared").agg(F.collect_list("fp").alias("prints")).select("prints").mapInArrow(search, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``id`` (the type of ``id_col``), ``fp`` (bigint) and ``component``: the
    smallest id reachable through fingerprints that differ in at most ``radius``
    bits.  Texts are read whole.  A text that is null or has no word has the
    fingerprint 0 and is linked like any other; one with fewer words than a shingle
    is one shingle.  Rows that repeat stay, each with its group; a null id counts
    as larger than any other.  An empty table gives an empty result.
    """
    def make():
        return lambda texts: [pa.array([fingerprint(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())]

    scanned = scan_texts(docs, [id_col], text_col, [StructField("fp", LongType())], make)
    marked = keep(scanned.select(F.col(f"row.`{id_col}`").alias("id"), "fp"), "fingerprints")
    classes = keep(marked.groupBy("fp").agg(F.min("id").alias("least")), "classes")
    roots = connected_components(near_links(classes.select("fp"), radius))
    grouped = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component"))
    named = grouped.join(least, "root").select("fp", "component")
    return marked.join(named, "fp").select("id", "fp", "component")
