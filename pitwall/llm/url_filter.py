"""Allow and block rules for urls, held in Bloom filter cascades.

A cascade answers for every key of the corpus without error: its first filter holds
the listed keys, the second those of the corpus that the first lets through wrongly,
the third the listed keys that pass the second, and so on until nothing is left.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import ascii_lower, keep

#: Bits per key of a filter that lets half of the other keys through.
LEAN_BITS = 1.44


class Cascade:
    """Bloom filters, each an array of 64-bit words with its number of hashes and bits."""

    def __init__(self) -> None:
        self.levels: list[tuple[list[int], int, int]] = []

    def add(self, keys: DataFrame, count: int, bits_per_key: float) -> None:
        """Encode the column ``key`` of ``keys``; the filter's size follows from ``count``."""
        bits = 64 * max(1, ceil(count * bits_per_key / 64))
        hashes = max(1, round(bits_per_key * 0.69))
        level = len(self.levels)
        places = keys.select(F.explode(F.array(*[_place(F.col("key"), level, i, bits) for i in range(hashes)])).alias("place"))
        words = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("bits"))
        held = dict(words.collect())  # as many words as the listed keys need
        self.levels.append(([held.get(i, 0) for i in range(bits // 64)], hashes, bits))

    def passes(self, key: Column, level: int) -> Column:
        """Whether the filter of one level lets the key through."""
        words, hashes, bits = self.levels[level]
        array = F.lit(words).cast("array<bigint>")  # small words alone would make it an array of 32-bit numbers
        found = F.lit(True)
        for i in range(hashes):
            place = _place(key, level, i, bits)
            found = found & (F.getbit(F.get(array, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return found

    def holds(self, key: Column) -> Column:
        """Whether a key of the corpus is listed: it is if an odd number of filters let it through in a row."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            listed = F.when(self.passes(key, level), listed).otherwise(F.lit(level % 2 == 1))
        return listed


def _place(key: Column, level: int, i: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits))


def build_cascade(listed: DataFrame, corpus: DataFrame) -> Cascade:
    """A cascade that tells the keys of ``listed`` from all others in ``corpus``.

    Both have a column ``key``.  The corpus is read once to count its keys and once to
    find those that pass the first filter wrongly; later levels work on what is left,
    about half as much each time.
    """
    cascade = Cascade()
    inside = keep(listed.select("key").distinct(), "listed")
    count = inside.count()
    if not count:
        return cascade
    others = corpus.agg(F.approx_count_distinct("key")).first()[0]
    cascade.add(inside, count, LEAN_BITS * max(1.0, log2(max(1, others) / count) + 1))
    passed = corpus.select("key", F.lit(0).alias("listed")).where(cascade.passes(F.col("key"), 0))
    outside = keep(passed.unionByName(inside.withColumn("listed", F.lit(1))).groupBy("key").agg(F.max("listed").alias("listed")).where("listed = 0").select("key"), "passed")
    while count := outside.count():
        cascade.add(outside, count, LEAN_BITS)
        inside, outside = outside, keep(inside.where(cascade.passes(F.col("key"), len(cascade.levels) - 1)), "passed")
    return cascade


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return tuple(F.coalesce(x, F.lit("")) for x in (ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every url by the longest rule that fits it.

    ``rules`` has ``rule`` (host, then the beginning of a path, as in ``example.org/fr/``)
    and ``verdict`` (``allow`` or ``block``; block wins where both are listed).  A rule
    fits its host and all subdomains.  Returns ``id``, ``host``, ``path``, ``rule`` (null
    if none fits) and ``verdict`` (``default`` if none fits).

    The keys of a url are its host's endings joined to its path's beginnings, as long
    as those of some rule.  A null or malformed url has an empty host and path, which
    no rule fits.  Repeated rows are judged alike; an empty rule table allows
    everything; an empty page table gives an empty result.
    """
    host, path = split_url(F.col(f"`{url_col}`").cast("string"))
    urls = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"))
    cut = F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", 1)
    shapes = rules.select(F.size(F.split(cut, r"\.")).alias("labels"), (F.length("rule") - F.length(cut)).alias("chars")).distinct().collect()  # lengths only: far fewer than rules
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    labels = F.split("host", r"\.")
    keys = F.array(*[
        F.when((F.size(labels) >= s.labels) & (F.length("path") >= s.chars), F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.chars)))
        for s in sorted(shapes, key=lambda s: (-s.labels, -s.chars))
    ])
    corpus = urls.select(F.explode(F.array_compact(keys)).alias("key"))
    listed = build_cascade(rules.select(F.col("rule").alias("key")), corpus)
    blocked = build_cascade(rules.where("verdict = 'block'").select(F.col("rule").alias("key")), rules.select(F.col("rule").alias("key")))
    fitting = F.filter(F.array_compact(keys), listed.holds)
    longest = F.reduce(fitting, F.lit(None).cast("string"), lambda best, key: F.when(best.isNull() | (F.length(key) > F.length(best)), key).otherwise(best))
    return urls.withColumn("rule", longest).withColumn(
        "verdict", F.when(F.col("rule").isNull(), F.lit(default)).when(blocked.holds(F.col("rule")), "block").otherwise("allow")
    )
