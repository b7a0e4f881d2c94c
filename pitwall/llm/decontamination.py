"""Benchmark passages in training documents, found in a stored positional index.

The index is split by document: each of its rows lists the words of some documents
and the places where each word stands.  It is written once; every benchmark is looked
up in it without reading the texts again.  A phrase is sought from its rarest word:
that word's places, moved back by its position in the phrase, are where the phrase
may begin, and the lists of the other words confirm or reject each of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StringType, StructField, StructType

from pitwall.llm.shared import LOWER, keep, slices

#: Byte table: lower-case letters, digits and bytes beyond ASCII stay, A-Z are lower-cased, the rest separates words.
WORDS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in LOWER)

#: Text of the documents that share a row of the index.
ROW_BYTES = 1_000_000

#: Benchmark text that the index is asked for at once.
BLOCK_BYTES = 4_000_000

#: Possible beginnings of phrases that are checked together.
CHECKED = 2_000_000

#: Marks in lists of word numbers: a phrase that has ended, and a place between documents.
ENDED, BETWEEN = -1, -2

MATCH = StructType([StructField("item", StringType()), StructField("start", LongType()), StructField("end", LongType()), StructField("exact", BooleanType())])
ARROW_MATCH = pa.struct([("item", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORDS).split() if text else []


class Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def store_postings(docs: DataFrame, carry: list[str], text_col: str = "text") -> DataFrame:
    """Write the positional index of all texts and return it.

    Each row covers about ``ROW_BYTES`` of text: ``number`` (of the row), ``docs`` (the
    columns of ``carry`` in ``row``, and ``n_words``), ``terms`` (the words, separated
    by spaces), ``counts`` (places of each) and ``places`` (word by word, as steps from
    one place to the next), both as 32-bit numbers.  Places run through the documents,
    with one left free after each.
    """
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    held = ArrayType(StructType([StructField("row", source.schema["row"].dataType), StructField("n_words", LongType())]))
    schema = StructType([StructField("docs", held), *(StructField(name, BinaryType()) for name in ("terms", "counts", "places"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, ROW_BYTES):
                numbers, parts = Numbers(), []
                for text in batch.column(1):
                    parts += numbers.of(words_of(text.as_py())), [BETWEEN]
                tokens = np.concatenate(parts).astype(np.int32)
                places = np.flatnonzero(tokens >= 0)
                terms = tokens[places]
                places = places[np.argsort(terms.astype(np.uint16) if len(numbers) < 1 << 16 else terms, kind="stable")]
                rows = pa.StructArray.from_arrays([batch.column(0), pa.array([len(p) for p in parts[::2]], pa.int64())], ["row", "n_words"])
                lists = [b" ".join(numbers), np.bincount(terms, minlength=len(numbers)).astype(np.int32).tobytes(), np.diff(places, prepend=0).astype(np.int32).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(rows)], rows), *(pa.array([x], pa.binary()) for x in lists)], names=schema.names)

    index = source.mapInArrow(run, schema).withColumn("number", F.monotonically_increasing_id())
    return keep(index, "postings", compression="zstd", **{"parquet.block.size": str(16 * ROW_BYTES)})  # readers hold a row group at a time


class Postings:
    """One row of the index."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes, lengths: np.ndarray) -> None:
        self.numbers = {term: i for i, term in enumerate(terms.split())}
        self.counts = np.frombuffer(counts, np.int32)
        self.places = np.cumsum(np.frombuffer(places, np.int32), dtype=np.int64)
        self.first = np.cumsum(self.counts, dtype=np.int64) - self.counts
        self.starts = np.concatenate(([0], np.cumsum(lengths + 1)))
        self.lengths = lengths

    def where(self, term: int) -> np.ndarray:
        return self.places[self.first[term] : self.first[term] + self.counts[term]]

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def exact(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Phrases, by number, and where they begin."""
        window = phrases.shape[1]
        listed = np.full(self.starts[-1] + window, BETWEEN, np.int32)  # which list holds a place
        listed[self.places] = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)
        often = np.where(phrases == ENDED, np.iinfo(np.int32).max, self.counts[phrases])
        order = np.argsort(often, axis=1, kind="stable")
        rarest = phrases[np.arange(len(phrases)), order[:, 0]]
        total = np.cumsum(self.counts[rarest], dtype=np.int64)
        for group in np.split(np.arange(len(phrases)), np.flatnonzero(np.diff(total // CHECKED)) + 1):
            count = self.counts[rarest[group]]
            phrase = np.repeat(group, count)
            begun = np.cumsum(count) - count
            start = self.places[np.arange(len(phrase)) + np.repeat(self.first[rarest[group]] - begun, count)] - order[phrase, 0]
            for i in range(1, window):
                column = order[phrase, i]
                term = phrases[phrase, column]
                met = (term == ENDED) | (listed[start + column] == term)  # before the first place lies the free end
                phrase, start = phrase[met], start[met]
            yield phrase, start

    def close(self, phrase: np.ndarray, within: int) -> np.ndarray:
        """Where all words of the phrase stand within so many words, in any order, as the place of the rarest."""
        terms = sorted(set(phrase[phrase != ENDED].tolist()), key=lambda t: self.counts[t])
        at = self.where(terms[0])
        document = self.document(at)
        low, high = np.maximum(at - within, self.starts[document]), np.minimum(at + within, self.starts[document + 1] - 1)
        for term in terms[1:]:
            other = self.where(term)
            met = np.searchsorted(other, low) < np.searchsorted(other, high, side="right")
            at, low, high = at[met], low[met], high[met]
        return at


class Passages:
    """The different passages of some benchmark items, as word numbers, with the items that hold each."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int) -> None:
        numbers, held, parts, owners = Numbers(), {}, [np.empty((0, window), np.int32)], [np.empty(0, np.int64)]
        for item, text in items:
            words = numbers.of(words_of(text))
            if len(words):
                cut = np.lib.stride_tricks.sliding_window_view(words, min(window, len(words)))
                parts.append(np.pad(cut, ((0, 0), (0, window - cut.shape[1])), constant_values=ENDED))
                owners.append(np.full(len(cut), held.setdefault(item, len(held))))
        every = np.ascontiguousarray(np.concatenate(parts))
        _, first, which = np.unique(every.view(f"V{4 * window}").ravel(), return_index=True, return_inverse=True)
        self.terms, self.items, self.table = list(numbers), list(held), every[first]
        owned = np.unique(which * max(1, len(held)) + np.concatenate(owners))
        self.owned, self.owner = np.divmod(owned, max(1, len(held)))
        self.lengths = (self.table != ENDED).sum(axis=1)

    def search(self, index: Postings, within: int | None) -> tuple[np.ndarray, ...]:
        """Matches in the index's documents: item, start, end and exactness, sorted by document and item."""
        here = np.array([index.numbers.get(t, BETWEEN) for t in self.terms] + [ENDED], np.int32)  # the last is what ENDED finds
        possible = np.arange(len(self.table))
        for i in range(self.table.shape[1]):
            possible = possible[here[self.table[possible, i]] != BETWEEN]
        if not len(possible):
            return (np.empty(0, np.int64),) * 4
        phrases, spans = here[self.table[possible]], []
        for phrase, start in index.exact(phrases):
            spans.append((possible[phrase], start, start + self.lengths[possible[phrase]], np.ones(len(start), np.int64)))
        if within is not None:
            for number, phrase in zip(possible, phrases):
                at = index.close(phrase, within)
                spans.append((np.full(len(at), number), at, at + 1, np.zeros(len(at), np.int64)))
        phrase, start, end, exact = map(np.concatenate, zip(*spans))
        low, high = np.searchsorted(self.owned, phrase), np.searchsorted(self.owned, phrase, side="right")
        count = high - low
        item = self.owner[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)]
        start, end, exact = (np.repeat(x, count) for x in (start, end, exact))
        # Matches of an item that touch are one.  Each item and kind gets a range of its own, so all are merged in one go.
        size = index.starts[-1] + self.table.shape[1] + 2
        shift = (2 * item + exact) * size
        order = np.argsort(start + shift, kind="stable")
        start, end = (start + shift)[order], np.maximum.accumulate((end + shift)[order])
        new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1]))[: len(start)])
        start, end = start[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
        kind, start = np.divmod(start, size)
        end = end - kind * size
        order = np.argsort(index.document(start), kind="stable")
        return kind[order] // 2, start[order], end[order], kind[order] % 2


def _covered(matches: Column) -> Column:
    """Words inside at least one exact match."""
    spans = F.array_sort(F.transform(F.filter(matches, lambda m: m["exact"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    nothing = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("reached"))

    def add(done: Column, span: Column) -> Column:
        more = F.greatest(span["end"] - F.greatest(span["start"], done["reached"]), F.lit(0).cast("bigint"))
        return F.struct((done["n"] + more).alias("n"), F.greatest(done["reached"], span["end"]).alias("reached"))

    return F.aggregate(spans, nothing, add, lambda done: done["n"])


def look_up(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", window: int = 13, within: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Passages of a benchmark in an index of ``store_postings``; see ``find_passages``.

    The benchmark is a stated set of questions.  It is read in blocks of about
    ``block_bytes``, and every block is put to the whole index; a task holds one block
    and one row of the index at a time.
    """
    spark = index.sparkSession
    asked = items.select(F.col(f"`{item_col}`").cast("string").alias("item"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    count = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) or 1
    row = index.schema["docs"].dataType.elementType["row"].dataType
    schema = StructType([StructField("number", LongType()), StructField("place", LongType()), StructField("row", row), StructField("n_words", LongType()), StructField("matches", ArrayType(MATCH))])

    def answers(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block)
        passages = spark.sparkContext.broadcast(Passages(((x.item, x.text and bytes(x.text)) for x in part.toLocalIterator()), window))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = pa.array(passages.value.items, pa.string())
            for batch in batches:
                for i in range(batch.num_rows):
                    number, docs, *lists = (column[i] for column in batch.columns)
                    lengths = docs.values.field("n_words").to_numpy()
                    postings = Postings(*(x.as_py() for x in lists), lengths)
                    item, start, end, exact = passages.value.search(postings, within)
                    document = postings.document(start)
                    begun = postings.starts[document]
                    found = pa.StructArray.from_arrays([names.take(pa.array(item)), pa.array(start - begun), pa.array(end - begun), pa.array(exact.astype(bool))], fields=list(ARROW_MATCH))
                    offsets = np.searchsorted(document, np.arange(len(lengths) + 1)).astype(np.int32)
                    columns = [pa.array(np.full(len(lengths), number.as_py())), pa.array(np.arange(len(lengths))), docs.values.field("row"), pa.array(lengths), pa.ListArray.from_arrays(offsets, found)]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

        return index.select("number", "docs", "terms", "counts", "places").mapInArrow(run, schema)

    found = answers(0)
    if count > 1:  # the first block answers for every document, the others add what they found
        for block in range(1, count):
            found = found.unionByName(answers(block).where(F.size("matches") > 0).withColumn("row", F.lit(None).cast(row)))
        found = found.groupBy("number", "place").agg(F.first("row", ignorenulls=True).alias("row"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("row", "n_words", _covered(F.col("matches")).alias("n_hit"), "matches")


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    carry: list[str],
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    within: int | None = None,
) -> DataFrame:
    """Benchmark passages that occur in each document.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  A passage is ``window`` consecutive words of an item, or a shorter
    item as a whole.  With ``within``, places where all words of a passage stand that
    close to its rarest, in any order, are reported too, as inexact matches.

    Returns ``row`` (the columns of ``carry``), ``n_words``, ``n_hit`` (words inside an
    exact match) and ``matches`` (item, first word, end, exact; adjoining passages of
    an item are one match).  A null or wordless text has no words and no match, and so
    has a null or wordless item; a passage that several items share counts for each;
    an item without an id is reported with a null one.  Repeated rows are each
    answered; an empty table gives an empty result.

    To look up several benchmarks, call ``store_postings`` once and ``look_up`` for each.
    """
    return look_up(store_postings(docs, carry, text_col), items, item_col, item_text_col, window, within)


def is_contaminated(share: int = 20) -> Column:
    """Whether at least one word in ``share`` lies inside an exact match."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))
