"""Training sequences of a fixed length, packed from documents by harmonic classes."""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from pitwall.llm.shared import LOWER, slices

#: Bytes of words and ids that a worker remembers, about.
KNOWN_BYTES = 200_000_000

#: What a remembered word takes besides its letters and ids.
ENTRY_BYTES = 170

#: Basic and Western European letters and digits (as UTF-8) that a sign ends; else a whole word up to some cut.
PARTS = re.compile(rb"(?:[a-z0-9]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++(?![\x80-\xff])|(?:[^a-z0-9]|[a-z0-9](?![,.;:!?(){}\[\]/=&\"]))+[a-z0-9]?")


class Encoder:
    """Token ids of texts, for vocabularies in lower case that drop white space and part letters from signs.

    Ids are little-endian unsigned 32-bit numbers.  A word's ids don't depend on its
    neighbours, so each different word is encoded once and then looked up.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, one text after another."""
        for text in texts:
            words = text.split()
            ids = list(map(self.known.get, words))
            if None in ids:
                if self.held > KNOWN_BYTES:
                    self.known, self.held = {}, 0
                self._learn({word for word in words if word not in self.known})
                ids = map(self.known.__getitem__, words)
            yield b"".join(ids)

    def _learn(self, words: set[bytes]) -> None:
        # What begins a special token must be neither lower-cased nor cut.
        parts = {word: [word] if b"<|" in word else PARTS.findall(word.translate(LOWER)) for word in words}
        new = list({part for found in parts.values() for part in found}.difference(self.known))
        encoded = self.tokenizer.encode_batch_fast([part.decode() for part in new], add_special_tokens=False)
        learnt = {part: np.array(found.ids, "<u4").tobytes() for part, found in zip(new, encoded)}
        self.known |= learnt
        learnt |= {word: b"".join(map(self.known.__getitem__, found)) for word, found in parts.items()}
        self.known |= learnt
        self.held += sum(len(word) + len(ids) + ENTRY_BYTES for word, ids in learnt.items())


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a worker, on the core that Spark gives the task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    row: Any
    start: int
    ids: bytes
    total: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def part(self, start: int, end: int) -> Piece:
        return Piece(self.row, self.start + start, self.ids[4 * start : 4 * end], self.total)


class Packer:
    """Packs a stream of documents, holding few of them at a time.

    Class k has the documents of which k fit a sequence, but not k + 1.  A sequence is
    filled with k documents of its class.  What it then lacks, if more than ``slack``
    tokens, comes from a document that is cut: the next one that all waiting sequences
    together can take in.  So nearly all documents stay whole.
    """

    def __init__(self, capacity: int, slack: int) -> None:
        self.capacity, self.slack = capacity, slack
        self.classes: dict[int, list[Piece]] = {}
        self.waiting: deque[tuple[list[Piece], int]] = deque()  # with the tokens that each lacks
        self.lacking = 0  # in all waiting sequences together

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Take in one document; yields the sequences that it completes."""
        whole = document.length // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            yield [document.part(start, start + self.capacity)]
        piece = document.part(whole, document.length)
        if piece.length > self.lacking:
            yield from self._classify(piece)
            return
        self.lacking -= piece.length
        while piece.length:
            sequence, room = self.waiting[0]
            sequence.append(piece.part(0, room))
            if piece.length < room:
                self.waiting[0] = sequence, room - piece.length
            else:
                yield self.waiting.popleft()[0]
            piece = piece.part(room, piece.length)

    def _classify(self, piece: Piece) -> Iterator[list[Piece]]:
        count = self.capacity // piece.length
        held = self.classes.setdefault(count, [])
        held.append(piece)
        if len(held) == count:
            del self.classes[count]
            room = self.capacity - sum(x.length for x in held)
            if room <= self.slack:
                yield held
            else:
                self.waiting.append((held, room))
                self.lacking += room

    def finish(self) -> Iterator[list[Piece]]:
        """Lay what is left, a bounded rest, end to end; its last sequences have powers of two, so nothing is padded."""
        rest = deque(piece for held in (*[x for x, _ in self.waiting], *self.classes.values()) for piece in held)
        left = sum(x.length for x in rest)
        while left:
            room = self.capacity if left >= self.capacity else 1 << left.bit_length() - 1
            left -= room
            sequence = []
            while room:
                piece = rest.popleft()
                sequence.append(piece.part(0, room))
                if piece.length > room:
                    rest.appendleft(piece.part(room, piece.length))
                room -= sequence[-1].length
            yield sequence


def pack_documents(
    docs: DataFrame, carry: list[str], vocabulary_path: str, text_col: str = "text", capacity: int = 4096, end_id: int = 2, slack: int | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``vocabulary_path`` is a tokenizer file, readable where the job starts; see
    :class:`Encoder` for the kind.  A document is its text's ids and ``end_id``.  Each task
    packs the documents of its partition by itself (see :class:`Packer`), so nothing is
    shuffled and a lost executor costs its running tasks only.  A sequence lacks ``slack``
    tokens at most (a 128th of the capacity, if not given), or its length is a power of two.

    Returns one row per piece: ``row`` (the columns of ``carry``), ``start`` (the document's
    tokens before it), ``length``, ``ids`` (little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens before it in its sequence).  Every token lies in
    exactly one piece.  A null text counts as empty and gives its ``end_id`` alone; repeated
    rows are each packed; an empty table gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB
    slack = capacity // 128 if slack is None else slack
    end = end_id.to_bytes(4, "little")
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([source.schema["row"], StructField("ids", BinaryType()), *[StructField(c, LongType()) for c in longs]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        packer, number, kind = Packer(capacity, slack), TaskContext.get().partitionId() << 32, None

        def table(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            rows, ids, numbers = [], [], []

            def batch() -> pa.RecordBatch:
                columns = np.array(numbers, np.int64).reshape(-1, len(longs)).T
                made = pa.RecordBatch.from_arrays([pa.array(rows, kind), pa.array(ids, pa.binary()), *map(pa.array, columns)], names=schema.names)
                for column in (rows, ids, numbers):
                    column.clear()
                return made

            for sequence in sequences:
                offset = 0
                for piece in sequence:
                    rows.append(piece.row)
                    ids.append(piece.ids)
                    numbers.append((piece.start, piece.length, piece.total, number, offset))
                    offset += piece.length
                number += 1
                if len(rows) >= 10_000:
                    yield batch()
            if rows:
                yield batch()

        def documents(part: pa.RecordBatch) -> Iterator[list[Piece]]:
            texts = [(t or "").encode() for t in part.column(1).to_pylist()]
            for row, ids in zip(part.column(0).to_pylist(), encode(texts)):
                yield from packer.add(Piece(row, 0, ids + end, len(ids) // 4 + 1))

        for whole in batches:
            kind = whole.column(0).type
            for part in slices(whole, 1):
                yield from table(documents(part))
        yield from table(packer.finish())

    return source.mapInArrow(run, schema)
