"""Token counts of documents and of their sections."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from pitwall.llm.shared import scan_texts

#: How the vocabulary's texts are cut before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space so long that looking for its end, as the pattern does, would exhaust the stack.
LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{10000,}")

RULES = ("first", "largest", "split")


class Encoder:
    """Encodes texts of any kind and length."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Tokens of a text.  Long white space is cut where the pattern cuts it: before its last character, if a word follows."""
        tokens, at = [], 0
        for space in LONG_SPACE.finditer(text):
            end = space.end() - (space.end() < len(text))
            tokens += self.words.encode_ordinary(text[at : space.start()]) + self.spaces.encode_ordinary(text[space.start() : end])
            at = end
        return tokens + self.words.encode_ordinary(text[at:])


def section_counts(token_bytes: np.ndarray, section_starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, from token lengths and section starts in bytes.

    A token that crosses a boundary counts for the section that holds its first byte
    (``first``), for the one that holds most of it, the earlier if equal (``largest``),
    or for each by its part of the token's bytes (``split``).
    """
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    first = np.searchsorted(section_starts, starts, side="right") - 1
    last = np.searchsorted(section_starts, ends - 1, side="right") - 1
    counts = np.zeros(len(section_starts))
    inside = first == last if rule != "first" else np.ones(len(first), bool)
    counts += np.bincount(first[inside], minlength=len(counts))
    bounds = np.append(section_starts, ends[-1] if len(ends) else 0)
    for i in np.flatnonzero(~inside):
        sections = np.arange(first[i], last[i] + 1)
        held = np.minimum(bounds[sections + 1], ends[i]) - np.maximum(bounds[sections], starts[i])
        if rule == "largest":
            counts[sections[held.argmax()]] += 1
        else:
            counts[sections] += held / token_bytes[i]
    return counts


def count_tokens(docs: DataFrame, carry: list[str], ranks_path: str, text_col: str = "text", rule: str = "first") -> DataFrame:
    """Tokens of every document and of each of its lines.

    ``ranks_path`` is a file of base-64 tokens with their ranks, readable where the job
    starts.  A document is encoded once, whole.  Its tokens' places follow from their
    lengths and are joined with the lines' places; a line keeps its line break.  See
    :func:`section_counts` for ``rule``.

    Returns ``row`` (the columns of ``carry``), ``n_tokens`` and ``line_tokens``, whose sum is
    ``n_tokens``.  A null text has no tokens and no lines, an empty one a single line
    without tokens.  Repeated rows are each counted; an empty table gives an empty
    result.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # one vocabulary, a few MB

    def make():
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        encoder = Encoder(table)
        lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            lengths[rank] = len(token)

        def count(text: str | None) -> tuple[int, list[float]]:
            if text is None:
                return 0, []
            tokens = np.array(encoder.encode(text), np.int64)
            breaks = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1
            return len(tokens), section_counts(lengths[tokens], np.concatenate(([0], breaks)), rule).tolist()

        def work(texts: pa.Array) -> list[pa.Array]:
            counted = [count(t.as_py()) for t in texts]
            return [pa.array([n for n, _ in counted], pa.int64()), pa.array([x for _, x in counted], pa.list_(pa.float64()))]

        return work

    return scan_texts(docs, carry, text_col, [StructField("n_tokens", LongType()), StructField("line_tokens", ArrayType(DoubleType()))], make)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
