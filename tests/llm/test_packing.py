"""Packed sequences against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.packing import Encoder, Packer, Piece, pack_documents

SIGNS = [" ", "\n", " ", "'s", "'student", "dog", "Dog", "Über", "é", "×", "÷", ".", ").", "<|endoftext|>", "<|ENDOFTEXT|>", "<|", "12", "½", "漢字", "…", "-", "\x1c", "İ", "ς", "Σ", "😀", "a,b", "(c)"]


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoder():
    with open(vocabulary_path(), encoding="utf-8") as file:
        return Encoder(file.read())


@settings(max_examples=1500, deadline=None)
@given(text=st.lists(st.sampled_from(SIGNS) | st.text(max_size=4), max_size=12).map("".join))
def test_words_encoded_apart_give_the_ids_of_the_whole_text(encoder, text):
    text = text.encode("utf-8", "ignore").decode()
    whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(next(encoder.encode([text.encode()])), "<u4").tolist() == whole


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "car", "Überholt,", "pits.", "<|endoftext|>", "7"], k=rng.choice([1, 5, 40, 90, 300]))) for _ in range(150)]
    texts += ["", None, " " * 200_000, "x" * 50_000, "a,b" * 20_000, texts[0]]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(0, texts[0], "own"), (None, "no id", "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length string").withColumn("ids", F.lit("own")).repartition(3, "doc_id")
    got = pack_documents(docs, ["doc_id", "length"], vocabulary_path(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    want = defaultdict(list)
    for i, text, _ in rows:
        want[i].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])

    found, sequences = defaultdict(list), defaultdict(list)
    for x in got:
        ids = np.frombuffer(x.ids, "<u4").tolist()
        assert len(ids) == x.length > 0
        found[x.row.doc_id].append((x.start, ids, x.doc_tokens))
        sequences[x.sequence_id].append((x.offset, x.length))
    for i, copies in want.items():
        pieces = sorted(found[i])
        assert {n for *_, n in pieces} == {len(copies[0])}
        assert sorted(t for _, ids, _ in pieces for t in ids) == sorted(t for copy in copies for t in copy)
        if len(copies) == 1:
            assert [t for _, ids, _ in pieces for t in ids] == copies[0]
            assert [start for start, *_ in pieces] == list(np.cumsum([0, *[len(ids) for _, ids, _ in pieces]])[:-1])
    assert found.keys() == want.keys()
    for held in sequences.values():
        held.sort()
        total = sum(n for _, n in held)
        assert [offset for offset, _ in held] == list(np.cumsum([0, *[n for _, n in held]])[:-1])
        assert 127 <= total <= 128 or total & (total - 1) == 0
    none = spark.createDataFrame([], docs.schema)
    assert pack_documents(none, ["doc_id"], vocabulary_path()).isEmpty()


def test_sequences_of_a_class_hold_a_fixed_number_of_whole_documents():
    packer = Packer(100, 1)
    full = [s for length in [33] * 6 + [50] * 4 for s in packer.add(Piece(None, 0, b"id__" * length, length))]
    assert [[x.length for x in s] for s in full] == [[33] * 3, [33] * 3, [50] * 2, [50] * 2] and not list(packer.finish())


def test_packing_pads_little_and_cuts_few_documents():
    rng = np.random.default_rng(1)
    packer, lengths = Packer(4096, 32), np.maximum(1, rng.lognormal(6.3, 1, 30_000)).astype(int)
    sequences = [s for n in lengths for s in packer.add(Piece(None, 0, bytes(4 * n), int(n)))]
    held = sum(len(x) for x, _ in packer.waiting) + sum(map(len, packer.classes.values()))
    sizes = [sum(x.length for x in s) for s in sequences]
    assert min(sizes) >= 4096 - 32 and sum(sizes) > 0.999 * 4096 * len(sizes)
    assert held < 2000 and sum(x.length == x.total for s in sequences for x in s) > 0.75 * len(lengths)
