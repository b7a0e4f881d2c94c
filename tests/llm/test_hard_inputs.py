"""Corpus operators on inputs that are hard on them: short rule lists, endless white space, mass copies."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import language, tokens, url_filter


def test_rule_lists_of_any_length_are_exact(spark):
    rng = random.Random(8)
    hosts = [f"h{i}.example" for i in range(400)]
    pages = url_filter.keep(spark.createDataFrame([(i, f"http://www.{h}/p") for i, h in enumerate(hosts)], "page_id int, url string"), "pages")
    for size in [1, 1, 2, 5, 20, 50]:
        listed = set(rng.sample(hosts, size))
        rules = spark.createDataFrame([(h + "/", "block") for h in listed], "rule string, verdict string")
        got = {x.id: (x.rule, x.verdict) for x in url_filter.judge_urls(pages, rules).collect()}
        assert got == {i: (h + "/", "block") if h in listed else (None, "allow") for i, h in enumerate(hosts)}


@pytest.fixture(scope="module")
def encoder():
    with open(tokens.default_ranks(), "rb") as file:
        return tokens.Encoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})


def test_long_white_space_keeps_its_tokens(encoder):
    for space in (" ", "\n", " \n", "\t ", "\x1c "):
        for text in ("a" + space * 6000 + "b", space * 6000, "a" + space * 6000, space * 6000 + ".", space * 12000 + "\n　x" + space * 11000 + "y"):
            assert encoder.encode(text) == encoder.words.encode_ordinary(text)


def test_very_long_runs_are_counted(spark):
    runs = spark.createDataFrame([(" ", "b"), ("\r", ""), ("a", " b"), ("\t", "b")], "letter string, last string")
    texts = runs.withColumn("text", F.concat(F.expr("repeat(letter, 5000000)"), "last"))
    got = tokens.count_tokens(texts, ["letter"], tokens.default_ranks()).collect()
    assert len(got) == 4 and all(x.n_tokens > 500_000 and sum(x.line_tokens) == x.n_tokens for x in got)


@pytest.mark.parametrize("rule", tokens.RULES)
def test_tokens_of_lines_equal_a_count_letter_by_letter(spark, encoder, rule):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["lap", " ", "\n", "\n\n", "é", "漢", "!", "\n \n", "7"], k=60)) for _ in range(40)]
    got = {x.row.text: x for x in tokens.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"], tokens.default_ranks(), rule=rule).collect()}
    for text in texts:
        data = text.encode()
        line = np.cumsum([0, *[b == 10 for b in data[:-1]]])
        want, at = np.zeros(text.count("\n") + 1), 0
        ids = encoder.words.encode_ordinary(text)
        for token in ids:
            size = len(encoder.words.decode_single_token_bytes(token))
            held = np.bincount(line[at : at + size], minlength=len(want))
            if rule == "first":
                want[line[at]] += 1
            elif rule == "largest":
                want[held.argmax()] += 1
            else:
                want += held / size
            at += size
        assert got[text].n_tokens == len(ids) and got[text].line_tokens == pytest.approx(want.tolist())


def test_copies_neither_outweigh_nor_displace_other_texts(spark):
    rng = np.random.default_rng(2)
    english, french = "the cat sat on the mat near the old house".split(), "le chat dort sur la chaise dans une vieille maison".split()
    page = " ".join(rng.choice(english, 80))
    copies = spark.range(50_000).select(F.lit(page).alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([(" ".join(rng.choice(french, 40)), "fr") for _ in range(50)], "text string, lang string")
    for sample in (1, 20, 5000):
        model = language.learn_languages(copies.unionByName(rare), sample_docs=sample)
        assert model.langs == ["en", "fr"]
        assert model.shares("the house near the cat", 12, 4.0)[0][0][0] == "en" and model.shares("la maison dans la chaise", 12, 4.0)[0][0][0] == "fr"


def test_share_of_sampled_texts_holds_at_any_size():
    for texts in (1, 5000, 10**6, 10**11, 10**15):
        below = language.last_digest(texts, 5000) + (1 << 63)
        assert below / (1 << 64) == pytest.approx(min(1, 5000 / texts)) and below < 1 << 64
