"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitwall.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    root = {}
    for word in counts:
        last = word
        while form[last]:
            last = form[last]
        root[word] = last
    return {w: (form[w], root[w], n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters", [spelling.BUCKET_LETTERS, 60])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, letters):
    monkeypatch.setattr(spelling, "BUCKET_LETTERS", letters)
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 4 * letters)
    rng = random.Random(3)
    words = ["tyres", "tyre", "Übergang", "überGang", "safety", "aaaaa", "aaaaaa", "a" * 3000, "a" * 3001]
    words += ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, weights=range(1, len(words) + 1), k=60)) + rng.choice([".", "\n", "×÷", "1"]) for _ in range(80)]
    texts += [None, "", "1 2 3", texts[0], " ".join(words[:9] * 3)]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").withColumn("n", F.lit("own")).repartition(4)
    got = spelling.spelling_variants(docs).collect()
    want = plain_variants(texts)
    assert {x.word: tuple(x)[1:] for x in got} == want and len(got) == len(want)
    assert any(form and form != root for form, root, *_ in want.values())


def test_texts_without_words_give_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")).isEmpty()
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).isEmpty()
