"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitwall.llm import decontamination, language, licenses, mixing, personal_data, sharding, simhash, tokens, url_filter
from pitwall.llm.queries import weight_by_rank

ENGLISH = "the cat sat on the mat and looked at the bird that was singing in the old tree near the house"
GERMAN = "der Hund lief durch den Wald und suchte nach einem Knochen, den er dort gestern vergraben hatte"

#: Made-up documents: copies, near copies, null, empty, wordless and very long texts, repeated and null ids.
ROWS = [
    (1, ENGLISH, "en", "a"), (2, ENGLISH, "en", "b"), (3, ENGLISH.upper(), "en", "a"), (3, ENGLISH.upper(), "en", "a"),
    (4, GERMAN, "de", "b"), (5, GERMAN + " und " + ENGLISH, "de", None), (6, None, "en", "a"), (7, "", None, "c"), (8, " \n\t ", "de", "c"),
    (9, "!!! ... 12", None, None), (None, "word", "en", "a"), (10, ("long text " + ENGLISH + "\n") * 3000, "en", "a"), (11, "x" * 200_000, None, "b"),
    (12, "ünï cödé ñandú " * 4, "de", "d"), (13, ENGLISH.replace("cat", "dog"), "en", "d"),
]
SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, SCHEMA)
    clashing = ["row", "id", "size", "copies", "number", "place", "digest", "fp", "shard", "matches", "score", "found"]
    return table.select("*", *[F.lit("own").alias(c) for c in clashing]).repartition(3, "text")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def slow_fingerprint(text):
    words = spaced(low(text))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, none):
    got = simhash.simhash_groups(docs).collect()
    prints = [(i, slow_fingerprint(t)) for i, t, *_ in ROWS if len(t or "") < 100_000]
    assert not Counter(prints) - Counter((x.id, x.fp % (1 << 64)) for x in got)
    group = {x.fp: {x.fp} for x in got}
    for a in list(group):
        for b in list(group):
            if ((a ^ b) % (1 << 64)).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    for x in got:
        assert x.component == min((y.id for y in got if y.fp in group[x.fp] and y.id is not None), default=None)
    assert len(got) == len(ROWS) and simhash.simhash_groups(none).isEmpty()


def test_fingerprints_meet_across_full_shards(spark):
    """Small shards are dealt again until every near pair has met."""
    rng = np.random.default_rng(5)
    prints = set()
    for base in rng.integers(0, 1 << 62, 6):
        for _ in range(60):
            prints.add(int(base) ^ sum(1 << int(b) for b in rng.choice(62, 2, replace=False)))
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), shard_limit=1 << 5).collect()
    root = {p: p for p in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[top(a)] = top(b)
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                assert top(a) == top(b)
    assert len({top(p) for p in prints}) >= 6


def test_tree_links_connect_what_is_near():
    prints = np.array([0, 1, 3, 7, 15, 3 << 40, (3 << 40) + 1, 0xFFFF_0000_0000], np.uint64)
    a, b = simhash.tree_links(prints, 1)
    assert {frozenset(map(int, x)) for x in zip(a, b)} >= {frozenset((3 << 40, (3 << 40) + 1))}
    assert len(a) == 5  # five stand in a chain, two are a pair, one is alone


def test_mix_meets_targets(docs, none):
    got = mixing.mix_sources(docs, weight_by_rank()).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    by_row = Counter((i, len(spaced(t))) for i, t, *_ in ROWS)
    assert by_row == Counter((x.id, x.size) for x in got)
    for x in got:
        assert 0 <= x.copies <= 2
        sizes[x.source_size] += x.size
        taken[x.source_size] += x.size * x.copies
        targets[x.source_size] = x.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * source + 1e-9
        assert abs(taken[source] - target) <= max([x.size for x in got if x.source_size == source]) / 2 + 1e-9
    again = mixing.mix_sources(docs.repartition(5), weight_by_rank()).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix_sources(none, weight_by_rank()).isEmpty()


def least_capacity(sizes, shards):
    capacity = max(sizes)
    while True:
        used, held = 1, 0
        for size in sizes:
            if held + size > capacity:
                used, held = used + 1, 0
            held += size
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_smallest_capacity_equals_brute_force(spark, shards):
    sizes = np.random.default_rng(shards).integers(1, 400, 300).tolist()
    sums = spark.createDataFrame(list(zip(sizes, np.cumsum(sizes).tolist())), "size bigint, upto bigint")
    capacity, cuts = sharding.smallest_capacity(sums, shards)
    assert capacity == least_capacity(sizes, shards)
    assert cuts[-1] == sum(sizes) and max(np.diff([0, *cuts])) <= capacity


def test_few_sums_leave_the_table(spark, monkeypatch):
    sizes = [3] * 78 + [600] + [3] * 822  # some capacities end a shard before the large group, the next after it
    sums = spark.createDataFrame(list(zip(sizes, np.cumsum(sizes).tolist())), "size bigint, upto bigint").coalesce(1)
    taken, collect = [], type(sums).collect
    monkeypatch.setattr(type(sums), "collect", lambda df: taken.append(collect(df)) or taken[-1])
    assert sharding.smallest_capacity(sums, 4)[0] == least_capacity(sizes, 4)
    assert max(map(len, taken)) <= sharding.CANDIDATES + 1


def test_shards_are_whole_and_gapless(docs, none):
    got = sharding.shard_documents(docs, 4).collect()
    slots, shards = defaultdict(list), defaultdict(set)
    for x in got:
        slots[x.shard].append(x.slot)
        shards[x.text_crc32, x.size].add(x.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert Counter((i, len((t or "").encode()) + 1) for i, t, *_ in ROWS) == Counter((x.id, x.size) for x in got)
    assert sharding.shard_documents(none).isEmpty()


def test_passages_equal_brute_force(spark, docs, none):
    items = [(1, " ".join(ENGLISH.split()[2:17])), (2, "Old TREE"), (3, None), (4, "..."), (None, GERMAN), (5, "never said anywhere")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = word.findall(low(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(None if item is None else str(item))
    want = Counter()
    for i, text, *_ in ROWS:
        words, hit, found = word.findall(low(text)), set(), set()
        for window, names in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    found |= names
        want[i, len(words), len(hit), frozenset(found)] += 1
    got = decontamination.find_passages(docs, benchmark, ["doc_id"]).collect()
    assert want == Counter((x.row.doc_id, x.n_words, x.n_hit, frozenset(m["item"] for m in x.matches)) for x in got)
    assert decontamination.find_passages(none, benchmark, ["doc_id"]).isEmpty()
    nothing = decontamination.find_passages(docs, benchmark.where("false"), ["doc_id"])
    assert nothing.agg(F.sum("n_hit"), F.sum("n_words")).first()[0] == 0


def test_scattered_words_are_near_matches(spark):
    docs = spark.createDataFrame([(1, "green apples and red pears"), (2, "green " + "x " * 50 + "pears apples")], "doc_id int, text string")
    items = spark.createDataFrame([("q", "pears apples green")], "item_id string, text string")
    got = {x.row.doc_id: x for x in decontamination.find_passages(docs, items, ["doc_id"], within=6).collect()}
    assert [m["exact"] for m in got[1].matches] == [False] and got[1].n_hit == 0
    assert got[2].matches == []


def test_languages_of_held_out_texts(spark, docs, none):
    english, german = ENGLISH.split(), GERMAN.split()
    rng = np.random.default_rng(1)
    made = [(" ".join(rng.choice(words, 30)), lang) for lang, words in (("en", english), ("de", german)) for _ in range(60)]
    model = language.learn_languages(spark.createDataFrame(made[::2], "text string, lang string"))
    tested = spark.createDataFrame(made[1::2], "text string, lang string")
    assert language.identify_languages(tested, model, ["lang"]).where("lang <> row.lang").isEmpty()
    mixed = spark.createDataFrame([(" ".join(rng.choice(english, 200)) + " " + " ".join(rng.choice(german, 100)),)], "text string")
    found = language.identify_languages(mixed, model, ["text"]).first()
    assert found.lang == "en" and [x["lang"] for x in found.shares] == ["en", "de"] and 0.5 < found.score < 0.8
    got = language.identify_languages(docs, model, docs.columns).collect()
    assert {x.row.doc_id for x in got if x.lang == "und"} == {6, 7, 8, 9}
    assert all(0 <= x.score <= 1 for x in got) and len(got) == len(ROWS)
    assert language.identify_languages(none, language.learn_languages(none), ["doc_id"]).isEmpty()


def test_personal_data_in_known_formats(spark, none):
    # All identifiers are made up for this test.
    text = "é a.b@c.org x@y 10.0.0.256 10.0.0.25, 4111 1111 1111 1111, 4111111111111112 +1 (555) 010-9999 +12 a@b.c@d.e"
    got = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")).collect()
    spans = {x.id: [(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in x.base] for x in got}
    assert spans[2] == spans[3] == []
    assert spans[1] == [("email", "a.b@c.org"), ("email", "a@b.c"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.find_personal_data(none).isEmpty()


def test_contexts_reveal_identifiers(spark):
    # Made-up card numbers: the last one fails its check digit and is known by its context alone.
    valid = [f"{n:015d}" for n in range(400000000000000, 400000000000012)]
    cards = [v + next(str(d) for d in range(10) if personal_data.passes_luhn(v + str(d))) for v in valid]
    wrong = cards[0][:-1] + str((int(cards[0][-1]) + 1) % 10)
    rows = [(i, f"please charge card number {c} today") for i, c in enumerate([*cards, wrong])] + [(99, "parcel 12345678 left")]
    got = {x.id: x for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[12].base == [] and [(s.kind, s.start, s.end) for s in got[12].spans] == [(2, 26, 42)]
    assert got[99].spans == []


def test_licenses_are_found_whole(spark, docs, none):
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    padding = "some words before it comes "
    rows = [(i, padding * i + text.upper() + ". " + padding) for i, (_, text) in enumerate(licenses.NOTICES)] + [(9, "licensed under the apache"), (10, None), (11, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string"), templates).collect()
    assert {(x.id, x.license, x.word) for x in got} == {(i, name, 5 * i) for i, (name, _) in enumerate(licenses.NOTICES)}
    assert licenses.scan_licenses(docs, templates).isEmpty() and licenses.scan_licenses(none, templates).isEmpty()


def test_possible_identifiers_are_taken_whole():
    # All identifiers are made up for this test.
    for text in ["(212) 555-0143", "212.555.0143", "1 (212) 555-0143", "name{at}host{dot}com", "name (at) host (dot) com", "name at host dot com", "NAME AT HOST DOT COM"]:
        assert [(x["kind"], x["instance"]) for x in personal_data.occurrences(f"call {text} now")] == [(None, text.lower())]


def test_account_names_and_codes_are_possible_identifiers():
    # All identifiers are made up for this test.
    def possible(text):
        return [x["instance"] for x in personal_data.occurrences(text) if x["kind"] is None]

    for code in ["jane_doe", "kx99-b7_2", "@racer", "user.77"]:
        assert possible(f"write to ({code}), please") == [code.strip("@")]
    assert possible("plain words, half-time a1 3.5 https://x.org/a_1 2021") == []
    assert possible("mail a1@b.org or ab-5550143 or x_1") == ["5550143"]  # known formats and numbers come first
    assert possible("x" * 300_000 + "1_" * 300_000) == []


def test_contexts_reveal_account_names(spark):
    # Made-up addresses; the account name stands where they do, the other code doesn't.
    texts = [f"please write to user{i}@mail{i}.org today" for i in range(9)] + ["please write to jane_doe7 today", "please write to nobody today", "the old part_77 broke"]
    got = {x.id: x for x in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert got[9].base == [] and [(x.kind, x.start, x.end) for x in got[9].spans] == [(0, 16, 25)]
    assert got[10].spans == got[11].spans == []


def test_found_identifiers_vouch_for_further_contexts(spark):
    # Made-up numbers: the first seven are valid cards, the others are known by their contexts alone.
    def card(n, valid):
        digit = next(d for d in range(10) if personal_data.passes_luhn(f"{n:015d}{d}"))
        return f"{n:015d}{digit if valid else (digit + 1) % 10}"

    numbers = [card(400000000000000 + i, i < 7) for i in range(15)]
    texts = [f"begin context{'abcdefgh'[k]} {number}" for k in range(8) for number in numbers[k : k + 8]]  # each context has one number more than the one before
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert all(len(x.spans) == 1 and x.spans[0].kind == 2 for x in got) and len(got) == len(texts)


def test_each_license_text_and_header_is_told_from_the_others(spark):
    known = licenses.standard_templates()
    templates = spark.createDataFrame(known, "license string, text string")
    mit = next(text for name, text in known if name == "MIT" and len(text) > 500)
    rows = [(i, "\n".join(f" * {line}" for line in text.splitlines()), [name]) for i, (name, text) in enumerate(known) if " OR " not in text]
    gpl = next(text for name, text in known if name == "GPL-2.0" and len(text) > 5000)
    rows += [
        (9001, "This tool is licensed under the MIT License.", ["MIT"]), (9002, gpl + "\nReleased under the MIT License\n" + gpl, ["GPL-2.0", "MIT"]),
        (9003, "// SPDX-License-Identifier: MIT", ["MIT"]), (9004, "some words " * 300 + mit + " more words" * 300, ["MIT"]),
        (9005, "This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
    ]
    affero = next(text for name, text in known if name == "AGPL-3.0" and len(text) > 5000)
    rows += [
        (9100, "<a href='https://creativecommons.org/licenses/by-sa/4.0/'>", ["CC-BY-SA-4.0"]), (9101, "http://creativecommons.org/licenses/by/2.0/deed.en", ["CC-BY-2.0"]),
        (9102, "Creative Commons Attribution-ShareAlike 3.0 Unported License", ["CC-BY-SA-3.0"]), (9103, "creativecommons.org/licenses/by-nc-nd/3.0", ["CC-BY-NC-ND-3.0"]),
        (9104, "under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        (9105, affero.replace("13. ", "13. Remote Network Interaction; ").replace("protect your rights", "defend them"), ["AGPL-3.0"]),
    ]
    got = defaultdict(list)
    for x in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, want array<string>"), templates).collect():
        got[x.id].append(x.license)
    assert {i: sorted(got[i]) for i, _, _ in rows} == {i: want for i, _, want in rows}


def test_tokens_of_lines_add_up(docs, none):
    ranks = tokens.default_ranks()
    for rule in tokens.RULES:
        got = tokens.count_tokens(docs, ["doc_id", "text"], ranks, rule=rule).collect()
        assert len(got) == len(ROWS)
        for x in got:
            assert sum(x.line_tokens) == pytest.approx(x.n_tokens)
            assert len(x.line_tokens) == (0 if x.row.text is None else x.row.text.count("\n") + 1)
    assert tokens.count_tokens(none, ["doc_id"], ranks).isEmpty()


def test_tokens_across_a_boundary():
    sizes, starts = np.array([2, 4, 1]), np.array([0, 3])
    assert tokens.section_counts(sizes, starts, "first").tolist() == [2, 1]
    assert tokens.section_counts(sizes, starts, "largest").tolist() == [1, 2]
    assert tokens.section_counts(sizes, starts, "split").tolist() == [1.25, 1.75]


def test_url_rules(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("a.org/fr/x", "block")]
    urls = [None, "", "no scheme", "http://x.net", "http://x.net/", "HTTPS://WWW.Example.NET/en/a?b", "http://example.net/EN/", "http://b.a.org/fr/xyz#t", "http://notexample.com/de/", "http://u.example.com/de/?q=://z.net/", "a://" + "y." * 3000 + "net/"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)] + [(4, "http://x.net/", "own")], "page_id int, url string, rule string")
    table = spark.createDataFrame(rules, "rule string, verdict string")
    got = {x.id: (x.rule, x.verdict) for x in url_filter.judge_urls(pages, table).collect()}
    assert got == {
        0: (None, "allow"), 1: (None, "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: ("net/", "block"), 5: ("example.net/en/", "allow"),
        6: ("net/", "block"), 7: ("a.org/fr/x", "block"), 8: (None, "allow"), 9: ("example.com/de/", "block"), 10: ("net/", "block"),
    }
    assert url_filter.judge_urls(pages, table.where("false")).where("verdict <> 'allow'").isEmpty()
    assert url_filter.judge_urls(pages.where("false"), table).isEmpty()


def test_cascade_is_exact(spark):
    corpus = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = corpus.where("key like '%7'")
    cascade = url_filter.build_cascade(listed, corpus)
    assert len(cascade.levels) > 1
    assert corpus.where(cascade.holds(F.col("key")) != F.col("key").endswith("7")).isEmpty()


def test_stored_postings_answer_several_benchmarks(spark, docs, none):
    index = decontamination.store_postings(docs, ["doc_id"])
    words = ENGLISH.split()
    items = spark.createDataFrame([(f"q{i}", " ".join(words[i : i + 15])) for i in range(0, 20, 3)] + [("g", GERMAN), ("g", GERMAN)], "item_id string, text string")

    def answers(found):
        return Counter((x.row.doc_id, x.n_words, x.n_hit, tuple(sorted((m["item"], m["start"], m["end"]) for m in x.matches))) for x in found.collect())

    whole = answers(decontamination.look_up(index, items))
    assert sum(n for key, n in whole.items() if key[2]) > 0
    assert answers(decontamination.look_up(index, items, block_bytes=150)) == whole  # in many blocks
    other = items.where("item_id = 'g'")
    assert answers(decontamination.look_up(index, other)) == answers(decontamination.find_passages(docs, other, ["doc_id"]))
    assert decontamination.look_up(decontamination.store_postings(none, ["doc_id"]), items, block_bytes=150).isEmpty()


def test_repeated_words_are_matched_at_every_place(spark):
    docs = spark.createDataFrame([(1, "la " * 3000), (2, "la " * 12), (3, "so " + "la " * 13 + "so")], "doc_id int, text string")
    items = spark.createDataFrame([("song", "la " * 2000), ("short", "so la")], "item_id string, text string")
    got = {x.row.doc_id: (x.n_hit, sorted(tuple(m)[:3] for m in x.matches)) for x in decontamination.find_passages(docs, items, ["doc_id"]).collect()}
    assert got == {1: (3000, [("song", 0, 3000)]), 2: (0, []), 3: (14, [("short", 0, 2), ("song", 1, 14)])}
