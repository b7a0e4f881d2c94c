"""Personal data in texts: fixed formats first, then what stands where they stand.

Identifiers in known formats are the seeds.  The words around them make contexts;
a context in which most instances are of one kind vouches for the others there.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from pitwall.llm.shared import keep, scan_texts

KINDS = ["email", "ip", "card", "phone"]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # a match never begins inside a run of digits
NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GROUPED = re.compile(r"(?:[0-9]{1,3}[\x20.-]?)?\([0-9]{1,5}\)[\x20.-]?[0-9](?:[\x20.-]?[0-9])+|[0-9](?:[\x20.-]?[0-9])+")
SPELT_EMAIL = re.compile(r"\b[\w.-]{1,64} ?[(\[{ ]at[)\]} ] ?[\w-]{1,64} ?[(\[{ ]dot[)\]} ] ?[a-z]{2,10}\b", re.ASCII | re.IGNORECASE)
DIGITS = re.compile(r"[0-9]+")
MARKED = re.compile(r"[0-9_@]\S*")  # from the first sign that sets an account name or code apart from a plain word
CODE = re.compile(r"(?=.*[A-Za-z])\w[\w.@+-]{3,62}\w")

#: Characters looked at on either side of an identifier for its context.
NEAR = 60

OCCURRENCES = ArrayType(StructType([
    StructField("kind", IntegerType()), StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("instance", StringType()), StructField("contexts", ArrayType(StringType())),
]))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def known_formats(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Spans (kind, start, end) in a known format, and whole groups of numbers that may be one."""
    found, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        if start < m.start():
            done = m.end()
            found.append((0, start, done))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            digits = "".join(DIGITS.findall(m[0]))
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            found.append((3, *m.span()))
    numbers = [m.span() for m in GROUPED.finditer(text) if m.end() - m.start() >= 7 and 7 <= sum(map(len, DIGITS.findall(m[0]))) <= 19]
    return found, numbers


def codes(text: str) -> list[tuple[int, int]]:
    """Places of account names and other codes: letters together with digits, ``_`` or ``@``."""
    found, done = [], 0
    for m in MARKED.finditer(text):
        start = m.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        done = m.end()
        word = text[start:done].rstrip(".,;:!?\"')]}>")
        start, end = done - len(text[start:done].lstrip("\"'([{<@")), start + len(word)
        if CODE.fullmatch(text, start, end):
            found.append((start, end))
    return found


def occurrences(text: str | None) -> list[dict]:
    """Identifiers and possible identifiers (kind null) of one text, each with its contexts."""
    if not text:
        return []
    found, numbers = known_formats(text)
    taken = sorted(x[1:] for x in found)
    possible = sorted({*numbers, *(m.span() for m in SPELT_EMAIL.finditer(text))} if "dot" in text.lower() else numbers)
    at, single = 0, []
    for start, end in codes(text):  # only where nothing else is possible
        while at < len(possible) and possible[at][1] <= start:
            at += 1
        if at == len(possible) or possible[at][0] >= end:
            single.append((start, end))
    free, i, reached = [], 0, 0
    for start, end in sorted([*possible, *single]):
        while i < len(taken) and taken[i][0] < end:
            reached = max(reached, taken[i][1])
            i += 1
        whole = not (start and text[start - 1].isalnum()) and not (end < len(text) and text[end].isalnum())
        if start >= reached and whole:
            free.append((None, start, end))
    made = []
    for kind, start, end in [*found, *free]:
        before = text[max(0, start - NEAR) : start].lower().split()[-2:]
        after = text[end : end + NEAR].lower().split()[:1]
        contexts = [" ".join([*before, "_"])] if len(before) == 2 else []
        if before and after:
            contexts.append(" ".join([before[-1], "_", after[0]]))
        made.append({"kind": kind, "start": start, "end": end, "instance": text[start:end].lower(), "contexts": contexts})
    return made


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: int = 3, confidence: float = 0.8) -> DataFrame:
    """Personal data in every whole text.

    Returns ``id``, ``base`` (spans in a known format) and ``spans`` (these and the ones
    found by context), both arrays of ``kind`` (0 email, 1 ip, 2 card, 3 phone),
    ``start`` and ``end`` in code points, sorted.  A context counts for a kind when it
    holds at least ``support`` different instances of the kind and these are at least
    ``confidence`` of all instances there; an instance without known format joins a
    kind when its contexts together are that sure.  Such instances are numbers, spelt-out
    emails, and account names or codes that mix letters with digits, ``_`` or ``@``; plain
    words never are.  Instances found this way vouch for further contexts, until a turn
    adds none.

    A null or empty text has no spans.  Repeated rows are each answered and count
    once as instances.  An empty table gives an empty result.
    """
    def make():
        kind = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("contexts", pa.list_(pa.string()))])
        return lambda texts: [pa.array([occurrences(t.as_py()) for t in texts], pa.list_(kind))]

    scanned = keep(scan_texts(docs, [id_col], text_col, [StructField("found", OCCURRENCES)], make).select(F.col(f"row.`{id_col}`").alias("id"), "found", F.monotonically_increasing_id().alias("number")), "occurrences")
    every = scanned.select("number", F.explode("found").alias("x")).select("number", "x.*")
    edges = every.select(F.explode("contexts").alias("context"), "instance", "kind").groupBy("context", "instance").agg(F.max("kind").alias("kind"))
    held = edges.groupBy("context").agg(F.count("*").alias("held"), F.count("kind").alias("known")).where((F.col("held") >= support) & (F.col("known") < F.col("held")))
    edges = keep(edges.join(held.drop("known"), "context"), "contexts")
    seeds = edges.where("kind is not null").select("instance", "kind", F.lit(1.0).alias("trust")).distinct()
    trusted, before, reached = seeds, -1, 0
    while reached > before:
        scores = edges.drop("kind").join(trusted, "instance").groupBy("context", "kind").agg(F.sum("trust").alias("sum"), (F.sum("trust") / F.first("held")).alias("sure"))
        scores = scores.where((F.col("sum") >= support) & (F.col("sure") >= confidence))
        doubt = F.exp(F.sum(F.log(1 - F.least("sure", F.lit(0.99)))))
        joined = keep(edges.where("kind is null").drop("kind").join(scores, "context").groupBy("instance", "kind").agg((1 - doubt).alias("trust")).where(F.col("trust") >= confidence), "trusted")
        trusted = seeds.unionByName(joined)
        before, reached = reached, joined.agg(F.sum(F.floor(100 * F.col("trust")))).first()[0] or 0  # trust that still grows may add more
    best = joined.groupBy("instance").agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("joined"))
    added = every.where("kind is null").join(best, "instance").groupBy("number").agg(F.collect_list(F.struct(F.col("joined").alias("kind"), "start", "end")).alias("added"))
    base = F.transform(F.filter("found", lambda x: x.kind.isNotNull()), lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end")))
    return scanned.join(added, "number", "left").select("id", F.array_sort(base).alias("base"), F.array_sort(F.concat(base, F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans"))
