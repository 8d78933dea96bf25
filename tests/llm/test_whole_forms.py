"""Forms of personal data against a plain search, long texts with many finds, and mixes at their edges.

All addresses, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from verdant.llm import mixing
from verdant.llm.personal_data import RUN, with_personal_data

IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text):
    out = [(0, m.start(), m.end()) for m in EMAIL.finditer(text)]
    out += [(1, m.start(), m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append((2, m.start(), m.end()))
    out += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return out


def spans_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    return {r.doc_id: [tuple(s) for s in r.spans if s.kind < 4] for r in with_personal_data(docs).collect()}


def test_forms_equal_a_plain_search(spark):
    rng = random.Random(11)
    numbers = ["0", "00", "000", "0255", "0256", "10", "127", "255", "256", "1"]
    texts = ["10.0.0.1 0.0.0.0 127.0.0.1 00.00.00.255 256.0.0.1 1.2.3.0004.5"]
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(1, 12)):
            parts.append(rng.choice([
                ".".join(rng.choices(numbers, k=rng.randrange(3, 9))), "4111 1111 1111 1111", "".join(rng.choices("0123456789 -", k=19)),
                "+" + "".join(rng.choices("0123456789 ().-", k=12)), "".join(rng.choices("ab.@-1_", k=9)), "é😀",
            ]))
        texts.append(rng.choice([" ", "", ", "]).join(parts))
    assert spans_of(spark, texts) == {i: plain_search(t) for i, t in enumerate(texts)}


def test_many_finds_in_one_text(spark):
    few = " ".join(f"10.0.{i % 256}.0 x" for i in range(2 * RUN + 1))
    assert spans_of(spark, [few])[0] == plain_search(few)
    many = " ".join(f"a{i}" for i in range(20_000)) + " 10.0.0.1"
    assert spans_of(spark, [many])[0] == plain_search(many)


@pytest.mark.parametrize("gap", ["y" * 60, " " * 60])
def test_contexts_reach_back_over_long_words_and_gaps(spark, gap):
    before = f"member{gap if gap[0] == 'y' else ''}:{gap if gap[0] == ' ' else ' '}"
    texts = [f"{before}+49 30 123{1000 + i}" for i in range(30)] + [f"{before}77-XK-2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    last = with_personal_data(docs).where("doc_id = 30").first()
    assert [(s.kind, texts[30][s.start : s.end]) for s in last.spans] == [(7, "77-XK-2")]


def test_target_just_below_the_source_size(spark):
    # sources of 1,001 and 601 words by weights 5 and 3: the first target is 1,001.25, the second 600.75
    rows = [(i, "a", "w " * 7) for i in range(143)] + [(1000 + i, "b", "w") for i in range(601)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    old, mixing_weights = mixing.source_targets, (5, 3)
    try:
        mixing.source_targets = lambda sizes: old(sizes, mixing_weights)
        got = mixing.with_copies(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("t"))
        got = {r.source: (r.taken, r.t) for r in got.collect()}
    finally:
        mixing.source_targets = old
    assert got == {"a": (1001, 1001.25), "b": (601, 600.75)}


def test_mix_keeps_columns_of_any_name(spark):
    names = ["_last", "_cut", "_target", "_size", "own", "a.b"]
    docs = spark.createDataFrame([(1, "s", "one two", *range(6)), (2, None, None, *range(6))], ["doc_id", "source", "text", *names])
    got = mixing.with_copies(docs)
    assert got.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    assert {tuple(r)[3:9] for r in got.collect()} == {tuple(range(6))}
    assert mixing.with_copies(docs.limit(0)).count() == 0
