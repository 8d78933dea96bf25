"""Main text of pages built around known articles, and of broken markup.

All pages and texts here are made up for the tests.
"""

from __future__ import annotations

import html
import itertools
import random

import pytest
from pyspark.sql import functions as F

from verdant.llm import main_text
from verdant.llm.main_text import LABEL, SLOTS, _matches, extract, page_texts, slots_of, parse, with_main_text

WORDS = "river stone größe 東京 tea & <b> light; open-air 7.5 “quiet” walk".split()


def article(rng, blocks):
    return [" ".join(rng.choices(WORDS, k=rng.randrange(3, 40))) for _ in range(blocks)]


def plain_site(rng, blocks):
    """No element or class name tells what a part is: only comparing pages does."""
    inside = "".join(f"<div>{html.escape(b)}</div>" for b in blocks)
    return (
        "<html><body><div class='xa'>Green Post<div>News from the valley</div></div>"
        f"<div class='xb'>{inside}</div><div class='xc'>All rights with the Green Post</div>"
    )


def marked_site(rng, blocks):
    """Menus, adverts and comments vary from page to page, but their names tell them apart."""
    noise = " ".join(rng.choices(WORDS, k=6)).replace("<b>", "")
    inside = "".join(f"<p>{html.escape(b)}" for b in blocks)
    return (
        f"<!DOCTYPE html><head><title>{noise}</title><style>p > a{{}}</style></head><body class='has-sidebar'>"
        f"<nav><ul><li><a href='/a>b'>{noise}</a></ul></nav><div class='cookie-notice'>{noise}</div>"
        f"<header>{noise}</header><article class='post-{rng.randrange(99)}'>{inside}"
        f"<form><p>{noise}</form><span class='ad'>{noise}<span>x</span>y</span></article>"
        f"<section id='comments'><article class='comment'><p>{noise * 9}</article></section>"
        f"<aside>{noise}</aside><script>if (a < b) document.write('<p>{noise}</p>')</script><footer>{noise}</footer>"
    )


@pytest.mark.parametrize("site", [plain_site, marked_site])
def test_articles_come_back(spark, tmp_path, site):
    rng = random.Random(4)
    texts = [article(rng, rng.randrange(1, 6)) for _ in range(60)]
    rows = [(i, f"https://Site.example/{i}", site(rng, t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: r for r in page_texts(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in got.items()} == {i: " ".join(t) for i, t in enumerate(texts)}
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_copies_of_one_page_are_no_template(spark):
    page = "<body><article><h1>Title</h1><p>The only text</p></article></body>"
    rows = spark.range(40).select(F.lit("http://one.example/").alias("url"), F.lit(page).alias("html"))
    assert {r["text"] for r in with_main_text(rows).collect()} == {"Title The only text"}


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("no markup at all &amp; 1 < 2", "no markup at all & 1 < 2"),
        ("<p>a<b>b</b>c<br>d\n\n e&nbsp;f", "abc d e f"),
        ("<article>one</div></p><p>two</article>", "one two"),
        ('<p class="x>never closed <p>gone? <i>no</i>', "never closed gone? no"),
        ("<!-- <p>hidden</p> --><p>shown<!-- open", "shown"),
        ("<script>x</SCRIPT ><p>after<script>to the end", "after"),
        ("<table><tr><td>1<td>2<tr><td>3</table>4", "1 2 3 4"),
        ("<article><p>short</article><article><p>the longer one</article>", "the longer one"),
        ("<main><header><h1>Head</h1></header>Body</main>Rest", "Head Body"),
        ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>end", "deep end"),
        ("<", "<"),
    ],
)
def test_single_pages(page, text):
    assert extract(page, None) == text


def test_long_broken_page_takes_linear_time():
    page = "<a '\"" * 200_000 + "<p>end"
    assert extract(page, None).endswith("end")


def test_odd_rows_and_other_columns(spark):
    schema = "url string, html string, text string, wrapper int, host int"
    rows = [(None, None, "old", 1, 2), ("::not a url::", "<p>x", None, None, None), ("http://a.example/", "", "", 3, 4)]
    got = with_main_text(spark.createDataFrame(rows, schema))
    assert got.columns == ["url", "html", "wrapper", "host", "text"]
    assert sorted(r["text"] for r in got.collect()) == ["", "", "x"]
    assert with_main_text(spark.createDataFrame([], schema)).count() == 0


def test_matching_equals_all_ways_of_pairing():
    def best(a, b):
        most = 0
        for n in range(1, min(len(a), len(b)) + 1):
            for x in itertools.combinations(a, n):
                for y in itertools.combinations(b, n):
                    if all(p[LABEL] == q[LABEL] for p, q in zip(x, y)):
                        most = max(most, n + sum(best(p[SLOTS], q[SLOTS]) for p, q in zip(x, y)))
        return most

    rng = random.Random(2)

    def tree(depth):
        return "".join(f"<{t}>x{tree(depth - 1)}</{t}>" for t in rng.choices(["div", "ul", "section", "pre"], k=3)) if depth else ""

    for _ in range(30):
        a, b = (slots_of([parse(tree(2))])[SLOTS] for _ in range(2))
        assert _matches(a, b)[-1][-1] == best(a, b)


def test_rare_slots_are_dropped_from_large_wrappers(monkeypatch):
    monkeypatch.setattr(main_text, "MOST_SLOTS", 10)
    whole = None
    for i in range(60):
        page = slots_of([parse(f"<div class=top>Same</div><div class={'abcdefghij'[i % 10] * (1 + i // 10)}>{i}</div>")], i)
        whole = main_text._merged(whole, page)
    assert len(main_text._page_counts(whole)) <= 11
    assert extract("<div class=top>Same</div><div class=zz>New</div>", whole) == "New"
