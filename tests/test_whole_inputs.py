"""Inputs that must be judged or read whole: JSON texts, pages with bad markup, stream folders."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import functions as F

from verdant import jobs
from verdant.functions import html
from verdant.functions.fields import json_document
from verdant.operators.markup import match_context


def test_json_document_judges_the_whole_text(spark):
    texts = ['{"a":1}', '{"a":1} junk', '{"a":1}, {"b":2}', "[1, 2]", "", "{", None, " 5 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    valid = [r[0] for r in rows.select(json_document(F.col("t")).isNotNull()).collect()]
    assert valid == [True, False, False, True, False, False, False, True]


def test_bad_declaration_keeps_the_page():
    elements, texts = html.walk("<div>one</div><![x[ y ]]><p>two</p>")
    assert [e["tag"] for e in elements] == ["div", "p"]
    assert texts[0] == "one" and texts[-1] == "two"


def test_match_context_counts_characters(spark):
    rows = [("s", 1, "\U0001F600\U0001F600ab venue>")]
    got = match_context(spark.createDataFrame(rows, "source string, id bigint, text string")).first()
    assert got.match_start == 5


def test_health_stream_reads_a_folder_of_parts(spark, sf001, scratch_dir):
    logs = spark.read.parquet(f"{sf001}/run_logs.parquet")
    logs.orderBy(F.desc("created_at")).repartitionByRange(4, F.desc("created_at")).write.parquet(
        f"{scratch_dir}/tables/run_logs.parquet"
    )
    from_file = {tuple(r) for r in jobs.run_health_stream(spark, sf001).collect()}
    from_folder = {tuple(r) for r in jobs.run_health_stream(spark, f"{scratch_dir}/tables").collect()}
    assert from_file and len(from_file) == len(from_folder)
    assert {r[:4] for r in from_file} == {r[:4] for r in from_folder}


def test_pages_are_walked_in_slices_of_bounded_size():
    pages = pa.array(["<p>x</p>" * 20_000, None, "", *["<p>y</p>" * 8_000] * 30])
    batch = pa.RecordBatch.from_arrays([pages], names=["html"])
    parts = [part.column(0).to_pylist() for part in html._slices(batch, pages)]
    assert [page for part in parts for page in part] == pages.to_pylist()
    assert max(sum(len(page or "") for page in part[:-1]) for part in parts) < html._SLICE_BYTES
    assert len(parts) > 2


def test_plain_tags_are_read_as_the_tokenizer_reads_them(monkeypatch):
    page = (
        '<DIV CLASS="a  b">x\n</DIV ><p id="1" id="2">y<title a="b"><b>q</title><script a="1"><b x="y"></b></script>'
        '<a href="\n>">l</a><a HREF="?a=1&amp;b">m</A></k><br/><img alt=x><i title>z</i><!-- <u a="b"> --><em lang="de">'
    )
    plain = html.walk(page)
    monkeypatch.setattr(html, "_PLAIN_TAG", re.compile("(?!)"))
    monkeypatch.setattr(html, "_PLAIN_END_TAG", re.compile("(?!)"))
    assert html.walk(page) == plain


def test_a_run_of_plain_tags_is_read_at_once(monkeypatch):
    starts = []
    monkeypatch.setattr(html._Walker, "parse_starttag", lambda self, i, read=html._Walker.parse_starttag: starts.append(i) or read(self, i))
    elements, texts = html.walk('<ul class="a b">' + "<li>x &amp; y</li>" * 500 + "<li title='t'>z</li></ul>")
    assert len(elements) == 502 and texts == ["x & y"] * 500 + ["z"]
    assert elements[0]["last"] == 501 and elements[501]["path"] == [0] and elements[0]["t1"] == 501
    assert len(starts) == 2  # only the tag in single quotes ends the run


def test_element_tables_keep_missing_and_empty_pages():
    tables = html._element_tables([None, html._walked(""), html._walked('<p id="1">x</p>'), None]).to_pylist()
    assert tables[0] is None and tables[1] == [] and tables[3] is None
    assert tables[2][0]["attrs"] == [("id", "1")] and tables[2][0]["inner_end"] == 11
