"""Listing extraction: HTML walker, envelopes, paged profile, pagination, per-run summary."""

from __future__ import annotations

import html as html_lib
import json
import re

from helpers import capture_row, captures_df, card, nested_body, page_html, run_pages
from pyspark.sql import functions as F

from verdant.functions.html import element_text, walk
from verdant.operators.pagination import trim_pagination
from verdant.operators.profiles import extract_venues_paged
from verdant.sources.envelopes import decode_envelopes
from verdant.sources.tables import read_table


def test_walker_handles_void_unclosed_and_entities():
    html = '<div class="a b"><p>One &amp; <b>two</b><br>three<p>four</div><span>x</span>'
    doc = walk(html)
    els = doc[0]
    div = els[0]
    assert div["tag"] == "div" and div["classes"] == ["a", "b"]
    assert element_text(doc, div) == "One &twothreefour"
    assert element_text(doc, div, raw=True) == "One & twothreefour"
    assert html[div["start"] : div["end"]] == html[: html.index("</div>") + len("</div>")]
    br = next(e for e in els if e["tag"] == "br")
    assert br["end"] == br["inner_start"]
    span = els[-1]
    assert span["path"] == [] and element_text(doc, span) == "x"
    assert walk(None) is None


def test_walker_truncated_document_ends_open_elements():
    html = '<div class="venue-list-item" data-id="7"><h3 class="venue-name">Na'
    doc = walk(html)
    els = doc[0]
    assert els[0]["end"] == len(html)
    assert element_text(doc, els[1]) == "Na"


def test_decode_envelope_shapes(spark):
    rows = [
        capture_row(1, "r", 1, nested_body("<p>x</p>", True)),
        capture_row(2, "r", 2, nested_body("<p>x</p>", False)),
        capture_row(3, "r", 3, json.dumps({"data": "<p>flat</p>"})),
        capture_row(4, "r", 4, json.dumps({"success": False, "message": "Rate limited"})),
        capture_row(5, "r", 5, '{"success": true, "data": {"da'),
        capture_row(6, "r", 6, "<html>429</html>", status=429),
        capture_row(7, "r", 7, None, status=500),
        capture_row(8, "r", 8, json.dumps({"data": "   "})),
        capture_row(9, "r", 9, json.dumps({"success": False, "data": {"data": "<p>x</p>"}})),
        capture_row(10, "r", 10, json.dumps({"success": True})),
    ]
    got = {
        r.capture_id: (r.error, r.has_next, r.html)
        for r in decode_envelopes(captures_df(spark, rows)).collect()
    }
    assert got[1] == (None, True, "<p>x</p>")
    assert got[2] == (None, False, "<p>x</p>")
    assert got[3] == (None, None, "<p>flat</p>")
    assert got[4] == ("unsuccessful", None, None)
    assert got[5] == ("invalid_json", None, None)
    assert got[6][0] == "http" and got[7][0] == "http"
    assert got[8][0] == "empty_html"
    assert got[9][0] == "unsuccessful"
    assert got[10][0] == "empty_html"


def test_paged_fields_and_defaults(spark):
    cards = [
        card("1", name="  Green <b>Leaf</b> &amp; Co ", rating="No reviews yet", reviews="(1,234 reviews)"),
        card(None, name="No id"),
        card("", name="Empty id"),
        card("3", vtype=None, name=None, rating=None, reviews=None, maps="https://www.google.com/maps/@30.5,-97.25,15z",
             extra='<span class="venue-phone"><a href="tel:+1 555">+1 555</a></span><br>'
                   '<span class="cuisine-tag">Thai</span><span class="cuisine-tag">Raw</span>'
                   '<span class="price-range">$$<svg class="price-range-item text-yellow-500"></svg></span>'
                   '<a class="venue-website" href="https://w.example/">Web</a>'),
        card("4", maps="https://www.google.com/maps?q=0,0"),
        card("5", maps=None),
    ]
    df = captures_df(spark, [capture_row(1, "r", 1, nested_body(page_html(cards), False))])
    rows = {r.venue_id: r for r in extract_venues_paged(df).collect()}
    assert set(rows) == {"1", "3", "4", "5"}
    one = rows["1"]
    assert one.position == 1 and one.name == "GreenLeaf& Co" and one.rating == 0.0 and one.review_count == 1
    assert (one.latitude, one.longitude) == (30.25, -97.75)
    three = rows["3"]
    assert three.position == 4
    assert (three.name, three.type, three.rating, three.review_count) == ("Unknown", "unknown", 0.0, 0)
    assert (three.latitude, three.longitude) == (30.5, -97.25)
    assert three.phone == "+1 555" and three.cuisine_tags == ["Thai", "Raw"]
    assert three.price_range == "$$" and three.website == "https://w.example/"
    assert three.address == "" and three.features == []
    assert (rows["4"].latitude, rows["4"].longitude) == (0.0, 0.0)
    assert rows["5"].latitude is None


def test_trim_pagination_rules(spark):
    rows = run_pages("a", [10, 10, 4], start_id=0)
    rows += run_pages("b", [10, 9, 10], start_id=10, id_base=6000)
    rows += run_pages("c", [10, None, 10], start_id=20, id_base=7000)
    rows += run_pages("d", [10, 0, 3], start_id=30, id_base=8000)
    # a repeated delivery of page 1 of run a, fetched later, must not count twice
    rows.append(rows[0][:7] + (rows[0][7].replace(hour=23),))
    kept = trim_pagination(captures_df(spark, rows)).groupBy("run_id").agg(F.sum("rows").alias("n")).collect()
    assert {r.run_id: r.n for r in kept} == {"a": 24, "b": 19, "c": 10, "d": 10}


def _brute_force_summary(spark, captures):
    """City summary recomputed in plain Python from decoded pages and paged rows."""
    pages = decode_envelopes(captures).select("capture_id", "run_id", "full_path", "page_number", "fetched_at", "error").collect()
    venues = extract_venues_paged(captures).collect()
    per_capture: dict[int, list] = {}
    for v in venues:
        per_capture.setdefault(v.capture_id, []).append(v)
    runs: dict[str, dict] = {}
    for p in pages:
        runs.setdefault(p.run_id, {"path": p.full_path, "pages": {}})
        best = runs[p.run_id]["pages"].get(p.page_number)
        if p.page_number >= 1 and (best is None or (p.fetched_at, p.capture_id) < (best.fetched_at, best.capture_id)):
            runs[p.run_id]["pages"][p.page_number] = p
    out = {}
    for run, info in runs.items():
        kept = []
        page = 1
        while page <= 20 and page in info["pages"]:
            p = info["pages"][page]
            rows = per_capture.get(p.capture_id, []) if p.error is None else []
            if not rows:
                break
            kept.extend(rows)
            if len(rows) < 10:
                break
            page += 1
        types: dict[str, int] = {}
        for v in kept:
            types[v.type] = types.get(v.type, 0) + 1
        out[run] = (
            len(kept),
            max((v.page_number for v in kept), default=0),
            types,
            round(sum(v.rating for v in kept) / len(kept), 9) if kept else 0.0,
            sum(1 for v in kept if v.latitude is not None and v.longitude is not None),
        )
    return out


def _decode_in_python(status, body):
    """The envelope rules, written directly over Python's json module."""
    if status != 200 or body is None:
        return "http", None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_json", None, None
    data = doc.get("data") if isinstance(doc, dict) else None
    success = doc.get("success") if isinstance(doc, dict) else None
    if isinstance(data, dict):
        if success is not True:
            return "unsuccessful", None, None
        html = data.get("data") if isinstance(data.get("data"), str) else None
        pag = data.get("paginated")
        has_next = isinstance(pag, dict) and pag.get("next") is not None
    elif data is None:
        return ("unsuccessful" if success is False else "empty_html"), None, None
    elif isinstance(data, str):
        html, has_next = data, None
    else:
        html, has_next = None, None
    if html is None or html.strip() == "":
        return "empty_html", None, None
    return None, has_next, html


def test_decode_matches_python_json_rules(spark, sf01, odd):
    for tables_dir in (sf01, odd):
        captures = read_table(spark, tables_dir, "captures")
        want = {r.capture_id: _decode_in_python(r.http_status, r.body) for r in captures.collect()}
        got = {r.capture_id: (r.error, r.has_next, r.html) for r in decode_envelopes(captures).collect()}
        assert got == want


_DIV_TAG = re.compile(r"<div\b([^>]*)>", re.IGNORECASE)
_ATTR = re.compile(r'([\w-]+)\s*=\s*"([^"]*)"')


def test_cards_match_a_regex_scan_of_start_tags(spark, sf01):
    from verdant.operators.cards import explode_cards

    captures = read_table(spark, sf01, "captures")
    want = set()
    for r in decode_envelopes(captures).filter("error is null").collect():
        pos = 0
        for m in _DIV_TAG.finditer(r.html):
            attrs = {k.lower(): html_lib.unescape(v) for k, v in _ATTR.findall(m.group(1))}
            if "venue-list-item" in attrs.get("class", "").split():
                pos += 1
                want.add((r.capture_id, pos, attrs.get("data-id"), attrs.get("data-type")))
    got = {(r.capture_id, r.position, r.data_id, r.data_type) for r in explode_cards(captures).collect()}
    assert got == want


def test_only_repeated_captures_are_shuffled_with_their_bodies(spark, monkeypatch):
    from verdant.sources import envelopes

    ids = [1, 2, 2, 2, None, None, 3]
    captures = spark.createDataFrame([(i, f"body {i}") for i in ids], "capture_id bigint, body string")
    want = [(1, "body 1"), (2, "body 2"), (3, "body 3"), (None, "body None")]

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0]))

    assert rows(envelopes.distinct_captures(captures)) == want
    single = captures.where("capture_id <> 2")
    assert envelopes.distinct_captures(single) is single
    monkeypatch.setattr(envelopes, "REPEATED_IDS", 1)
    assert rows(envelopes.distinct_captures(captures)) == want
    assert rows(envelopes.distinct_captures(captures.limit(0))) == []
