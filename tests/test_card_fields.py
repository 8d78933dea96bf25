"""Per-card field rules on small cards built here (all values are made up for the tests)."""

from __future__ import annotations

import pytest
from helpers import capture_row, captures_df, card, nested_body, page_html
from pyspark.sql import functions as F

from verdant.functions.fields import slug, title_case
from verdant.operators.profiles import extract_venues_card, extract_venues_lenient, extract_venues_rendered

FULL = (
    '<img class="card-listing-image" src="https://img.example/img/12/a/34/b.jpg">'
    '<span class="venue-phone"><a href="tel:+1 (555) 010-9999 ext">call</a></span>'
    '<div class="venue-cuisine">Thai, ,Bakery,</div>'
    '<span class="price-range venue-price">$$<svg class="price-range-item text-yellow-500"></svg>'
    '<svg class="price-range-item text-yellow-500"></svg><svg class="price-range-item text-gray-300"></svg></span>'
    '<div class="venue-hours"><div class="venue-hours-text text-green-500">Open</div></div>'
    '<div class="venue-features"><span class="feature-tag">Patio</span></div><span class="feature-tag">Loose</span>'
)


@pytest.fixture(scope="module")
def page(spark):
    cards = [
        card("1", vtype="Vegan", reviews="(1,234)", extra=FULL),
        card("2", vtype="vegan-friendly", reviews="(81 reviews)", maps="https://www.google.com/maps?q=+95.5,-200"),
        card("3", vtype="veg-options", reviews="(81)", maps="https://maps.google.com/?q=1,2",
             extra='<span class="price-range"><svg class="price-range-item text-yellow-500"></svg>' * 1
             + '<svg class="price-range-item text-yellow-500"></svg>' * 5 + "</span>"
             + '<div class="venue-hours-text text-red-500"><span class="text-green-500">x</span></div>'),
        card("4", vtype=None, name=None, rating=None, reviews=None, maps=None,
             extra='<div class="venue-hours"><span class="text-green-500">no status element</span></div>'),
    ]
    return captures_df(spark, [capture_row(1, "r", 1, nested_body(page_html(cards), False))])


def _by_pos(df):
    return {r.position: r for r in df.collect()}


def test_lenient_and_rendered_fallbacks(spark):
    cards = [
        '<article data-id="9"><h2>Fallback Name</h2><a href="/menu">menu</a></article>',
        '<article data-id="10"><div class="rating-stars" title="Rated 3.5">x</div></article>',
    ]
    df = captures_df(spark, [capture_row(1, "r", 1, nested_body(page_html(cards), False))])
    lenient = _by_pos(extract_venues_lenient(df))
    assert set(lenient) == {1} and (lenient[1].name, lenient[1].url) == ("Fallback Name", "/menu")
    rendered = _by_pos(extract_venues_rendered(df))
    assert rendered[2].name == "Unknown Restaurant 2" and rendered[2].rating == 3.5


def test_title_case_and_slug(spark):
    df = spark.createDataFrame(
        [("winston-salem", "Café & Bar!", "7"), ("north_carolina", "Bar !", "7"), (None, "  Two  Words ", "8")],
        "p string, name string, vid string",
    )
    got = df.select(title_case(F.col("p")).alias("t"), slug(F.col("name"), F.col("vid")).alias("s")).collect()
    assert [r.t for r in got] == ["Winston-Salem", "North Carolina", None]
    assert [r.s for r in got] == ["caf-bar-7", "bar--7", "-two-words--8"]


def test_absolute_links_match_urljoin(spark):
    from urllib.parse import urljoin

    from verdant.operators.profiles import absolute_url

    cases = ["/reviews/a-1", "reviews/a-1", "https://x.example/r", "//cdn.example/x", "", "?page=2", "#top", None]
    df = spark.createDataFrame([(c,) for c in cases], "h string")
    got = [r[0] for r in df.select(absolute_url(F.col("h"))).collect()]
    assert got == [None if c is None else urljoin("https://listings.example", c) for c in cases]
