"""Values of reports, fields and checks on small made-up pages and rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from helpers import capture_row, captures_df, card, nested_body, page_html
from verdant.operators.details import venue_url_filter
from verdant.operators.profiles import extract_venues_card, extract_venues_service
from verdant.operators.queue import venue_location
from verdant.schemas import CITY_QUEUE, DETAIL_PAGES
from verdant.sources.sinks import write_city_documents

OPEN = '<div class="venue-hours-text text-green-500">Open</div>'
PHONE = '<a href="tel:+1 555-010-9999">Call</a>'


def page(spark, *cards, run="r1", more=()):
    return captures_df(spark, [capture_row(1, run, 1, nested_body(page_html(list(cards)), False)), *more])


def test_locations_and_review_urls(spark):
    def queued(name, url):
        return (name, "s", "c", 1, None, url, "pending", None, "low", None, 0, None, None)

    urls = {"a": "https://listings.example/north_america/usa/texas/fort_worth/", "b": "https://listings.example/", "c": "no url at all"}
    rows = venue_location(spark.createDataFrame([queued(k, u) for k, u in urls.items()], CITY_QUEUE))
    got = {r.id: (r.city_title, r.state_title, r.country, r.state, r.city) for r in rows.collect()}
    assert got["a"] == ("Fort Worth", "Texas", "usa", "texas", "fort_worth") and got["b"] == (None,) * 5

    at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    pages = [(1, "1", "https://listings.example/reviews/green-leaf-1", "", at), (2, "2", "https://other.example/reviews/green-leaf-1", "", at)]
    cards = extract_venues_card(page(spark, card("5")))
    checked = venue_url_filter(spark.createDataFrame(pages, DETAIL_PAGES), cards).collect()
    assert {(r.source, r.id): r.valid for r in checked} == {("detail", 1): True, ("detail", 2): False, ("card", 1): False}
