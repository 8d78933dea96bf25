"""Venue change timeline on two made-up runs of one city."""

from __future__ import annotations

from helpers import capture_row, captures_df, card, nested_body, page_html

from verdant.operators.timeline import venue_change_timeline


def test_first_seen_changes_and_disappearance(spark):
    price = '<span class="price-range">{}</span>'
    run1 = [card("1", rating="4.0", extra=price.format("$")), card("2"), card("3")]
    run2 = [card("1", rating="4.5", extra=price.format("$$")), card("2")]
    # a third run cut short by a failed first page must not report venue 2 as gone
    rows = [
        capture_row(1, "r1", 1, nested_body(page_html(run1), False), minutes=0),
        capture_row(2, "r2", 1, nested_body(page_html(run2), False), minutes=60),
        capture_row(3, "r3", 1, "{broken", minutes=120),
    ]
    got = {(r.venue_id, r.run_id, r.event): (r.old_value, r.new_value)
           for r in venue_change_timeline(captures_df(spark, rows)).collect()}
    assert got == {
        ("1", "r1", "first_seen"): (None, "Green Leaf"),
        ("2", "r1", "first_seen"): (None, "Green Leaf"),
        ("3", "r1", "first_seen"): (None, "Green Leaf"),
        ("1", "r2", "price_changed"): ("$", "$$"),
        ("1", "r2", "rating_changed"): ("4.0", "4.5"),
        ("3", "r2", "disappeared"): ("Green Leaf", None),
    }
