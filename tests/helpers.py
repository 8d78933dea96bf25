"""Builders of small listing inputs for tests.

Every page, card, phone number and address produced here is made up for
the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from verdant.schemas import CAPTURES

T0 = datetime(2024, 1, 5, 12, 0, 0, tzinfo=timezone.utc)


def card(
    vid: str | None,
    vtype: str | None = "vegan",
    name: str | None = "Green Leaf",
    rating: str | None = "4.5",
    reviews: str | None = "(12)",
    maps: str | None = "https://www.google.com/maps?q=30.25,-97.75",
    extra: str = "",
    tag: str = "div",
    classes: str = "venue-list-item card-listing",
) -> str:
    attrs = f'class="{classes}"'
    if vid is not None:
        attrs += f' data-id="{vid}"'
    if vtype is not None:
        attrs += f' data-type="{vtype}"'
    parts = [f"<{tag} {attrs} data-top=\"1\" data-new=\"0\">"]
    if name is not None:
        parts.append(
            f'<h3 class="venue-name venue-list-item-name"><a class="venue-list-item-name-link" '
            f'href="/reviews/x-{vid}" data-analytics="listing-card-title">{name}</a></h3>'
        )
    if rating is not None:
        parts.append(f'<div class="venue-rating venue-list-item-rating" title="Rated {rating}">{rating}</div>')
    if reviews is not None:
        parts.append(f'<span class="review-count venue-list-item-review-count">{reviews}</span>')
    if maps is not None:
        parts.append(f'<a class="venue-map" href="{maps}">Map</a>')
    parts.append(extra)
    parts.append(f"</{tag}>")
    return "\n".join(parts)


def page_html(cards: list[str]) -> str:
    return '<div class="venue-list">\n' + "\n".join(cards) + "\n</div>"


def nested_body(html: str, has_next: bool) -> str:
    nxt = "/ajax/next" if has_next else None
    return json.dumps({"success": True, "data": {"data": html, "paginated": {"next": nxt}}})


def capture_row(cid: int, run: str, page: int, body: str | None, status: int = 200, path: str = "north_america/usa/texas/austin", minutes: int = 0):
    return (
        cid,
        run,
        f"https://listings.example/ajax/views/city/venues/{path}" + (f"?page={page}" if page > 1 else ""),
        path,
        page,
        status,
        body,
        T0 + timedelta(minutes=minutes + page),
    )


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURES)


def run_pages(run: str, sizes: list[int | None], start_id: int = 1, id_base: int = 5000):
    """Captures of one run; each size is a page's card count, None is a failed page."""
    rows = []
    vid = id_base
    for i, size in enumerate(sizes, start=1):
        if size is None:
            rows.append(capture_row(start_id + i, run, i, "{truncated", 200))
            continue
        cards = []
        for _ in range(size):
            vid += 1
            cards.append(card(str(vid)))
        rows.append(capture_row(start_id + i, run, i, nested_body(page_html(cards), True)))
    return rows
