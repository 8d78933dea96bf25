"""Saved pages: menus, detail fields, complete records and loads, on pages made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from test_venue_shapes import venue

from verdant.operators.details import page_details
from verdant.operators.menus import menu_changes
from verdant.operators.profiles import extract_venues_trials, listing_page_cards
from verdant.operators.venue_records import FACTS, complete_record, strict_reasons
from verdant.plans.crawl import Outputs
from verdant.plans.records import detail_phase_load, saved_page_load, venue_record_build
from verdant.schemas import CITY_QUEUE, DETAIL_PAGES, LISTING_PAGES, VENUES
from verdant.sources.saved_pages import read_saved_pages

T = datetime(2024, 1, 10, tzinfo=timezone.utc)
CITY = "north_america/usa/texas/port_alderic"


def venue_page(page_id, vid, body, day=0):
    return (page_id, vid, f"https://listings.example/reviews/x-{vid}", body, T + timedelta(days=day))


def menu(*dishes):
    return "".join(f'<div class="menu-item">{n} <span class="menu-price">{p}</span></div>' for n, p in dishes)


def listing_card(vid="7", kind="vegan", name="Green Leaf", rating="4.5", rest=""):
    ident = f'data-id="{vid}"' if vid is not None else ""
    return f"""<div class="venue-list-item card-listing" {ident} data-type="{kind}" data-top="1" data-new="0">
<script type="application/ld+json">{{"@type": "ListItem", "position": 51}}</script>
<a class="venue-item-link" href="/reviews/green-leaf-7"><img class="card-listing-image" src="https://img.example/9/a.jpg"></a>
<h4 data-analytics="listing-card-title">{name}</h4>
<div class="category-label"><img class="category-label-img" src="https://img.example/v.svg">Vegan</div>
<div title="Top Rated Restaurant" class="badge"></div>
<div class="flex"><div class="mr-1">{rating}</div><div>(1,234)</div></div>
<div class="line-clamp-2 text-sm">Thai, Juice Bar</div>
<a href="https://www.google.com/maps/@30.5,-97.5,15z">12 Main St, Port Alderic, New Mexico 78701</a>
<div class="venue-hours-text text-yellow-500">Closing soon</div>
<span class="price-range"><svg class="price-range-item text-yellow-500"></svg><svg class="price-range-item text-yellow-500">
</svg><svg class="price-range-item text-gray-300"></svg></span>
<a href="tel:555.010.9999">Call</a><p class="mt-2 line-clamp-3">Nice.</p><p class="venue-item-note">Cash only.</p>{rest}</div>"""


def listing_page(page_id, cards, day=0):
    body = f"<html><body>{''.join(cards)}</body></html>"
    return (page_id, CITY, "https://listings.example/x", 1, body, T + timedelta(days=day))


def test_menu_changes(spark):
    pages = [
        venue_page(3, "1", menu(("Pad Thai", "$9.50"), ("Soup", "$4"), ("Soup", "$5"), ("Tea", "soon")), day=2),
        venue_page(1, "1", menu(("Pad Thai", "$9.00"), ("Soup", "$4.00"), ("Curry", "$8"), ("Tea", "$2")), day=0),
        venue_page(2, "1", "<h1>No menu today</h1>", day=1),
        venue_page(4, "1", menu(("Curry", "$8"), ("Pad Thai", "$9.50"), ("Soup", "$4"), ("Tea", "soon")), day=2),
        venue_page(5, "2", menu(("Curry", "$8")), day=3),
    ]
    got = menu_changes(spark.createDataFrame(pages, DETAIL_PAGES)).drop("changed_at").collect()
    assert sorted(tuple(r) for r in got) == [
        ("1", 3, "Curry", "removed", 8.0, None),
        ("1", 3, "Pad Thai", "price_changed", 9.0, 9.5),
        ("1", 3, "Tea", "price_changed", 2.0, None),
        ("1", 4, "Curry", "added", None, 8.0),
    ]
    assert menu_changes(spark.createDataFrame([], DETAIL_PAGES)).count() == 0


FULL_PAGE = """<h1>Border Cafe</h1><table class="operating-hours"><tr><td>Monday</td><td>9 - 5</td></tr><tr><td>Tuesday</td></tr></table>
<div class="holiday-hours">Closed on January 1</div><a href="https://listings.example/more">More</a><a href="/order">Here</a>
<a href="https://facebook.example/border"></a><a href="https://www.bordercafe.example.com/">Website</a>
<a href="https://order.example.net/v/1">Order</a><a href="https://booking.example.net/t/1">Reserve</a>
<div class="photo-gallery"><img src="a.jpg"><img></div><ul class="amenities"><li>Wi-Fi</li><li>Patio</li></ul>
<div class="parking-info">Street parking</div><div class="owner-info"> Made here.<br>By us. </div>
<div class="review"><span class="review-author">ann</span><p>Good</p></div><div class="review">Fine"""


def test_detail_fields(spark):
    rows = page_details(spark.createDataFrame([venue_page(1, "1", FULL_PAGE), venue_page(2, "2", "")], DETAIL_PAGES))
    full, empty = (r.asDict(recursive=True) for r in rows.orderBy("page_id").collect())
    assert full["title"] == "Border Cafe" and full["website"] == "https://www.bordercafe.example.com/"
    assert full["hours"] == [{"day": "Monday", "hours": "9 - 5"}, {"day": "Tuesday", "hours": None}]
    assert full["holiday_hours"] == "Closed on January 1"
    assert full["social_links"] == ["https://facebook.example/border"]
    assert full["order_url"] == "https://order.example.net/v/1"
    assert full["reservation_url"] == "https://booking.example.net/t/1"
    assert full["images"] == ["a.jpg"] and full["amenities"] == ["Wi-Fi", "Patio"]
    assert full["parking"] == "Street parking" and full["parking_type"] == "street"
    assert full["owner_text"] == "Made here.By us."
    assert full["reviews"] == [{"author": "ann", "text": "Good"}, {"author": None, "text": "Fine"}]
    assert {k: v for k, v in empty.items() if v and k not in ("page_id", "venue_id", "url", "fetched_at")} == {}


def test_newer_card_markup(spark):
    card = listing_page_cards(spark.createDataFrame([listing_page(1, [listing_card()])], LISTING_PAGES)).first().asDict()
    expected = {
        "venue_id": "7", "name": "Green Leaf", "type": "vegan", "url": "https://listings.example/reviews/green-leaf-7",
        "rating": 4.5, "review_count": 1234, "address": "12 Main St, Port Alderic, New Mexico 78701", "latitude": 30.5,
        "longitude": -97.5, "cuisine_tags": ["Thai", "Juice Bar"], "price_level": 2, "hours_status": "closing_soon",
        "phone": "5550109999", "badges": ["top", "top_rated"], "category_label": "Vegan", "note": "Cash only.",
        "description": "Nice.", "ld_type": "ListItem", "ld_position": 51,
    }
    assert {k: card[k] for k in expected} == expected


GOOD = {
    "venue_id": "1", "name": "Green Leaf", "type": "vegan", "street": "1 Main St", "city": "Austin", "state": "Texas",
    "latitude": 30.0, "longitude": -97.0,
}


@pytest.mark.parametrize(
    "change, reason",
    [
        ({}, None),
        ({"name": " \t"}, "blank_name"),
        ({"street": None}, "blank_street"),
        ({"city": ""}, "blank_city"),
        ({"state": " "}, "blank_state"),
        ({"latitude": 90.5}, "bad_coordinates"),
        ({"longitude": None}, "bad_coordinates"),
        ({"type": "veg-friendly"}, "bad_category"),
        ({"rating": 5.5}, "bad_rating"),
        ({"review_count": -1}, "bad_review_count"),
        ({"price_level": 5}, "bad_price"),
        ({"ld_position": 0}, "bad_position"),
        ({"social_links": ["instagram.example/x", "//facebook.example/x"]}, "bad_url"),
        ({"images": ["a.jpg"]}, "bad_url"),
        ({"phone": "call us"}, "bad_phone"),
        ({"hours_status": "maybe"}, "bad_status"),
        ({"parking_type": "roof"}, "bad_parking"),
        ({"source": "hearsay"}, "bad_source"),
        ({"points": 61}, "bad_completeness"),
    ],
)
def test_every_strict_rule(spark, change, reason):
    facts = GOOD | change
    row = spark.range(1).select(
        *[(F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)).cast(FACTS[k]).alias(k) for k, v in facts.items()]
    )
    record = row.select(complete_record(row.columns).alias("r"))
    assert record.select(strict_reasons(F.col("r"))).first()[0] == ([reason] if reason else [])
    assert len([f for f in record.schema["r"].dataType.fields if f.dataType.typeName() == "struct"]) == 13


def test_record_build(spark, tmp_path):
    listings = [
        listing_page(1, [listing_card(name="Old name"), listing_card(None), listing_card("8", "bakery", rating="")]),
        listing_page(2, [listing_card()], day=1),
    ]
    pages = [venue_page(1, "7", "<h1>Old</h1>"), venue_page(2, "7", FULL_PAGE.replace('"a.jpg"', '"https://img.example/a.jpg"'), day=1)]
    out = Outputs(str(tmp_path))
    got = venue_record_build(spark.createDataFrame(listings, LISTING_PAGES), spark.createDataFrame(pages, DETAIL_PAGES), out)
    got = {r.venue_id: r for r in got.collect()}
    assert (got["7"].name, got["7"].source, got["7"].points, got["7"].accepted) == ("Green Leaf", "detail", 60, True)
    assert got["7"].website == "https://www.bordercafe.example.com/" and got["7"].hours[0].day == "Monday"
    assert (got["8"].source, got["8"].hours, got["8"].points, got["8"].reasons) == ("listing", [], 53, ["bad_category"])
    record = spark.read.parquet(out.path("records")).collect()
    assert [r.id for r in record] == ["7"]
    assert record[0].location.state == "New Mexico" and record[0].location.zip_code == "78701"
    assert record[0].features.has_wifi and record[0].contact.social.facebook == "https://facebook.example/border"
    assert [r.reasons for r in spark.read.parquet(out.path("quarantine")).collect()] == [["bad_category"]]


def test_detail_phase_fills_only_what_is_empty(spark, tmp_path):
    rows = [venue("1", website=""), venue("2", website="https://own.example/"), venue("3", phone=""), venue("4", rating="3.0"),
            venue("5", lat=None, path="north_america/usa/ohio/akron")]
    venues = spark.createDataFrame(rows, VENUES)
    pages = spark.createDataFrame([venue_page(i, str(i), FULL_PAGE) for i in (1, 2)], DETAIL_PAGES)
    queue = spark.createDataFrame(
        [("q1", "Texas", "Austin", 400, "north_america/usa/texas/austin", "u", "pending", None, "high", None, 0, T, T)], CITY_QUEUE
    )
    first = Outputs(f"{tmp_path}/a")
    got = {r.venue_id: r for r in detail_phase_load(venues, queue, pages, first).collect()}
    assert {k: (r.detail_status, r.visit_rank) for k, r in got.items()} == {
        "1": ("captured", None), "2": ("captured", None), "3": ("to_visit", 1), "4": ("not_needed", None), "5": ("to_visit", 2)
    }
    assert got["1"].website == "https://www.bordercafe.example.com/" and got["1"].features == ["Wi-Fi", "Patio"]
    assert got["2"].website == "https://own.example/" and got["3"].hours == []
    stored = spark.read.parquet(first.path("venues"))
    second = Outputs(f"{tmp_path}/b")
    again = detail_phase_load(stored.select(*VENUES.names), queue, pages, second)
    assert {r.venue_id: r for r in again.collect()} == got
    assert sorted(stored.collect(), key=str) == sorted(spark.read.parquet(second.path("venues")).collect(), key=str)
    assert [r.venue_id for r in spark.read.parquet(first.path("visits")).orderBy("visit_rank").collect()] == ["3", "5"]


def test_saved_page_files_merge_into_the_table(spark, tmp_path):
    keys = f"full_path={CITY.replace('/', '%2F')}"
    for page_id, cards in ((1, [listing_card("1", name="First"), listing_card("9", "Vegan"), listing_card("8", name="")]),
                           (2, [listing_card("1", name="Größe"), listing_card("6", rating="x")])):
        folder = tmp_path / "pages" / keys / f"page_number={page_id}" / f"page_id={page_id}" / "fetched_at=1704880000000000"
        folder.mkdir(parents=True)
        (folder / "page.html").write_text("".join(cards), encoding="utf-8")
    pages = read_saved_pages(spark, f"{tmp_path}/pages")
    assert {(r.page_id, r.full_path, r.page_number) for r in pages.collect()} == {(1, CITY, 1), (2, CITY, 2)}
    venues = spark.createDataFrame([venue("1"), venue("2", rating="3.0")], VENUES)
    out = Outputs(f"{tmp_path}/a")
    got = {r.venue_id: r for r in saved_page_load(pages, venues, out).collect()}
    assert {k: (r.source, r.name, r.rating) for k, r in got.items()} == {
        "1": ("saved", "Größe", 4.5), "2": ("stored", "  Green Leaf ", 3.0), "6": ("saved", "Green Leaf", None)
    }
    stored = spark.read.parquet(out.path("venues"))
    assert {r.venue_id: r.website for r in stored.collect()} == {"1": "https://green.example/", "2": "https://green.example/", "6": None}
    reasons = {r.venue_id: r.reasons for r in spark.read.parquet(out.path("quarantine")).collect()}
    assert reasons == {"9": ["bad_type"], "8": ["no_name"]}
    again = Outputs(f"{tmp_path}/b")
    saved_page_load(pages, stored, again).collect()
    assert sorted(stored.collect(), key=str) == sorted(spark.read.parquet(again.path("venues")).collect(), key=str)


def test_page_keys_may_share_a_folder(spark, tmp_path):
    for name in ("page=3_12_1704880000000000", "page=__"):
        folder = tmp_path / f"full_path={CITY.replace('/', '%2F')}" / name
        folder.mkdir(parents=True)
        (folder / "page.html").write_text("<p>made up</p>", encoding="utf-8")
    got = read_saved_pages(spark, f"{tmp_path}").orderBy("page_id").collect()
    assert [(r.full_path, r.page_number, r.page_id) for r in got] == [(CITY, None, None), (CITY, 3, 12)]
    assert got[0].fetched_at is None and got[1].fetched_at.timestamp() == 1704880000


def test_many_small_pages_are_read_by_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for k in range(16 * cores):
        (tmp_path / f"page={k}_{k}_0").mkdir()
        (tmp_path / f"page={k}_{k}_0" / "page.html").write_text("<p>made up</p>", encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1)  # one file per task
        pages = read_saved_pages(spark, f"{tmp_path}")
        assert pages.rdd.getNumPartitions() == 2 * cores
        assert sorted(r.page_id for r in pages.collect()) == list(range(16 * cores))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_trial_selector_sets(spark):
    from helpers import capture_row, captures_df, nested_body

    html = (
        '<div class="venue-card" data-top="1"><h4><a>  </a></h4><p class="location"> Here </p></div>'
        '<div class="venue-card"><div class="venue-name"><a> Blue </a></div><a href="/reviews/x">Later</a></div>'
    )
    known = '<div class="card-listing" data-top="1" data-id="5"><i class="x-rating" title="4.5 stars"></i></div>'
    captures = captures_df(spark, [capture_row(1, "r", 1, nested_body(html, False)), capture_row(2, "r", 2, nested_body(known, False))])
    got = {tuple(r) for r in extract_venues_trials(captures).collect()}
    assert got == {
        (1, "minimal", 1, ".venue-card", None, "Unknown Restaurant 1", "Here", None, None, None, None),
        (1, "minimal", 2, ".venue-card", None, "Blue", None, None, None, None, None),
        (2, "flags", 1, ".card-listing", "5", "Restaurant 1", None, 4.5, True, False, False),
        (2, "minimal", 1, ".card-listing", "5", "Unknown Restaurant 1", None, None, None, None, None),
    }


def test_trial_selector_sets_share_one_walk(spark):
    from helpers import capture_row, captures_df, nested_body

    captures = captures_df(spark, [capture_row(1, "r", 1, nested_body('<div class="venue-card"><h4><a>A</a></h4></div>', None))])
    found = extract_venues_trials(captures)
    assert [(r.profile, r.selector, r.name) for r in found.collect()] == [("minimal", ".venue-card", "A")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
