"""Nested venue shapes, strict rules and detail-page selection on made-up stored rows."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from verdant.operators.venue_reports import nest_venues, select_for_detail, validate_venues_strict
from verdant.schemas import CITY_QUEUE, VENUES

T = datetime(2024, 1, 10, tzinfo=timezone.utc)


def venue(vid, name="  Green Leaf ", vtype="vegan", rating="4.5", lat="30.25", lon="-97.75", phone="+1 555-010-9999",
          website="https://green.example/", address="1 Main St", path="north_america/usa/texas/austin", price="$$"):
    return (
        f"id-{vid}", vid, name, vtype, Decimal(rating) if rating else None, 12, address,
        Decimal(lat) if lat else None, Decimal(lon) if lon else None, phone, website, ["Thai"], price, [],
        path, "Austin", "Texas", "US", T, 1, T, T,
    )


def test_nested_shapes(spark):
    rows = nest_venues(spark.createDataFrame([venue("1"), venue("2", lat=None, vtype="veg-options")], VENUES))
    got = {r.venue_id: r for r in rows.collect()}
    one = got["1"].record
    assert one.name == "Green Leaf" and one.coordinates.latitude == 30.25 and one.diet.is_fully_vegan
    assert got["2"].record.coordinates is None and not got["2"].record.diet.is_fully_vegan
    assert got["1"].listing.slug == "green-leaf-1" and got["1"].listing.pricing.level == 2


def test_strict_rules(spark):
    rows = [
        venue("1"),
        venue("2", address="  ", lat=None, vtype="veg-friendly", phone="call us", website="not a url", price="$$$$$"),
    ]
    got = {r.venue_id: (r.reasons, r.valid) for r in validate_venues_strict(spark.createDataFrame(rows, VENUES)).collect()}
    assert got["1"] == ([], True)
    assert got["2"] == (["blank_street", "bad_coordinates", "bad_category", "bad_price", "bad_url", "bad_phone"], False)


def test_detail_selection(spark):
    rows = [
        venue("1", rating="4.5"),
        venue("2", rating="3.0"),
        venue("3", rating="3.0", phone=""),
        venue("4", rating="4.5", lat=None, path="north_america/usa/ohio/akron"),
    ]
    queue = spark.createDataFrame(
        [("q1", "Texas", "Austin", 400, "north_america/usa/texas/austin", "u", "pending", None, "high", None, 0, T, T)],
        CITY_QUEUE,
    )
    got = {r.venue_id: (r.reason, r.city_entries) for r in select_for_detail(spark.createDataFrame(rows, VENUES), queue).collect()}
    assert got == {"3": ("missing phone", 400), "4": ("missing coordinates", None)}
