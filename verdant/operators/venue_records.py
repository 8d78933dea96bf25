"""Complete venue records: 13 sub-objects filled from whatever sources know a venue.

Sources name their columns after the facts below; what a source does not know
is NULL (lists: empty).  The strict rules judge the finished record, so stored
rows, listing cards and detail pages are all held to the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import image_variant, nonempty, slug, utrim

# Everything a record can hold, by the type of the column that brings it.
FACTS = {
    "venue_id": "string", "name": "string", "type": "string", "url": "string", "category_label": "string",
    "category_icon": "string", "street": "string", "city": "string", "state": "string", "zip_code": "string",
    "country": "string", "latitude": "double", "longitude": "double", "maps_url": "string", "rating": "double",
    "review_count": "int", "cuisine_tags": "array<string>", "amenities": "array<string>", "hours_status": "string",
    "hours_text": "string", "hours": "array<struct<day:string,hours:string>>", "holiday_hours": "string",
    "price_level": "int", "phone": "string", "website": "string", "social_links": "array<string>", "order_url": "string",
    "reservation_url": "string", "image_url": "string", "images": "array<string>", "menu_images": "array<string>",
    "badges": "array<string>", "note": "string", "owner_text": "string", "accessibility": "string", "parking": "string",
    "parking_type": "string", "ld_type": "string", "ld_position": "int", "fetched_at": "timestamp", "source": "string",
    "points": "int",
}
VERSION = "1"
MOST_POINTS = 60
STATUS_COLOURS = {"open_now": "green", "closing_soon": "yellow", "closed": "red"}
PARKING_TYPES = ("free", "paid", "street", "valet")
SOURCES = ("listing", "detail")
STRICT_CATEGORIES = ("vegan", "vegetarian", "veg-options")
PHONE_PATTERN = r"^\+?[\d\s\-\(\)]+$"
URL_PATTERN = r"^https?://[^\s/$.?#].[^\s]*$"


def _known(amenities: Column, pattern: str) -> Column:
    """Whether an amenity matches; NULL where none are known."""
    return F.when(F.size(amenities) > 0, F.exists(amenities, lambda a: a.rlike(f"(?i){pattern}")))


def complete_record(columns: list[str]) -> Column:
    """The record of a row, from those of its ``columns`` that are facts."""
    fact = {}
    for name, kind in FACTS.items():
        value = F.col(name).cast(kind) if name in columns else F.lit(None).cast(kind)
        fact[name] = F.coalesce(value, F.array().cast(kind)) if kind.startswith("array") else value
    amenities, badges = fact["amenities"], fact["badges"]

    def named(*names: str, **values: Column) -> Column:
        return F.struct(*[fact[n].alias(n) for n in names], *[c.alias(n) for n, c in values.items()])

    def social(site: str) -> Column:
        return F.try_element_at(F.filter(fact["social_links"], lambda u: u.contains(f"{site}.")), F.lit(1))

    colour = F.lit(None).cast("string")
    for status, name in STATUS_COLOURS.items():
        colour = F.when(fact["hours_status"] == status, F.lit(name)).otherwise(colour)
    name = utrim(F.coalesce(fact["name"], F.lit("")))
    return named(
        id=fact["venue_id"],
        name=name,
        slug=slug(name, fact["venue_id"]),
        url=fact["url"],
        category=named(primary=fact["type"], label=fact["category_label"], icon=fact["category_icon"]),
        location=named(
            "street", "city", "state", "zip_code", "maps_url", country=F.coalesce(fact["country"], F.lit("US")),
            coordinates=named("latitude", "longitude"),
        ),
        rating=named(
            "review_count", score=fact["rating"], has_top_rated_badge=F.array_contains(badges, "top_rated")
        ),
        cuisine=named(
            tags=fact["cuisine_tags"],
            service_options=named(
                delivery=_known(amenities, "deliver"), takeout=_known(amenities, "take-?(out|away)"),
                dine_in=_known(amenities, "dine|seating"),
            ),
            dietary_features=F.filter(amenities, lambda a: a.rlike("(?i)free|vegan|raw|organic|kosher|halal")),
        ),
        hours=named(
            status=fact["hours_status"], status_text=fact["hours_text"], status_colour=colour, weekly=fact["hours"],
            holidays=fact["holiday_hours"],
        ),
        pricing=named(level=fact["price_level"], text=F.when(fact["price_level"] > 0, F.repeat(F.lit("$"), fact["price_level"]))),
        contact=named(
            "phone", "website", "order_url", "reservation_url",
            social=named(facebook=social("facebook"), instagram=social("instagram"), twitter=social("twitter")),
        ),
        media=named(
            "images", "menu_images",
            primary=named(url=fact["image_url"], thumbnail=image_variant(fact["image_url"], 150), alt_text=name),
        ),
        metadata=named(
            "note", is_top=F.array_contains(badges, "top"), is_new=F.array_contains(badges, "new"),
            is_partner=F.array_contains(badges, "partner"), owner_updates=fact["owner_text"],
        ),
        features=named(
            "amenities", "accessibility", "parking", "parking_type",
            has_parking=F.coalesce(_known(amenities, "parking"), fact["parking"].isNotNull()),
            has_wifi=_known(amenities, "wi-?fi"),
            accepts_reservations=F.coalesce(_known(amenities, "reserv"), fact["reservation_url"].isNotNull()),
            outdoor_seating=_known(amenities, "outdoor|patio"),
            pet_friendly=_known(amenities, r"\b(pet|dog)"),
        ),
        seo=named(type=fact["ld_type"], position=fact["ld_position"], canonical_url=fact["url"]),
        community=named(photo_count=F.size(fact["images"]), claimed_by_owner=fact["owner_text"].isNotNull()),
        scraping_info=named(
            "source", scraped_at=fact["fetched_at"], version=F.lit(VERSION), completeness=fact["points"] / MOST_POINTS
        ),
    )


def strict_reasons(record: Column) -> Column:
    """Rules that a record breaks, in order.  Name, address, coordinates and category are required;
    all other values are judged only where they are known."""
    location, contact = record["location"], record["contact"]
    latitude, longitude = location["coordinates"]["latitude"], location["coordinates"]["longitude"]
    level, completeness = record["pricing"]["level"], record["scraping_info"]["completeness"]
    urls = F.concat(
        F.array(
            record["url"], record["category"]["icon"], location["maps_url"], contact["website"], contact["order_url"],
            contact["reservation_url"], contact["social"]["facebook"], contact["social"]["instagram"],
            contact["social"]["twitter"], record["media"]["primary"]["url"],
        ),
        record["media"]["images"],
        record["media"]["menu_images"],
    )

    def blank(c: Column) -> Column:
        return F.coalesce(F.regexp_replace(c, r"(?U)\s", "") == "", F.lit(True))

    def outside(c: Column, allowed) -> Column:
        return c.isNotNull() & ~c.isin(*allowed)

    broken = {
        "blank_name": blank(record["name"]),
        "blank_street": blank(location["street"]),
        "blank_city": blank(location["city"]),
        "blank_state": blank(location["state"]),
        "bad_coordinates": ~F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)),
        "bad_category": ~F.coalesce(record["category"]["primary"].isin(*STRICT_CATEGORIES), F.lit(False)),
        "bad_rating": ~record["rating"]["score"].between(0, 5),
        "bad_review_count": record["rating"]["review_count"] < 0,
        "bad_price": ~level.between(1, 4),
        "bad_position": record["seo"]["position"] <= 0,
        "bad_url": F.exists(F.array_compact(urls), lambda u: ~u.rlike(URL_PATTERN)),
        "bad_phone": ~contact["phone"].rlike(PHONE_PATTERN),
        "bad_status": outside(record["hours"]["status"], STATUS_COLOURS),
        "bad_parking": outside(record["features"]["parking_type"], PARKING_TYPES),
        "bad_source": outside(record["scraping_info"]["source"], SOURCES),
        "bad_completeness": ~completeness.between(0, 1),
    }
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()]))


# "9541 College Ave, Fort Everburg Falls, Massachusetts 62395"
_ADDRESS = r"^(.*?)(?:,\s*([^,]+),\s*([^,0-9]*[^,0-9\s])\s*([0-9]{5})?)?\s*$"


def with_address_parts(cards: DataFrame) -> DataFrame:
    """Split ``address`` into street, city, state and zip_code; parts that are missing are NULL."""
    parts = {n: F.nullif(F.regexp_extract("address", _ADDRESS, i), F.lit("")) for i, n in enumerate(("street", "city", "state", "zip_code"), 1)}
    return cards.withColumns(parts)


def card_points(cards: DataFrame) -> DataFrame:
    """Add ``points``: 8 for each essential field, 7 for each important and 5 for each nice one (60 at most).
    Zero, empty text and an empty list count as missing."""

    def number(name: str) -> Column:
        return F.coalesce(F.col(name) != 0, F.lit(False))

    essential = [nonempty(F.col("name")), number("latitude") & number("longitude"), nonempty(F.col("type"))]
    important = [number("rating"), nonempty(F.col("phone")), nonempty(F.col("hours_status"))]
    nice = [nonempty(F.col("image_url")), number("price_icons"), F.coalesce(F.size("cuisine_tags") > 0, F.lit(False))]
    points = F.lit(0)
    for fields, each in ((essential, 8), (important, 7), (nice, 5)):
        for present in fields:
            points = points + F.when(present, each).otherwise(0)
    return cards.withColumn("points", points)
