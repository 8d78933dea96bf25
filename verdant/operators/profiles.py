"""Extraction profiles: which cards a page has and how each field is read.

The directory's scrapers disagree on selectors, defaults and paging, so each
variant is a named profile.  A profile is data: card selectors, a mapping of
output column -> Column expression over the card and its descendants, and a
keep rule.  ``extract_venues`` applies one to every decoded page.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import (
    COORD_BASE,
    COORD_PLUS,
    category,
    clean_phone,
    coordinate_pair,
    first_decimal,
    first_int,
    json_document,
    nonempty,
    paged_coordinates,
    path_parts,
    price_level,
    split_tags,
    title_case,
    utrim,
)
from verdant.functions.html import with_elements
from verdant.functions.select import (
    any_of,
    attr,
    attr_equals,
    first,
    first_match,
    has_attr,
    has_class,
    href_contains,
    href_starts,
    tag_is,
    texts,
    within,
)
from verdant.operators.cards import (
    ITEM_CARD,
    LENIENT_CARDS,
    LISTING_CARD,
    RENDERED_CARDS,
    card_array,
    explode_card_rows,
    parse_listing_pages,
    spread,
)
from verdant.settings import SITE

Fields = Callable[[Column, Column], dict[str, Column]]


@dataclass(frozen=True)
class Profile:
    name: str
    card_sets: tuple
    fields: Fields
    keep: Callable[[dict[str, Column]], Column]


def _text(el: Column) -> Column:
    return el["text"]


def _flag(card: Column, name: str) -> Column:
    return F.coalesce(attr(card, name) == "1", F.lit(False))


def _maps_href(desc: Column) -> Column:
    return attr(first(desc, href_contains("google.com/maps")), "href")


def paged_fields(card: Column, desc: Column) -> dict[str, Column]:
    lat, lon = paged_coordinates(_maps_href(desc))
    return {
        "venue_id": attr(card, "data-id"),
        "name": F.coalesce(_text(first(desc, tag_is("h3", "venue-name"))), F.lit("Unknown")),
        "type": F.coalesce(attr(card, "data-type"), F.lit("unknown")),
        "rating": F.coalesce(first_decimal(_text(first(desc, tag_is("div", "venue-rating")))), F.lit(0.0)),
        "review_count": F.coalesce(first_int(_text(first(desc, tag_is("span", "review-count")))), F.lit(0)),
        "address": F.coalesce(_text(first(desc, tag_is("div", "venue-address"))), F.lit("")),
        "latitude": lat,
        "longitude": lon,
        "phone": F.coalesce(_text(first(desc, tag_is("span", "venue-phone"))), F.lit("")),
        "website": F.coalesce(attr(first(desc, tag_is("a", "venue-website")), "href"), F.lit("")),
        "cuisine_tags": texts(desc, tag_is("span", "cuisine-tag")),
        "price_range": F.coalesce(_text(first(desc, tag_is("span", "price-range"))), F.lit("")),
        "features": texts(desc, tag_is("span", "venue-feature")),
    }


def service_fields(card: Column, desc: Column) -> dict[str, Column]:
    lat, lon = coordinate_pair(_maps_href(desc), COORD_BASE)
    tel = attr(first(desc, href_starts("tel:")), "href")
    return {
        "venue_id": F.coalesce(attr(card, "data-id"), F.lit("")),
        "name": F.coalesce(_text(first(desc, tag_is("a", "venue-list-item-name-link"))), F.lit("Unknown")),
        "type": F.coalesce(attr(card, "data-type"), F.lit("unknown")),
        "rating": F.coalesce(
            first_decimal(_text(first(desc, tag_is("div", "venue-list-item-rating")))), F.lit(0.0)
        ),
        "review_count": F.coalesce(
            first_int(_text(first(desc, tag_is("span", "venue-list-item-review-count")))), F.lit(0)
        ),
        "address": F.coalesce(_text(first(desc, tag_is("div", "venue-list-item-address"))), F.lit("")),
        "latitude": lat,
        "longitude": lon,
        "phone": F.coalesce(F.substr(tel, F.lit(5)), F.lit("")),
        "website": F.coalesce(attr(first(desc, tag_is("a", "venue-list-item-website")), "href"), F.lit("")),
        "cuisine_tags": texts(desc, tag_is("span", "venue-list-item-cuisine")),
        "price_range": F.coalesce(_text(first(desc, tag_is("span", "venue-list-item-price"))), F.lit("")),
        "features": texts(desc, tag_is("span", "venue-list-item-feature")),
    }


def card_fields(card: Column, desc: Column) -> dict[str, Column]:
    lat, lon = coordinate_pair(_maps_href(desc), COORD_PLUS)
    return {
        "id": attr(card, "data-id"),
        "type": attr(card, "data-type"),
        "is_top": _flag(card, "data-top"),
        "is_new": _flag(card, "data-new"),
        "is_partner": _flag(card, "data-partner"),
        "name": _text(first(desc, attr_equals("data-analytics", "listing-card-title"))),
        "url": attr(first(desc, href_contains("/reviews/")), "href"),
        "address": _text(first(desc, has_class("venue-address"))),
        "rating": first_decimal(_text(first(desc, has_class("venue-rating")))),
        "latitude": lat,
        "longitude": lon,
        "cuisine": _text(first(desc, has_class("venue-cuisine"))),
        "price_range": _text(first(desc, has_class("venue-price"))),
        "hours_status": _text(first(desc, has_class("venue-hours-text"))),
        "distance": _text(first(desc, has_class("venue-distance"))),
        "features": texts(desc, within(desc, has_class("venue-features"), has_class("feature-tag"))),
    }


def lenient_fields(card: Column, desc: Column) -> dict[str, Column]:
    lat, lon = coordinate_pair(_maps_href(desc), COORD_PLUS)
    name_el = F.coalesce(
        first(desc, attr_equals("data-analytics", "listing-card-title")),
        first(
            desc,
            any_of(
                has_class("venue-title"),
                has_class("listing-title"),
                lambda e: e["tag"] == "h3",
                lambda e: e["tag"] == "h2",
            ),
        ),
    )
    url = F.coalesce(
        attr(first(desc, href_contains("/reviews/")), "href"),
        attr(first(desc, lambda e: (e["tag"] == "a") & attr(e, "href").isNotNull()), "href"),
    )
    return {
        "id": attr(card, "data-id"),
        "type": attr(card, "data-type"),
        "is_top": _flag(card, "data-top"),
        "is_new": _flag(card, "data-new"),
        "is_partner": _flag(card, "data-partner"),
        "name": _text(name_el),
        "url": url,
        "address": _text(first(desc, has_class("venue-address"))),
        "latitude": lat,
        "longitude": lon,
    }


def absolute_url(href: Column, site: str = SITE) -> Column:
    """Resolve a link against the site root as a browser would for common forms."""
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit(site.split("//")[0]), href))
        .when(href.startswith("/"), F.concat(F.lit(site), href))
        .when(href == "", F.lit(site))
        .when(href.startswith("?") | href.startswith("#"), F.concat(F.lit(site), href))
        .when(href.isNotNull(), F.concat(F.lit(site + "/"), href))
    )


def rendered_rating(desc: Column) -> Column:
    """Rating from the first rating element's title, else from its text."""
    rated = first(
        desc,
        any_of(has_class("rating-stars"), lambda e: F.coalesce(attr(e, "class").contains("rating"), F.lit(False))),
    )
    return F.coalesce(first_decimal(attr(rated, "title")), first_decimal(utrim(rated["raw"])))


def rendered_fields(card: Column, desc: Column, position: Column) -> dict[str, Column]:
    def raw_text(el: Column) -> Column:
        return utrim(el["raw"])

    name_el = first_match(
        desc,
        within(desc, tag_is("h4", "venue-list-item-name"), lambda e: e["tag"] == "a"),
        within(desc, has_class("venue-list-item-name"), lambda e: e["tag"] == "a"),
        within(desc, lambda e: e["tag"] == "h4", lambda e: e["tag"] == "a"),
        href_contains("/reviews/"),
    )
    name_text = raw_text(name_el)
    address_el = first_match(
        desc, tag_is("span", "venue-list-item-address"), has_class("venue-list-item-address"), has_class("address")
    )
    return {
        "id": attr(card, "data-id"),
        "type": attr(card, "data-type"),
        "name": F.when(nonempty(name_text), name_text).otherwise(
            F.concat(F.lit("Unknown Restaurant "), position.cast("string"))
        ),
        "url": absolute_url(attr(name_el, "href")),
        "rating": rendered_rating(desc),
        "address": raw_text(address_el),
    }


def hours_status(hours: Column) -> Column:
    """Opening status by the colour class of an hours element; closed without one."""
    classes = hours["classes"]
    return (
        F.when(F.array_contains(classes, "text-green-500"), F.lit("open_now"))
        .when(F.array_contains(classes, "text-red-500"), F.lit("closed"))
        .when(F.array_contains(classes, "text-yellow-500"), F.lit("closing_soon"))
        .otherwise(F.lit("closed"))
    )


def rich_fields(card: Column, desc: Column) -> dict[str, Column]:
    """All that a listing card tells, in the older and the newer card markup.

    Each field takes the newer markup's element, else the older one's.  The
    newer markup has the address as text of the maps link, and names the
    review count only by its brackets.
    """
    icons = F.filter(desc, within(desc, tag_is("span", "price-range"), tag_is("svg", "price-range-item")))
    lit_icons = F.size(F.filter(icons, lambda e: F.array_contains(e["classes"], "text-yellow-500")))
    hours = first(desc, tag_is("div", "venue-hours-text"))
    hours_cls = hours["classes"]
    colour = (
        F.when(F.array_contains(hours_cls, "text-green-500"), F.lit("green"))
        .when(F.array_contains(hours_cls, "text-red-500"), F.lit("red"))
        .when(F.array_contains(hours_cls, "text-yellow-500"), F.lit("yellow"))
        .when(hours.isNotNull(), F.lit("other"))
    )
    top_rated = first(desc, attr_equals("title", "Top Rated Restaurant")).isNotNull()
    badges = F.array_compact(
        F.array(
            F.when(_flag(card, "data-top"), F.lit("top")),
            F.when(_flag(card, "data-new"), F.lit("new")),
            F.when(_flag(card, "data-partner"), F.lit("partner")),
            F.when(top_rated, F.lit("top_rated")),
        )
    )
    kind = attr(card, "data-type")
    link = first_match(desc, tag_is("a", "venue-item-link"), href_contains("/reviews/"))
    maps = first(desc, href_contains("google.com/maps"))
    # the older markup's maps link reads "Map"
    maps_text = F.when(_text(maps).rlike("[0-9,]"), _text(maps))
    lat, lon = paged_coordinates(attr(maps, "href"))
    # the innermost element with a bracketed number: an enclosing one also has the rating's text
    counted = first_match(
        desc, tag_is("span", "review-count"), lambda e: (e["tag"] == "div") & e["text"].rlike(r"^\([0-9][0-9,]*\)$")
    )
    reviews = F.regexp_replace(F.regexp_extract(_text(counted), r"\(([0-9][0-9,]*)", 1), ",", "")
    return {
        "venue_id": attr(card, "data-id"),
        "name": _text(first(desc, attr_equals("data-analytics", "listing-card-title"))),
        "type": kind,
        "url": absolute_url(attr(link, "href")),
        "image_url": attr(first(desc, tag_is("img", "card-listing-image")), "src"),
        "description": _text(first_match(desc, tag_is("p", "line-clamp-3"), tag_is("p", "venue-description"))),
        "badges": badges,
        "category_label": F.coalesce(_text(first(desc, tag_is("div", "category-label"))), kind),
        "category_icon": attr(first(desc, tag_is("img", "category-label-img")), "src"),
        "category": category(kind),
        "rating": first_decimal(_text(first_match(desc, tag_is("div", "mr-1"), has_class("venue-rating")))),
        "review_count": reviews.try_cast("int"),
        "address": F.coalesce(_text(first(desc, has_class("venue-address"))), maps_text),
        "latitude": lat,
        "longitude": lon,
        "maps_url": attr(maps, "href"),
        "cuisine_tags": split_tags(_text(first_match(desc, tag_is("div", "line-clamp-2"), tag_is("div", "venue-cuisine")))),
        "price_icons": F.size(icons),
        "price_lit": lit_icons,
        "price_level": F.when(F.size(icons) > 0, price_level(lit_icons)),
        "hours_text": _text(hours),
        "hours_colour": colour,
        "hours_status": hours_status(hours),
        "phone": clean_phone(F.substr(attr(first(desc, href_starts("tel:")), "href"), F.lit(5))),
        "note": _text(first(desc, tag_is("p", "venue-item-note"))),
        "notes": texts(desc, within(desc, has_class("venue-features"), has_class("feature-tag"))),
    }


def card_summary_fields(card: Column, desc: Column) -> dict[str, Column]:
    """Card profile fields plus the cleaned phone link and the open-now signal."""
    fields = card_fields(card, desc)
    tel = attr(first(desc, href_starts("tel:")), "href")
    fields["phone_link_clean"] = clean_phone(F.substr(tel, F.lit(5)))
    hours = first(desc, tag_is("div", "venue-hours-text"))
    fields["open_now"] = F.coalesce(F.array_contains(hours["classes"], "text-green-500"), F.lit(False))
    return fields


PAGED = Profile("paged", (LISTING_CARD,), paged_fields, lambda f: nonempty(f["venue_id"]))
SERVICE = Profile("service", (LISTING_CARD,), service_fields, lambda f: F.lit(True))
CARD = Profile("card", (ITEM_CARD,), card_fields, lambda f: nonempty(f["id"]) & nonempty(f["name"]))
LENIENT = Profile("lenient", LENIENT_CARDS, lenient_fields, lambda f: nonempty(f["id"]) & nonempty(f["name"]))
RICH = Profile("rich", (LISTING_CARD,), rich_fields, lambda f: F.lit(True))

PROFILES = {p.name: p for p in (PAGED, SERVICE, CARD, LENIENT, RICH)}
CARD_SUMMARY = Profile("card", (ITEM_CARD,), card_summary_fields, CARD.keep)


def _typed(fields: dict[str, Column]) -> list[Column]:
    return [c.alias(n) for n, c in fields.items()]


def extract_rows(pages: DataFrame, profile: Profile, keep: list[str]) -> DataFrame:
    """Row form: one row per kept card with the profile's fields."""
    rows = explode_card_rows(pages, *profile.card_sets, keep=keep)
    fields = profile.fields(F.col("card"), F.col("desc"))
    out = rows.select(*keep, F.col("position").cast("int").alias("position"), *_typed(fields))
    return out.filter(profile.keep({n: F.col(n) for n in fields}))


def venue_array(elements: Column, profile: Profile, only: list[str] | None = None) -> Column:
    """Page form: the page's kept cards as an array of field structs (with position).

    Used where whole pages move together (pagination), so a shuffle carries
    compact venue structs instead of HTML or element tables.  ``only`` names
    the fields a job needs; the others are never computed.  The keep rule is
    applied to each card before its struct is built.
    """
    cards = card_array(elements, *profile.card_sets)
    kept = F.filter(cards, lambda c: profile.keep(profile.fields(c, c["desc"])))

    def to_struct(c: Column) -> Column:
        fields = profile.fields(c, c["desc"])
        names = list(fields) if only is None else only
        return F.struct(c["position"].cast("int").alias("position"), *[fields[n].alias(n) for n in names])

    return F.transform(kept, to_struct)


def extract_venues(captures: DataFrame, profile: str = "paged", keep: list[str] | None = None) -> DataFrame:
    """Venue rows of every decoded listing page under one profile (copies removed)."""
    p = PROFILES[profile]
    pages = parse_listing_pages(captures)
    keep = keep or ["capture_id", "full_path", "page_number"]
    return extract_rows(pages, p, keep).dropDuplicates(["capture_id", "position"])


def extract_venues_paged(captures: DataFrame) -> DataFrame:
    rows = extract_venues(captures, "paged")
    return rows.select(
        "capture_id",
        "position",
        "venue_id",
        "name",
        "type",
        "rating",
        "review_count",
        "address",
        "latitude",
        "longitude",
        "phone",
        "website",
        "cuisine_tags",
        "price_range",
        "features",
        F.col("full_path").alias("city_path"),
        "page_number",
    )


def location_title(full_path: Column) -> tuple[Column, Column]:
    """(city, state) title names from the last and second-last path parts."""
    parts = path_parts(full_path)
    n = F.size(parts)
    city = title_case(F.when(n >= 1, F.element_at(parts, -1)))
    state = title_case(F.when(n >= 2, F.element_at(parts, -2)))
    return city, state


def extract_venues_service(captures: DataFrame) -> DataFrame:
    first_pages = captures.filter(F.col("page_number") == 1)
    rows = extract_venues(first_pages, "service")
    city, state = location_title(F.col("full_path"))
    return rows.select(
        "capture_id",
        "position",
        "venue_id",
        "name",
        "type",
        "rating",
        "review_count",
        "address",
        "latitude",
        "longitude",
        "phone",
        "website",
        "cuisine_tags",
        "price_range",
        "features",
        F.col("full_path").alias("city_path"),
        city.alias("city_name"),
        state.alias("state_name"),
        F.lit("US").alias("country_code"),
        F.lit(1).alias("page_number"),
    )


def extract_venues_card(captures: DataFrame) -> DataFrame:
    rows = extract_venues(captures, "card")
    return rows.select(
        "capture_id",
        "position",
        "id",
        "type",
        "is_top",
        "is_new",
        "is_partner",
        "name",
        "url",
        "address",
        "rating",
        "latitude",
        "longitude",
        "cuisine",
        "price_range",
        "hours_status",
        "distance",
        "features",
    )


def extract_venues_lenient(captures: DataFrame) -> DataFrame:
    rows = extract_venues(captures, "lenient")
    return rows.select(
        "capture_id", "position", "id", "type", "is_top", "is_new", "is_partner", "name", "url", "address",
        "latitude", "longitude",
    )


def extract_venues_rendered(captures: DataFrame) -> DataFrame:
    pages = parse_listing_pages(captures)
    rows = explode_card_rows(pages, *RENDERED_CARDS, keep=["capture_id"], with_raw=True)
    fields = rendered_fields(F.col("card"), F.col("desc"), F.col("position"))
    out = rows.select("capture_id", F.col("position").cast("int").alias("position"), *_typed(fields))
    return out.select("capture_id", "position", "id", "type", "name", "url", "rating", "address").dropDuplicates(
        ["capture_id", "position"]
    )


# The two remaining selector sets of rendered pages: card sets in order, name link, placeholder name.
_NAME_LINKS = {
    "flags": (tag_is("h4", "venue-list-item-name"), has_class("venue-name"), lambda e: e["tag"] == "h4"),
    "minimal": (lambda e: e["tag"] == "h4", has_class("venue-name")),
}
_PLACEHOLDERS = {"flags": "Restaurant ", "minimal": "Unknown Restaurant "}
_TRIAL_CARDS = {
    "div.venue-list-item.card-listing": tag_is("div", "venue-list-item", "card-listing"),
    "div.venue-list-item": tag_is("div", "venue-list-item"),
    ".card-listing": has_class("card-listing"),
    "[data-id]": has_attr("data-id"),
    ".venue-card": has_class("venue-card"),
    ".restaurant-item": has_class("restaurant-item"),
}
_MINIMAL_ONLY = (".venue-card", ".restaurant-item")


def extract_venues_trials(captures: DataFrame) -> DataFrame:
    """Venues of rendered pages under the ``flags`` and ``minimal`` selector sets, one row per page, set and card.

    Both take the first match in document order where several selectors name
    a field.  ``flags`` reads the card's flags and rating; ``minimal`` knows two
    more kinds of card.  A card without a name gets one from its position.
    """
    chosen = F.lit(None).cast("string")
    for name, selector in reversed(_TRIAL_CARDS.items()):
        chosen = F.when(F.exists("elements", selector), F.lit(name)).otherwise(chosen)
    # the sets that only ``minimal`` knows come last, so both choose from the same cards of pages walked once
    pages = parse_listing_pages(captures).withColumn("selector", chosen)
    rows = explode_card_rows(pages, *_TRIAL_CARDS.values(), keep=["capture_id", "selector"], with_raw=True)
    card, desc = F.col("card"), F.col("desc")

    def fields(profile: str) -> Column:
        ancestors = [within(desc, a, lambda e: e["tag"] == "a") for a in _NAME_LINKS[profile]]
        name = utrim(first(desc, any_of(*ancestors, href_contains("/reviews/")))["raw"])
        placeholder = F.concat(F.lit(_PLACEHOLDERS[profile]), F.col("position").cast("string"))
        flags = profile == "flags"
        return F.struct(
            F.lit(profile).alias("profile"),
            F.when(nonempty(name), name).otherwise(placeholder).alias("name"),
            (rendered_rating(desc) if flags else F.lit(None).cast("double")).alias("rating"),
            *[
                (_flag(card, f"data-{f}") if flags else F.lit(None).cast("boolean")).alias(f"is_{f}")
                for f in ("top", "new", "partner")
            ],
        )

    address = any_of(has_class("venue-list-item-address"), has_class("address"), has_class("location"))
    found = rows.select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        "selector",
        attr(card, "data-id").alias("id"),
        utrim(first(desc, address)["raw"]).alias("address"),
        F.explode(F.array(fields("flags"), fields("minimal"))).alias("f"),
    ).where((F.col("f.profile") == "minimal") | ~F.col("selector").isin(*_MINIMAL_ONLY))
    return found.select(
        "capture_id", "f.profile", "position", "selector", "id", "f.name", "address", "f.rating",
        "f.is_top", "f.is_new", "f.is_partner",
    ).dropDuplicates(["capture_id", "profile", "position"])


def with_list_position(rows: DataFrame) -> DataFrame:
    """Add ``ld_type`` and ``ld_position`` from the card's JSON-LD script; NULL where it cannot be read."""
    script = first(F.col("desc"), tag_is("script"))
    text = F.substr("card_html", script["inner_start"] - F.col("card.start") + 1, script["inner_end"] - script["inner_start"])
    item = json_document(text)
    return rows.withColumn("ld_type", F.try_variant_get(item, "$['@type']", "string")).withColumn(
        "ld_position", F.try_variant_get(item, "$.position", "int")
    )


def listing_page_cards(pages: DataFrame) -> DataFrame:
    """Rich card rows of saved listing pages (whole HTML documents), with the page's columns."""
    keep = ["page_id", "full_path", "page_number", "fetched_at"]
    parsed = with_elements(spread(pages.select(*keep, F.col("body").alias("html"))), "html")
    rows = with_list_position(explode_card_rows(parsed, ITEM_CARD, keep=keep))
    fields = rich_fields(F.col("card"), F.col("desc"))
    return rows.select(*keep, F.col("position").cast("int").alias("position"), *_typed(fields), "ld_type", "ld_position")


def extract_venues_rich(captures: DataFrame) -> DataFrame:
    rows = extract_venues(captures, "rich")
    return rows.drop("full_path", "page_number")
