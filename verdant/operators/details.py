"""Venue detail pages: structured data blocks, page fields, and review-link checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import first_decimal, json_document
from verdant.functions.html import descendants, text_of, with_elements
from verdant.functions.select import Pred, any_of, attr, first, has_class
from verdant.operators.cards import spread
from verdant.operators.merge import stored_winners
from verdant.settings import HOST

_INT_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parsed_detail_pages(detail_pages: DataFrame) -> DataFrame:
    pages = spread(detail_pages.select("page_id", "venue_id", "url", "body"))
    return with_elements(pages, "body")


def extract_json_ld(detail_pages: DataFrame) -> DataFrame:
    """Type and list positions of every JSON-LD block on every detail page.

    A block that is an object without an ``itemListElement`` array gives one
    row (item 0); a list block gives one row per element (item 1, 2, ...);
    a block that is not valid JSON gives one row with ``valid`` false.
    """
    parsed = parsed_detail_pages(detail_pages)
    scripts = F.filter(
        F.col("elements"),
        lambda e: (e["tag"] == "script") & F.coalesce(F.lower(attr(e, "type")) == "application/ld+json", F.lit(False)),
    )
    blocks = parsed.select("page_id", "venue_id", "body", F.posexplode(scripts).alias("pos", "s")).select(
        "page_id",
        "venue_id",
        (F.col("pos") + 1).cast("int").alias("block"),
        json_document(
            F.substr("body", F.col("s.inner_start") + 1, F.col("s.inner_end") - F.col("s.inner_start"))
        ).alias("v"),
    )
    kind = F.schema_of_variant(F.col("v"))
    items = F.try_variant_get(F.col("v"), "$.itemListElement", "array<variant>")
    is_list = F.coalesce(F.schema_of_variant(F.try_variant_get(F.col("v"), "$.itemListElement", "variant")).startswith("ARRAY"), F.lit(False))
    ld_type = F.try_variant_get(F.col("v"), "$['@type']", "string")
    staged = blocks.select(
        "page_id", "venue_id", "block", F.col("v").isNotNull().alias("valid"),
        F.coalesce(kind.startswith("OBJECT"), F.lit(False)).alias("is_object"),
        is_list.alias("is_list"), ld_type.alias("ld_type"), items.alias("items"),
    )
    whole = F.array(F.struct(F.lit(0).alias("item"), F.lit(None).cast("variant").alias("e")))
    numbered = F.transform("items", lambda e, i: F.struct((i + 1).cast("int").alias("item"), e.alias("e")))
    entries = F.when(~F.col("valid"), whole).when(F.col("is_object"), F.when(F.col("is_list"), numbered).otherwise(whole))
    rows = staged.select("page_id", "venue_id", "block", "ld_type", "valid", F.inline(entries))
    pos = F.try_variant_get(F.col("e"), "$.position", "variant")
    position = F.when(F.schema_of_variant(pos).isin(*_INT_KINDS), F.try_variant_get(pos, "$", "int"))
    return rows.select(
        "page_id", "venue_id", "block", "item", "ld_type", position.alias("position"),
        F.try_variant_get(F.col("e"), "$.name", "string").alias("name"), "valid",
    )


# Words that tell what an outside link is for.  Whole words only: "Border Cafe" takes no orders.
SOCIAL = r"(?i)^https?://([^/]*\.)?(facebook|instagram|twitter)\."
ORDERING = r"(?i)\b(order|orders|ordering|delivery)\b"
BOOKING = r"(?i)\b(reserve|reservation|reservations|book|booking|bookings)\b"
_PARKING = ("free", "paid", "street", "valet")


def _has_any(*names: str) -> Pred:
    return any_of(*[has_class(n) for n in names])


def _inside(elements: Column, ancestor: Pred, pred: Pred) -> Column:
    """Elements matching ``pred`` inside those matching ``ancestor``."""
    return F.flatten(F.transform(F.filter(elements, ancestor), lambda a: F.filter(descendants(elements, a), pred)))


def page_details(pages: DataFrame, host: str = HOST) -> DataFrame:
    """All that a venue's own page tells, in the columns of ``pages`` without ``body`` plus:

    title, hours and holiday_hours; website, social_links, order_url and
    reservation_url; images and menu_images; amenities, accessibility, parking
    and parking_type; owner_text; menu (dishes with prices) and reviews.

    The website is the first outside link with no other purpose.  A dish's
    text leaves its price out.  Lists are empty and texts NULL where the page
    has no such part.
    """
    kept = [c for c in pages.columns if c != "body"]
    parsed = with_elements(spread(pages.select(*kept, "body")), "body")
    els, stripped = F.col("elements"), F.col("stripped")

    def text(e: Column) -> Column:
        return text_of(e, stripped)

    def text_of_first(*names: str) -> Column:
        return text(first(els, _has_any(*names)))

    def between(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(stripped, start + 1, end - start), "")

    def day_hours(row: Column) -> Column:
        cells = F.filter(descendants(els, row), lambda c: c["tag"].isin("td", "th"))
        return F.struct(text(F.try_element_at(cells, F.lit(1))).alias("day"), text(F.try_element_at(cells, F.lit(2))).alias("hours"))

    def dish(item: Column) -> Column:
        price = first(descendants(els, item), _has_any("menu-price", "price"))
        rest = F.concat(between(item["t0"], price["t0"]), between(price["t1"], item["t1"]))
        return F.struct(F.coalesce(rest, text(item)).alias("item"), first_decimal(F.replace(text(price), F.lit(","))).alias("price"))

    def review(r: Column) -> Column:
        said = first(descendants(els, r), lambda d: d["tag"] == "p")
        author = first(descendants(els, r), has_class("review-author"))
        return F.struct(text(author).alias("author"), F.coalesce(text(said), text(r)).alias("text"))

    def sources(*names: str) -> Column:
        images = _inside(els, _has_any(*names), lambda e: e["tag"] == "img")
        return F.array_compact(F.transform(images, lambda i: attr(i, "src")))

    links = F.transform(F.filter(els, lambda e: (e["tag"] == "a") & attr(e, "href").isNotNull()), lambda e: attr(e, "href"))
    outside = F.filter(links, lambda u: u.rlike("(?i)^https?://") & ~u.contains(host))

    def link_for(purpose: str) -> Column:
        return F.try_element_at(F.filter(outside, lambda u: u.rlike(purpose) & ~u.rlike(SOCIAL)), F.lit(1))

    own = F.filter(outside, lambda u: ~u.rlike(SOCIAL) & ~u.rlike(ORDERING) & ~u.rlike(BOOKING))
    rows = _inside(els, _has_any("hours-table", "operating-hours", "opening-hours"), lambda e: e["tag"] == "tr")
    listed = _inside(els, _has_any("amenities", "features"), lambda e: e["tag"] == "li")
    parking = text_of_first("parking-info")
    kind = F.lit(None).cast("string")
    for word in reversed(_PARKING):
        kind = F.when(F.lower(parking).contains(word), F.lit(word)).otherwise(kind)
    return parsed.select(
        *kept,
        text(first(els, lambda e: e["tag"] == "h1")).alias("title"),
        F.transform(rows, day_hours).alias("hours"),
        text_of_first("holiday-hours", "special-hours").alias("holiday_hours"),
        F.try_element_at(own, F.lit(1)).alias("website"),
        F.filter(outside, lambda u: u.rlike(SOCIAL)).alias("social_links"),
        link_for(ORDERING).alias("order_url"),
        link_for(BOOKING).alias("reservation_url"),
        sources("venue-images", "photo-gallery").alias("images"),
        sources("menu-images", "menu-photos").alias("menu_images"),
        F.transform(listed, text).alias("amenities"),
        text_of_first("accessibility-info").alias("accessibility"),
        parking.alias("parking"),
        kind.alias("parking_type"),
        text_of_first("owner-info", "business-info", "owner-text").alias("owner_text"),
        F.transform(F.filter(els, _has_any("menu-item", "dish-item")), dish).alias("menu"),
        F.transform(F.filter(els, _has_any("review", "user-review", "review-item")), review).alias("reviews"),
    )


def latest_details(pages: DataFrame) -> DataFrame:
    """Details of each venue's latest page; only that page of a venue is parsed."""
    newest = pages.groupBy("venue_id").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return page_details(pages.join(newest.select("page_id"), "page_id", "left_semi"))


def extract_details(detail_pages: DataFrame, venues: DataFrame) -> DataFrame:
    """What each detail page tells, joined to the stored venue by listing id."""
    details = page_details(detail_pages.select("page_id", "venue_id", "url", "body"))
    stored = stored_winners(venues).select(
        "venue_id", F.col("name").alias("stored_name"), "city_path", F.col("rating").cast("double").alias("rating")
    )
    return details.join(stored, "venue_id", "left")


def review_url_valid(url: Column, host: str = HOST) -> Column:
    """A venue review URL: contains ``<host>/reviews/`` and is over 30 characters."""
    return url.contains(f"{host}/reviews/") & (F.length(url) > 30)


def venue_url_filter(detail_pages: DataFrame, card_rows: DataFrame, host: str = HOST) -> DataFrame:
    """Review URLs from detail pages and listing cards, each marked valid or not."""
    detail = detail_pages.select(
        F.lit("detail").alias("source"), F.col("page_id").alias("id"), F.lit(0).alias("position"), "url"
    )
    cards = card_rows.select(
        F.lit("card").alias("source"), F.col("capture_id").alias("id"), "position", "url"
    )
    both = detail.unionByName(cards).filter(F.col("url").isNotNull())
    return both.withColumn("valid", review_url_valid(F.col("url"), host))
