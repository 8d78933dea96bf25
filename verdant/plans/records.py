"""Flows that combine saved pages with the stored venue table: complete records, the detail phase, saved listings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import nonempty
from verdant.functions.ranking import global_rank
from verdant.operators.card_fields import PASS_POINTS
from verdant.operators.conform import conform
from verdant.operators.details import latest_details
from verdant.operators.merge import SENT_COLUMNS, pick_per_key, stored_winners, upsert
from verdant.operators.profiles import listing_page_cards
from verdant.operators.venue_records import card_points, complete_record, strict_reasons, with_address_parts
from verdant.operators.venue_reports import select_for_detail
from verdant.plans.crawl import Outputs
from verdant.schemas import VENUE_TYPES, VENUES
from verdant.settings import AS_OF, checkpointed
from verdant.sources import sinks

NEWEST_CARD = ["fetched_at", "page_id", "position"]
DETAIL_LINKS = ["hours", "social_links", "order_url", "reservation_url"]


def _list_of(kind: str) -> Column:
    return F.array().cast(f"array<{kind}>")


HOURS = "struct<day:string,hours:string>"


def venue_record_build(listing_pages: DataFrame, venue_pages: DataFrame, out: Outputs) -> DataFrame:
    """One record per listed venue, from its latest card and its latest own page.

    A record is accepted when it breaks no strict rule and its card is complete
    enough.  Accepted records are written nested (``records``), all others with
    their reasons (``quarantine``).
    """
    cards = listing_page_cards(listing_pages).where(nonempty(F.col("venue_id")))
    cards = with_address_parts(card_points(pick_per_key(cards, "venue_id", NEWEST_CARD, latest=True)))
    details = latest_details(venue_pages).drop("url", "page_id", "fetched_at", "title", "menu", "reviews")
    rows = cards.join(details.withColumn("source", F.lit("detail")), "venue_id", "left").fillna("listing", ["source"])
    rows = rows.withColumn("record", complete_record(rows.columns))
    low = F.array_compact(F.array(F.when(F.col("points") < PASS_POINTS, F.lit("low_completeness"))))
    rows = checkpointed(rows.withColumn("reasons", F.concat(strict_reasons(F.col("record")), low)))
    rows = rows.withColumn("accepted", F.size("reasons") == 0)
    sinks.write_concurrently(
        lambda: sinks.write_table(rows.where("accepted").select("record.*"), out.path("records")),
        lambda: sinks.write_table(rows.where("not accepted").select("venue_id", "record", "reasons"), out.path("quarantine")),
    )
    return rows.select(
        "venue_id", "name", "type", "url", "rating", "latitude", "longitude", "phone", "website",
        F.coalesce("hours", _list_of(HOURS)).alias("hours"), "order_url", "owner_text", "source", "points", "reasons",
        "accepted",
    )


def detail_phase_load(venues: DataFrame, queue: DataFrame, venue_pages: DataFrame, out: Outputs) -> DataFrame:
    """Stored venues with what their latest own page adds, and the visits still to make.

    Only an empty website or feature list is filled, so a stored value is never
    overwritten and a second run over the written table changes nothing.
    Writes the whole table (``venues``) and the visit list in rank order
    (``visits``).
    """
    details = latest_details(venue_pages).select(
        "venue_id", F.col("website").alias("_website"), F.col("amenities").alias("_amenities"), *DETAIL_LINKS,
        F.lit(True).alias("_captured"),
    )
    selected = select_for_detail(venues, queue).select("id", F.col("rank").alias("_rank"))
    rows = venues.join(details, "venue_id", "left").join(selected, "id", "left")
    status = F.when(F.col("_captured"), F.lit("captured")).when(F.col("_rank").isNotNull(), F.lit("to_visit"))
    rows = checkpointed(
        rows.withColumns(
            {
                "detail_status": status.otherwise(F.lit("not_needed")),
                "website": F.when(nonempty(F.col("website")), F.col("website")).otherwise(F.col("_website")),
                "features": F.when(F.size("features") > 0, F.col("features")).otherwise(
                    F.coalesce("_amenities", _list_of("string"))
                ),
                "hours": F.coalesce("hours", _list_of(HOURS)),
                "social_links": F.coalesce("social_links", _list_of("string")),
            }
        )
    )
    visits = rows.where("detail_status = 'to_visit'").select("id", "venue_id", "name", "city_path", "_rank")
    visits = checkpointed(global_rank(visits, [F.col("_rank")], "visit_rank").drop("_rank"))
    sinks.write_concurrently(
        lambda: sinks.write_table(rows.select(*VENUES.names, *DETAIL_LINKS), out.path("venues")),
        lambda: sinks.write_table(visits.orderBy("visit_rank"), out.path("visits")),
    )
    ranked = rows.join(visits.select("id", F.col("visit_rank").cast("bigint")), "id", "left")
    return ranked.select("id", "venue_id", "detail_status", "visit_rank", "website", "features", *DETAIL_LINKS)


# What a saved listing page tells of a venue; other stored columns stay as they are.
SAVED_COLUMNS = [c for c in SENT_COLUMNS if c not in ("website", "features")]
SAVED_RESULT = {
    "name": "string", "type": "string", "rating": "double", "review_count": "int", "address": "string",
    "latitude": "double", "longitude": "double", "phone": "string", "city_path": "string", "scraped_at": "timestamp",
}


def saved_page_load(pages: DataFrame, venues: DataFrame, out: Outputs, as_of: datetime = AS_OF) -> DataFrame:
    """Merge the venues of saved listing pages into the stored table; the latest card of a venue wins.

    Cards without id or name or of an unknown type are written to ``quarantine``
    with their reasons, the merged table to ``venues``.
    """
    cards = listing_page_cards(pages)
    reasons = {
        "no_venue_id": ~nonempty(F.col("venue_id")),
        "no_name": ~nonempty(F.col("name")),
        "bad_type": ~F.coalesce(F.col("type").isin(*VENUE_TYPES), F.lit(False)),
    }
    failed = F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in reasons.items()]))
    cards = checkpointed(cards.withColumn("reasons", failed))
    winners = checkpointed(pick_per_key(cards.where(F.size("reasons") == 0), "venue_id", NEWEST_CARD, latest=True))
    incoming = conform(
        winners.withColumns(
            {
                "capture_id": F.col("page_id"), "city_path": F.col("full_path"), "website": F.lit(None).cast("string"),
                "features": _list_of("string"), "price_range": F.repeat(F.lit("$"), F.col("price_level")),
            }
        ),
        as_of,
    )
    merged = upsert(venues, incoming, SAVED_COLUMNS)
    sinks.write_concurrently(
        lambda: sinks.write_table(cards.where(F.size("reasons") > 0), out.path("quarantine")),
        lambda: sinks.write_table(merged, out.path("venues")),
    )
    new = winners.withColumn("city_path", F.col("full_path")).withColumn("scraped_at", F.col("fetched_at"))
    new = new.select("venue_id", F.struct(*SAVED_RESULT).alias("_new"))
    old = stored_winners(venues).select("venue_id", F.struct(*[F.col(c).cast(t).alias(c) for c, t in SAVED_RESULT.items()]).alias("_old"))
    both = old.join(new, "venue_id", "full_outer")
    return both.select(
        "venue_id",
        F.when(F.col("_new").isNotNull(), F.lit("saved")).otherwise(F.lit("stored")).alias("source"),
        F.inline(F.array(F.coalesce("_new", "_old"))),
    )
