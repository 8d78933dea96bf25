"""Listing cards: page element tables -> one entry per venue card.

A page's card set is chosen by selectors (profiles differ; some try an
ordered list of selectors and take the first that matches anything).  Each
card carries its descendants (``desc``), so field rules are selectors over
``desc``.  Everything here is Column work over the arrays the HTML walker
produced; nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.html import descendants, with_elements, with_texts
from verdant.functions.select import Pred, attr, has_attr, has_class, tag_is
from verdant.sources.envelopes import decode_envelopes, distinct_captures

# Card selectors.
LISTING_CARD = tag_is("div", "venue-list-item")
ITEM_CARD = has_class("venue-list-item", "card-listing")
LENIENT_CARDS = (ITEM_CARD, has_class("venue-list-item"), has_attr("data-id"))
RENDERED_CARDS = (
    tag_is("div", "venue-list-item", "card-listing"),
    tag_is("div", "venue-list-item"),
    has_class("card-listing"),
    has_attr("data-id"),
)

PAGE_COLUMNS = ["capture_id", "run_id", "full_path", "page_number", "fetched_at", "has_next", "error"]


# Session setting: number of tasks over which pages are dealt before they are parsed.
PARSE_TASKS = "spark.verdant.parseTasks"


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over ``spark.verdant.parseTasks`` tasks; unset, they stay as the scan cut them.

    Worth setting for a small table in few row groups, whose pages one or two
    tasks would otherwise parse alone; a large table needs no such shuffle.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def parse_listing_pages(captures: DataFrame) -> DataFrame:
    """Decoded listing pages with their element tables (NULL for failed pages).

    The scan reads only the columns used here; the Python walker receives
    the key columns and the HTML of each page once, and drops repeated
    deliveries of a capture it has already walked in the same task.
    """
    raw = spread(
        captures.select(
            "capture_id", "run_id", "url", "full_path", "page_number", "http_status", "body", "fetched_at"
        )
    )
    decoded = decode_envelopes(raw)
    return with_elements(decoded.select(*PAGE_COLUMNS, "html"), "html", distinct_key="capture_id")


def card_array(elements: Column, *card_sets: Pred, with_raw: bool = False) -> Column:
    """Cards of a page as ``array<struct<position, id, tag, classes, attrs, start, end, desc>>``.

    With several selectors, the first one that matches any element decides
    the page's card set.  ``position`` is 1-based within that set.
    """
    stripped = F.col("stripped")
    pieces = F.col("pieces") if with_raw else None
    candidates = [F.filter(elements, s) for s in card_sets]
    chosen = candidates[-1]
    for cand in reversed(candidates[:-1]):
        chosen = F.when(F.size(cand) > 0, cand).otherwise(chosen)

    def card(c: Column, i: Column) -> Column:
        return F.struct(
            (i + 1).alias("position"),
            c["id"].alias("id"),
            c["tag"].alias("tag"),
            c["classes"].alias("classes"),
            c["attrs"].alias("attrs"),
            c["start"].alias("start"),
            c["end"].alias("end"),
            with_texts(descendants(elements, c), stripped, pieces).alias("desc"),
        )

    return F.transform(chosen, card)


def explode_card_rows(
    pages: DataFrame, *card_sets: Pred, keep: list[str] | None = None, with_raw: bool = False
) -> DataFrame:
    """One row per card: page columns in ``keep``, ``position``, ``card`` (struct) and ``desc``
    (descendants with ``text``; also ``raw`` when ``with_raw``)."""
    keep = keep if keep is not None else ["capture_id"]
    sets = card_sets or (LISTING_CARD,)
    exploded = pages.select(
        *keep, "html", F.explode(card_array(F.col("elements"), *sets, with_raw=with_raw)).alias("c")
    )
    return exploded.select(
        *keep,
        F.col("c.position").alias("position"),
        F.col("c").dropFields("desc").alias("card"),
        F.col("c.desc").alias("desc"),
        F.substr(F.col("html"), F.col("c.start") + 1, F.col("c.end") - F.col("c.start")).alias("card_html"),
    )


def card_attr(name: str) -> Column:
    return attr(F.col("card"), name)


def explode_cards(captures: DataFrame) -> DataFrame:
    """One row per ``div.venue-list-item`` card on each decoded page, in document order.

    Columns: capture_id, position, data_id, data_type, card_html.  Repeated
    deliveries of a capture are removed before parsing, so card HTML is not shuffled.
    """
    rows = explode_card_rows(parse_listing_pages(distinct_captures(captures)))
    return rows.select(
        "capture_id",
        F.col("position").cast("int").alias("position"),
        card_attr("data-id").alias("data_id"),
        card_attr("data-type").alias("data_type"),
        "card_html",
    )
