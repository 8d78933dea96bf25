"""Markup diagnostics over every stored page: pattern counts, class census,
context samples around venue markup, and the shapes of JSON response bodies.

These run on raw text with built-in regex functions, so they need no HTML
parse at all.  Regexes use ``(?iud)``: case-insensitive with Unicode case
folding, and only ``\\n`` ends a line for ``.``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.fields import json_document
from verdant.operators.cards import spread
from verdant.sources.envelopes import decode_envelopes

FLAGS = "(?iud)"

# Case-insensitive markup patterns counted per page, in output order.
MARKUP_PATTERNS = [
    ("n_venue_list_item", "venue-list-item"),
    ("n_card_listing", "card-listing"),
    ("n_data_id", 'data-id="[^"]*"'),
    ("n_headings", "<h[1-6][^>]*>.*?</h[1-6]>"),
    ("n_map_links", r"https://www\.google\.com/maps[^\"]*"),
    ("n_rating", "rating[^>]*>"),
    ("n_address", "address[^>]*>"),
    ("n_venue_tags", "<[^>]*venue[^>]*>"),
    ("n_listing_tags", "<[^>]*listing[^>]*>"),
    ("n_card_tags", "<[^>]*card[^>]*>"),
    ("n_item_tags", "<[^>]*item[^>]*>"),
]

CLASS_ATTR = r'<div[^>]*class="([^"]*)"'
CLASS_WORDS = ("venue", "restaurant", "listing", "card", "item")
VENUE_MENTION = "venue.*?>"


def stored_pages(captures: DataFrame, index_pages: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """(source, id, text) of every stored page: decoded listing HTML, index and detail bodies.

    Repeated deliveries of a capture appear as repeated identical rows; the
    reports below remove them on their small result rows, so page text is
    never shuffled just to deduplicate it.
    """
    listing = (
        decode_envelopes(spread(captures.select("capture_id", "run_id", "full_path", "page_number", "http_status",
                                                "body", "fetched_at")))
        .filter(F.col("error").isNull())
        .select(F.lit("listing").alias("source"), F.col("capture_id").alias("id"), F.col("html").alias("text"))
    )
    index = spread(index_pages).select(
        F.lit("index").alias("source"), F.col("page_id").alias("id"), F.col("body").alias("text")
    )
    detail = spread(detail_pages).select(
        F.lit("detail").alias("source"), F.col("page_id").alias("id"), F.col("body").alias("text")
    )
    return listing.unionByName(index).unionByName(detail)


def profile_markup(pages: DataFrame) -> DataFrame:
    """Per page: length and non-overlapping match counts of each markup pattern."""
    counts = [F.regexp_count(F.col("text"), F.lit(FLAGS + p)).cast("int").alias(n) for n, p in MARKUP_PATTERNS]
    measured = pages.select("source", "id", F.length("text").cast("int").alias("length"), *counts)
    return measured.dropDuplicates(["source", "id"])


def class_census(pages: DataFrame) -> DataFrame:
    """Whole div class strings mentioning venue/restaurant/listing/card/item, with
    their match count and the number of pages holding them."""
    classes = F.regexp_extract_all(F.col("text"), F.lit(CLASS_ATTR), F.lit(1))
    wanted = F.filter(
        classes, lambda c: F.exists(F.array(*[F.lit(w) for w in CLASS_WORDS]), lambda w: F.lower(c).contains(w))
    )
    # one small row per page (its matching class strings); repeated deliveries drop out here
    per_row = pages.select("source", "id", wanted.alias("cs")).dropDuplicates(["source", "id"])
    found = per_row.select("source", "id", F.explode("cs").alias("c"))
    per_page = found.groupBy("c", "source", "id").agg(F.count("*").alias("n"))
    return per_page.groupBy(F.col("c").alias("class_string")).agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("pages")
    )


def match_context(pages: DataFrame, before: int = 200, after: int = 500) -> DataFrame:
    """Text around the first venue mention: ``before`` characters ahead, ``after`` beyond."""
    pattern = F.lit(FLAGS + VENUE_MENTION)
    # in characters; regexp_instr counts UTF-16 units and serves only to tell whether there is a mention
    found = F.regexp_instr(F.col("text"), pattern) > 0
    ahead = F.length(F.get(F.split("text", FLAGS + VENUE_MENTION, 2), F.lit(0)))
    pos = F.when(found, ahead + 1).otherwise(0)
    hit = F.regexp_substr(F.col("text"), pattern)
    rows = pages.select("source", "id", "text", (pos - 1).alias("start"), F.length(hit).alias("mlen")).filter(
        F.col("start") >= 0
    )
    lo = F.greatest(F.col("start") - before, F.lit(0))
    hi = F.least(F.col("start") + F.col("mlen") + after, F.length("text"))
    return rows.select(
        "source", "id", F.col("start").cast("int").alias("match_start"), F.substr("text", lo + 1, hi - lo).alias("sample")
    ).dropDuplicates(["source", "id"])


def _json_type(kind) -> "F.Column":
    return (
        F.when(kind.startswith("OBJECT"), F.lit("object"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def profile_payloads(captures: DataFrame, max_depth: int = 3) -> DataFrame:
    """(path, json_type, captures): which member paths occur with which JSON types.

    Objects are walked level by level with ``variant_explode`` (members of
    objects only, arrays not entered) down to ``max_depth``.
    """
    spark = captures.sparkSession
    # a NULL body (failed request) does not parse either, so it counts as invalid
    bodies = (
        captures.select("capture_id", "body")
        .dropDuplicates(["capture_id"])
        .select("capture_id", json_document(F.col("body")).alias("v"))
    )
    view = f"_verdant_payloads_{uuid.uuid4().hex}"
    bodies.createOrReplaceTempView(view)
    invalid = spark.sql(f"SELECT '' AS path, 'invalid' AS json_type, capture_id FROM {view} WHERE v IS NULL")
    level = spark.sql(
        f"""SELECT b.capture_id, e.key AS path, e.value AS value
            FROM {view} b, LATERAL variant_explode_outer(b.v) e
            WHERE b.v IS NOT NULL AND e.key IS NOT NULL"""
    )
    found = [level]
    current = level
    for depth in range(2, max_depth + 1):
        name = f"{view}_lvl{depth}"
        current.filter(F.schema_of_variant("value").startswith("OBJECT")).createOrReplaceTempView(name)
        current = spark.sql(
            f"""SELECT l.capture_id, concat(l.path, '.', e.key) AS path, e.value AS value
                FROM {name} l, LATERAL variant_explode(l.value) e"""
        )
        found.append(current)
    typed = None
    for df in found:
        part = df.select("capture_id", "path", _json_type(F.schema_of_variant("value")).alias("json_type"))
        typed = part if typed is None else typed.unionByName(part)
    every = typed.unionByName(invalid)
    return every.groupBy("path", "json_type").agg(F.countDistinct("capture_id").alias("captures"))
