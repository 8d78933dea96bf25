"""Pagination: keep exactly the listing pages a sequential crawl would have kept.

A crawler fetches pages 1, 2, ... of a city and stops after a failed, empty
or short page (``paged``) or when the response says there is no next page
(``card``), with a page cap.  Over stored captures that becomes a window per
run ordered by page number.

Scale: pages of one run are bounded (the cap), so partitioning by ``run_id``
never concentrates a hot city - a re-crawled city spreads over many runs.
The page rows shuffled here carry compact venue structs, not HTML.  The same
``run_id`` partitioning then serves every per-run aggregate downstream
without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.cards import parse_listing_pages
from verdant.operators.profiles import PROFILES, Profile, venue_array

# Page caps and continuation rules of the two paging crawlers.
PAGE_CAP = {"paged": 20, "card": 10}
FULL_PAGE = 10  # a page with fewer kept rows ends a paged crawl


def listing_page_rows(
    captures: DataFrame, profile: str | Profile = "paged", only: list[str] | None = None
) -> DataFrame:
    """One row per stored page with its extracted venues as an array.

    Columns: capture_id, run_id, full_path, page_number, fetched_at,
    has_next, error, venues (array of field structs), rows.  Pages past the
    profile's cap are never kept, so their bodies are not parsed.
    """
    prof = PROFILES[profile] if isinstance(profile, str) else profile
    within_cap = F.col("page_number") <= PAGE_CAP[prof.name]
    pages = parse_listing_pages(captures.withColumn("body", F.when(within_cap, F.col("body"))))
    venues = venue_array(F.col("elements"), prof, only)
    return pages.select(
        "capture_id",
        "run_id",
        "full_path",
        "page_number",
        "fetched_at",
        "has_next",
        "error",
        F.when(F.col("error").isNull(), venues).alias("venues"),
    ).withColumn("rows", F.coalesce(F.size("venues"), F.lit(0)))


def mark_kept_pages(page_rows: DataFrame, profile: str = "paged") -> DataFrame:
    """Pick one capture per (run, page) and flag the pages the crawl keeps.

    Where a run holds several captures of one page number, the earliest
    (fetched_at, capture_id) counts.  Page p is kept when p <= cap, pages
    1..p all exist, none failed, each yielded rows, and every earlier page
    signalled more (``paged``: at least 10 rows; ``card``: has_next).
    """
    cap = PAGE_CAP[profile]
    by_run = page_rows.filter(F.col("page_number") >= 1).repartition("run_id")
    pick = Window.partitionBy("run_id", "page_number").orderBy("fetched_at", "capture_id")
    one = by_run.withColumn("_pick", F.row_number().over(pick)).filter("_pick = 1").drop("_pick")
    ordered = Window.partitionBy("run_id").orderBy("page_number")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    ok = F.col("error").isNull() & (F.col("rows") >= 1)
    more = (F.col("rows") >= FULL_PAGE) if profile == "paged" else F.coalesce(F.col("has_next"), F.lit(False))
    kept = (
        (F.col("page_number") <= cap)
        & (F.row_number().over(ordered) == F.col("page_number"))
        & F.bool_and(ok).over(upto)
        & F.coalesce(F.bool_and(more).over(before), F.lit(True))
    )
    return one.withColumn("kept", kept)


def trim_pagination(captures: DataFrame, profile: str = "paged") -> DataFrame:
    """Kept pages: run_id, page_number, full_path, capture_id, rows."""
    marked = mark_kept_pages(listing_page_rows(captures, profile, only=[]), profile)
    return marked.filter("kept").select(
        "run_id", F.col("page_number").cast("int").alias("page_number"), "full_path", "capture_id",
        F.col("rows").cast("int").alias("rows"),
    )


def marked_pages(
    captures: DataFrame, profile: str | Profile = "paged", only: list[str] | None = None
) -> DataFrame:
    """Page rows with their venue arrays and the ``kept`` flag, partitioned by run_id."""
    name = profile if isinstance(profile, str) else profile.name
    return mark_kept_pages(listing_page_rows(captures, profile, only), name)


def kept_rows_of(marked: DataFrame) -> DataFrame:
    """Venue rows of the kept pages of ``marked_pages`` output."""
    exploded = marked.filter("kept").select(
        "run_id", "full_path", "capture_id", "page_number", "fetched_at", F.explode("venues").alias("v")
    )
    return exploded.select("run_id", "full_path", "capture_id", "page_number", "fetched_at", "v.*")


def kept_venue_rows(
    captures: DataFrame, profile: str | Profile = "paged", only: list[str] | None = None
) -> DataFrame:
    """Venue rows of kept pages, partitioned by run_id.

    Columns: run_id, full_path, capture_id, page_number, fetched_at, the
    profile's fields (position first; only those in ``only`` when given).
    """
    name = profile if isinstance(profile, str) else profile.name
    marked = mark_kept_pages(listing_page_rows(captures, profile, only), name)
    exploded = marked.filter("kept").select(
        "run_id", "full_path", "capture_id", "page_number", "fetched_at", F.explode("venues").alias("v")
    )
    return exploded.select("run_id", "full_path", "capture_id", "page_number", "fetched_at", "v.*")
