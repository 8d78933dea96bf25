"""Sightings: which venues each run of a city listed, and which it no longer did.

A run is *complete* when its crawl reached the end of the listing: its last kept
page was a short one, or the page after it was empty.  Only a complete run can
show that a venue is gone, so a crawl cut short by a failure or by the page cap
never does.

Complete runs of a city are numbered.  With the number reached at a sighting
(``seen_by``), two sightings of a venue tell whether a complete run between
them missed it, without comparing every run with every venue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.pagination import FULL_PAGE, kept_rows_of, marked_pages
from verdant.settings import checkpointed

FIELDS = ["venue_id", "name", "type", "address", "price_range", "rating", "review_count"]
VENUE = ["full_path", "venue_id"]
IN_RUN_ORDER = ["happened_at", "run_id"]


@dataclass(frozen=True)
class Sightings:
    """``runs``: run_id, full_path, happened_at, complete, seen_by.  ``venues``: one row per run and
    venue with its card's fields and the run's columns."""

    runs: DataFrame
    venues: DataFrame


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def sightings(captures: DataFrame) -> Sightings:
    """Runs and the venues they listed, from the pages that a paged crawl keeps.

    Where a run lists a venue several times, its first card counts.  A run
    happened when its first page was fetched.
    """
    marked = checkpointed(marked_pages(captures, "paged", only=FIELDS))
    last_kept = F.coalesce(F.max(F.when(F.col("kept"), F.col("page_number"))), F.lit(0))
    nothing = ~F.col("kept") & (F.col("rows") == 0) & F.coalesce(F.col("error") == "empty_html", F.lit(True))
    runs = marked.groupBy("run_id").agg(
        F.min("full_path").alias("full_path"),
        F.min("fetched_at").alias("happened_at"),
        last_kept.alias("_last"),
        F.bool_or(F.col("kept") & (F.col("rows") < FULL_PAGE)).alias("_short"),
        F.min(F.when(nothing, F.col("page_number"))).alias("_empty"),
    )
    ended = F.coalesce(F.col("_short"), F.lit(False)) | F.coalesce(F.col("_empty") == F.col("_last") + 1, F.lit(False))
    upto = Window.partitionBy("full_path").orderBy(*IN_RUN_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.select("run_id", "full_path", "happened_at", ended.alias("complete"))
    runs = checkpointed(runs.withColumn("seen_by", F.count_if("complete").over(upto)))
    card = F.min_by(F.struct(*[F.col(c) for c in FIELDS if c != "venue_id"]), F.struct("page_number", "position"))
    venues = kept_rows_of(marked).groupBy("run_id", "venue_id").agg(card.alias("_card")).select(
        "run_id", "venue_id", "_card.*"
    )
    venues = venues.withColumn("address", blank_to_null(F.col("address")))
    venues = venues.withColumn("price_range", blank_to_null(F.col("price_range")))
    return Sightings(runs, venues.join(runs, "run_id"))


def missed_between(earlier: Column, later: Column, later_complete: Column) -> Column:
    """Whether a complete run lies between two successive sightings, given their ``seen_by``."""
    return later - later_complete.cast("int") > earlier


def with_neighbours(venues: DataFrame) -> DataFrame:
    """Add ``previous`` (the venue's last sighting before this one, as a struct), ``returned`` (a
    complete run missed it in between) and ``gone_by``: the number of the complete run that first
    missed it after this sighting, were there such a run."""
    own = Window.partitionBy(*VENUE).orderBy(*IN_RUN_ORDER)
    row = F.struct("name", "type", "address", "price_range", "rating", "review_count", "seen_by")
    following = F.struct("seen_by", "complete")
    linked = venues.withColumn("previous", F.lag(row).over(own)).withColumn("_next", F.lead(following).over(own))
    returned = missed_between(F.col("previous.seen_by"), F.col("seen_by"), F.col("complete"))
    gone = F.col("_next").isNull() | missed_between(F.col("seen_by"), F.col("_next.seen_by"), F.col("_next.complete"))
    return linked.withColumn("returned", F.coalesce(returned, F.lit(False))).withColumn(
        "gone_by", F.when(gone, F.col("seen_by") + 1)
    ).drop("_next")


def with_gone_at(linked: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``gone_at`` and ``gone_run``, the complete run in which the venue had disappeared (NULL: none)."""
    ends = runs.where("complete").select(
        F.col("full_path").alias("_path"), F.col("seen_by").alias("_number"),
        F.col("happened_at").alias("gone_at"), F.col("run_id").alias("gone_run"),
    )
    return linked.join(ends, (F.col("full_path") == F.col("_path")) & (F.col("gone_by") == F.col("_number")), "left").drop(
        "_path", "_number", "gone_by"
    )
