"""Venue change timeline: what changed for each venue from one run of its city to the next.

A venue's successive sightings are compared with each other.  Between them, a
complete run without the venue counts as a disappearance, and the next sighting
as a return (see ``verdant.operators.sightings``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.sightings import Sightings, sightings, with_gone_at, with_neighbours


def _event(kind: str, happened: Column, old: Column, new: Column, at: str = "happened_at", run: str = "run_id") -> Column:
    return F.when(
        happened,
        F.struct(
            F.lit(kind).alias("event"), F.col(run).alias("run_id"), F.col(at).alias("happened_at"),
            old.cast("string").alias("old_value"), new.cast("string").alias("new_value"),
        ),
    )


def changes_of(seen: Sightings) -> DataFrame:
    """One row per venue and change: first_seen, returned, disappeared, price_changed,
    rating_changed and reviews_changed, with the run that showed it and when that was."""
    rows = with_gone_at(with_neighbours(seen.venues), seen.runs)
    previous, none = F.col("previous"), F.lit(None)

    def changed(kind: str, field: str) -> Column:
        differs = previous.isNotNull() & ~previous[field].eqNullSafe(F.col(field))
        return _event(kind, differs, previous[field], F.col(field))

    events = F.array_compact(
        F.array(
            _event("first_seen", previous.isNull(), none, F.col("name")),
            _event("returned", F.col("returned"), none, F.col("name")),
            changed("price_changed", "price_range"),
            changed("rating_changed", "rating"),
            changed("reviews_changed", "review_count"),
            _event("disappeared", F.col("gone_at").isNotNull(), F.col("name"), none, "gone_at", "gone_run"),
        )
    )
    return rows.select("full_path", "venue_id", F.explode(events).alias("e")).select(
        "full_path", "venue_id", "e.run_id", "e.happened_at", "e.event", "e.old_value", "e.new_value"
    )


def venue_change_timeline(captures: DataFrame) -> DataFrame:
    return changes_of(sightings(captures))
