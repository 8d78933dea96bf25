"""Dated history of the directory: one row per venue and period with unchanged details.

A period begins with the run that first shows the venue with these details.  It
ends with the run that shows others, or with the complete run that no longer
lists the venue; a venue that comes back begins a new period, so its absence is
a gap.  The history can grow: later runs continue its open periods and give the
same table as a full build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.operators.sightings import VENUE, Sightings, with_gone_at, with_neighbours

DETAILS = ["name", "type", "address", "price_range"]
HISTORY_COLUMNS = [*VENUE, "version", *DETAILS, "valid_from", "valid_to", "ended_by"]


def venue_history(seen: Sightings, history: DataFrame | None = None) -> DataFrame:
    """Periods of all sightings, or ``history`` continued by the sightings of later runs.

    Extending needs runs that are all later than those of the history.
    """
    venues = seen.venues.select(*VENUE, *DETAILS, "rating", "review_count", "run_id", "happened_at", "complete", "seen_by")
    if history is not None:
        # an open period stands for the venue's last sighting: no complete run has missed it since
        still_open = history.where("valid_to is null").select(
            *VENUE, *DETAILS, F.lit("").alias("run_id"), F.col("valid_from").alias("happened_at"),
            F.lit(False).alias("complete"), F.lit(0).cast("bigint").alias("seen_by"),
        )
        venues = venues.unionByName(still_open, allowMissingColumns=True)
    rows = with_gone_at(with_neighbours(venues), seen.runs)
    differs = F.lit(False)
    for field in DETAILS:
        differs = differs | ~F.col(f"previous.{field}").eqNullSafe(F.col(field))
    begins = F.col("previous").isNull() | F.col("returned") | differs
    upto = Window.partitionBy(*VENUE).orderBy("happened_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("version", F.count_if(begins).over(upto).cast("int"))
    # only the last sighting of a period can be followed by a run that misses the venue
    periods = numbered.groupBy(*VENUE, "version").agg(
        *[F.min_by(c, F.struct("happened_at", "run_id")).alias(c) for c in DETAILS],
        F.min("happened_at").alias("valid_from"),
        F.max("gone_at").alias("_gone_at"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*VENUE).orderBy("version"))
    periods = periods.withColumn("_changed_at", following)
    ended_by = F.when(F.col("_gone_at").isNotNull(), F.lit("disappeared")).when(F.col("_changed_at").isNotNull(), F.lit("changed"))
    periods = periods.withColumn("valid_to", F.coalesce("_gone_at", "_changed_at")).withColumn("ended_by", ended_by)
    if history is not None:
        closed = history.where("valid_to is not null")
        before = closed.groupBy(*VENUE).agg(F.max("version").alias("_before"))
        periods = periods.join(before, VENUE, "left").withColumn("version", F.col("version") + F.coalesce("_before", F.lit(0)))
        return closed.select(*HISTORY_COLUMNS).unionByName(periods.select(*HISTORY_COLUMNS))
    return periods.select(*HISTORY_COLUMNS)


def city_trends(changes: DataFrame, history: DataFrame, runs: DataFrame) -> DataFrame:
    """Weekly counts per city, from the week of its first run to the latest week of all runs.

    ``listed`` and ``vegan`` count the periods valid at the end of the week:
    those begun so far less those ended so far.
    """

    def week(at: str):
        return F.to_date(F.date_trunc("week", at)).alias("week")

    events = {"first_seen", "disappeared", "returned", "price_changed"}
    counted = changes.groupBy("full_path", week("happened_at")).agg(
        *[F.count_if(F.col("event") == e).alias(e) for e in sorted(events)]
    )
    vegan = history.where(F.col("type") == "vegan")
    turns = vegan.select("full_path", week("valid_from"), F.lit(1).alias("vegan_change")).unionByName(
        vegan.where("valid_to is not null").select("full_path", week("valid_to"), F.lit(-1).alias("vegan_change"))
    )
    turns = turns.groupBy("full_path", "week").agg(F.sum("vegan_change").alias("vegan_change"))
    last = runs.agg(F.max(week("happened_at"))).first()[0]
    cities = runs.groupBy("full_path").agg(F.min(week("happened_at")).alias("first"))
    weeks = cities.select(
        "full_path", F.explode(F.expr(f"sequence(first, date'{last}', interval 7 days)" if last else "array(first)")).alias("week")
    )
    rows = weeks.join(counted, ["full_path", "week"], "left").join(turns, ["full_path", "week"], "left").fillna(0)
    upto = Window.partitionBy("full_path").orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("first_seen") + F.col("returned") - F.col("disappeared")
    return rows.select(
        "full_path", "week", F.sum(change).over(upto).alias("listed"), F.sum("vegan_change").over(upto).alias("vegan"),
        "first_seen", "disappeared", "returned", "price_changed",
    )
