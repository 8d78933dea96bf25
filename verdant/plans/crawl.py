"""Crawl flows over stored listing captures, for all cities at once.

``listing_crawl_load``: the command-line flow - every page of every run, the
paged profile, pagination trimming, an upsert into the stored venue table,
per-city documents, queue updates and run-log rows.

``service_crawl_insert``: the web-service flow - first pages only, the
service profile, conformed and validated rows inserted where the listing is
new, status events, run-log rows and alerts.

Each flow parses the captures once: the marked page rows are checkpointed
to the shared folder and every output derives from them, so a lost
executor re-reads the checkpoint instead of re-parsing HTML.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators import queue as queue_ops
from verdant.operators.conform import conform, table_rule_reasons
from verdant.operators.logs import run_alerts
from verdant.operators.merge import pick_per_key, stored_winners, upsert
from verdant.operators.pagination import FULL_PAGE, PAGE_CAP, kept_rows_of, kept_venue_rows, marked_pages
from verdant.operators.profiles import extract_venues, location_title
from verdant.operators.run_reports import SUMMARY_FIELDS, city_documents_of, city_summary_of
from verdant.schemas import RUN_LOGS, VENUE_TYPES, VENUES
from verdant.settings import AS_OF, checkpointed, ts_lit
from verdant.sources import sinks
from verdant.sources.envelopes import decode_envelopes

LOAD_COLUMNS = [
    "venue_id", "name", "type", "rating", "review_count", "address", "latitude", "longitude", "city_path",
    "page_number", "scraped_at", "created_at",
]

# The most venues a crawl of one city keeps, and the share of a city's listings it should find.
MAX_FOUND = PAGE_CAP["paged"] * FULL_PAGE
COVERAGE_GOAL = 0.98


@dataclass(frozen=True)
class Outputs:
    """Where a flow writes; every folder is new for the run."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def run_outcomes(captures: DataFrame, pages: DataFrame, summary: DataFrame) -> DataFrame:
    """One finished-run row per run of ``captures``, in the form of the run-log table plus ``run_id``.

    A run is ``completed`` when its page 1 decoded (an empty city counts as
    decoded) and an ``error`` otherwise, with the decode failure or
    ``no_first_page`` as message; failures of later pages only end the crawl.
    Where ``pages`` holds several captures of page 1, the earliest counts.
    The row id follows from the run id, so loading a run again gives the same row.
    """
    spans = captures.groupBy("run_id").agg(
        F.min("full_path").alias("city_path"),
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("completed_at"),
    )
    first_pages = pages.filter("page_number = 1").groupBy("run_id").agg(
        F.min_by(F.struct("error"), F.struct("fetched_at", "capture_id")).alias("_first")
    )
    totals = summary.select("run_id", "total_restaurants", "pages_scraped")
    per_run = spans.join(first_pages, "run_id", "left").join(totals, "run_id", "left")
    decode_error = F.col("_first.error")
    message = F.when(F.col("_first").isNull(), F.lit("no_first_page")).when(decode_error != "empty_html", decode_error)
    per_run = per_run.withColumn("error_message", message)
    ok = F.col("error_message").isNull()
    city, state = location_title(F.col("city_path"))
    return per_run.select(
        F.sha2(F.concat(F.lit("run:"), F.col("run_id")), 256).substr(1, 32).alias("id"),
        "run_id",
        "city_path",
        F.coalesce(city, F.lit("")).alias("city_name"),
        F.coalesce(state, F.lit("")).alias("state_name"),
        F.when(ok, F.lit("completed")).otherwise(F.lit("error")).alias("status"),
        *[
            F.when(ok, F.coalesce(F.col(total), F.lit(0))).otherwise(F.lit(0)).cast("int").alias(name)
            for total, name in (("total_restaurants", "restaurants_found"), ("pages_scraped", "pages_scraped"))
        ],
        "error_message",
        "started_at",
        "completed_at",
        F.floor((F.unix_micros("completed_at") - F.unix_micros("started_at")) / 1_000_000)
        .cast("int")
        .alias("duration_seconds"),
        F.lit(None).cast("string").alias("workflow_id"),
        F.col("completed_at").alias("created_at"),
    )


def new_log_rows(outcomes: DataFrame, logs: DataFrame) -> DataFrame:
    """Run outcomes that the run-log table does not hold yet, in its columns."""
    return outcomes.join(logs.select("id"), "id", "left_anti").select(*RUN_LOGS.names)


def results_to_apply(logs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored run results, and new ones of runs that began after their city's last stored result.

    The log table may already hold a crawl under another id; applying its
    outcome a second time would count its failures twice.
    """
    last = logs.filter(F.col("status").isin("completed", "error")).groupBy(F.col("city_path").alias("_path")).agg(
        F.max(F.coalesce("completed_at", "started_at")).alias("_last")
    )
    later = new_rows.join(last, F.col("city_path") == F.col("_path"), "left").filter(
        F.col("_last").isNull() | (F.col("started_at") > F.col("_last"))
    )
    return logs.unionByName(later.select(*logs.columns))


def run_log_rows(captures: DataFrame, out: Outputs) -> DataFrame:
    """Log rows of all crawled runs; those that the run-log table lacks are appended to it."""
    marked = checkpointed(marked_pages(captures, "paged", only=SUMMARY_FIELDS))
    rows = checkpointed(run_outcomes(captures, marked, city_summary_of(marked)))
    sinks.append_new(rows.drop("run_id"), out.path("run_logs"), "id")
    return rows.drop("id", "workflow_id", "created_at")


def listing_crawl_load(
    captures: DataFrame,
    venues: DataFrame,
    queue: DataFrame,
    logs: DataFrame,
    out: Outputs,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stored listing pages -> paged rows -> pagination -> upsert; returns the merged listing columns.

    The written ``venues`` table has all stored columns and serves as the next
    run's input; loading the same captures into it again changes nothing.
    """
    marked = checkpointed(marked_pages(captures, "paged"))
    kept = kept_rows_of(marked).withColumnRenamed("full_path", "city_path")
    type_ok = F.coalesce(F.col("type").isin(*VENUE_TYPES), F.lit(False))
    quarantine = kept.filter(~type_ok).withColumn("reasons", F.array(F.lit("bad_type")))
    order = ["fetched_at", "page_number", "position", "capture_id"]
    winners = checkpointed(pick_per_key(kept.filter(type_ok), "venue_id", order, latest=True))
    stored_form = upsert(venues, conform(winners, as_of))
    outcomes = run_outcomes(captures, marked, city_summary_of(marked))
    new_rows = checkpointed(new_log_rows(outcomes, logs))
    updated_queue = queue_ops.apply_run_results(results_to_apply(logs, new_rows), queue)
    docs = city_documents_of(marked, as_of)
    sinks.write_concurrently(
        lambda: sinks.write_table(quarantine, out.path("quarantine")),
        lambda: sinks.write_table(stored_form, out.path("venues")),
        lambda: sinks.write_city_documents(docs, out.path("city_documents")),
        lambda: sinks.write_table(new_rows, out.path("run_logs"), mode="append"),
        lambda: sinks.write_headed_csv(updated_queue, out.path("queue"), order=["id"]),
    )
    return merge_listing_winners(stored_winners(venues), winners.withColumnRenamed("fetched_at", "scraped_at"), as_of)


def merge_listing_winners(stored: DataFrame, winners: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Stored-only venues keep their values; venues with a winner take its values,
    keeping the stored ``created_at`` (``as_of`` for new venues)."""
    s = stored.select(
        F.col("venue_id").alias("s_venue_id"),
        *[F.col(c).alias(f"s_{c}") for c in LOAD_COLUMNS if c != "venue_id"],
    )
    w = winners.select(
        F.col("venue_id").alias("w_venue_id"),
        *[F.col(c).alias(f"w_{c}") for c in LOAD_COLUMNS if c not in ("venue_id", "created_at")],
    )
    joined = s.join(w, s["s_venue_id"] == w["w_venue_id"], "full_outer")
    has = F.col("w_venue_id").isNotNull()
    casts = {"rating": "double", "latitude": "double", "longitude": "double"}

    def pick(c: str):
        stored_col = F.col(f"s_{c}")
        if c in casts:
            stored_col = stored_col.cast(casts[c])
        return F.when(has, F.col(f"w_{c}")).otherwise(stored_col).alias(c)

    cols = [c for c in LOAD_COLUMNS if c not in ("venue_id", "created_at")]
    return joined.select(
        F.coalesce(F.col("w_venue_id"), F.col("s_venue_id")).alias("venue_id"),
        *[pick(c) for c in cols],
        F.coalesce(F.col("s_created_at"), ts_lit(as_of)).alias("created_at"),
    ).select(*LOAD_COLUMNS)


SERVICE_COLUMNS = [
    "venue_id", "name", "type", "rating", "review_count", "city_path", "city_name", "state_name", "country_code",
    "scraped_at", "is_new",
]


def service_incoming(first_pages: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Service-profile rows of first pages, conformed, with table-rule reasons."""
    rows = extract_venues(first_pages, "service", keep=["capture_id", "full_path", "page_number", "fetched_at"])
    conformed = conform(rows.withColumnRenamed("full_path", "city_path"), as_of)
    reasons = F.array_compact(
        F.concat(table_rule_reasons(), F.array(F.when(F.col("venue_id") == "", F.lit("empty_venue_id"))))
    )
    return conformed.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def service_crawl_insert(
    captures: DataFrame,
    venues: DataFrame,
    out: Outputs,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """First listing pages -> service rows -> validated -> inserted where new; existing rows win.

    The written ``venues`` table has all stored columns: stored rows as they
    are, new ones with the capture's fetch time as creation time.
    """
    first_captures = captures.filter("page_number = 1")
    incoming = checkpointed(service_incoming(first_captures, as_of))
    first_seen = pick_per_key(
        incoming.filter("valid"), "venue_id", ["scraped_at", "position", "capture_id"], latest=False
    )
    base = stored_winners(venues)
    new = first_seen.join(base.select("venue_id"), "venue_id", "left_anti")
    new = new.withColumn("created_at", F.col("scraped_at")).withColumn("updated_at", F.col("scraped_at"))
    merged = checkpointed(
        base.select(*VENUES.names, F.lit(False).alias("is_new")).unionByName(
            new.select(*VENUES.names, F.lit(True).alias("is_new"))
        )
    )

    pages = decode_envelopes(first_captures).select("run_id", "page_number", "fetched_at", "capture_id", "error")
    found = incoming.groupBy("capture_id").agg(F.count_if("valid").alias("total_restaurants"))
    # a page delivered or fetched again counts once: the run's earliest capture
    counted = pages.groupBy("run_id").agg(F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"))
    totals = counted.join(found, "capture_id", "left").withColumn("pages_scraped", F.lit(1))
    logs = checkpointed(run_outcomes(first_captures, pages, totals))
    events = logs.select(
        "run_id",
        F.col("city_path").alias("full_path"),
        F.col("status").alias("new_status"),
        F.col("error_message").alias("error_msg"),
        F.col("completed_at").alias("ts"),
    )
    sinks.write_concurrently(
        lambda: sinks.write_table(incoming.filter(~F.col("valid")), out.path("quarantine")),
        lambda: sinks.write_table(merged.drop("is_new"), out.path("venues")),
        lambda: sinks.write_table(events, out.path("status_events"), mode="append"),
        lambda: sinks.write_table(logs.drop("run_id"), out.path("run_logs"), mode="append"),
        lambda: sinks.write_table(run_alerts(logs), out.path("alerts"), mode="append"),
    )
    return merged.withColumn("rating", F.col("rating").cast("double")).select(*SERVICE_COLUMNS)


def coverage_requeue(captures: DataFrame, queue: DataFrame, out: Outputs, as_of: datetime = AS_OF) -> DataFrame:
    """Queue rows with the share of their listed venues that crawls found; incomplete ones are queued again.

    A crawl keeps at most ``MAX_FOUND`` venues of a city.  Cities below the
    goal go back to pending only when their last crawl counts as completed;
    pending, running, failed and skipped ones are left to their own flow.
    """
    found = kept_venue_rows(captures, "paged", only=["venue_id"]).groupBy("full_path").agg(
        F.count_distinct("venue_id").alias("found")
    )
    expected = F.when(F.col("entries") < MAX_FOUND, F.col("entries")).otherwise(F.lit(MAX_FOUND)).cast("int")
    rows = queue.join(found, "full_path", "left").select(
        "id", "full_path", expected.alias("expected"), F.coalesce("found", F.lit(0)).cast("bigint").alias("found"),
        "trigger_status",
    )
    coverage = F.try_divide(F.col("found").cast("double"), F.col("expected").cast("double"))
    complete = (F.col("expected") == 0) | (F.coalesce("coverage", F.lit(0.0)) >= COVERAGE_GOAL)
    again = ~F.col("complete") & F.coalesce(F.col("trigger_status") == "completed", F.lit(False))
    rows = rows.withColumn("coverage", coverage).withColumn("complete", complete).withColumn("requeue", again)
    rows = checkpointed(
        rows.select(
            "id", "full_path", "expected", "found", "coverage", "complete", "requeue",
            F.when(F.col("requeue"), F.lit("pending")).otherwise(F.col("trigger_status")).alias("trigger_status"),
        )
    )
    events = rows.filter("requeue").select(
        "full_path", F.lit("pending").alias("new_status"), F.lit(None).cast("string").alias("error_msg"),
        ts_lit(as_of).alias("ts"),
    )
    totals = rows.agg(F.sum("found").alias("found"), F.sum("expected").alias("expected")).withColumn(
        "coverage", F.try_divide("found", "expected")
    )
    sinks.write_table(events, out.path("status_events"), mode="append")
    sinks.write_table(totals, out.path("coverage"))
    return rows
