"""Crawl loads: complete venue tables, one log row per run, results in the queue, coverage."""

from __future__ import annotations

from datetime import timedelta

from helpers import T0, capture_row, captures_df, card, nested_body, page_html, run_pages

from verdant.plans.crawl import Outputs, coverage_requeue, listing_crawl_load, run_log_rows, service_crawl_insert
from verdant.plans.refresh import with_later_events, with_run_results
from verdant.schemas import CITY_QUEUE, RUN_LOGS, STATUS_EVENTS, VENUES
from verdant.sources.tables import read_table

AUSTIN = "north_america/usa/texas/austin"
DALLAS = "north_america/usa/texas/dallas"


def queue_row(rid, path, entries=5, status="completed", retries=0):
    return (rid, "Texas", path.split("/")[-1].title(), entries, path, f"https://listings.example/{path}/", status,
            None, "low", None, retries, T0, T0)


def log_row(rid, path, status, minutes, found=0, error=None):
    at = T0 + timedelta(minutes=minutes)
    return (rid, path, "City", "Texas", status, found, 1, error, at, at, 0, None, at)


def _table(df):
    return sorted(map(repr, df.collect()))


def test_written_listing_table_is_the_next_input_and_stays_the_same(spark, sf001, scratch_dir):
    captures, stored, queue, logs = (
        read_table(spark, sf001, n) for n in ("captures", "venues", "city_queue", "run_logs")
    )
    first = listing_crawl_load(captures, stored, queue, logs, Outputs(f"{scratch_dir}/1"))
    venues = spark.read.parquet(f"{scratch_dir}/1/venues")
    assert [(f.name, f.dataType) for f in venues.schema] == [(f.name, f.dataType) for f in VENUES]
    assert venues.count() == first.count()
    new_logs = spark.read.parquet(f"{scratch_dir}/1/run_logs")
    assert new_logs.count() == captures.select("run_id").distinct().count()
    listing_crawl_load(captures, venues, queue, logs.unionByName(new_logs), Outputs(f"{scratch_dir}/2"))
    assert _table(spark.read.parquet(f"{scratch_dir}/2/venues")) == _table(venues)
    assert spark.read.schema(RUN_LOGS).parquet(f"{scratch_dir}/2/run_logs").count() == 0


def test_service_table_keeps_stored_columns_and_counts_a_page_once(spark, scratch_dir):
    rows = run_pages("r1", [3])
    rows += rows + [capture_row(90, "r1", 1, nested_body(page_html([card("5001")]), False), minutes=30)]
    stored = spark.createDataFrame(
        [("keep", "5001", "Old", "vegan", None, 1, "1 Made Up St", None, None, "512", None, [], "$", [], AUSTIN, "Austin",
          "Texas", "US", T0, 1, T0, T0)], VENUES)
    captures = captures_df(spark, rows)
    result = service_crawl_insert(captures, stored, Outputs(f"{scratch_dir}/1"))
    assert {r.venue_id: r.is_new for r in result.collect()} == {"5001": False, "5002": True, "5003": True}
    venues = spark.read.parquet(f"{scratch_dir}/1/venues")
    assert venues.schema.names == VENUES.names
    assert venues.filter("venue_id = '5001'").collect() == stored.collect()
    assert [r.restaurants_found for r in spark.read.parquet(f"{scratch_dir}/1/run_logs").collect()] == [3]
    service_crawl_insert(captures, venues, Outputs(f"{scratch_dir}/2"))
    assert _table(spark.read.parquet(f"{scratch_dir}/2/venues")) == _table(venues)


def test_run_log_rows(spark, scratch_dir):
    rows = run_pages("full", [10, None]) + run_pages("failed", [None], start_id=20)
    rows += [
        capture_row(40, "late", 2, nested_body(page_html([card("1")]), False)),
        capture_row(50, "empty", 1, nested_body(" ", False)),
        capture_row(60, "refetched", 1, nested_body(page_html([card("2")]), False)),
        capture_row(61, "refetched", 1, None, status=500, minutes=5),
    ]
    got = {r.run_id: r for r in run_log_rows(captures_df(spark, rows), Outputs(scratch_dir)).collect()}
    assert {k: (r.status, r.error_message, r.restaurants_found, r.pages_scraped) for k, r in got.items()} == {
        "full": ("completed", None, 10, 1),
        "failed": ("error", "invalid_json", 0, 0),
        "late": ("error", "no_first_page", 0, 0),
        "empty": ("completed", None, 0, 0),
        "refetched": ("completed", None, 1, 1),
    }
    assert (got["full"].city_name, got["full"].state_name, got["full"].duration_seconds) == ("Austin", "Texas", 60)
    # loading the same captures again, and one new run, appends only that run
    rows += run_pages("later", [1], start_id=70)
    assert run_log_rows(captures_df(spark, rows), Outputs(scratch_dir)).count() == 6
    assert spark.read.parquet(f"{scratch_dir}/run_logs").count() == 6
    assert got["refetched"].duration_seconds == 300


def test_queue_takes_run_results_and_only_later_events(spark):
    queue = spark.createDataFrame([queue_row("a", AUSTIN, status="pending"), queue_row("d", DALLAS)], CITY_QUEUE)
    results = spark.createDataFrame([log_row("1", AUSTIN, "error", 10, error="HTTP 500")], RUN_LOGS)
    events = spark.createDataFrame(
        [(1, AUSTIN, "error", "HTTP 500", T0 + timedelta(minutes=10)), (2, DALLAS, "running", None, T0)], STATUS_EVENTS)
    after = with_later_events(with_run_results(queue, results), events, results)
    assert {r.id: (r.trigger_status, r.error_message, r.retry_count) for r in after.collect()} == {
        "a": ("error", "HTTP 500", 1), "d": ("running", None, 0)}
    later = spark.createDataFrame([(3, AUSTIN, "pending", None, T0 + timedelta(minutes=11))], STATUS_EVENTS)
    after = with_later_events(with_run_results(queue, results), later, results)
    assert {r.id: r.trigger_status for r in after.collect()} == {"a": "pending", "d": "completed"}


def test_coverage_requeues_only_incomplete_completed_cities(spark, scratch_dir):
    captures = captures_df(spark, run_pages("r1", [4]) + run_pages("r2", [4], start_id=20))
    queue = spark.createDataFrame(
        [queue_row("whole", AUSTIN, 4), queue_row("part", AUSTIN, 5), queue_row("failed", AUSTIN, 5, "error"),
         queue_row("none", DALLAS, 900), queue_row("nothing listed", DALLAS, 0)], CITY_QUEUE)
    got = {r.id: r for r in coverage_requeue(captures, queue, Outputs(scratch_dir)).collect()}
    assert {k: (r.expected, r.found, r.coverage, r.complete, r.requeue, r.trigger_status) for k, r in got.items()} == {
        "whole": (4, 4, 1.0, True, False, "completed"),
        "part": (5, 4, 0.8, False, True, "pending"),
        "failed": (5, 4, 0.8, False, False, "error"),
        "none": (200, 0, 0.0, False, True, "pending"),
        "nothing listed": (0, 0, None, True, False, "completed"),
    }
    assert spark.read.parquet(f"{scratch_dir}/status_events").count() == 2
