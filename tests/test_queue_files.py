"""Queue and catalog files: exact round trips, priority campaigns, catalog refreshes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from verdant.plans.crawl import Outputs
from verdant.plans.queue_files import CATALOG_FILE, priority_campaign, queue_from_catalog_file
from verdant.schemas import CITY_CONFIGS, CITY_QUEUE
from verdant.sources import sinks
from verdant.sources.tables import read_headed_csv

T = datetime(2024, 1, 10, 1, 2, 3, 456789, tzinfo=timezone.utc)


def queue_row(rid, city, path, status="completed", error=None, updated=T, scraped=T):
    return (rid, "Texas", city, 120, path, "https://listings.example/x/", status, scraped, "medium", error, 2, T, updated)


def test_queue_file_round_trip_is_exact(spark, scratch_dir):
    odd = [' padded ', 'a "quoted", name', "two\nlines", "two\r\nlines", "Québec", "back\\slash", "#x"]
    rows = [queue_row(f"{i}", city, "p", error=city) for i, city in enumerate(odd)]
    rows.append(queue_row("8", "x", "p", error="", scraped=None))
    queue = spark.createDataFrame(rows, CITY_QUEUE)
    sinks.write_headed_csv(queue, f"{scratch_dir}/q", order=["id"])
    back = read_headed_csv(spark, f"{scratch_dir}/q", CITY_QUEUE).orderBy("id").collect()
    assert back == queue.replace("", None).orderBy("id").collect()


def test_campaign_triggers_exact_names(spark, scratch_dir):
    queue = spark.createDataFrame(
        [queue_row("1", "Austin", "a"), queue_row("2", "austin", "b"), queue_row("3", "Austin", "c", scraped=None),
         queue_row("4", "Waco", "d", status="pending")], CITY_QUEUE)
    sinks.write_headed_csv(queue, f"{scratch_dir}/in", order=["id"])
    doc = '{"cities": {}, "priority_cities": ["Austin", "Austin", "Nowhere"], "test_cities": [], "regions": {}}'
    configs = spark.createDataFrame([(1, "old", "{}", T - timedelta(days=1)), (2, "new", doc, T)], CITY_CONFIGS)
    got = priority_campaign(spark, f"{scratch_dir}/in", configs, Outputs(f"{scratch_dir}/out")).collect()
    assert {r.id: (r.triggered, r.trigger_status, r.scrape_priority, r.retry_count, r.due) for r in got} == {
        "1": (True, "pending", "high", 2, True), "2": (False, "completed", "medium", 2, False),
        "3": (True, "pending", "high", 2, True), "4": (False, "pending", "medium", 2, True)}
    saved = read_headed_csv(spark, f"{scratch_dir}/out/queue_file", CITY_QUEUE)
    assert saved.filter("scrape_priority = 'high'").count() == 2 and saved.count() == 4
    assert [r.name for r in spark.read.parquet(f"{scratch_dir}/out/unmatched_names").collect()] == ["Nowhere"]


def test_catalog_refresh_keeps_progress_and_is_repeatable(spark, scratch_dir):
    lines = spark.createDataFrame(
        [(1, "Texas", "texas", "Austin", "austin", 700, "u/texas/austin", "first"),
         (2, "Texas", "texas", "Austin again", "austin", 5, "u/texas/austin", "second"),
         (3, "Texas", "texas", "Waco, TX", "waco", 100, "u/texas/waco", "w"),
         (4, "Texas", "texas", "Paris", "paris", 7, "u/texas/paris", "p")], "line int, " + CATALOG_FILE)
    sinks.write_headed_csv(lines, f"{scratch_dir}/cat", order=["line"], drop=["line"])
    queue = spark.createDataFrame(
        [queue_row("old", "Austin", "austin_texas"), queue_row("new", "Austin", "u/texas/austin", updated=T + timedelta(1)),
         queue_row("w", "Waco", "waco_texas", status="error", error="HTTP 500"), queue_row("gone", "Gone", "u/texas/gone")],
        CITY_QUEUE)
    got = queue_from_catalog_file(spark, f"{scratch_dir}/cat", queue, Outputs(f"{scratch_dir}/1"))
    assert {r.full_path: (r.id, r.city, r.entries, r.url, r.trigger_status, r.scrape_priority, r.retry_count,
                          r.error_message, r.in_catalog) for r in got.collect()} == {
        "u/texas/austin": ("new", "Austin", 700, "first", "completed", "high", 2, None, True),
        "u/texas/waco": ("w", "Waco, TX", 100, "w", "error", "medium", 2, "HTTP 500", True),
        "u/texas/paris": (None, "Paris", 7, "p", "pending", "low", 0, None, True),
        "u/texas/gone": ("gone", "Gone", 120, "https://listings.example/x/", "completed", "medium", 2, None, False)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/1/counts").collect()] == [(1, 2, 1)]
    once = spark.read.parquet(f"{scratch_dir}/1/queue")
    queue_from_catalog_file(spark, f"{scratch_dir}/cat", once, Outputs(f"{scratch_dir}/2"))
    again = spark.read.parquet(f"{scratch_dir}/2/queue")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))
