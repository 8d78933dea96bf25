"""Full refresh: catalog, queue rebuild, listing load, queue updates, reports.

1. Index pages -> state and city catalogs -> a rebuilt queue; cities already
   queued keep their id and tracking columns, new cities start pending.
2. Listing captures -> paged venues -> upsert into the stored venue table,
   city documents and run-log rows (``listing_crawl_load``).
3. Run results are applied to the rebuilt queue, then the status events that
   came after a city's last result.
4. Monitoring reports over the new queue, merged venues and all run logs.

Returns the dashboard row of the refreshed state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.operators import queue as queue_ops
from verdant.plans.crawl import Outputs, listing_crawl_load, results_to_apply
from verdant.plans.monitoring import monitoring_snapshot
from verdant.plans.queue_cycles import catalog_build
from verdant.schemas import CITY_QUEUE, RUN_LOGS
from verdant.settings import AS_OF, ts_lit
from verdant.sources import sinks


def rebuilt_queue(catalog_queue: DataFrame, stored: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Catalog queue rows in the stored queue's form, keeping known cities' tracking state."""
    known = queue_ops.latest_queue_row(stored).select(
        "full_path",
        F.col("id").alias("s_id"),
        F.col("trigger_status").alias("s_status"),
        F.col("last_scraped").alias("s_last"),
        F.col("error_message").alias("s_error"),
        F.col("retry_count").alias("s_retries"),
        F.col("created_at").alias("s_created"),
        F.col("updated_at").alias("s_updated"),
    )
    joined = catalog_queue.join(known, "full_path", "left")
    now = ts_lit(as_of)
    return joined.select(
        F.coalesce("s_id", F.substr(F.sha2(F.concat(F.lit("queue:"), F.col("full_path")), 256), F.lit(1), F.lit(32))).alias("id"),
        "state",
        "city",
        "entries",
        "full_path",
        "url",
        F.coalesce("s_status", "trigger_status").alias("trigger_status"),
        F.col("s_last").alias("last_scraped"),
        "scrape_priority",
        F.col("s_error").alias("error_message"),
        F.coalesce("s_retries", "retry_count").cast("int").alias("retry_count"),
        F.coalesce("s_created", now).alias("created_at"),
        F.coalesce("s_updated", now).alias("updated_at"),
    ).select(*[f.name for f in CITY_QUEUE.fields])


def with_run_results(queue: DataFrame, results: DataFrame) -> DataFrame:
    """The queue table after finished runs: status, scrape time, error and retries."""
    after = queue_ops.apply_run_results(results, queue).select(
        "id", "trigger_status", "last_scraped", F.col("last_error").alias("error_message"), "retry_count"
    )
    kept = queue.drop("trigger_status", "last_scraped", "error_message", "retry_count")
    updated = F.greatest("updated_at", "last_scraped")
    return kept.join(after, "id").withColumn("updated_at", updated).select(*CITY_QUEUE.names)


def with_later_events(queue: DataFrame, events: DataFrame, results: DataFrame) -> DataFrame:
    """The queue table after the status events that are newer than their city's last run result.

    Earlier events report the same runs as the results do, so they would count failures twice.
    """
    last = results.filter(F.col("status").isin("completed", "error")).groupBy("city_path").agg(
        F.max(F.coalesce("completed_at", "started_at")).alias("_last")
    )
    later = events.join(last, events["full_path"] == last["city_path"], "left").filter(
        F.col("_last").isNull() | (F.col("ts") > F.col("_last"))
    )
    after = queue_ops.apply_status_events(later.select(*events.columns), queue).drop("full_path", "events_applied")
    return queue.drop(*[c for c in after.columns if c != "id"]).join(after, "id").select(*CITY_QUEUE.names)


def full_refresh(
    index_pages: DataFrame,
    captures: DataFrame,
    venues: DataFrame,
    queue: DataFrame,
    logs: DataFrame,
    events: DataFrame,
    out: Outputs,
    as_of: datetime = AS_OF,
) -> DataFrame:
    spark = captures.sparkSession
    catalog_queue = catalog_build(index_pages, Outputs(out.path("catalog")))
    new_queue = rebuilt_queue(catalog_queue, queue, as_of)
    sinks.write_table(new_queue, out.path("queue_rebuilt"))
    new_queue = spark.read.parquet(out.path("queue_rebuilt"))
    listing_crawl_load(captures, venues, new_queue, logs, Outputs(out.path("listing")), as_of)
    merged = spark.read.parquet(out.path("listing/venues"))
    new_logs = spark.read.schema(RUN_LOGS).parquet(out.path("listing/run_logs"))
    results = results_to_apply(logs, new_logs)
    final_queue = with_later_events(with_run_results(new_queue, results), events, results)
    sinks.write_table(final_queue, out.path("queue"))
    final_queue = spark.read.parquet(out.path("queue"))
    all_logs = logs.unionByName(new_logs)
    return monitoring_snapshot(final_queue, merged, all_logs, Outputs(out.path("reports")), as_of)
