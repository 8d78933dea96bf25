"""Queue work that continues from files: a priority campaign and the monthly catalog refresh.

Both read the headed CSV files that other jobs write, with declared column
types, and write their result under the caller's output folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.fields import priority
from verdant.operators.queue import due_cities, latest_queue_row
from verdant.operators.seeds import seed_selection
from verdant.plans.crawl import Outputs
from verdant.schemas import CITY_QUEUE
from verdant.settings import AS_OF, checkpointed
from verdant.sources import sinks
from verdant.sources.tables import read_headed_csv

CATALOG_FILE = "state string, state_path string, city string, city_path string, entries int, full_path string, url string"


def priority_campaign(
    spark: SparkSession, queue_file: str, configs: DataFrame, out: Outputs, as_of: datetime = AS_OF
) -> DataFrame:
    """Put the configured priority cities of a queue file back to pending with high priority.

    A row is triggered when its city equals a configured name exactly, so
    same-named cities of several states all are.  Writes the updated queue
    file, and the names that match no city.
    """
    queue = read_headed_csv(spark, queue_file, CITY_QUEUE)
    names = checkpointed(seed_selection(configs, "priority").select("name"))
    hit = F.col("name").isNotNull()
    rows = checkpointed(
        queue.join(names, queue["city"] == names["name"], "left")
        .withColumn("triggered", hit)
        .withColumn("trigger_status", F.when(hit, F.lit("pending")).otherwise(F.col("trigger_status")))
        .withColumn("scrape_priority", F.when(hit, F.lit("high")).otherwise(F.col("scrape_priority")))
        .drop("name")
    )
    sinks.write_headed_csv(rows.select(*CITY_QUEUE.names), out.path("queue_file"), order=["id"])
    sinks.write_table(names.join(queue, names["name"] == queue["city"], "left_anti"), out.path("unmatched_names"))
    due = due_cities(rows, as_of).select("id", F.lit(True).alias("_due")).distinct()
    return rows.join(due, "id", "left").select(
        "id", "state", "city", "entries", "full_path", "trigger_status", "scrape_priority", "retry_count",
        "last_scraped", "triggered", F.coalesce("_due", F.lit(False)).alias("due"),
    )


def catalog_file_cities(spark: SparkSession, catalog_file: str) -> DataFrame:
    """One row per full path of a catalog file, with the values of its first line."""
    lines = read_headed_csv(spark, catalog_file, CATALOG_FILE)
    # one task reads a file from top to bottom, so the growing number follows its lines
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"))
    others = ["state", "state_path", "city", "city_path", "entries", "url"]
    numbered = lines.select("full_path", F.struct(*others).alias("row"), place.alias("place"))
    first = numbered.filter("full_path is not null").groupBy("full_path").agg(F.min_by("row", "place").alias("row"))
    return first.select("full_path", "row.*")


def queue_from_catalog_file(spark: SparkSession, catalog_file: str, queue: DataFrame, out: Outputs) -> DataFrame:
    """Rebuild the queue from a catalog file, keeping each known city's progress.

    A queue row belongs to a city by its full path or by the older key
    ``<city_path>_<state_path>``, which becomes the full path; of several, the
    latest stays.  Rows of cities that the file lacks stay as they are.
    Loading the same file into the result changes nothing.
    """
    cities = checkpointed(catalog_file_cities(spark, catalog_file))
    old_key = F.concat_ws("_", "city_path", "state_path")
    keys = cities.select(
        F.explode(F.array_distinct(F.array("full_path", old_key))).alias("key"), F.col("full_path").alias("city_key")
    )
    known = queue.join(keys, queue["full_path"] == keys["key"]).withColumn("full_path", F.col("city_key"))
    known = latest_queue_row(known.select(*CITY_QUEUE.names)).drop("state", "city", "entries", "url", "scrape_priority")
    listed = cities.join(known.withColumn("_known", F.lit(True)), "full_path", "left")
    listed = listed.select(
        "*",
        priority(F.col("entries")).alias("scrape_priority"),
        F.lit(True).alias("in_catalog"),
    )
    new = F.col("_known").isNull()
    listed = listed.withColumn("trigger_status", F.when(new, F.lit("pending")).otherwise(F.col("trigger_status")))
    listed = listed.withColumn("retry_count", F.when(new, F.lit(0)).otherwise(F.col("retry_count")))
    unlisted = queue.join(keys, queue["full_path"] == keys["key"], "left_anti")
    columns = [*CITY_QUEUE.names, "in_catalog", "_known"]
    rows = checkpointed(
        listed.select(*columns).unionByName(
            unlisted.select("*", F.lit(False).alias("in_catalog"), F.lit(True).alias("_known")).select(*columns)
        )
    )
    counts = rows.agg(
        F.count_if(F.col("_known").isNull()).alias("new"),
        F.count_if(F.col("in_catalog") & F.col("_known")).alias("known"),
        F.count_if(~F.col("in_catalog")).alias("missing"),
    )
    sinks.write_table(rows.select(*CITY_QUEUE.names), out.path("queue"))
    sinks.write_table(counts, out.path("counts"))
    return rows.select(
        "id", "full_path", "state", "city", "entries", "url", "trigger_status", "scrape_priority", "retry_count",
        "last_scraped", "error_message", "in_catalog",
    )
