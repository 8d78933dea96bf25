"""Saved listing pages: one HTML file per page, whose path tells which page it is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# .../full_path=<city path, escaped>/page_number=<n>/page_id=<id>/fetched_at=<microseconds since 1970>/<file>
# or .../full_path=<city path, escaped>/page=<n>_<id>_<microseconds since 1970>/<file>
PAGE_KEYS = ("page_number", "page_id", "fetched_at")
# Spark reads a few dozen small files per task; so many of these tasks become one, as starting them takes longer than reading.
JOINED_TASKS = 8


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of a folder: page_id, full_path, page_number, body and fetched_at.

    Files whose path lacks a key give NULL there.  Folders may nest in any way.
    """
    files = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    path = F.col("_metadata.file_path")

    def found(pattern: str, group: int = 1) -> Column:
        return F.try_url_decode(F.nullif(F.regexp_extract(path, pattern, group), F.lit("")))

    together = "/page=([^/_]*)_([^/_]*)_([^/_]*)/"
    keys = {k: F.coalesce(found(f"/{k}=([^/]*)/"), found(together, n)) for n, k in enumerate(PAGE_KEYS, 1)}
    pages = files.select(
        keys["page_id"].try_cast("bigint").alias("page_id"),
        # the file system escapes the folder's name, and the path escapes that once more
        F.try_url_decode(found("/full_path=([^/]*)/")).alias("full_path"),
        keys["page_number"].try_cast("int").alias("page_number"),
        F.col("value").alias("body"),
        F.timestamp_micros(keys["fetched_at"].try_cast("bigint")).alias("fetched_at"),
    )
    tasks = pages.rdd.getNumPartitions()
    return pages.coalesce(max(tasks // JOINED_TASKS, min(tasks, 2 * spark.sparkContext.defaultParallelism), 1))
