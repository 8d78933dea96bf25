"""Shared parameters: the as-of instant, the site host, output locations."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The instant that "now" means in every time-relative rule (due cities,
# last-24-hour metrics, audit times).  Passing it in keeps results stable.
AS_OF = datetime(2024, 1, 31, 0, 0, 0, tzinfo=timezone.utc)

# Host of the directory site; listing, index and review URLs hang off it.
HOST = "listings.example"
SITE = f"https://{HOST}"

# Country prefix of every city path.
PATH_PREFIX = "north_america/usa/"


def ts_lit(value: datetime) -> Column:
    """Timestamp literal of an aware datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), else a folder in the session's
    warehouse.  Jobs never use a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (path or f"{spark.conf.get('spark.sql.warehouse.dir')}/verdant-shared").rstrip("/")


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Where a job writes: the given folder, else a fresh one in the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/verdant-out/{job}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage through the shared checkpoint folder (reliable, survives executor loss).

    Used where one computed result feeds several writes, so the extraction
    runs once and a lost executor re-reads the checkpoint instead of
    recomputing the parse.
    """
    folder = shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # the session names the shared folder only as a setting: hand it to the context
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
