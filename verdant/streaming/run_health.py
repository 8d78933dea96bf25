"""Trailing 24-hour run health per hourly window, from run logs read as a stream.

Windows are 24 hours long and slide by one hour on ``started_at`` (UTC,
aligned to whole hours).  There is no watermark: the state is one small row
per hour, and rows count however late they are written or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.schemas import RUN_LOGS
from verdant.streaming.batches import latest_per_key, read_committed, read_files, write_batch

WINDOW = "24 hours"
SLIDE = "1 hour"


def health_windows(logs: DataFrame) -> DataFrame:
    """Per window: log rows, error rows, mean duration of completed runs (batch or stream)."""
    rows = logs.filter(F.col("started_at").isNotNull())
    done = (F.col("status") == "completed") & F.col("duration_seconds").isNotNull()
    grouped = rows.groupBy(F.window("started_at", WINDOW, SLIDE).alias("w")).agg(
        F.count("*").alias("log_rows"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.avg(F.when(done, F.col("duration_seconds"))).cast("double").alias("mean_duration"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "log_rows", "errors",
        "mean_duration",
    )


def read_log_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    return read_files(spark, RUN_LOGS, folder, glob, files_per_batch)


def run_health_stream(spark: SparkSession, logs: DataFrame, state_dir: str) -> DataFrame:
    """Run the stream over all available files, then return the final window table."""
    windows = health_windows(logs)
    updates = f"{state_dir}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id, key="window_start")

    query = (
        windows.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = health_windows(spark.createDataFrame([], RUN_LOGS)).schema
    return latest_per_key(read_committed(spark, updates, schema), "window_start").drop("batch_id")


# The final window table in SQL: each row belongs to the 24 hour-aligned windows that
# start in (started_at - 24 hours, started_at].
RUN_HEALTH_SQL = """
WITH w AS (
  SELECT date_trunc('hour', started_at) - to_hours(k) AS window_start, status, duration_seconds
  FROM run_logs, range(0, 24) t(k)
  WHERE started_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS log_rows,
       count(*) FILTER (WHERE status = 'error') AS errors,
       avg(duration_seconds) FILTER (WHERE status = 'completed' AND duration_seconds IS NOT NULL)::DOUBLE
         AS mean_duration
FROM w GROUP BY window_start
"""
