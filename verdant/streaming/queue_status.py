"""Current queue state per city, maintained from the stream of status events.

The stream deduplicates events by id (redeliveries count once) and keeps
the per-path fold of ``apply_status_events`` as streaming state; the fold
is order-independent, so late and out-of-order events give the same final
state as the batch job.  Updated groups land in an exactly-once batch
table; the queue view joins the latest row per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators.queue import (
    APPLY_STATUS_EVENTS_SQL,
    fold_status_into_queue,
    status_aggregates,
    valid_status_events,
)
from verdant.schemas import STATUS_EVENTS
from verdant.streaming.batches import latest_per_key, read_committed, read_files, write_batch


def read_event_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    return read_files(spark, STATUS_EVENTS, folder, glob, files_per_batch)


def run_queue_status_stream(events: DataFrame, state_dir: str) -> None:
    """Process every available event file, then stop; restartable from ``state_dir``."""
    aggregates = status_aggregates(valid_status_events(events.dropDuplicates(["event_id"])))
    updates = f"{state_dir}/updates"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates, batch_id, key="full_path")

    query = (
        aggregates.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_queue_state(spark: SparkSession, queue: DataFrame, state_dir: str, aggregate_schema) -> DataFrame:
    latest = latest_per_key(read_committed(spark, f"{state_dir}/updates", aggregate_schema), "full_path")
    return fold_status_into_queue(queue, latest.drop("batch_id")).drop("events_applied")


def queue_status_stream(spark: SparkSession, events: DataFrame, queue: DataFrame, state_dir: str) -> DataFrame:
    run_queue_status_stream(events, state_dir)
    schema = status_aggregates(spark.createDataFrame([], STATUS_EVENTS)).schema
    return current_queue_state(spark, queue, state_dir, schema)


# The stream's final state is the batch fold of all events, without the event count.
QUEUE_STATUS_STREAM_SQL = """
SELECT id, full_path, trigger_status, error_message, retry_count, last_scraped, updated_at
FROM ({fold}) folded
""".format(fold=APPLY_STATUS_EVENTS_SQL)
