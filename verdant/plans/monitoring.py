"""Monitoring snapshot: the dashboard row plus every monitoring list, from one read.

A DataFrame over Parquet fixes its file list when it is created, so passing
the same three table frames to every report gives one consistent snapshot
even if new files land while the reports run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from verdant.operators import logs as log_ops
from verdant.operators import queue as queue_ops
from verdant.operators import venue_reports
from verdant.plans.crawl import Outputs
from verdant.settings import AS_OF
from verdant.sources import sinks


def monitoring_snapshot(
    queue: DataFrame, venues: DataFrame, logs: DataFrame, out: Outputs, as_of: datetime = AS_OF
) -> DataFrame:
    """Write status shares, progress, error histogram, recent performance and the
    top lists; return the dashboard row."""
    reports = {
        "status_share": queue_ops.status_share(queue),
        "queue_progress": queue_ops.queue_progress(queue),
        "error_histogram": queue_ops.error_histogram(queue),
        "recent_performance": log_ops.recent_performance(logs, as_of),
        "top_runs": log_ops.top_runs(logs),
        "top_cities": venue_reports.top_cities(venues),
    }
    sinks.write_concurrently(
        *[lambda name=name, df=df: sinks.write_table(df, out.path(name)) for name, df in reports.items()]
    )
    return venue_reports.dashboard(queue, venues, logs, as_of)
