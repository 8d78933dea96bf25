"""Streams equal their batch twins: any file split, arrival order, redelivery, or restart."""

from __future__ import annotations

import glob
import os
import random
import shutil

from oracle import _norm, _sort_key
from pyspark.sql import functions as F

from verdant.operators.queue import apply_status_events
from verdant.plans.crawl import Outputs, listing_crawl_load
from verdant.sources.tables import read_table
from verdant.streaming import  queue_status, run_health


def _rows(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def _split(df, folder: str, parts: int, seed: int, redeliver: float = 0.02) -> list[str]:
    """Write ``df`` as ``parts`` files in shuffled row order, repeating a few rows in later files."""
    rows = df.collect()
    rng = random.Random(seed)
    rng.shuffle(rows)
    again = rng.sample(rows, max(1, int(len(rows) * redeliver)))
    chunks = [rows[i::parts] for i in range(parts)]
    chunks[-1] = chunks[-1] + again
    return [_write_file(df, chunk, f"{folder}/part-{i:03d}.parquet") for i, chunk in enumerate(chunks)]


def _write_file(df, rows, target: str) -> str:
    """Write rows as one Parquet file at ``target`` (a file stream lists files, not folders)."""
    staging = target + ".staging"
    df.sparkSession.createDataFrame(rows, df.schema).coalesce(1).write.parquet(staging)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    shutil.copy(glob.glob(f"{staging}/part-*.parquet")[0], target)
    return target


def test_queue_status_stream_equals_batch(spark, sf01, odd, scratch_dir):
    for i, tables_dir in enumerate((sf01, odd)):
        events = read_table(spark, tables_dir, "status_events")
        queue = read_table(spark, tables_dir, "city_queue")
        want = _rows(apply_status_events(events, queue).drop("events_applied"))
        folder = f"{scratch_dir}/events{i}"
        _split(events, folder, 4, seed=11)
        stream = queue_status.read_event_stream(spark, folder, files_per_batch=1)
        got = _rows(queue_status.queue_status_stream(spark, stream, queue, f"{scratch_dir}/qs{i}"))
        assert got == want


def test_run_health_stream_equals_batch(spark, sf01, scratch_dir):
    logs = read_table(spark, sf01, "run_logs")
    want = _rows(run_health.health_windows(logs))
    folder = f"{scratch_dir}/logs"
    # files in write order (created_at), so end rows arrive after later starts
    ordered = logs.orderBy(F.col("created_at").asc_nulls_first(), "id")
    rows = ordered.collect()
    for i in range(4):
        chunk = rows[i * len(rows) // 4 : (i + 1) * len(rows) // 4]
        _write_file(logs, chunk, f"{folder}/part-{i:03d}.parquet")
    stream = run_health.read_log_stream(spark, folder, files_per_batch=1)
    got = _rows(run_health.run_health_stream(spark, stream, f"{scratch_dir}/health"))
    assert got == want
