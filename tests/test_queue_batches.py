"""Batched queue load against a sequential brute force, with duplicates across batch boundaries."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from verdant.plans.crawl import Outputs
from verdant.plans.queue_cycles import queue_batch_load
from verdant.schemas import CITY_QUEUE, PRIORITIES, QUEUE_STATUSES

T = datetime(2024, 1, 1, tzinfo=timezone.utc)


def queue_row(i: int, path: str | None, status: str = "pending", priority: str = "low"):
    return (f"id-{i:04d}", "Ohio", f"City {i}", 10, path, f"https://listings.example/{path}/", status, None,
            priority, None, 0, T, T)


def brute_force(rows, size):
    ordered = sorted(rows, key=lambda r: (r[4] is not None, r[4] or "", r[0]))
    inserted_paths: set[str] = set()
    report = []
    for b in range(0, len(ordered), size):
        batch = ordered[b : b + size]
        seen: set[str] = set()
        bad = False
        for r in batch:
            rule = (r[1] is None or r[2] is None or r[3] is None or r[4] is None or r[5] is None
                    or r[6] not in QUEUE_STATUSES or r[8] not in PRIORITIES)
            dup = r[4] is not None and (r[4] in seen or r[4] in inserted_paths)
            bad = bad or rule or dup
            if r[4] is not None:
                seen.add(r[4])
        if not bad:
            inserted_paths |= seen
        report.append((b // size + 1, len(batch), 0 if bad else len(batch), bad))
    return report


def test_batches_match_sequential_load(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        path = f"north_america/usa/ohio/c{rng.randint(0, 40):02d}"
        status = "ready" if rng.random() < 0.05 else "pending"
        rows.append(queue_row(i, path, status))
    rows.append(queue_row(98, None))
    # a run of one path long enough to span several small batches
    rows += [queue_row(100 + j, "north_america/usa/ohio/c20") for j in range(7)]
    for size in (3, 4, 100):
        got = queue_batch_load(spark.createDataFrame(rows, CITY_QUEUE), Outputs(f"{scratch_dir}/s{size}"), size)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, size)


def test_long_dependency_chain(spark, scratch_dir):
    # paths p00, p01, p01, p02, p02, ... in batches of two: every batch starts with the path
    # that ends the batch before it, so outcomes alternate along a chain of 40 batches
    paths = ["p00"] + [f"p{i:02d}" for i in range(1, 41) for _ in range(2)]
    rows = [queue_row(i, f"north_america/usa/ohio/{p}") for i, p in enumerate(paths)]
    got = queue_batch_load(spark.createDataFrame(rows, CITY_QUEUE), Outputs(f"{scratch_dir}/chain"), 2)
    want = brute_force(rows, 2)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert [w[3] for w in want[:4]] == [False, True, False, True]
