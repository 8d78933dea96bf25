"""Distributed ranks equal a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from verdant.functions.ranking import global_rank, rank_within


def test_global_rank_and_rank_within(spark):
    rng = random.Random(3)
    rows = [(f"k{rng.randint(0, 9)}" if rng.random() > 0.05 else None, rng.randint(0, 50), f"id{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "key string, score int, id string").repartition(13)
    ranked = global_rank(df, [F.col("score").desc(), F.col("id")]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert [(r.id, r["rank"]) for r in sorted(ranked, key=lambda r: r["rank"])] == [
        (r[2], i + 1) for i, r in enumerate(want)
    ]
    within = {r.id: r["rank"] for r in rank_within(df, "key", [F.col("score"), F.col("id")]).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        group = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(group)})
    assert within == expected


def test_prefix_count_within(spark):
    from verdant.functions.ranking import prefix_count_within

    rng = random.Random(9)
    rows = [(f"k{rng.randint(0, 4)}", rng.randint(0, 100), f"id{i:05d}", rng.random() < 0.3) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string, t int, id string, flag boolean").repartition(11)
    got = {r.id: r.c for r in prefix_count_within(df, "key", [F.col("t"), F.col("id")], F.col("flag"), "c").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        running = 0
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2])):
            running += r[3]
            want[r[2]] = running
    assert got == want


def test_rating_quartiles_within_rank_tolerance(spark):
    import math
    import os

    from verdant import jobs

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    venues = spark.read.parquet(f"{tables}/venues.parquet")
    groups: dict = {}
    for r in venues.filter("rating is not null and rating > 0").select("state_name", "rating").collect():
        groups.setdefault(r.state_name, []).append(float(r.rating))
    got = {r.state_name: r for r in jobs.approx_rating_quantiles(spark, tables).collect()}
    assert set(got) == set(groups)
    for state, values in groups.items():
        values.sort()
        n = len(values)
        row = got[state]
        assert row.n == n
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n) + 1


def test_ranks_over_many_sort_partitions(spark):
    """Rows too many for one sort partition: every rank from 1 to n exactly once, no row lost."""
    from verdant.functions.ranking import prefix_count_within

    n, before = 1_500_000, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = spark.range(n).select(
            F.xxhash64("id").alias("score"), (F.col("id") % 3).cast("string").alias("key"), "id",
            F.rpad(F.col("id").cast("string"), 128, "x").alias("payload"),
        )
        ranked = global_rank(rows, [F.col("score"), F.col("id")])
        seen = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(seen) == (n, n, 1, n)
        within = rank_within(rows, "key", [F.col("score"), F.col("id")])
        counted = prefix_count_within(rows, "key", [F.col("score"), F.col("id")], F.lit(True), "rank")
        for result in (within, counted):
            per_key = result.groupBy("key").agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank"))
            assert sorted(map(tuple, per_key.collect())) == [(k, n // 3, n // 3, 1, n // 3) for k in "012"]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
